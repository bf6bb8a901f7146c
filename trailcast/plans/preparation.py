"""Jobs that prepare datasets, training examples and model features from raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.arrays import first_n, pad_right
from trailcast.functions.times import time_bin
from trailcast.operators.cleaning import filter_complete_checkins
from trailcast.operators.cohort import (
    filter_active_users,
    build_capped_user_map,
    remap_friendships,
    compute_user_activity,
    filter_users_with_known_friend,
)
from trailcast.operators.examples import (
    SPLITS,
    get_split_label,
    build_timestamped_examples,
)
from trailcast.operators.graph.structure import build_induced_arcs, with_friend_lists
from trailcast.operators.grid import AXES, GRID_BINS, fit_grid, visited_places
from trailcast.operators.sequences import (
    MAX_EVENTS,
    TIME_BINS,
    build_sequences,
    explode_events,
    compute_gap_bins,
    build_snapshots,
    get_time_span,
    filter_by_min_length,
)
from trailcast.session import run_concurrently
from trailcast.sources.activity import (
    parse_activity_lines,
    write_activity_csv,
    write_activity_text,
)
from trailcast.sources.delimited import write_csv
from trailcast.sources.grids import save_cell_map, save_grid
from trailcast.sources.tables import read_table, table_path
from trailcast.workspace import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    write_and_reload,
)

__all__ = [
    "prepare_research_dataset",
    "prepare_research_edges",
    "cap_user_cohort",
    "load_training_examples",
    "bin_event_times",
    "bin_event_gaps",
    "history_snapshots",
]

# Lower bin edges, in hours, for the gap between consecutive events.
GAP_CUT_HOURS = (0, 5, 18, 50, 103, 388)
COHORT_MAX_ID = 20_000


def _save_users_and_edges(
    activity: DataFrame, friendships: DataFrame, folder: str, max_id: int | None
) -> tuple[DataFrame, DataFrame]:
    """Save a dense ID map and remapped edges for active users who have a friend with at least one check-in."""
    eligible_users = filter_users_with_known_friend(
        filter_active_users(activity), friendships, activity
    )
    user_map = write_and_reload(
        build_capped_user_map(eligible_users, max_id), f"{folder}/user_map"
    )
    edges = remap_friendships(friendships, user_map)
    write_csv(edges, f"{folder}/edges")
    return user_map, edges


def prepare_research_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = GRID_BINS,
    max_id: int | None = None,
) -> DataFrame:
    """Build cell sequences, targets, edges and ID maps from raw check-ins and friendships for users with friends.

    The grid is fitted before users are filtered. Writes the table ``user_sequences``, ``activity`` (CSV),
    ``activity_text``, ``targets``, ``edges``, ``user_map``, ``cell_map`` and ``grid``.
    """
    folder = resolve_output_folder(spark, output_dir, "research-dataset")
    complete_checkins = filter_complete_checkins(
        read_table(spark, data_dir, "checkins")
    )
    checkins = materialize(complete_checkins.select("user_id", "unix_time", *AXES))
    friendships = read_table(spark, data_dir, "friendships")
    places, activity = run_concurrently(
        spark, lambda: visited_places(checkins), lambda: compute_user_activity(checkins)
    )
    grid, (user_map, _) = run_concurrently(
        spark,
        lambda: fit_grid(places, bins),
        lambda: _save_users_and_edges(activity, friendships, folder, max_id),
    )

    target_cols = {
        f"target_{split}": get_split_label("cells", split) for split in SPLITS
    }
    sequences = user_map.join(
        build_sequences(grid.with_cells(checkins), activity), "user_id"
    )
    dataset = write_and_reload(
        sequences.withColumns(target_cols), table_path(folder, "user_sequences")
    )
    remapped_sequences = dataset.withColumn("user_id", F.col("dense_id"))
    run_concurrently(
        spark,
        lambda: write_activity_csv(remapped_sequences, f"{folder}/activity"),
        lambda: write_activity_text(remapped_sequences, f"{folder}/activity_text"),
        lambda: write_csv(
            remapped_sequences.select("user_id", *target_cols), f"{folder}/targets"
        ),
        lambda: save_grid(spark, grid, f"{folder}/grid"),
        lambda: save_cell_map(spark, grid, f"{folder}/cell_map"),
    )
    return dataset


def prepare_research_edges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_id: int | None = None,
) -> DataFrame:
    """Filter friendships to users in the research dataset, and map both endpoints to dense IDs."""
    activity = compute_user_activity(
        filter_complete_checkins(read_table(spark, data_dir, "checkins"))
    )
    folder = resolve_output_folder(spark, output_dir, "research-edges")
    return _save_users_and_edges(
        activity, read_table(spark, data_dir, "friendships"), folder, max_id
    )[1]


def cap_user_cohort(
    spark: SparkSession, data_dir: str, max_id: int = COHORT_MAX_ID
) -> DataFrame:
    """Select an experiment cohort of users with dense IDs up to ``max_id``, and list their friends in the cohort."""
    sequences = read_table(spark, data_dir, "user_sequences")
    user_map = build_capped_user_map(sequences, max_id)
    arcs = build_induced_arcs(
        read_table(spark, data_dir, "friendships").toDF("user_id", "friend_id"),
        user_map,
    )
    return with_friend_lists(
        user_map.join(sequences.drop("times"), "user_id"), arcs, "friend_ids"
    )


def load_training_examples(
    spark: SparkSession, data_dir: str, max_events: int = MAX_EVENTS
) -> DataFrame:
    """Parse activity text into train and test examples, right-padded with zeros to ``max_events``."""
    sequences = filter_by_min_length(
        parse_activity_lines(
            repartition_if_small(read_table(spark, data_dir, "activity_lines"))
        ),
        3,
    )
    array_cols = "cells", "times"
    examples = build_timestamped_examples(
        sequences.withColumns({name: first_n(name, max_events) for name in array_cols})
    )
    return examples.select(
        "line_no",
        "split_name",
        "user_id",
        *[pad_right(name, max_events).alias(name) for name in array_cols],
        F.size("cells").alias("seq_len"),
        "label_cell",
        "label_time",
    )


def bin_event_times(
    spark: SparkSession, data_dir: str, bins: int = TIME_BINS
) -> DataFrame:
    """Return each event's cell and time bin, using equal-width bins over the dataset's full time range."""
    sequences = read_table(spark, data_dir, "user_sequences")
    binned_events = explode_events(sequences).withColumn(
        "time_bin", time_bin("unix_time", *get_time_span(sequences), bins)
    )
    return binned_events.drop("unix_time")


def bin_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the gaps, in hours, between each user's consecutive events."""
    sequences = repartition_if_small(
        read_table(spark, data_dir, "user_sequences"), "user_id"
    )
    return sequences.select(
        "user_id", compute_gap_bins(GAP_CUT_HOURS).alias("gap_bins")
    )


def history_snapshots(
    spark: SparkSession, data_dir: str, context: int = 128
) -> DataFrame:
    """Return each user's most recent cells as of each time bin, without leaking future events."""
    sequences = read_table(spark, data_dir, "user_sequences")
    return build_snapshots(
        repartition_if_small(sequences), get_time_span(sequences), context
    )
