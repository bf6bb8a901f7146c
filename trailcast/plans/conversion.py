"""Jobs that convert data between the file formats used by external tools."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.operators.cohort import remap_friendships
from trailcast.operators.examples import SPLITS, build_timestamped_examples
from trailcast.operators.numbering import assign_dense_ids
from trailcast.operators.sequences import Vocabulary, filter_by_min_length
from trailcast.session import run_concurrently
from trailcast.sources.activity import (
    parse_activity_rows,
    read_activity_csv,
    read_lines,
    write_activity_text,
)
from trailcast.sources.delimited import (
    read_checkin_dump,
    read_csv,
    read_friendship_dump,
    write_csv,
    write_dump,
)
from trailcast.sources.tables import SCHEMAS, read_table
from trailcast.workspace import materialize, resolve_output_folder, repartition_if_small

__all__ = [
    "convert_checkin_dump",
    "convert_friendship_dump",
    "split_activity_export",
    "export_outside_model_files",
]

log = logging.getLogger(__name__)


def convert_checkin_dump(
    spark: SparkSession,
    dump_path: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Convert the tab-separated check-in dump to CSV with a header, and return the reloaded output."""
    path = f"{resolve_output_folder(spark, output_dir, 'checkin-csv')}/checkins"
    write_csv(read_checkin_dump(spark, dump_path, multi_line), path)
    return read_csv(spark, path, SCHEMAS["checkins"], multi_line)


def convert_friendship_dump(
    spark: SparkSession, dump_path: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the tab-separated friendship dump to CSV with a header, and return the reloaded output."""
    path = f"{resolve_output_folder(spark, output_dir, 'friendship-csv')}/friendships"
    write_csv(read_friendship_dump(spark, dump_path), path)
    return read_csv(spark, path, SCHEMAS["friendships"])


def split_activity_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_name: str = "activity",
    user_column: str = "user_id",
    time_column: str = "checkin_time",
    multi_line: bool = False,
    train_features: str | None = None,
    test_features: str | None = None,
    train_targets: str | None = None,
    test_targets: str | None = None,
) -> DataFrame:
    """Build the four leave-last-out Parquet tables from the activity CSV ``export_name`` in ``data_dir``.

    Feature tables contain the inputs and the target cell; target tables contain the target cell and time
    as single-element arrays. All four are derived from the same rows, so they cover the same users. Tables
    without an explicit path are written to ``output_dir``.
    """
    folder = resolve_output_folder(spark, output_dir, "split-tables")
    raw_activity = read_activity_csv(
        spark, f"{data_dir}/{export_name}", user_column, time_column, multi_line
    )
    sequences = materialize(filter_by_min_length(parse_activity_rows(raw_activity), 2))
    examples = build_timestamped_examples(sequences).toDF(
        "row_index",
        "user_id",
        "split_name",
        "location_id_bin",
        "event_time",
        "location_id_target",
        "target_time",
    )
    target_cols = F.array("location_id_target").alias("location_id_bin"), F.array(
        "target_time"
    ).alias("event_time")
    tables = {}
    for split, features_path, targets_path in zip(
        SPLITS, (train_features, test_features), (train_targets, test_targets)
    ):
        rows = examples.filter(F.col("split_name") == split)
        tables[features_path or f"{folder}/{split}_features"] = rows.drop(
            "split_name", "target_time"
        )
        tables[targets_path or f"{folder}/{split}_targets"] = rows.select(
            "row_index", "user_id", *target_cols
        )
    writes = [
        partial(table.write.parquet, path, "overwrite", compression="snappy")
        for path, table in tables.items()
    ]
    input_count, output_count, *_ = run_concurrently(
        spark, raw_activity.count, sequences.count, *writes
    )
    log.info(
        "Read %d rows and wrote %d to each of the four tables",
        input_count,
        output_count,
    )
    return examples


def export_outside_model_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sequences and friendships as text with dense IDs for an external model, and return the lines.

    The user map and cell vocabulary are also saved so that predictions can be mapped back to the original IDs.
    """
    folder = resolve_output_folder(spark, output_dir, "outside-model")
    sequences = read_table(spark, data_dir, "user_sequences")
    user_map, vocabulary = run_concurrently(
        spark, lambda: assign_dense_ids(sequences).rows, lambda: Vocabulary(sequences)
    )
    remapped_sequences = repartition_if_small(
        sequences.join(user_map, "user_id"), "user_id"
    ).select(
        F.col("dense_id").alias("user_id"),
        F.transform("cells", vocabulary.number).alias("cells"),
        "times",
    )
    edges = remap_friendships(read_table(spark, data_dir, "friendships"), user_map)
    run_concurrently(
        spark,
        lambda: write_activity_text(remapped_sequences, f"{folder}/activity"),
        lambda: write_dump(edges, f"{folder}/graph", separator=" "),
        lambda: user_map.write.parquet(f"{folder}/user_map", mode="overwrite"),
        lambda: vocabulary.table().write.parquet(
            f"{folder}/vocabulary", mode="overwrite"
        ),
    )
    activity_lines, graph_lines = (
        read_lines(spark, f"{folder}/{kind}").select(
            F.lit(kind).alias("file_kind"), "line_text"
        )
        for kind in ("activity", "graph")
    )
    return activity_lines.unionByName(graph_lines)
