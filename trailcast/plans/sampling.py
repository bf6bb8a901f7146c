"""Random user splits and sequence augmentation. Results are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.draws import DeterministicRandom
from trailcast.operators.augmentation import (
    DROP_COUNTS,
    delete_events,
    drop_events,
    with_views,
    with_window,
)
from trailcast.operators.examples import SHORT_HISTORY, leave_last_out
from trailcast.operators.sampling import (
    assign_batches,
    build_exact_sample_filter,
    is_training_user,
)
from trailcast.operators.sequences import filter_by_min_length
from trailcast.sources.tables import read_table
from trailcast.workspace import repartition_if_small

__all__ = [
    "split_users",
    "shuffle_into_batches",
    "delete_random_events",
    "event_dropout",
    "sample_sequence_views",
    "next_event_windows",
]

VALIDATION_FRACTION = 0.05
_MIN_AUGMENTED_EVENTS = 3


def _read_augmentable_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    sequences = filter_by_min_length(
        read_table(spark, data_dir, "user_sequences"), _MIN_AUGMENTED_EVENTS
    )
    return repartition_if_small(sequences, "user_id").withColumn(
        "event_count", F.size("cells")
    )


def split_users(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Split users 80/20 into train and test sets, and independently flag 5% for validation."""
    users = read_table(spark, data_dir, "user_sequences").select("user_id")
    return users.withColumns(
        {
            "split_name": F.when(is_training_user(users, seed), "train").otherwise(
                "test"
            ),
            "in_validation": build_exact_sample_filter(
                users,
                ["user_id"],
                VALIDATION_FRACTION,
                DeterministicRandom("validation users", seed),
            ),
        }
    )


def shuffle_into_batches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 64,
    epochs: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Assign users to random batches, reshuffling for each epoch."""
    users = read_table(spark, data_dir, "user_sequences").select("user_id")
    batches = assign_batches(
        users,
        ["user_id"],
        batch_size,
        epochs,
        DeterministicRandom("user batches", seed),
    )
    return batches.select("epoch_no", "user_id", "batch_no", "slot_no")


def delete_random_events(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Corrupt examples for robustness tests by deleting 0, 5, 10 and 15 random events from their inputs."""
    examples = leave_last_out(
        read_table(spark, data_dir, "user_sequences"), SHORT_HISTORY
    )
    corrupted = delete_events(
        repartition_if_small(examples, "user_id"), DROP_COUNTS, seed
    )
    seq_len = F.size("kept_positions").alias("seq_len")
    return corrupted.select(
        "user_id", "drop_count", seq_len, "kept_positions", *examples.columns[1:]
    )


def event_dropout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Augment histories for pre-training by applying 1% event dropout."""
    augmented = drop_events(_read_augmentable_sequences(spark, data_dir), seed)
    return augmented.select(
        "user_id", "event_count", "kept_positions", "cells", "times"
    )


def sample_sequence_views(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample three contiguous views from each history for contrastive learning."""
    views = with_views(_read_augmentable_sequences(spark, data_dir), seed).select(
        "user_id", "event_count", F.inline("views")
    )
    return views.select(
        "user_id", "view_no", "event_count", "start_position", "cells", "times"
    )


def next_event_windows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample one window per history with next-cell labels, excluding warm-up events from scoring."""
    return with_window(_read_augmentable_sequences(spark, data_dir), seed).drop(
        "cells", "times"
    )
