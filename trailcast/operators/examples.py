"""Leave-last-out examples.

Given n events, the train example reads 1..n-2 and predicts n-1; the test example reads 2..n-1 and predicts n.
A wide example table has one row per user with ``train_*`` and ``test_*`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.functions.arrays import first_n, last_n
from trailcast.operators.sequences import MIN_EVENTS, filter_by_min_length

SPLITS = ("train", "test")
# Number of events per user for models that also use the friend graph or an auxiliary feature vector.
SHORT_HISTORY = 30


def get_split_input(values: ColumnOrName, split: str) -> Column:
    return F.slice(values, SPLITS.index(split) + 1, F.size(values) - 2)


def get_split_label(values: ColumnOrName, split: str) -> Column:
    return F.try_element_at(values, F.lit(SPLITS.index(split) - 2))


def leave_last_out(
    sequences: DataFrame, max_events: int | None = None, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Build ``<split>_cells`` and ``<split>_label`` from the first ``max_events`` of each user with enough events."""
    eligible = filter_by_min_length(sequences, min_events)
    if max_events is not None:
        eligible = eligible.withColumn("cells", first_n("cells", max_events))
    return eligible.select(
        "user_id",
        *[get_split_input("cells", split).alias(f"{split}_cells") for split in SPLITS],
        *[get_split_label("cells", split).alias(f"{split}_label") for split in SPLITS],
    )


def truncate_inputs(examples: DataFrame, context_length: int) -> DataFrame:
    """Truncate the train and test inputs to their last ``context_length`` events, the encoder's context window."""
    return examples.withColumns(
        {f"{split}_cells": last_n(f"{split}_cells", context_length) for split in SPLITS}
    )


def build_timestamped_examples(sequences: DataFrame) -> DataFrame:
    """Build two rows per sequence: ``split_name``, input ``cells`` and ``times``, ``label_cell``, ``label_time``."""
    split_structs = [
        F.struct(
            F.lit(split).alias("split_name"),
            get_split_input("cells", split).alias("cells"),
            get_split_input("times", split).alias("times"),
            get_split_label("cells", split).alias("label_cell"),
            get_split_label("times", split).alias("label_time"),
        )
        for split in SPLITS
    ]
    return sequences.select(
        *sequences.drop("cells", "times").columns, F.inline(F.array(*split_structs))
    )


def unpivot_splits(
    examples: DataFrame, id_columns: Sequence[str], **columns: str
) -> DataFrame:
    """Unpivot a wide table into two rows per user; ``name="suffix"`` takes ``name`` from ``<split>_<suffix>``."""
    split_structs = [
        F.struct(
            F.lit(split).alias("split_name"),
            *[
                F.col(f"{split}_{suffix}").alias(name)
                for name, suffix in columns.items()
            ],
        )
        for split in SPLITS
    ]
    return examples.select(*id_columns, F.inline(F.array(*split_structs)))


def label_vectors(vectors: DataFrame, examples: DataFrame) -> DataFrame:
    """Join each user's vectors to their train and test labels. Users missing from either side are dropped."""
    return vectors.join(
        examples.select("user_id", "train_label", "test_label"), "user_id"
    )


def attach_vectors(examples: DataFrame, vectors: DataFrame, width: int) -> DataFrame:
    """Add ``train_vec`` and ``test_vec``, zero-filled where ``has_vector`` is false."""
    zeros = F.array_repeat(F.lit(0).cast("float"), width)
    filled_columns = {
        f"{split}_vec": F.coalesce(f"{split}_vec", zeros) for split in SPLITS
    }
    joined = examples.join(
        vectors.select("user_id", *filled_columns), "user_id", "left"
    )
    return joined.withColumns(
        {"has_vector": F.col("train_vec").isNotNull(), **filled_columns}
    )
