"""Global row numbering without moving the table into a single partition.

Rows are range-partitioned and materialized to fix the partition boundaries. Each partition is numbered
independently, and one total per partition is collected to compute the global offsets.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.functions.arrays import array_literal
from trailcast.workspace import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = 2**33 - 1


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def _compute_range_offsets(partitioned_df: DataFrame, weight: Column) -> list[int]:
    """Return the start offset of each range partition, followed by the grand total."""
    sizes = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    return [
        0,
        *accumulate(
            sizes.get(range_id, 0) for range_id in range(max(sizes, default=-1) + 1)
        ),
    ]


def _lookup_range_offset(offsets: list[int]) -> Column:
    return F.get(array_literal(offsets, "bigint"), F.col("_range"))


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> NumberedRows:
    """Number the rows from 0 by ``order_by``, which should be unique because ties share a partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id().bitwiseAND(_ROW_MASK),
    }
    partitioned_df = materialize(sorted_df.withColumns(position_cols))
    offsets = _compute_range_offsets(partitioned_df, F.lit(1))
    numbered_df = partitioned_df.withColumn(
        output_col, _lookup_range_offset(offsets) + F.col("_row")
    )
    return NumberedRows(numbered_df.drop("_range", "_row"), offsets[-1])


def assign_dense_ids(users: DataFrame, output_col: str = "dense_id") -> NumberedRows:
    """Map each ``user_id``, which must be unique, to a consecutive zero-based ID in ascending order."""
    return number_rows(users.select("user_id"), ["user_id"], output_col)


def remap_ids(df: DataFrame, id_map: DataFrame, **columns: str) -> DataFrame:
    """Add a column per ``new_column="id_column"`` pair from the two-column ``id_map``, dropping unmatched rows."""
    for new_column, id_column in columns.items():
        df = df.join(id_map.toDF(id_column, new_column), id_column)
    return df


def pair_with_next_user(users: DataFrame) -> DataFrame:
    """Pair each ``user_id`` with the next larger ID as ``next_user``, wrapping around to the smallest."""
    numbered_df, total = assign_dense_ids(users)
    previous_id = F.pmod(F.col("dense_id") - 1, F.lit(max(total, 1)))
    next_users = numbered_df.select(
        previous_id.alias("dense_id"), F.col("user_id").alias("next_user")
    )
    return numbered_df.join(next_users, "dense_id").select("user_id", "next_user")


def with_cumulative_offsets(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``start``, the sum of the integer ``weight_col`` over all preceding rows. ``order_by`` must be unique."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        _lookup_range_offset(_compute_range_offsets(partitioned_df, F.col(weight_col)))
        + F.sum(weight_col).over(window)
        - F.col(weight_col)
    )
    return partitioned_df.withColumn("start", start).drop("_range")
