"""Per-key sorting, row numbering and joins that stay parallel under data skew.

Aggregations combine map-side and adaptive query execution splits skewed joins, but a window or
``collect_list`` sends all rows of a key to one task. These operators detect heavy keys first and
range-partition their rows, producing the same result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column
from trailcast.functions.arrays import array_literal
from trailcast.functions.numbers import int_div
from trailcast.operators.numbering import number_rows, with_cumulative_offsets
from trailcast.session import HEAVY_KEY_ROWS
from trailcast.workspace import materialize

_MAX_BROADCAST_ROWS = 1_000_000
_MIN_SALTS = 16
# Hot key detection: sampling rate (1 in N rows), minimum rows per hot key, and maximum number of hot keys.
_SAMPLE_EVERY = 16
_MIN_HOT_ROWS = 64
_MAX_HOT_KEYS = 100_000
# Each task gets ranges from across the key space, which balances load skewed towards low or high keys.
_RANGES_PER_TASK = 16


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a skewed join, and broadcast it if it is small enough."""
    lookup_df = materialize(df)
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= _MAX_BROADCAST_ROWS
        else lookup_df
    )


def find_heavy_keys(key_counts: DataFrame, threshold: int) -> DataFrame | None:
    """Return the rows of ``key_counts`` whose count (the last column) exceeds ``threshold``, or None if none do."""
    heavy_keys = key_counts.filter(F.col(key_counts.columns[-1]) > threshold)
    return None if heavy_keys.isEmpty() else materialize_lookup(heavy_keys)


def _split_by_heavy_keys(
    df: DataFrame, key: str, key_counts: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    key_counts = df.groupBy(key).count() if key_counts is None else key_counts
    heavy_keys = find_heavy_keys(key_counts, HEAVY_KEY_ROWS.get(df.sparkSession))
    if heavy_keys is None:
        return df, None
    return df.join(heavy_keys, key, "left_anti"), df.join(heavy_keys, key, "left_semi")


def collect_sorted(
    df: DataFrame,
    key: str,
    value: ColumnOrName,
    output_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Collect the non-null values of each ``key`` into the ascending array ``output_col``.

    Use this only when the array itself is the result. A heavy key's values are range-partitioned and sorted in
    parallel, and the sorted chunks are concatenated. Pass precomputed ``key_counts`` to avoid an extra scan.
    """
    regular_df, skewed_df = _split_by_heavy_keys(
        df.select(key, as_column(value).alias(output_col)), key, key_counts
    )
    collected_df = regular_df.groupBy(key).agg(
        F.sort_array(F.collect_list(output_col)).alias(output_col)
    )
    if skewed_df is None:
        return collected_df
    # Range partitioning cannot split equal values, so pre-aggregate duplicates into one row with a count.
    value_counts = materialize(
        skewed_df.groupBy(key, output_col).agg(F.count("*").cast("int").alias("copies"))
    )
    partitioned_df = value_counts.repartitionByRange(key, output_col).withColumn(
        "_range", F.spark_partition_id()
    )
    sorted_chunk = F.sort_array(
        F.flatten(F.collect_list(F.array_repeat(output_col, "copies")))
    )
    chunks = partitioned_df.groupBy(key, "_range").agg(sorted_chunk.alias(output_col))
    concatenated = F.flatten(
        F.sort_array(F.collect_list(F.struct("_range", output_col)))[output_col]
    )
    return collected_df.unionByName(
        chunks.groupBy(key).agg(concatenated.alias(output_col))
    )


def number_rows_within_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each ``key`` from 0 by ``order_by``, which should be unique within the key."""
    regular_df, skewed_df = _split_by_heavy_keys(df, key, key_counts)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    numbered_df = regular_df.withColumn(output_col, row_number.cast("bigint") - 1)
    if skewed_df is None:
        return numbered_df
    globally_numbered_df = number_rows(skewed_df, [key, *order_by], output_col).rows
    key_offsets = materialize_lookup(
        globally_numbered_df.groupBy(key).agg(F.min(output_col).alias("_first"))
    )
    rebased_df = globally_numbered_df.join(key_offsets, key).withColumn(
        output_col, F.col(output_col) - F.col("_first")
    )
    return numbered_df.unionByName(rebased_df.drop("_first"))


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a broadcast table of the hot keys in a sample of ``df``, with estimated row counts in ``_rows``.

    Each accounts for over 1 / ``_MAX_HOT_KEYS`` of the sample, which bounds their number. Rows are sampled by
    hash, so every evaluation finds the same keys. The estimate affects only partitioning, never results.
    """
    sample_df = df.filter(
        F.pmod(F.xxhash64(F.lit("hot keys"), "*"), F.lit(_SAMPLE_EVERY)) == 0
    )
    key_counts = sample_df.groupBy(*keys).agg(
        (F.count("*") * _SAMPLE_EVERY).alias("_rows")
    )
    threshold = key_counts.agg(
        F.greatest(F.sum("_rows") / _MAX_HOT_KEYS, F.lit(_MIN_HOT_ROWS))
    ).scalar()
    return F.broadcast(key_counts.filter(F.col("_rows") > threshold))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named per-group aggregates to every row in one shuffle. ``keys`` must not contain nulls.

    Equivalent to a window over the keys, but hot keys are aggregated before the shuffle and their rows are
    salted. ``df`` is read three times, so it should be a materialized table or a cheap view of one.
    """
    hot_exprs = [aggregate.alias(f"_{name}") for name, aggregate in aggregates.items()]
    hot_aggregates = (
        df.join(estimate_hot_keys(df, keys), list(keys), "left_semi")
        .groupBy(*keys)
        .agg(*hot_exprs)
    )
    flagged_df = df.join(
        F.broadcast(hot_aggregates.withColumn("_is_hot", F.lit(True))),
        list(keys),
        "left",
    )
    is_hot = F.col("_is_hot")
    salted_window = Window.partitionBy(*keys, F.when(is_hot, F.hash(*df.columns)))
    aggregate_cols = [
        F.when(is_hot, F.col(f"_{name}"))
        .otherwise(aggregate.over(salted_window))
        .alias(name)
        for name, aggregate in aggregates.items()
    ]
    return flagged_df.select(*df.columns, *aggregate_cols)


class KeyRanges:
    """Integer key ranges of about ``rows`` rows each, used to co-locate adjacent keys in a join.

    ``key_counts`` holds each key and its row count. There is one task per ``rows_per_task`` rows, up to the
    session's shuffle partition count, and only each range's lower bound is collected to the driver.
    """

    def __init__(self, key_counts: DataFrame, rows_per_task: int):
        spark, (key, count_col) = key_counts.sparkSession, key_counts.columns
        offsets_df = with_cumulative_offsets(key_counts.dropna(), [key], count_col)
        self.sizes = offsets_df.select(key, count_col)
        total_rows = self.sizes.agg(F.sum(count_col)).first()[0] or 1
        target_tasks = min(
            math.ceil(total_rows / rows_per_task),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        self._tasks = max(target_tasks, spark.sparkContext.defaultParallelism)
        self.rows = math.ceil(total_rows / self._tasks / _RANGES_PER_TASK)
        lower_bounds = offsets_df.groupBy(int_div("start", self.rows)).agg(F.min(key))
        self._firsts = sorted(bound for _, bound in lower_bounds.collect())

    def _range_of(self, key: str) -> Column:
        """Binary search for the index of the last range whose lower bound is at most ``key``."""
        lower_bounds = array_literal(self._firsts, "bigint")
        steps = array_literal(
            [2**bit for bit in reversed(range(len(self._firsts).bit_length()))], "int"
        )

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + step) <= F.col(key), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance_index)

    def join(
        self, df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join on ``keys``, co-partitioned by ranges of the first. The rest are salts that offset the range index."""
        key, *salt_cols = keys
        salted_range = sum(map(F.col, salt_cols), self._range_of(key))
        # Assign ranges in zigzag order so that the last task does not always get the largest keys.
        task_ids = [*range(self._tasks), *reversed(range(self._tasks))]
        # Keep the join key non-nullable, or Spark's inferred null filter would repeat the binary search.
        task_id = F.coalesce(
            F.get(
                array_literal(task_ids, "int"),
                (salted_range % len(task_ids)).cast("int"),
            ),
            F.lit(0),
        )
        df, lookup_df = (
            side.withColumn("_task", task_id).repartitionById(self._tasks, "_task")
            for side in (df, lookup_df)
        )
        return df.join(lookup_df, [*keys, "_task"], how).drop("_task")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    heavy_keys: DataFrame | None,
    salt_expr: Column,
    how: str = "inner",
    rows_per_salt: int | None = None,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which has one row per ``key``, salting the rows of ``heavy_keys`` by ``salt_expr``.

    ``heavy_keys`` comes from ``find_heavy_keys`` or ``estimate_hot_keys``. Each salt gets about ``rows_per_salt``
    rows. Keys are partitioned by ``ranges`` if given, and hash-partitioned otherwise.
    """
    join_fn = ranges.join if ranges else DataFrame.join
    if heavy_keys is None:
        return join_fn(df, lookup_df, [key], how)
    key_counts = heavy_keys.toDF(key, "_rows")
    rows_per_salt = rows_per_salt or HEAVY_KEY_ROWS.get(df.sparkSession) / _MIN_SALTS
    num_salts = F.coalesce(F.ceil(F.col("_rows") / rows_per_salt), F.lit(1))
    salted_df = df.join(key_counts, key, "left").withColumn(
        "_salt", F.pmod(salt_expr, num_salts)
    )
    replicated_df = lookup_df.join(key_counts, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_fn(salted_df, replicated_df, [key, "_salt"], how).drop("_rows", "_salt")
