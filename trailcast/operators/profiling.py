"""Data profiling for raw tables: missing values, distinct values, frequencies and ranges."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.operators.cleaning import FLOATING_TYPES, replace_nan_with_null
from trailcast.operators.skew import materialize_lookup
from trailcast.workspace import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, missing and distinct counts and floating-point range, in one scan.

    Null and NaN are treated as missing, and together count as one additional distinct value.
    """
    row_count = F.count("*")

    def profile_column(name: str, data_type: str) -> Column:
        missing_count = row_count - F.count(name)
        float_value = F.col(name) if data_type in FLOATING_TYPES else F.lit(None)
        return F.struct(
            F.lit(name).alias("column_name"),
            row_count.alias("row_count"),
            missing_count.alias("missing_count"),
            F.try_divide(100 * missing_count, row_count).alias("missing_percent"),
            (F.count_distinct(name) + (missing_count > 0).cast("int")).alias(
                "distinct_count"
            ),
            F.min(float_value.cast("double")).alias("min_value"),
            F.max(float_value.cast("double")).alias("max_value"),
        )

    profiles = F.array(
        *[profile_column(name, data_type) for name, data_type in df.dtypes]
    )
    return (
        replace_nan_with_null(df)
        .agg(profiles.alias("profiles"))
        .select(F.inline("profiles"))
    )


def _unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    strings_df = df.select(*[F.col(name).cast("string") for name in columns])
    return strings_df.unpivot([], list(columns), "column_name", "value_text").filter(
        "value_text IS NOT NULL"
    )


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null ``value_text``."""
    return _unpivot_as_strings(df, columns).distinct()


def compute_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` and ``count_rank`` of each column's non-null values. Ties share a rank.

    Ranks come from the histogram of counts, which for n rows has at most sqrt(2n) entries per column, so
    the values themselves are never sorted.
    """
    counts = materialize(
        _unpivot_as_strings(df, columns).groupBy("column_name", "value_text").count()
    )
    histogram = counts.groupBy("column_name", "count").agg(F.count("*").alias("values"))
    running_total = F.sum("values").over(
        Window.partitionBy("column_name").orderBy(F.desc("count"))
    )
    ranks = histogram.select(
        "column_name",
        "count",
        (running_total - F.col("values") + 1).alias("count_rank"),
    )
    return counts.join(materialize_lookup(ranks), ["column_name", "count"]).select(
        *counts.columns, "count_rank"
    )


def get_value_range(
    df: DataFrame, min_col: ColumnOrName, max_col: ColumnOrName
) -> tuple[int, int]:
    """Return the integer minimum of ``min_col`` and maximum of ``max_col``, or (0, 0) for an empty table."""
    min_value, max_value = df.agg(F.min(min_col), F.max(max_col)).first()
    return (0, 0) if min_value is None else (min_value, max_value)


def estimate_distinct(
    df: DataFrame, period_col: str, columns: Mapping[str, str], total_label: str = "all"
) -> DataFrame:
    """Return the exact ``row_count`` and approximate distinct counts per period, plus a grand total row.

    ``columns`` maps each output column to the column it counts. HyperLogLog sketches are built once per
    period and merged for the grand total.
    """
    dtypes = dict(df.dtypes)

    def build_sketch(name: str) -> Column:
        # Adding 0.0 normalises -0.0 to 0.0 before hashing.
        value = F.col(name) + 0.0 if dtypes[name] in FLOATING_TYPES else F.col(name)
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )

    sketches = df.groupBy(period_col).agg(
        F.count("*").alias("row_count"),
        *[build_sketch(source).alias(name) for name, source in columns.items()]
    )
    total_df = sketches.agg(
        F.lit(total_label),
        F.zeroifnull(F.sum("row_count")),
        *map(F.hll_union_agg, columns)
    )
    return sketches.union(total_df).withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns}
    )
