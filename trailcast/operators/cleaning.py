"""Column name normalization, missing value handling and check-in validation."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions.numbers import is_finite
from trailcast.functions.times import unix_time

FLOATING_TYPES = ("float", "double")


def normalize_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    keep: Iterable[str] | None = None,
    drop: Iterable[str] = (),
) -> DataFrame:
    """Lower-case all column names, apply ``rename``, then keep or drop columns by their new names."""
    new_names = {old.lower(): new for old, new in (rename or {}).items()}
    renamed = df.toDF(
        *[new_names.get(name.lower(), name.lower()) for name in df.columns]
    )
    return (renamed if keep is None else renamed.select(*keep)).drop(*drop)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are expensive to compute and will be filtered on.

    Catalyst inlines a regular column's expression into every predicate that it pushes down. These columns
    are emitted by a single-row generator instead, so each is evaluated once per row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def is_missing(name: str, data_type: str) -> Column:
    """Return a predicate that is true where the column is null or NaN."""
    return (
        F.col(name).isNull() | F.isnan(name)
        if data_type in FLOATING_TYPES
        else F.col(name).isNull()
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in FLOATING_TYPES
    ]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_columns}
    )


def find_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that contain a null or NaN, with their ``missing_count``."""
    missing_count = sum(
        is_missing(name, data_type).cast("int") for name, data_type in df.dtypes
    )
    return df.withColumn("missing_count", missing_count).filter(
        F.col("missing_count") > 0
    )


def filter_valid_time_checkins(checkins: DataFrame) -> DataFrame:
    """Keep check-ins with a parseable timestamp and add it as ``unix_time``."""
    return with_computed_columns(checkins, unix_time=unix_time("checkin_time")).filter(
        F.col("unix_time").isNotNull()
    )


def filter_complete_checkins(checkins: DataFrame) -> DataFrame:
    """Keep check-ins with non-null IDs, finite coordinates and a parseable timestamp, added as ``unix_time``."""
    has_ids = F.col("user_id").isNotNull() & F.col("location_id").isNotNull()
    return filter_valid_time_checkins(
        checkins.filter(has_ids & is_finite("latitude") & is_finite("longitude"))
    )
