"""Data profiling jobs for the raw check-in and friendship tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.times import utc_date, utc_month
from trailcast.operators.cleaning import (
    filter_complete_checkins,
    find_incomplete_rows,
    filter_valid_time_checkins,
)
from trailcast.operators.graph.structure import compute_directed_degrees
from trailcast.operators.numbering import number_rows
from trailcast.operators.profiling import (
    profile_columns,
    get_distinct_values,
    estimate_distinct,
    compute_value_counts,
)
from trailcast.sources.tables import read_table

__all__ = [
    "profile_raw_tables",
    "incomplete_checkins",
    "distinct_checkin_values",
    "checkin_value_counts",
    "daily_checkin_counts",
    "approx_distinct_counts",
    "friend_counts",
    "order_checkins_by_time",
]


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, missing and distinct counts for every raw column, plus coordinate ranges."""
    checkins_profile, friendships_profile = (
        profile_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("checkins", "friendships")
    )
    return checkins_profile.unionByName(friendships_profile)


def incomplete_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return check-ins containing a null or NaN, for inspection before preparation drops them."""
    return find_incomplete_rows(read_table(spark, data_dir, "checkins"))


def distinct_checkin_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user and location IDs in the check-ins."""
    return get_distinct_values(
        read_table(spark, data_dir, "checkins"), ["user_id", "location_id"]
    )


def checkin_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per user, per timestamp and per location, and rank the values by frequency."""
    counts = compute_value_counts(
        read_table(spark, data_dir, "checkins"),
        ["user_id", "checkin_time", "location_id"],
    )
    return counts.withColumnRenamed("count", "checkin_count")


def daily_checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins with a valid timestamp per UTC day, without validating the other columns."""
    checkins = filter_valid_time_checkins(read_table(spark, data_dir, "checkins"))
    return checkins.groupBy(utc_date("unix_time").alias("event_date")).agg(
        F.count("*").alias("checkin_count")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, location and coordinate counts per month and overall, in a single scan."""
    checkins = filter_complete_checkins(read_table(spark, data_dir, "checkins"))
    columns_by_alias = {
        "user_count": "user_id",
        "location_count": "location_id",
        "latitude_count": "latitude",
        "longitude_count": "longitude",
    }
    with_period = checkins.withColumn("period_name", utc_month("checkin_time"))
    return estimate_distinct(
        with_period, "period_name", columns_by_alias
    ).withColumnRenamed("row_count", "checkin_count")


def friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree and in-degree in the raw friendships table."""
    return compute_directed_degrees(read_table(spark, data_dir, "friendships"))


def order_checkins_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to complete check-ins in chronological order, with times as Unix seconds."""
    sort_cols = ["unix_time", "user_id", "latitude", "longitude", "location_id"]
    # Break ties by file name and row index so that heavily duplicated rows can be spread across tasks.
    tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    checkins = filter_complete_checkins(
        read_table(spark, data_dir, "checkins").withColumn("copy", tiebreaker)
    )
    numbered = number_rows(
        checkins.select(*sort_cols, "copy"), [*sort_cols, "copy"], "position_no"
    )
    return numbered.rows.select("position_no", *sort_cols)
