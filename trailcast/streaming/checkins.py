"""Live tables over a stream of raw check-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.times import utc_date
from trailcast.operators.cleaning import (
    filter_complete_checkins,
    filter_valid_time_checkins,
)
from trailcast.operators.grid import Grid
from trailcast.operators.sequences import MAX_EVENTS, collect_earliest_events
from trailcast.sources.keyed_table import KeyedTable
from trailcast.streaming.live_table import LiveTable, deduplicate_stream
from trailcast.workspace import materialize

_DAILY_SCHEMA = "event_date date, checkin_count bigint, user_count bigint"
_HISTORY_SCHEMA = (
    "user_id bigint, event_count bigint, cells array<int>, times array<bigint>"
)


def build_live_daily_counts(checkins: DataFrame, path: str) -> LiveTable:
    """Build a live table of check-in counts and exact distinct user counts per UTC day.

    The state store holds one small entry per day and user, so a day's users are never collected into a single set.
    """
    visits = filter_valid_time_checkins(checkins).select(
        utc_date("unix_time").alias("event_date"), "user_id"
    )
    daily_users = deduplicate_stream(
        visits.filter(F.col("user_id").isNotNull()), visits.columns
    )
    flagged_rows = visits.withColumn("is_checkin", F.lit(True)).unionByName(
        daily_users.withColumn("is_checkin", F.lit(False))
    )
    counts = flagged_rows.groupBy("event_date").agg(
        F.count_if("is_checkin").alias("checkin_count"),
        F.count_if(~F.col("is_checkin")).alias("user_count"),
    )
    return LiveTable(
        counts, KeyedTable(checkins.sparkSession, path, _DAILY_SCHEMA, ("event_date",))
    )


def build_live_histories(
    checkins: DataFrame, grid: Grid, path: str, max_events: int = MAX_EVENTS
) -> LiveTable:
    """Build a live table of each user's complete check-in count and earliest ``max_events`` events on a fixed grid.

    Each micro-batch appends one bounded partial history per user without reading the table; these are merged on read.
    Check-ins with no matching grid cell are counted but excluded from the event arrays.
    """

    def aggregate_histories(partial_counts: DataFrame, events: DataFrame) -> DataFrame:
        counts = partial_counts.groupBy("user_id").agg(
            F.sum("event_count").alias("event_count")
        )
        return counts.join(collect_earliest_events(events, max_events), "user_id")

    def build_partial_histories(batch: DataFrame) -> DataFrame:
        events = materialize(batch)
        return aggregate_histories(events.withColumn("event_count", F.lit(1)), events)

    def merge_partial_histories(partial_histories: DataFrame) -> DataFrame:
        event = F.inline_outer(F.arrays_zip("times", "cells")).alias(
            "unix_time", "cell"
        )
        return aggregate_histories(
            partial_histories, partial_histories.select("user_id", event)
        )

    table = KeyedTable(
        checkins.sparkSession, path, _HISTORY_SCHEMA, ("user_id",), append_only=True
    )
    events = grid.with_cells(filter_complete_checkins(checkins)).select(
        "user_id", "unix_time", "cell"
    )
    return LiveTable(events, table, build_partial_histories, merge_partial_histories)
