"""User histories: one row per ``user_id`` with the parallel arrays ``cells`` and ``times``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column
from trailcast.functions.arrays import array_literal, pad_left
from trailcast.functions.times import time_bin
from trailcast.operators.grid import MAX_BINS
from trailcast.operators.profiling import get_value_range
from trailcast.operators.skew import collect_sorted

# Preprocessing requires at least MIN_EVENTS per history, and models read only the earliest MAX_EVENTS.
MIN_EVENTS = 4
MAX_EVENTS = 100
TIME_BINS = 11

_SECONDS_PER_HOUR = 3_600
_CELL_BITS = (MAX_BINS**2 - 1).bit_length()
_CELL_LIMIT = 2**_CELL_BITS


def pack_event(time: ColumnOrName = "unix_time", cell: ColumnOrName = "cell") -> Column:
    """Pack an event into an integer ordered by time, then cell. Spark sorts integers much faster than structs."""
    return as_column(time) * _CELL_LIMIT + as_column(cell)


def unpack_events(events: ColumnOrName = "events") -> list[Column]:
    """Unpack an array of packed events into ``cells`` and ``times`` columns."""
    cells = F.transform(
        events, lambda event: F.pmod(event, F.lit(_CELL_LIMIT)).cast("int")
    )
    times = F.transform(events, lambda event: F.shiftright(event, _CELL_BITS))
    return [cells.alias("cells"), times.alias("times")]


def build_sequences(
    events: DataFrame, event_counts: DataFrame | None = None
) -> DataFrame:
    """Collect each user's events sorted by ``unix_time``, then ``cell``, reusing per-user ``event_counts`` if given."""
    return collect_sorted(
        events, "user_id", pack_event(), "events", event_counts
    ).select("user_id", *unpack_events())


def collect_earliest_events(events: DataFrame, limit: int) -> DataFrame:
    """Collect each user's first ``limit`` events, sorted by ``unix_time``, then ``cell``.

    Spark also applies the limit before the shuffle, so each input partition sends at most ``limit`` rows per user.
    Events with a null cell are excluded.
    """
    packed_df = events.select("user_id", pack_event().alias("event"))
    event_no = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.asc_nulls_last("event"))
    )
    earliest_events = packed_df.withColumn("event_no", event_no).filter(
        F.col("event_no") <= limit
    )
    sequences = earliest_events.groupBy("user_id").agg(
        F.sort_array(F.collect_list("event")).alias("events")
    )
    return sequences.select("user_id", *unpack_events())


def filter_by_min_length(
    sequences: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    return sequences.filter(F.size("cells") >= min_events)


def get_time_span(sequences: DataFrame) -> tuple[int, int]:
    """Return the earliest and latest event times."""
    return get_value_range(sequences, F.array_min("times"), F.array_max("times"))


def time_bins(time_span: tuple[int, int], num_bins: int = TIME_BINS) -> Column:
    """Map each of a row's ``times`` to its equal-width bin."""
    return F.transform("times", lambda time: time_bin(time, *time_span, num_bins))


def explode_events(sequences: DataFrame) -> DataFrame:
    """Return one row per event with ``user_id``, a one-based ``event_no``, ``cell`` and ``unix_time``."""
    events = sequences.select("user_id", F.posexplode(F.arrays_zip("cells", "times")))
    return events.select(
        "user_id",
        (F.col("pos") + 1).alias("event_no"),
        F.col("col.cells").alias("cell"),
        F.col("col.times").alias("unix_time"),
    )


def compute_gap_bins(edge_hours: Sequence[float]) -> Column:
    """Bin each of a row's ``times`` by hours since the previous event, counting the edges strictly below the gap."""

    def hours_since_previous(time: Column, index: Column) -> Column:
        return (
            time - F.get("times", F.greatest(index - 1, F.lit(0)))
        ) / _SECONDS_PER_HOUR

    gaps = F.transform("times", hours_since_previous)
    return F.transform(
        gaps,
        lambda gap: sum(((gap > edge).cast("int") for edge in edge_hours), F.lit(0)),
    )


def build_snapshots(
    sequences: DataFrame,
    time_span: tuple[int, int],
    context_length: int = 128,
    num_bins: int = TIME_BINS,
) -> DataFrame:
    """Snapshot each user's latest ``context_length`` cells as of every ``time_bin``, without a join.

    There is one snapshot per bin edge, so the final snapshot duplicates that of the last bin. ``history`` is
    left-padded with 0, and ``history_len`` is its unpadded length.
    """
    binned_df = sequences.select(
        "user_id", "cells", time_bins(time_span, num_bins).alias("bins")
    )
    snapshots = binned_df.withColumn(
        "time_bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins)))
    )
    snapshots = snapshots.withColumn(
        "seen",
        F.size(F.filter("bins", lambda event_bin: event_bin <= F.col("time_bin"))),
    )
    length = F.least("seen", F.lit(context_length))
    history = F.slice("cells", F.col("seen") - length + 1, length)
    return snapshots.select(
        "user_id",
        "time_bin",
        pad_left(history, context_length).alias("history"),
        length.alias("history_len"),
    )


class Vocabulary:
    """The distinct cells in a table of sequences, indexed from 0 in ascending order.

    Its size is bounded by the cell count of the finest grid, so the lookup is inlined in the query plan.
    """

    def __init__(self, sequences: DataFrame):
        distinct_cells = sequences.select(
            F.explode(F.array_distinct("cells"))
        ).distinct()
        self.cells = sorted(cell for (cell,) in distinct_cells.take(_CELL_LIMIT + 1))
        if self.cells and not 0 <= self.cells[0] <= self.cells[-1] < _CELL_LIMIT:
            raise ValueError(f"Cells must be numbers from 0 to {_CELL_LIMIT - 1}.")
        self._spark = sequences.sparkSession

    def __len__(self) -> int:
        return len(self.cells)

    def number(self, cell: ColumnOrName) -> Column:
        cell_to_index = {cell_id: index for index, cell_id in enumerate(self.cells)}
        lookup = array_literal(
            map(cell_to_index.get, range(max(cell_to_index, default=0) + 1)), "int"
        )
        return F.get(lookup, as_column(cell))

    def table(self) -> DataFrame:
        """Return the vocabulary as a DataFrame of ``class_no`` and ``cell``."""
        return self._spark.tvf.posexplode(array_literal(self.cells, "int")).toDF(
            "class_no", "cell"
        )
