"""An incrementally loaded table of user histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.numbers import int_div
from trailcast.operators.grid import MAX_BINS, Grid, cell_key, fit_edges, visited_places
from trailcast.operators.sequences import pack_event, unpack_events
from trailcast.operators.skew import collect_sorted
from trailcast.sources.grids import load_grid, save_grid
from trailcast.sources.keyed_table import INITIAL_LOAD_LABEL, KeyedTable

_SCHEMA = "user_id bigint, event bigint"


class SequenceStore:
    """An append-only store of user events, binned on a grid that is fixed at the initial load.

    Each batch appends only its own events, regardless of history length; histories are merged on read.
    Later check-ins may fall in unseen cells, so events encode their latitude and longitude bins, not a cell ID.
    """

    def __init__(self, table: KeyedTable, grid: Grid):
        self.table, self.grid = table, grid

    @classmethod
    def open(cls, store_dir: str, initial_checkins: DataFrame) -> "SequenceStore":
        """Open the store in ``store_dir``, or create it and fit its grid from the complete ``initial_checkins``."""
        spark = initial_checkins.sparkSession
        table = KeyedTable(
            spark, f"{store_dir}/sequences", _SCHEMA, ("user_id",), append_only=True
        )
        if table.applied():
            return cls(table, load_grid(spark, f"{store_dir}/grid"))
        store = cls(table, fit_edges(visited_places(initial_checkins)))
        save_grid(spark, store.grid, f"{store_dir}/grid")
        store.merge(initial_checkins, INITIAL_LOAD_LABEL)
        return store

    def merge(
        self, checkins: DataFrame, period: str, row_count: int | None = None
    ) -> None:
        """Append the check-ins that are not yet stored.

        ``checkins`` must contain all complete check-ins received so far for ``period``; ``row_count`` is their count.
        A new period reads no stored events, and a period with late-arriving rows reads only its own.
        """
        label = f"{period}@{checkins.count() if row_count is None else row_count}"
        if label in self.table.applied():
            return
        event = pack_event(
            "unix_time", F.col("latitude_bin") * MAX_BINS + F.col("longitude_bin")
        )
        events = self.grid.with_bins(checkins).select("user_id", event.alias("event"))
        existing_events = self.table.deliveries(f"{period}@")
        self.table.upsert(
            events if existing_events is None else events.exceptAll(existing_events),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row per ``user_id`` with its ``times`` and ``cell_keys``."""
        cell_keys = F.transform(
            "cells", lambda bins: cell_key(int_div(bins, MAX_BINS), bins % MAX_BINS)
        )
        user_events = collect_sorted(self.table.read(), "user_id", "event", "events")
        return user_events.select("user_id", *unpack_events()).select(
            "user_id", "times", cell_keys.alias("cell_keys")
        )
