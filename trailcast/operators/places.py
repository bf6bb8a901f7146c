"""Sampling of places within a cell, weighted by visit count."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column
from trailcast.functions.arrays import array_literal
from trailcast.functions.draws import DeterministicRandom
from trailcast.functions.numbers import int_div
from trailcast.operators.numbering import with_cumulative_offsets
from trailcast.workspace import materialize

RECOMMENDED_PLACES = 10
_PAGE_VISITS = 32
# Pages of a heavily visited place are generated in runs of this size so that tasks can write them in parallel.
_PAGE_RUN = 65_536


def count_visits_per_cell(places: DataFrame, cell_count: int) -> list[int]:
    """Return the total ``visit_count`` per cell. Cell IDs must be between 0 and ``cell_count - 1``."""
    totals = dict(places.groupBy("cell").agg(F.sum("visit_count")).collect())
    return [totals.get(cell, 0) for cell in range(cell_count)]


def lookup_by_cell(values: list[int], cell: ColumnOrName) -> Column:
    """Look up a cell's value in a list of integers indexed by cell."""
    return F.get(array_literal(values, "bigint"), as_column(cell))


@dataclass(frozen=True)
class PlaceSampler:
    """Weighted sampler that indexes all visits by cell and place, in small fixed-size pages.

    A place is sampled by drawing a visit index and joining on its page. Samples are spread evenly over the
    pages, so popular cells and places do not skew the join, and no cell is collected into a single row.
    """

    pages: DataFrame
    visits: list[int]

    @classmethod
    def build(cls, places: DataFrame, cell_count: int) -> "PlaceSampler":
        """Index distinct ``cell``, ``latitude`` and ``longitude`` rows with their ``visit_count``."""
        order_by = ["cell", "latitude", "longitude"]
        offsets_df = with_cumulative_offsets(
            places.select(*order_by, "visit_count"), order_by, "visit_count"
        )
        visit_ranges = offsets_df.withColumn(
            "last", F.col("start") + F.col("visit_count") - 1
        )
        first_page = int_div("start", _PAGE_VISITS)
        last_page = int_div("last", _PAGE_VISITS)
        page_runs = visit_ranges.withColumn(
            "run", F.explode(F.sequence(first_page, last_page, F.lit(_PAGE_RUN)))
        )
        visit_counts = count_visits_per_cell(offsets_df, cell_count)
        if max(visit_counts, default=0) > _PAGE_VISITS * _PAGE_RUN:
            page_runs = page_runs.repartition(
                places.sparkSession.sparkContext.defaultParallelism, "run"
            )
        page = F.explode(
            F.sequence("run", F.least(F.col("run") + _PAGE_RUN - 1, last_page))
        )
        pages = page_runs.select(
            page.alias("page"),
            "start",
            "last",
            F.struct("latitude", "longitude").alias("place"),
        )
        return cls(materialize(pages), visit_counts)

    def recommend(
        self,
        predictions: DataFrame,
        key: str,
        count: int = RECOMMENDED_PLACES,
        seed: int = 0,
    ) -> DataFrame:
        """Add ``recommendations``: ``count`` places sampled with replacement from each row's ``best_cell``.

        ``key`` identifies a row and seeds its samples. The array is null if the cell is null or has no visits.
        """
        visit_count = lookup_by_cell(self.visits, "best_cell")
        cell_offset = lookup_by_cell([0, *accumulate(self.visits)], "best_cell")
        draw_no = F.explode_outer(
            F.when(visit_count > 0, F.sequence(F.lit(1), F.lit(count)))
        )
        visit_index = cell_offset + DeterministicRandom("places", seed).below(
            visit_count, key, "draw_no"
        )
        samples = predictions.withColumn("draw_no", draw_no).withColumn(
            "visit", visit_index
        )
        # Hash rows with nothing to sample to nonexistent (negative) pages to avoid skew on the null join key.
        page = F.coalesce(
            int_div("visit", _PAGE_VISITS),
            -1 - F.shiftrightunsigned(F.xxhash64(key), 1),
        )
        join_condition = (F.col("page") == page) & F.col("visit").between(
            F.col("start"), F.col("last")
        )
        ordered_places = F.sort_array(
            F.collect_list(F.struct("draw_no", "place"))
        ).place
        return (
            samples.join(self.pages, join_condition, "left")
            .groupBy(*predictions.columns)
            .agg(F.when(F.count("place") > 0, ordered_places).alias("recommendations"))
        )
