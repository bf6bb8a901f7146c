"""Jobs that fit the spatial grid to complete check-ins and query them by cell."""

from pyspark.sql import DataFrame, SparkSession

from trailcast.operators.cleaning import filter_complete_checkins
from trailcast.operators.grid import (
    GRID_BINS,
    bin_counts,
    cell_key,
    estimate_edges,
    fit_edges,
    fit_grid,
    visited_places,
)
from trailcast.operators.places import count_visits_per_cell, lookup_by_cell
from trailcast.sources.grids import save_grid
from trailcast.sources.tables import read_table
from trailcast.workspace import resolve_output_folder, write_and_reload

__all__ = [
    "grid_edges",
    "approx_grid_edges",
    "assign_grid_cells",
    "lookup_cell_checkins",
    "cell_place_index",
]


def _read_complete_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_checkins(read_table(spark, data_dir, "checkins")).drop(
        "unix_time"
    )


def grid_edges(spark: SparkSession, data_dir: str, bins: int = GRID_BINS) -> DataFrame:
    """Fit exact equal-frequency latitude and longitude bins, and count the check-ins in each bin."""
    places = visited_places(_read_complete_checkins(spark, data_dir))
    return bin_counts(places, fit_edges(places, bins)).withColumnRenamed(
        "visit_count", "checkin_count"
    )


def approx_grid_edges(
    spark: SparkSession, data_dir: str, bins: int = GRID_BINS
) -> DataFrame:
    """Estimate the grid's interior bin edges in a single scan, without sorting."""
    return estimate_edges(_read_complete_checkins(spark, data_dir), bins)


def assign_grid_cells(
    spark: SparkSession, data_dir: str, bins: int = GRID_BINS
) -> DataFrame:
    """Add the latitude bin, longitude bin, cell key and cell ID to each complete check-in."""
    checkins = _read_complete_checkins(spark, data_dir)
    checkins_with_cells = fit_grid(visited_places(checkins), bins).with_cells(checkins)
    key = cell_key("latitude_bin", "longitude_bin").alias("cell_key")
    return checkins_with_cells.select(
        *checkins.columns, "latitude_bin", "longitude_bin", key, "cell"
    )


def lookup_cell_checkins(
    spark: SparkSession, data_dir: str, cell: int = 0, bins: int = GRID_BINS
) -> DataFrame:
    """Return the check-ins in ``cell``, using a grid fitted on all complete check-ins."""
    checkins = _read_complete_checkins(spark, data_dir)
    return checkins.filter(fit_grid(visited_places(checkins), bins).contains(cell))


def cell_place_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = GRID_BINS,
) -> DataFrame:
    """Save the ``grid`` and its ``place_index``, the per-place visit counts used to sample recommendations."""
    folder = resolve_output_folder(spark, output_dir, "place-index")
    places = visited_places(_read_complete_checkins(spark, data_dir))
    grid = fit_grid(places, bins)
    save_grid(spark, grid, f"{folder}/grid")
    cell_places = grid.with_cells(places).select("cell", *places.columns)
    index = cell_places.withColumn(
        "cell_visit_count",
        lookup_by_cell(count_visits_per_cell(cell_places, len(grid.cells)), "cell"),
    )
    return write_and_reload(index, f"{folder}/place_index")
