"""Test that sketch-based jobs stay within their documented error bounds."""

import pytest

from tests.helpers import index_by_key, run_duckdb_query
from trailcast.plans import grid, grid_sql, profiling, profiling_sql


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = index_by_key(
        run_duckdb_query(data_dir, profiling_sql.EXACT_DISTINCT_COUNTS), "period_name"
    )
    estimates = index_by_key(
        profiling.approx_distinct_counts(spark, data_dir), "period_name"
    )
    assert estimates.keys() == exact_counts.keys()
    for period, row in estimates.items():
        assert row["checkin_count"] == exact_counts[period]["checkin_count"]
        for name in (
            "user_count",
            "location_count",
            "latitude_count",
            "longitude_count",
        ):
            assert row[name] == pytest.approx(exact_counts[period][name], rel=0.05)


def test_grid_edges_are_within_rank_error_bound(spark, data_dir):
    checkins = run_duckdb_query(data_dir, grid_sql.ASSIGN_GRID_CELLS)
    edges = index_by_key(grid.approx_grid_edges(spark, data_dir), "axis", "edge_no")
    assert edges.keys() == {
        (axis, edge_no)
        for axis in ("latitude", "longitude")
        for edge_no in range(1, 15)
    }
    for (axis, edge_no), row in edges.items():
        values, edge = [checkin[axis] for checkin in checkins], row["edge_value"]
        target_rank = edge_no * len(values) / 15
        tolerance = len(values) / 1000 + 1
        assert row["row_count"] == len(values) and edge in values
        assert (
            sum(value < edge for value in values) - tolerance
            <= target_rank
            <= sum(value <= edge for value in values) + tolerance
        )
