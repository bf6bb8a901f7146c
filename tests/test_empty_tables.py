"""Test that jobs succeed on empty tables and that summaries return null for undefined values."""

import pytest

from trailcast.cli import JOBS

EXPECTED_SUMMARIES = {
    "graph_overview": [(0, 0, None, 0, 0, None, None, None, None, None, 0, None)],
    "approx_clustering": [(0, None)],
    "approx_distinct_counts": [("all", 0, 0, 0, 0, 0)],
    "evaluate_link_scores": [("train", 0, None, None), ("test", 0, None, None)],
}
EMPTY_OUTPUT_JOBS = [
    "grid_edges",
    "split_users",
    "label_user_vectors",
    "train_and_recommend",
    "infomax_loss",
]


@pytest.mark.parametrize("name", [*EXPECTED_SUMMARIES, *EMPTY_OUTPUT_JOBS])
def test_job_on_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == EXPECTED_SUMMARIES.get(name, [])
