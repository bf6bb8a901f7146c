"""Compare every job that can be expressed in SQL against its reference query."""

import pytest

from tests.helpers import assert_same_rows, run_duckdb_query
from trailcast.cli import JOBS
from trailcast.plans import (
    conversion_sql,
    evaluation_sql,
    graph_sql,
    graph_vectors_sql,
    grid_sql,
    preparation_sql,
    profiling_sql,
    serving_sql,
    statistics_sql,
    stores_sql,
    vectors_sql,
)

_MODULES = [conversion_sql, evaluation_sql, graph_sql, graph_vectors_sql, grid_sql]
_MODULES += [
    preparation_sql,
    profiling_sql,
    serving_sql,
    statistics_sql,
    stores_sql,
    vectors_sql,
]
STATEMENTS = {
    name: vars(module)[name.upper()]
    for module in _MODULES
    for name in JOBS
    if name.upper() in vars(module)
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), run_duckdb_query(data_dir, STATEMENTS[name])
    )
