"""Test job parameters, context limits and side outputs that the default runs do not cover."""

import pyarrow as pa
import pyarrow.parquet as pq
from numpy.random import default_rng

from tests import by_hand
from tests.helpers import assert_same_rows, run_duckdb_query
from trailcast.plans import (
    conversion,
    graph,
    grid,
    grid_sql,
    preparation,
    preparation_sql,
)


def test_cohort_cap_is_inclusive_and_filters_friend_ids(spark, awkward_dir):
    all_users = run_duckdb_query(awkward_dir, preparation_sql.CAP_USER_COHORT)
    expected = [
        row | {"friend_ids": [friend for friend in row["friend_ids"] if friend <= 9]}
        for row in all_users
        if row["dense_id"] <= 9
    ]
    assert_same_rows(
        preparation.cap_user_cohort(spark, awkward_dir, max_id=9), expected
    )


def test_lookup_returns_checkins_for_busiest_cell(spark, awkward_dir):
    checkins = run_duckdb_query(awkward_dir, grid_sql.ASSIGN_GRID_CELLS)
    cell = next(row["cell"] for row in checkins if row["latitude"] == 48.5)
    result_df = grid.lookup_cell_checkins(spark, awkward_dir, cell)
    assert_same_rows(
        result_df,
        [
            {name: row[name] for name in result_df.columns}
            for row in checkins
            if row["cell"] == cell
        ],
    )


def test_saved_id_maps_include_every_user(spark, awkward_dir, tmp_path):
    graph.build_friend_graph(spark, awkward_dir, str(tmp_path))
    conversion.export_outside_model_files(spark, awkward_dir, str(tmp_path))
    histories = by_hand.load_histories(awkward_dir)
    user_map = [(user, dense_id) for dense_id, user in enumerate(sorted(histories))]
    vocabulary = list(enumerate(sorted(set().union(*histories.values()))))
    for name, expected in {
        "node_map": user_map,
        "user_map": user_map,
        "vocabulary": vocabulary,
    }.items():
        assert sorted(spark.read.parquet(str(tmp_path / name)).collect()) == expected
