"""Test joining vectors to user pairs: shuffle volume, partition skew and edge-case pairs."""

import pytest
from pyspark.sql import DataFrame

from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    run_duckdb_query,
    write_tables,
)
from trailcast.plans.graph_vectors import evaluate_link_scores, score_friend_links
from trailcast.plans.graph_vectors_sql import SCORE_FRIEND_LINKS
from trailcast.session import HEAVY_KEY_ROWS

NUM_USERS = 12_000
NUM_TASKS = 16


@pytest.fixture
def vectors(spark, act_large, configure) -> DataFrame:
    """Return vectors with sparse user ids, in a session with automatic broadcast joins disabled."""
    act_large()
    configure(
        {
            "spark.sql.shuffle.partitions": NUM_TASKS,
            HEAVY_KEY_ROWS.key: HEAVY_KEY_ROWS.default,
        }
    )
    return spark.range(NUM_USERS).selectExpr("xxhash64(id) AS user_id", "id AS vec")


def test_link_evaluation_shuffles_vector_table_once_and_only_when_large(
    spark, medium_dir, configure
):
    assert "shufflepartitionidpassthrough" not in get_executed_plan(
        evaluate_link_scores(spark, medium_dir)
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_executed_plan(evaluate_link_scores(spark, medium_dir))
    assert (
        "shufflepartitionidpassthrough" in plan
        and "hashpartitioning(dst_user" not in plan
    )
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "FileScan" in line and "train_vec" in line
            ]
        )
        == 1
    )


@pytest.fixture
def odd_friends_dir(tmp_path, small_dir, act_large) -> str:
    """Write mutual, one-way, duplicate and self-loop edges (five known-user pairs), plus null and unknown endpoints."""
    act_large()
    friendships = [
        (1, 2),
        (2, 1),
        (2, 1),
        (3, 2),
        (2, 4),
        (4, 5),
        (5, 4),
        (3, 3),
        (3, 3),
    ]
    friendships += [(1, None), (None, 2), (None, None), (0, 1), (1, 0), (2, 9), (9, 9)]
    user_vectors = [
        (user, [(i * user) % 7 - user for i in range(128)], [0] * 128)
        for user in range(1, 7)
    ]
    return write_tables(
        tmp_path, small_dir, friendships=friendships, user_vectors=user_vectors
    )


def test_edge_case_friendships_are_scored_only_in_listed_directions(
    spark, odd_friends_dir
):
    expected = run_duckdb_query(odd_friends_dir, SCORE_FRIEND_LINKS)
    assert len(expected) == 7
    assert_same_rows(score_friend_links(spark, odd_friends_dir), expected)
