"""Test graph model training data: three-hop batches, link pairs and corrupted subgraphs."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests import by_hand
from tests.helpers import collect_rows
from trailcast.operators.graph.structure import FriendGraph
from trailcast.plans.graph_sampling import batch_link_pairs

USERS, WIDTH = 3_000, 4


def edges(spark, pairs):
    return spark.createDataFrame(
        sorted({tuple(sorted(pair)) for pair in pairs}),
        "low_user bigint, high_user bigint",
    )


def ring_pairs(*offsets: int) -> list[tuple]:
    return [
        (user, (user + offset) % USERS) for user in range(USERS) for offset in offsets
    ]


@pytest.fixture(scope="module")
def features(spark):
    return spark.range(USERS + 1).selectExpr(
        "id AS user_id", "array(sin(id), cos(id), sin(id * id), 1D) AS vec"
    )


@pytest.fixture(scope="module")
def ring(spark, features) -> FriendGraph:
    """Return a ring graph in which every user has degree four, except for one isolated user."""
    return FriendGraph(features, edges(spark, ring_pairs(1, 7)))


def test_link_batches_contain_every_friendship_and_half_as_many_negatives(
    spark, medium_dir
):
    rows = collect_rows(batch_link_pairs(spark, medium_dir))
    friendships = by_hand.get_undirected_edges(
        by_hand.load_adjacency(medium_dir, by_hand.load_histories(medium_dir))
    )
    assert sorted(
        (row["src_user"], row["dst_user"]) for row in rows if row["link_label"]
    ) == sorted(friendships)
    pair_counts = Counter((row["batch_no"], row["link_label"]) for row in rows)
    assert pair_counts[0, 1] == 128 and all(
        pair_counts[batch, 0] == pair_counts[batch, 1] // 2 for batch, _ in pair_counts
    )
