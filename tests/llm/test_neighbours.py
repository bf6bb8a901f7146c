import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailcast.llm.centroid_graph import CentroidGraph, normalize_rows
from trailcast.llm.neighbours import VectorIndex, nearest_neighbours
from trailcast.llm.vector_scan import TILE_VECTORS


def make_vectors_df(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.withColumns({name: F.lit(name) for name in ("lists", "score", "rank")})


def brute_force_neighbours(
    ids: np.ndarray, matrix: np.ndarray, query_stride: int
) -> dict[tuple, float]:
    """Return each query's top five cosine similarities, keyed by (query_id, vec_id), nearest first."""
    norms = np.linalg.norm(matrix, axis=1)
    neighbours = {}
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).sum(axis=1) / (norms * norms[query])
        nearest = [row for row in np.lexsort([ids, -scores])[:6] if row != query][:5]
        neighbours |= {(ids[query], ids[row]): scores[row] for row in nearest}
    return neighbours


def compute_recall(result_df, ground_truth: dict[tuple, float]) -> float:
    rows = result_df.orderBy("query_id", "rank").collect()
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score, row.vec_id))
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_search_on_skewed_clusters_has_high_recall_and_probes_few_lists(
    spark, configure
):
    configure({TILE_VECTORS.key: 64})
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((40, 16))[
        rng.integers(40, size=3_000)
    ] + 0.4 * rng.standard_normal((3_000, 16))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    index = VectorIndex.build(vectors_df)
    probe_params = index.tune(5)
    result_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 5, probe_params
    ).cache()
    assert (
        compute_recall(result_df, brute_force_neighbours(np.arange(3_000), matrix, 10))
        >= 0.93
    )
    assert [
        row.vec_id
        for row in result_df.filter("query_id = 30").orderBy("rank").collect()
    ] == [0, 3, 6, 9, 12]
    result_df.unpersist()

    replica_counts = [len(row.lists) for row in index.rows.select("lists").collect()]
    assert (
        len(replica_counts) == 3_000
        and min(replica_counts) == 1 < max(replica_counts) <= 8
    )
    probed_fractions = [
        (index.graph.search(query, probe_params.beam)[1] <= probe_params.ratio).mean()
        for query in normalize_rows(matrix[:100])
    ]
    assert np.mean(probed_fractions) * probe_params.beam < len(index.home_counts) / 8


def test_centroid_graph_balances_lists_and_finds_nearest_centroids():
    vectors = normalize_rows(np.random.default_rng(1).standard_normal((20_000, 12)))
    graph = CentroidGraph.fit(vectors[:12_000], 400)
    assert np.bincount(graph.assign(vectors, 8, 1.25)[0][:, 0]).max() < 2 * 20_000 / 400
    nearest = np.argsort(-vectors[:200] @ graph.centroids.T)[:, :10]
    matches = [
        set(graph.search(query, 32)[0][:10]) == set(expected)
        for query, expected in zip(vectors, nearest)
    ]
    assert np.mean(matches) > 0.95


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1e200, 0.0]),
        (2, [1e-200, 1e-200]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
        (4, None),
    ]
    rows += [
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
        (9, [math.inf, 1.0]),
        (10, [1.0] * 3),
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = (
        nearest_neighbours(vectors_df.filter("NOT vec_id <=> 2"), vectors_df, 5)
        .orderBy("query_id", "rank")
        .collect()
    )
    near_score = pytest.approx(0.5**0.5)
    far_score = pytest.approx(-(0.5**0.5))
    assert actual == [
        (1, 1, 2, near_score),
        (1, 2, 3, -1.0),
        (3, 1, 2, far_score),
        (3, 2, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(
            make_vectors_df(spark, rows), make_vectors_df(spark, rows), 5
        ).collect()
        == []
    )
