"""Tests that models learn a synthetic pattern: a user's cells and friends mostly belong to their own community."""

import json
import random
from dataclasses import replace
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.helpers import index_by_key, collect_rows, write_tables
from trailcast.functions.draws import DeterministicRandom
from trailcast.operators.sampling import allocate_round_robin
from trailcast.plans import evaluation, serving
from trailcast.sources.logs import parse_epoch_lines, read_log_files
from trailcast.sources.weights import load_model
from trailcast.training import fitting

USERS, COMMUNITIES, COMMUNITY_CELLS = 600, 12, 5
# Hit rate@10 is about 1/6 for a popularity baseline and about 0.9 when the community is known.
MIN_HIT_RATE = 0.6
# Log loss of a baseline that always predicts a link probability of 2/3.
CONSTANT_LINK_LOSS = 0.6365


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)

    def sample_community(user: int) -> int:
        return user % COMMUNITIES if rng.random() < 0.95 else rng.randrange(COMMUNITIES)

    histories = [
        [
            sample_community(user) * COMMUNITY_CELLS + rng.randrange(COMMUNITY_CELLS)
            for _ in range(rng.choice([5, 12, 70]))
        ]
        for user in range(USERS)
    ]
    histories[COMMUNITIES] = histories[0]
    histories += [[0], [0, 1, 2]]
    friendships = [
        (user, rng.randrange(45) * COMMUNITIES + sample_community(user))
        for user in range(540)
        for _ in range(3)
    ]
    request = {"timestamps": [0, 1], "seq_len": 2, "user": 1}
    bodies = [json.dumps(request | {"items": [cell, cell]}) for cell in range(-1, 9)]
    centroids = np_rng.normal(size=(COMMUNITIES, 128))
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        user_sequences=[
            (user, cells, range(len(cells))) for user, cells in enumerate(histories)
        ],
        friendships=friendships
        + [(1, 1), (2, None), (3, USERS), *[(4, user) for user in range(0, 540, 5)]],
        user_vectors=[
            (user, *np_rng.normal(centroids[user % COMMUNITIES], size=(2, 128)))
            for user in range(5, USERS)
        ],
        requests=[
            (request_id, datetime.fromtimestamp(0, UTC), body)
            for request_id, body in enumerate(bodies, start=-1)
        ],
        sector_places=[(cell, 1.0, 2.0) for cell in range(225)],
        checkins=[
            (
                user,
                datetime.fromtimestamp(step, UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
                cell // 8,
                cell % 8,
                "place",
            )
            for user, cells in enumerate(histories)
            for step, cell in enumerate(cells)
        ],
    )


def assert_learned(rows: list[dict]) -> None:
    assert np.mean([row["true_rank"] <= 10 for row in rows]) > MIN_HIT_RATE
    for row in (row for row in rows if "top_cells" in row):
        assert len(set(row["top_cells"])) == 10
        assert [*row["top_cells"], row["true_cell"]].index(row["true_cell"]) + 1 == min(
            row["true_rank"], 11
        )


def assert_valid_metrics(rows: list[dict], variant_count: int, user_count: int) -> None:
    assert len(rows) == 18 * variant_count and {row["user_count"] for row in rows} == {
        user_count
    }
    values = np.reshape(
        [row["metric_value"] for row in sorted(rows, key=lambda row: [*row.values()])],
        (variant_count, 3, 6),
    )
    hits, mean_precision, ndcg = values.transpose(1, 0, 2)
    assert (
        (np.diff(values) >= 0).all()
        and (mean_precision <= ndcg).all()
        and (ndcg <= hits).all()
    )
    assert hits[:, 2].min() > MIN_HIT_RATE


def community_similarity_gap(user_vectors: np.ndarray) -> float:
    """Return the mean cosine similarity within communities minus the mean between communities."""
    normalized = user_vectors / np.linalg.norm(user_vectors, axis=1, keepdims=True)
    return (
        np.sum(
            normalized
            * (
                np.roll(normalized, COMMUNITIES, axis=0)
                - np.roll(normalized, 1, axis=0)
            )
        )
        / USERS
    )


def read_learning_curves(spark, path) -> list[dict]:
    return sorted(
        collect_rows(parse_epoch_lines(read_log_files(spark, str(path)))),
        key=lambda row: row["epoch_no"],
    )


def test_serving_uses_newly_trained_model(spark, planted_dir, tmp_path):
    rows = index_by_key(
        serving.train_and_answer_requests(spark, planted_dir, str(tmp_path), epochs=2),
        "request_id",
    )
    model = load_model(spark, str(tmp_path / "model"))
    assert rows.pop(-1)["status"] == "rejected" and {
        row["status"] for row in rows.values()
    } == {"ok"}
    assert all(
        row["best_cell"] == by_hand.rec_scores(model, [cell, cell]).argmax()
        for cell, row in rows.items()
    )
    metrics = evaluation.evaluate_saved_model(
        spark, planted_dir, str(tmp_path / "model")
    )
    assert_valid_metrics(collect_rows(metrics), 1, USERS)


def test_pipeline_resumes_from_saved_stages(spark, planted_dir, tmp_path):
    first_run = index_by_key(
        serving.train_and_recommend(spark, planted_dir, str(tmp_path)), "user_id"
    )
    assert len(first_run) == USERS and {
        len(row["recommendations"]) for row in first_run.values()
    } == {10}
    assert_learned(list(first_run.values()))
    (tmp_path / "_train_done").unlink()
    assert (
        index_by_key(
            serving.train_and_recommend(
                spark, str(tmp_path / "no data"), str(tmp_path)
            ),
            "user_id",
        )
        == first_run
    )
    artifact_paths = {
        "model_path": str(tmp_path / "model"),
        "places_path": str(tmp_path / "place_index"),
    }
    assert (
        serving.answer_requests(spark, planted_dir, **artifact_paths)
        .filter("status = 'ok'")
        .count()
        == 9
    )


@pytest.mark.parametrize("budget", [7, 100, 250])
def test_round_robin_allocates_exact_window_budget(spark, budget):
    users = spark.range(100).toDF("user_id")
    quota, max_quota = allocate_round_robin(
        users, budget, DeterministicRandom("test", 0)
    )
    assert users.agg(F.sum(quota), F.min(quota), F.max(quota)).first() == (
        budget,
        budget // 100,
        max_quota,
    )


@pytest.mark.parametrize(("shard_count", "group_count"), [(8, 3), (16, 3), (24, 1)])
def test_study_runs_are_grouped_to_use_idle_cores(shard_count, group_count):
    names = [f"run{index:02d}" for index in range(24)]
    groups = fitting._group_runs(names, shard_count, cores=12)
    assert (
        len(groups) == group_count
        and sorted(name for group in groups for name in group) == names
    )
