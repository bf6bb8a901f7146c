"""Tests that Spark inference with saved models matches the NumPy reference implementations."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from tests import by_hand
from tests.helpers import index_by_key, collect_rows
from trailcast.plans import evaluation, graph_vectors, vectors
from trailcast.sources.weights import load_model


def assert_vectors(rows: dict, column: str, expected: dict) -> None:
    assert rows.keys() == expected.keys()
    assert_allclose(
        [rows[key][column] for key in expected],
        list(expected.values()),
        rtol=1e-9,
        atol=1e-10,
    )


def test_recurrent_states(spark, data_dir):
    weights = by_hand.load_weights(data_dir)
    histories = by_hand.load_histories(data_dir)
    rows = index_by_key(vectors.encode_sequences(spark, data_dir), "user_id")
    assert_vectors(
        rows,
        "vec",
        {
            user: by_hand.rec_state(weights, cells[:100])
            for user, cells in histories.items()
        },
    )
    assert all(
        rows[user]["seq_len"] == min(len(cells), 100)
        for user, cells in histories.items()
    )


def test_lstm_states_are_stored(spark, awkward_dir, tmp_path):
    weights = by_hand.load_weights(awkward_dir)
    histories = by_hand.load_histories(awkward_dir)
    rows = index_by_key(
        vectors.embed_sequences(spark, awkward_dir, str(tmp_path)), "user_id"
    )
    assert_vectors(
        rows,
        "vec",
        {user: by_hand.lstm_state(weights, cells) for user, cells in histories.items()},
    )
    assert (
        index_by_key(pq.read_table(tmp_path / "vectors").to_pylist(), "user_id") == rows
    )


def test_node_table(spark, data_dir):
    weights = by_hand.load_weights(data_dir)
    histories = {
        user: cells[:30]
        for user, cells in sorted(by_hand.load_histories(data_dir, 4).items())
    }
    rows = index_by_key(vectors.build_node_table(spark, data_dir), "user_id")
    for column, window in (
        ("train_features", slice(0, -2)),
        ("test_features", slice(1, -1)),
    ):
        states = np.array(
            [by_hand.rec_state(weights, cells[window]) for cells in histories.values()]
        )
        assert_vectors(
            rows,
            column,
            dict(
                zip(
                    histories, (states - states.mean(0)) / np.sqrt(states.var(0) + 1e-5)
                )
            ),
        )
    for node_id, (user, cells) in enumerate(histories.items()):
        assert list(rows[user].values())[1:5] == [
            node_id,
            len(cells) - 2,
            cells[-2],
            cells[-1],
        ]


def test_fused_features(spark, data_dir):
    weights = by_hand.load_weights(data_dir)
    expected = {}
    rows = index_by_key(
        vectors.fuse_user_features(spark, data_dir), "user_id", "split_name"
    )
    for offset, split in enumerate(("train", "test")):
        user_vectors = by_hand.load_user_vectors(data_dir, split)
        for user, cells in by_hand.load_histories(data_dir, 4).items():
            state = by_hand.normalized_rec_state(
                weights, cells[:30][offset : offset - 2]
            )
            expected[user, split] = [*state, *user_vectors.get(user, np.zeros(128))]
            assert rows[user, split]["label_cell"] == cells[:30][offset - 2]
            assert rows[user, split]["has_vector"] == (user in user_vectors)
    assert_vectors(rows, "features", expected)


def test_score_user_vectors_returns_top_ten_cells(spark, data_dir):
    weights = by_hand.load_weights(data_dir)
    user_vectors = by_hand.load_user_vectors(data_dir, "test")
    rows = index_by_key(
        vectors.score_user_vectors(spark, data_dir), "user_id", "rank_no"
    )
    assert len(rows) == 10 * len(user_vectors)
    for user, vector in user_vectors.items():
        scores = (
            weights["probe.w2"] @ (weights["probe.w1"] @ vector + weights["probe.b1"])
            + weights["probe.b2"]
        )
        for rank, cell in enumerate(by_hand.rank_cells(scores)[:10], start=1):
            assert (rows[user, rank]["cell"], rows[user, rank]["score"]) == (
                cell,
                pytest.approx(scores[cell]),
            )


def test_saved_model_metrics(spark, data_dir):
    weights = by_hand.load_weights(data_dir)
    histories = [cells[:100] for cells in by_hand.load_histories(data_dir, 4).values()]
    ranks = [
        by_hand.rank_cells(by_hand.rec_scores(weights, cells[1:-1])).index(cells[-1])
        + 1
        for cells in histories
    ]
    rows = index_by_key(evaluation.evaluate_saved_model(spark, data_dir), "metric", "k")
    assert len(rows) == 18
    for key, row in rows.items():
        assert (row["user_count"], row["metric_value"]) == (
            len(ranks),
            pytest.approx(by_hand.compute_metric(*key, ranks)),
        )


def test_infomax_loss(spark, awkward_dir):
    weights = by_hand.load_weights(awkward_dir)
    inputs = dict(sorted(by_hand.load_user_vectors(awkward_dir).items()))
    adjacency = by_hand.load_adjacency(awkward_dir, inputs)
    users = list(inputs)
    shifted = {
        user: inputs[next_user] for user, next_user in zip(users, users[1:] + users[:1])
    }
    real, corrupt = (
        np.array([*by_hand.attention_encoding(weights, adjacency, x).values()])
        for x in (inputs, shifted)
    )
    projected_summary = weights["infomax.w"] @ by_hand.sigmoid(real.mean(axis=0))
    real = by_hand.sigmoid(real @ projected_summary)
    corrupt = by_hand.sigmoid(corrupt @ projected_summary)
    losses = -np.log(real + 1e-15) - np.log(1 - corrupt + 1e-15)
    rows = index_by_key(graph_vectors.infomax_loss(spark, awkward_dir), "user_id")
    actual = [list(rows[user].values())[1:] for user in users]
    assert_allclose(
        actual,
        np.column_stack([real, corrupt, losses, np.full(len(users), losses.mean())]),
        rtol=1e-8,
    )


def test_normalization_statistics_are_saved(spark, awkward_dir, tmp_path):
    rows = collect_rows(
        vectors.normalize_user_vectors(spark, awkward_dir, str(tmp_path))
    )
    train = np.array([*by_hand.load_user_vectors(awkward_dir).values()])
    stats = load_model(spark, str(tmp_path / "statistics"))
    assert_allclose(
        [stats["vectors.mean"], stats["vectors.var"]],
        [train.mean(0), train.var(0)],
        atol=1e-6,
    )
    assert_allclose(
        [row["train_norm"][17] for row in rows],
        by_hand.load_weights(awkward_dir)["rec.shift"][17],
    )


def test_noise_vectors_are_uniform_and_independent(spark, medium_dir):
    rows = index_by_key(vectors.noise_user_vectors(spark, medium_dir), "user_id")
    assert rows.keys() == by_hand.load_histories(medium_dir).keys()
    noise = np.array([row["train_vec"] + row["test_vec"] for row in rows.values()])
    assert_allclose(np.quantile(noise, [0, 0.25, 0.5, 1]), [0, 0.25, 0.5, 1], atol=0.01)
    assert np.abs(np.corrcoef(noise.T) - np.eye(256)).max() < 0.2
