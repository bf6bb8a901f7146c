"""Check each training objective's gradients against finite differences, using tiny double-precision models."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from trailcast.models import transformer
from trailcast.models.layers import ScatterAdd, to_double_precision, linear, normalize
from trailcast.models.next_cell import encode, init_history_encoder
from trailcast.models.recurrent import compute_last_state, init_recurrent
from trailcast.training.fitting import Run, Schedule, _run_local_steps

CELLS, WIDTH = 6, 8


@pytest.fixture
def rng():
    return np.random.default_rng(3)


def example(rng) -> dict:
    length = rng.integers(1, 7)
    return {
        **{
            f"{split}_cells": rng.integers(CELLS, size=length).tolist()
            for split in ("train", "test")
        },
        **dict.fromkeys(["train_vec", "features"], rng.normal(size=WIDTH).tolist()),
        "train_label": int(rng.integers(CELLS)),
    }


@pytest.fixture
def graph_batch(rng) -> pa.RecordBatch:
    nodes = [
        {"user_id": 10 * n, "weight": [1, 1, 0.25, 1, 0, 0, 0, 1][n], **example(rng)}
        for n in range(8)
    ]
    hops = [
        (0, 1, 1),
        (0, 4, 1),
        (0, 5, 1),
        (1, 0, 1),
        (2, 5, 1),
        (3, 4, 1),
        (4, 6, 2),
        (6, 5, 3),
    ]
    labels = [(0, 2, True), (1, 7, True), (3, 3, False), (2, 1, True), (0, 3, False)]
    arcs, pairs = (
        [
            {"from_user": 10 * src, "to_user": 10 * dst, name: value}
            for src, dst, value in rows
        ]
        for name, rows in (("hop", hops), ("is_link", labels))
    )
    return pa.RecordBatch.from_pylist([{"nodes": nodes, "arcs": arcs, "pairs": pairs}])


def assert_gradients(
    objective,
    initial_weights: dict,
    batch: pa.RecordBatch,
    frozen_prefixes: tuple[str, ...] = ("rec.emb",),
) -> None:
    rng = np.random.default_rng(0)
    weights = {
        name: tensor + rng.normal(0, 0.2, tensor.shape)
        for name, tensor in initial_weights.items()
    }

    def compute_loss(params: dict, grads: dict) -> float:
        total, count = objective(params, batch, np.random.default_rng(1), grads)["loss"]
        return total / count

    grads = defaultdict(float)
    compute_loss(weights, grads)
    assert set(grads) == {
        name for name in weights if not name.startswith(frozen_prefixes)
    }
    for name, gradient in grads.items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {name: weights[name] + delta}, defaultdict(float))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-5, abs=1e-13
        ), name


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_backward_pass_stores_one_delta_per_event(rng):
    cells = pa.array(list(rng.integers(CELLS, size=(500, 28))))
    states, backward = compute_last_state(
        init_recurrent(rng, "rec", CELLS), "rec", cells
    )
    assert (
        measure_peak_bytes(lambda: backward(states, defaultdict(float)))
        < 2.5 * 28 * states.nbytes
    )


def test_backward_pass_memory_is_bounded_by_chunk_size(rng):
    cells = pa.array(list(rng.integers(CELLS, size=(5_000, 28))))
    states, backward = compute_last_state(
        init_recurrent(rng, "rec", CELLS), "rec", cells
    )
    assert (
        measure_peak_bytes(lambda: backward(states, defaultdict(float)))
        < 0.5 * 28 * states.nbytes
    )


@pytest.mark.parametrize("encoder", ["rec", "lstm"])
def test_chunking_preserves_states_and_gradients(rng, monkeypatch, encoder):
    def run_forward_backward() -> dict:
        (states, backward), grads = compute_last_state(
            weights, encoder, cells
        ), defaultdict(float)
        backward(np.cos(states), grads)
        return {"states": states, **grads}

    weights = to_double_precision(init_recurrent(rng, encoder, CELLS, WIDTH))
    cells = pa.array(
        [
            rng.integers(CELLS, size=length)
            for length in (3, 0, 300, 20, 1, 140, 20, 0, 9)
        ]
    )
    expected = run_forward_backward()
    monkeypatch.setattr("trailcast.models.recurrent._SLAB_EVENTS", 25)
    for name, value in run_forward_backward().items():
        assert_allclose(value, expected[name], atol=1e-12, err_msg=name)


def test_optimizer_step_does_not_copy_wide_head(rng):
    def stub_objective(weights, batch, rng, grads):
        grads["head"] = np.ones_like(head)
        return {}

    head = np.zeros((4_000, 256), np.float32)
    updates = []
    steps = _run_local_steps(
        Run({"head": head}, stub_objective),
        pa.record_batch({"id": [0]}),
        rng,
        Schedule(1, 1, 0.1),
    )
    assert (
        measure_peak_bytes(lambda: updates.append(next(steps)[-1])) < 2.5 * head.nbytes
    )
    assert_allclose(updates[0], -0.1, rtol=1e-6)
    assert not head.any()


def test_scatter_add_sums_hot_key_rows_in_one_batch(rng):
    class SpyArray(np.ndarray):
        def take(self, rows, axis):
            take_sizes.append(len(rows))
            return np.asarray(self).take(rows, axis)

    index = rng.permutation(np.append(rng.integers(300, size=1_000), [7] * 2_000))
    values = rng.normal(size=(3_000, WIDTH))
    expected = np.zeros((310, WIDTH))
    take_sizes = []
    np.add.at(expected, index, values)
    assert (ScatterAdd(index, 310)(values.view(SpyArray)) == expected).all() and len(
        take_sizes
    ) < 20


def test_dense_layers_avoid_temporary_allocations(rng):
    weights = init_history_encoder(rng, CELLS)
    x = rng.random((2_000, 128), np.float32)
    assert (
        measure_peak_bytes(lambda: linear(weights, "rec.w", "rec.b", x))
        < 1.5 * x.nbytes
    )
    assert measure_peak_bytes(lambda: normalize(weights, "rec.", 0, x)) < 2.5 * x.nbytes


def test_lstm_stores_each_gate_once_per_event(rng):
    cells = pa.array(list(rng.integers(CELLS, size=(96, 100))))
    weights = init_recurrent(rng, "lstm", CELLS)
    assert (
        measure_peak_bytes(lambda: compute_last_state(weights, "lstm", cells))
        < 7.5 * 96 * 100 * weights["lstm.emb"][0].nbytes
    )


def test_transformer_masks_future_events_and_padding(rng):
    initial_weights = transformer.init_transformer(rng, CELLS, WIDTH)
    weights = {
        name: rng.normal(0, 0.5, tensor.shape)
        for name, tensor in initial_weights.items()
    }
    cells = rng.integers(CELLS, size=60)
    prefixes = pa.array([cells[:length] for length in range(1, 61)])
    assert_allclose(
        encode(weights, "transformer", prefixes),
        transformer.compute_outputs(weights, cells[None])[0],
        atol=1e-10,
    )


def test_encode_computes_final_layer_for_last_event_only(rng, monkeypatch):
    def spy_linear(weights, matrix, bias, x):
        row_counts[matrix.removeprefix("transformer.")] = len(x)
        return original_linear(weights, matrix, bias, x)

    row_counts = {}
    original_linear = transformer.linear
    monkeypatch.setattr(transformer, "linear", spy_linear)
    encode(
        transformer.init_transformer(rng, CELLS, WIDTH),
        "transformer",
        pa.array([[0, 1, 2] * 20, [1] * 60]),
    )
    assert (
        row_counts["qkv0_w"],
        row_counts["up0_w"],
        row_counts["mix1_w"],
        row_counts["up1_w"],
    ) == (3, 120, 2, 2)
