"""Compute the final hidden state of a tanh RNN (``rec``) or an LSTM (``lstm``) over unpadded cell sequences."""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from trailcast.models.layers import (
    WIDTH,
    LayerOutput,
    ScatterAdd,
    Weights,
    constant_vector,
    glorot_uniform,
    uniform,
)

# Gradient checkpointing interval: the backward pass recomputes long histories in segments of this many steps.
SEGMENT_STEPS = 128
# A saved LSTM is applied to at most this many of a user's latest events.
LSTM_CONTEXT_EVENTS = 64_000

# Sequences are processed in batches to bound backward-pass memory and keep each step in the CPU cache.
_SLAB_EVENTS = 16_384
# A sigmoid is a scaled and shifted tanh, so one tanh call computes an LSTM's three gates and its candidate.
_GATE_SCALES = np.array([0.5, 0.5, 1, 0.5], np.float32).reshape(4, 1, 1)
_GATE_SHIFTS = 1 - _GATE_SCALES


def init_recurrent(
    rng: np.random.Generator, encoder: str, cell_count: int, width: int = WIDTH
) -> Weights:
    gate_count = 4 if encoder == "lstm" else 1
    bias = constant_vector(gate_count * width)
    bias[width : 2 * width] = (
        1  # Initialize the LSTM forget gate bias to 1 so that the gate starts open.
    )
    return {
        f"{encoder}.emb": glorot_uniform(rng, cell_count, width),
        f"{encoder}.w": uniform(rng, width**-0.5, gate_count * width, width),
        f"{encoder}.u": uniform(rng, width**-0.5, gate_count * width, width),
        f"{encoder}.b": bias,
    }


def _tanh_step(inputs: np.ndarray, memory: np.ndarray):
    state = np.tanh(inputs, out=inputs)

    def backward(gradient, memory_grad):
        derivative = np.square(state)
        return gradient * np.subtract(1, derivative, out=derivative)

    return state, backward


def _lstm_step(inputs: np.ndarray, memory: np.ndarray):
    """Run one LSTM step. ``memory`` and its gradient are updated in place. Each gate is a contiguous block."""
    gates = np.multiply(
        inputs.reshape(len(inputs), 4, -1).swapaxes(0, 1), _GATE_SCALES, order="C"
    )
    np.tanh(gates, out=gates)
    gates *= _GATE_SCALES
    gates += _GATE_SHIFTS
    input_gate, forget_gate, candidate, output_gate = gates
    retained_memory = forget_gate * memory
    np.add(retained_memory, input_gate * candidate, out=memory)
    tanh_memory = np.tanh(memory)
    state = output_gate * tanh_memory

    def backward(gradient, memory_grad):
        total_grad = memory_grad + gradient * (output_gate - state * tanh_memory)
        np.multiply(total_grad, forget_gate, out=memory_grad)
        gated_grad = total_grad * input_gate
        gate_grads = 1 - gates
        input_gate_grad, forget_gate_grad, candidate_grad, output_gate_grad = gate_grads
        input_gate_grad *= gated_grad * candidate
        forget_gate_grad *= total_grad * retained_memory
        output_gate_grad *= gradient * state
        np.multiply(gated_grad, 1 - candidate * candidate, out=candidate_grad)
        return gate_grads.swapaxes(0, 1).reshape(len(state), -1)

    return state, backward


def _compute_batch_state(
    step_fn: Callable,
    inputs: np.ndarray,
    u_transposed: np.ndarray,
    steps: list[np.ndarray],
    traced: bool,
) -> tuple[np.ndarray, Callable]:
    """Run the recurrence over ``steps``, each holding the row indices into ``inputs`` for the active sequences.

    The backward pass yields the gradients of the recurrent matrix and of ``inputs`` per segment, in reverse order.
    """

    def forward_segment(
        segment: list, state: np.ndarray, memory: np.ndarray
    ) -> tuple[np.ndarray, list]:
        trace = []
        for tokens in segment:
            preactivation = inputs.take(tokens, axis=0)
            prev_state = state
            preactivation[: len(prev_state)] += prev_state @ u_transposed
            state, step_backward = step_fn(preactivation, memory[: len(tokens)])
            if traced:
                trace.append((tokens, prev_state, step_backward))
        return state, trace[::-1]

    shape = (len(steps[-1]), len(u_transposed))
    checkpoints = []
    state, memory = np.zeros((0, len(u_transposed)), u_transposed.dtype), np.zeros(
        shape, u_transposed.dtype
    )
    for stop in reversed(range(len(steps), 0, -SEGMENT_STEPS)):
        segment = steps[max(stop - SEGMENT_STEPS, 0) : stop]
        if traced and stop < len(steps):
            checkpoints.append((segment, state, memory[: len(segment[-1])].copy()))
        state, last_trace = forward_segment(segment, state, memory)

    def backward(
        gradient: np.ndarray, u: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        memory_grad = np.zeros(shape, u.dtype)
        earlier_traces = (
            forward_segment(segment, h0, c0.copy())[1]
            for segment, h0, c0 in reversed(checkpoints)
        )
        for trace in chain([last_trace], earlier_traces):
            step_tokens, prev_states, _ = zip(*trace)
            events = np.concatenate(step_tokens)
            continuing_count = sum(map(len, prev_states))
            # Events with a previous state are stored first, so their deltas form one matrix without a copy.
            deltas = np.empty((len(events), len(u)), np.result_type(gradient, u))
            positions, head, tail = [], 0, continuing_count
            for tokens, prev_state, step_backward in trace:
                delta = step_backward(gradient, memory_grad[: len(tokens)])
                continuing = delta[: len(prev_state)]
                initial = delta[len(prev_state) :]
                (
                    deltas[head : head + len(continuing)],
                    deltas[tail : tail + len(initial)],
                ) = (continuing, initial)
                positions += np.arange(head, head + len(continuing)), np.arange(
                    tail, tail + len(initial)
                )
                gradient = continuing @ u
                head = head + len(continuing)
                tail = tail + len(initial)
            per_cell_grad = ScatterAdd(events, len(inputs), np.concatenate(positions))(
                deltas
            )
            yield deltas[:continuing_count].T @ np.concatenate(
                prev_states
            ), per_cell_grad
            if not gradient.any() and not memory_grad[: len(gradient)].any():
                break

    return state, backward


def _batch_by_length(lengths: np.ndarray) -> list[np.ndarray]:
    """Batch the indices of non-empty sequences, longest first, with about ``_SLAB_EVENTS`` events per segment."""
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    batch_ids = np.cumsum(np.minimum(lengths[order], SEGMENT_STEPS)) // _SLAB_EVENTS
    return np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1) if len(order) else []


def compute_last_state(
    weights: Weights, encoder: str, cells: pa.ListArray, traced: bool = True
) -> LayerOutput:
    """Return the final hidden state of each sequence and a backward function, which requires ``traced``.

    Sequences are right-aligned and sorted longest first, so each step works on the leading rows only.
    The cell embeddings of ``rec`` are frozen; those of ``lstm`` are trainable.
    """
    embeddings, w, u, bias = (
        weights[f"{encoder}.{name}"] for name in ("emb", "w", "u", "b")
    )
    step_fn = _lstm_step if encoder == "lstm" else _tanh_step
    lengths = cells.value_lengths().to_numpy()
    events = cells.flatten().to_numpy()
    is_used = np.zeros(len(embeddings), bool)
    is_used[events] = True
    used_cells = np.flatnonzero(is_used)
    tokens = (np.cumsum(is_used) - 1)[events]
    inputs = embeddings[used_cells] @ w.T + bias
    u_transposed = np.ascontiguousarray(u.T)
    ends = np.cumsum(lengths)
    result = np.zeros((len(cells), len(u_transposed)), u.dtype)
    backward_fns = []
    for rows in _batch_by_length(lengths):
        end_offsets, stops = np.arange(lengths[rows[0]], 0, -1), ends[rows]
        active_counts = np.searchsorted(-lengths[rows], -end_offsets, side="right")
        steps = [
            tokens[stops[:count] - offset]
            for offset, count in zip(end_offsets, active_counts)
        ]
        result[rows], batch_backward = _compute_batch_state(
            step_fn, inputs, u_transposed, steps, traced
        )
        backward_fns.append((rows, batch_backward))

    def backward(gradient, grads):
        per_cell_grad = 0
        for rows, batch_backward in backward_fns:
            for u_grad, input_grad in batch_backward(gradient[rows], u):
                grads[f"{encoder}.u"] += u_grad
                per_cell_grad += input_grad
        grads[f"{encoder}.w"] += per_cell_grad.T @ embeddings[used_cells]
        grads[f"{encoder}.b"] += per_cell_grad.sum(axis=0)
        if encoder == "lstm":
            grads["lstm.emb"] += ScatterAdd(used_cells, len(embeddings))(
                per_cell_grad @ w
            )

    return result, backward
