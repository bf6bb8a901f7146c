"""A small causal transformer over cell sequences.

Attention uses linear distance biases (ALiBi; Press, Smith and Lewis, 2022) instead of positional embeddings, so an
encoder trained on short windows extrapolates to long histories. The output layer is tied to the cell embeddings.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from trailcast.models.layers import (
    WIDTH,
    LayerOutput,
    ScatterAdd,
    Weights,
    chain,
    constant_vector,
    linear,
    glorot_uniform,
    normalize,
    relu,
    uniform,
)

LAYERS = 2
HEADS = 4
INNER_WIDTH = 64
# Context window: the encoder reads at most this many of the latest events.
CONTEXT_EVENTS = 2_000

_BATCH_TOKENS = 1_024
_INIT_BOUND = 0.03


def init_transformer(
    rng: np.random.Generator, cell_count: int, width: int = WIDTH
) -> Weights:
    weights = {
        "emb": glorot_uniform(rng, cell_count, width),
        "head_b": constant_vector(cell_count),
    }
    shapes = {"qkv": (3 * width, width), "mix": (width, width)}
    shapes |= {"up": (INNER_WIDTH, width), "down": (width, INNER_WIDTH)}
    norm_prefixes = ["final_"]
    for layer in range(LAYERS):
        norm_prefixes += [f"attend{layer}_", f"feed{layer}_"]
        for name, shape in shapes.items():
            weights |= {
                f"{name}{layer}_w": uniform(rng, _INIT_BOUND, *shape),
                f"{name}{layer}_b": constant_vector(shape[0]),
            }
    for prefix in norm_prefixes:
        weights |= {
            f"{prefix}scale": constant_vector(width, 1),
            f"{prefix}shift": constant_vector(width),
        }
    return {f"transformer.{name}": tensor for name, tensor in weights.items()}


def iter_padded_batches(
    cells: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of similar-length sequences as row indices, lengths and an index matrix into the flat values.

    Shorter sequences are padded by repeating their last index. The causal mask hides padding from real positions.
    """
    lengths = cells.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")
    while len(pending):
        max_length = lengths[pending[0]]
        rows, pending = np.split(pending, [max(_BATCH_TOKENS // max_length, 1)])
        yield rows, lengths[rows], starts[rows, None] + np.minimum(
            np.arange(max_length), lengths[rows, None] - 1
        )


def _attend(
    length: int, x: np.ndarray, by_distance: bool = True, at: np.ndarray | None = None
) -> LayerOutput:
    """Apply causal self-attention. With ``at``, query only that position of each sequence (forward pass only)."""
    query, key, value = x.reshape(len(x) // length, length, 3, HEADS, -1).transpose(
        2, 0, 3, 1, 4
    )
    scale = query.shape[-1] ** -0.5
    slopes = 2 ** (-8 * np.arange(1, HEADS + 1, dtype=x.dtype) / HEADS)
    causal_mask = (
        np.tri(length, dtype=bool)
        if at is None
        else np.arange(length) <= at[:, None, None, None]
    )
    if at is not None:
        query = query[np.arange(len(at)), :, at][:, :, None]
    # Softmax is shift-invariant, so a bias that grows with key position is equivalent to a distance penalty.
    attention = query * scale @ key.mT
    if by_distance:
        attention += slopes[:, None, None] * np.arange(length, dtype=x.dtype)
    attention -= attention.max(
        axis=-1, keepdims=True, where=causal_mask, initial=-np.inf
    )
    np.exp(attention, out=attention, where=causal_mask)
    np.copyto(attention, 0, where=~causal_mask)
    attention /= attention.sum(axis=-1, keepdims=True)

    def backward(gradient, grads):
        gradient = gradient.reshape(len(query), length, HEADS, -1).transpose(0, 2, 1, 3)
        weighted_grad = attention * (gradient @ value.mT)
        logits_grad = (
            weighted_grad - attention * weighted_grad.sum(axis=-1, keepdims=True)
        ) * scale
        qkv_grad = np.stack(
            [logits_grad @ key, logits_grad.mT @ query, attention.mT @ gradient]
        )
        return qkv_grad.transpose(1, 3, 0, 2, 4).reshape(x.shape)

    return (attention @ value).transpose(0, 2, 1, 3).reshape(
        -1, x.shape[1] // 3
    ), backward


def _residual(layers: list, x: np.ndarray) -> LayerOutput:
    residual, backward = chain(x, *layers)
    return x + residual, lambda gradient, grads: gradient + backward(gradient, grads)


def _dense(weights: Weights, name: str):
    return partial(linear, weights, f"transformer.{name}_w", f"transformer.{name}_b")


def _norm(weights: Weights, name: str):
    return partial(normalize, weights, f"transformer.{name}_", 1)


def compute_outputs(weights: Weights, tokens: np.ndarray) -> LayerOutput:
    """Compute one output vector per entry of a matrix of cell tokens, in row-major order."""
    dense = partial(_dense, weights)
    norm = partial(_norm, weights)

    def embed(flat_tokens: np.ndarray) -> LayerOutput:
        def backward(gradient, grads):
            grads["transformer.emb"] += ScatterAdd(
                flat_tokens, len(weights["transformer.emb"])
            )(gradient)

        return weights["transformer.emb"][flat_tokens], backward

    blocks = []
    for n in range(LAYERS):
        blocks.append(
            [
                norm(f"attend{n}"),
                dense(f"qkv{n}"),
                partial(_attend, tokens.shape[1]),
                dense(f"mix{n}"),
            ]
        )
        blocks.append([norm(f"feed{n}"), dense(f"up{n}"), relu, dense(f"down{n}")])
    return chain(
        tokens.ravel(),
        embed,
        *[partial(_residual, block) for block in blocks],
        norm("final"),
    )


def _compute_outputs_at(
    weights: Weights, tokens: np.ndarray, at: np.ndarray
) -> np.ndarray:
    """Compute the result of ``compute_outputs`` at a single position of each row.

    The first layer's queries, keys and values depend on the cell alone, and the last layer attends only from ``at``.
    """
    dense = partial(_dense, weights)
    norm = partial(_norm, weights)
    length = tokens.shape[1]
    used_cells, inverse = np.unique(tokens.ravel(), return_inverse=True)
    x = weights["transformer.emb"][used_cells]
    for n in range(LAYERS):
        qkv = chain(x, norm(f"attend{n}"), dense(f"qkv{n}"))[0]
        is_last = n == LAYERS - 1
        if n == 0:
            x, qkv = x[inverse], qkv[inverse]
        if is_last:
            x = x[np.arange(len(at)) * length + at]
        x = (
            x
            + chain(
                qkv,
                partial(_attend, length, at=at if is_last else None),
                dense(f"mix{n}"),
            )[0]
        )
        x = _residual([norm(f"feed{n}"), dense(f"up{n}"), relu, dense(f"down{n}")], x)[
            0
        ]
    return norm("final")(x)[0]


def _compute_positional_outputs(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Compute per-token outputs of an externally trained encoder with positional embeddings and GELU activations."""

    def dense(name: str, x: np.ndarray) -> np.ndarray:
        return linear(weights, f"{name}.w", f"{name}.b", x)[0]

    def norm(name: str, x: np.ndarray) -> np.ndarray:
        return normalize(weights, f"{name}.", 1, x)[0]

    length = tokens.shape[1]
    x = (dense("input", weights["emb"])[tokens] + weights["pos"][:length]).reshape(
        tokens.size, -1
    )
    for layer in (f"layer{n + 1}" for n in range(LAYERS)):
        normalized = norm(f"{layer}.norm1", x)
        qkv = np.hstack(
            [
                dense(f"{layer}.{projection}", normalized)
                for projection in ("query", "key", "value")
            ]
        )
        x = x + dense(f"{layer}.mix", _attend(length, qkv, by_distance=False)[0])
        u = dense(f"{layer}.inner", norm(f"{layer}.norm2", x))
        x = x + dense(
            f"{layer}.outer",
            0.5 * u * (1 + np.tanh(np.sqrt(2 / np.pi) * (u + 0.044715 * u**3))),
        )
    return norm("final", x)


def compute_last_output(weights: Weights, cells: pa.ListArray) -> np.ndarray:
    """Return the output at the last event of each non-empty sequence, for either weight layout."""
    flat_tokens = cells.flatten().to_numpy()
    is_positional = "pos" in weights
    result = np.empty(
        (len(cells), weights["emb" if is_positional else "transformer.emb"].shape[1])
    )
    for rows, lengths, indices in iter_padded_batches(cells):
        if is_positional:
            outputs = _compute_positional_outputs(weights, flat_tokens[indices])
            result[rows] = outputs[
                np.arange(len(rows)) * indices.shape[1] + lengths - 1
            ]
        else:
            result[rows] = _compute_outputs_at(
                weights, flat_tokens[indices], lengths - 1
            )
    return result
