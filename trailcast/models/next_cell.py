"""The next-cell model (history encoder, normalization and linear head) and the linear probe."""

import numpy as np
import pyarrow as pa

from trailcast.models import transformer
from trailcast.models.layers import (
    WIDTH,
    Weights,
    constant_vector,
    linear,
    standardize,
    uniform,
)
from trailcast.models.recurrent import compute_last_state, init_recurrent

# Histories are encoded in batches of this size so that their hidden states fit in the CPU cache.
_ENCODE_BATCH_SIZE = 256


def init_normalization(encoder: str, width: int = WIDTH) -> Weights:
    return {
        f"{encoder}.scale": constant_vector(width, 1),
        f"{encoder}.shift": constant_vector(width),
    }


def init_head(
    rng: np.random.Generator, encoder: str, cell_count: int, input_dim: int = WIDTH
) -> Weights:
    return {
        f"{encoder}.head_w": uniform(rng, 1 / input_dim, cell_count, input_dim),
        f"{encoder}.head_b": constant_vector(cell_count),
    }


def init_history_encoder(
    rng: np.random.Generator, cell_count: int, width: int = WIDTH
) -> Weights:
    return init_recurrent(rng, "rec", cell_count, width) | init_normalization(
        "rec", width
    )


def init_probe(
    rng: np.random.Generator, cell_count: int, input_dim: int = WIDTH
) -> Weights:
    return {
        "probe.w1": uniform(rng, 1 / input_dim, cell_count, input_dim),
        "probe.b1": constant_vector(cell_count),
    }


def encode(weights: Weights, encoder: str, cells: pa.ListArray) -> np.ndarray:
    """Encode each cell sequence as one vector using the ``rec``, ``lstm`` or ``transformer`` weights."""
    if encoder == "transformer":
        return transformer.compute_last_output(weights, cells)
    by_length = np.argsort(cells.value_lengths().to_numpy(), kind="stable")
    batches = np.split(
        by_length, range(_ENCODE_BATCH_SIZE, len(cells), _ENCODE_BATCH_SIZE)
    )
    states = [
        compute_last_state(weights, encoder, cells.take(batch), traced=False)[0]
        for batch in batches
    ]
    return np.concatenate(states)[np.argsort(by_length)]


def normalized_state(weights: Weights, encoder: str, cells: pa.ListArray) -> np.ndarray:
    """Encode the sequences and normalize the result with the model's saved statistics."""
    mean, variance, scale, shift = (
        weights[f"{encoder}.{name}"] for name in ("mean", "var", "scale", "shift")
    )
    return standardize(encode(weights, encoder, cells), mean, variance) * scale + shift


def compute_head_scores(
    weights: Weights, encoder: str, features: np.ndarray
) -> np.ndarray:
    return linear(weights, f"{encoder}.head_w", f"{encoder}.head_b", features)[0]


def compute_probe_scores(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    """Apply the one or two linear ``probe`` layers, with no activation between them."""
    scores = linear(weights, "probe.w1", "probe.b1", vectors)[0]
    return (
        linear(weights, "probe.w2", "probe.b2", scores)[0]
        if "probe.w2" in weights
        else scores
    )
