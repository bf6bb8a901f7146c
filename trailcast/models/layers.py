"""Dense layers and losses.

A layer returns its output and a ``backward`` function, which takes the gradient of that output, accumulates the
gradients of the layer's weights in ``grads`` and returns the gradient of its input.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
LayerOutput = tuple[np.ndarray, Callable]

WIDTH = 128
VARIANCE_FLOOR = 1e-5


def uniform(rng: np.random.Generator, bound: float, *shape: int) -> np.ndarray:
    return rng.uniform(-bound, bound, shape).astype(np.float32)


def glorot_uniform(rng: np.random.Generator, rows: int, columns: int) -> np.ndarray:
    """Return a weight matrix with Glorot (Xavier) uniform initialization."""
    return uniform(rng, np.sqrt(6 / (rows + columns)), rows, columns)


def constant_vector(length: int, value: float = 0.0) -> np.ndarray:
    return np.full(length, value, np.float32)


def to_double_precision(weights: Weights) -> Weights:
    """Cast weights to float64 so that results, once cast back to float32, do not depend on how rows were batched."""
    return {name: tensor.astype(np.float64) for name, tensor in weights.items()}


def chain(x, *layers: Callable[..., LayerOutput]) -> LayerOutput:
    backward_fns = []
    for layer in layers:
        x, layer_backward = layer(x)
        backward_fns.append(layer_backward)

    def backward(gradient, grads):
        for layer_backward in reversed(backward_fns):
            gradient = layer_backward(gradient, grads)
        return gradient

    return x, backward


def linear(weights: Weights, matrix: str, bias: str, x: np.ndarray) -> LayerOutput:
    def backward(gradient, grads):
        grads[matrix] += gradient.T @ x
        grads[bias] += gradient.sum(axis=0)
        return gradient @ weights[matrix]

    output = x @ weights[matrix].T
    output += weights[bias]
    return output, backward


def standardize(x: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    return (x - mean) / np.sqrt(variance + VARIANCE_FLOOR)


def normalize(weights: Weights, prefix: str, axis: int, x: np.ndarray) -> LayerOutput:
    """Apply batch normalization (axis 0) or layer normalization (axis 1)."""
    x_hat = x - x.mean(axis, keepdims=True)
    std = np.sqrt(np.square(x_hat).mean(axis, keepdims=True) + VARIANCE_FLOOR)
    x_hat /= std

    def backward(gradient, grads):
        scaled_grad = gradient * weights[f"{prefix}scale"]
        product = gradient * x_hat
        grads[f"{prefix}scale"] += product.sum(axis=0)
        grads[f"{prefix}shift"] += gradient.sum(axis=0)
        projection = np.multiply(scaled_grad, x_hat, out=product).mean(
            axis, keepdims=True
        )
        scaled_grad -= scaled_grad.mean(axis, keepdims=True)
        scaled_grad -= np.multiply(x_hat, projection, out=product)
        return np.divide(scaled_grad, std, out=scaled_grad)

    output = x_hat * weights[f"{prefix}scale"]
    output += weights[f"{prefix}shift"]
    return output, backward


def scale_by(factors: np.ndarray, x: np.ndarray) -> LayerOutput:
    return x * factors, lambda gradient, grads: gradient * factors


def take_rows(mask: np.ndarray, x: np.ndarray) -> LayerOutput:
    return x if mask.all() else x[mask], lambda gradient, grads: put_rows(
        mask, gradient
    )[0]


def put_rows(mask: np.ndarray, x: np.ndarray) -> LayerOutput:
    """Scatter the rows of ``x`` into a zero matrix at the positions where ``mask`` is true."""
    output = x
    if not mask.all():
        output = np.zeros((len(mask), x.shape[1]), x.dtype)
        output[mask] = x
    return output, lambda gradient, grads: gradient[mask]


def leaky_relu_factors(x: np.ndarray, slope: np.ndarray | float) -> np.ndarray:
    """Return 1 where ``x`` is positive and ``slope`` elsewhere."""
    return (x > 0).astype(x.dtype) * (1 - slope) + slope


def relu(x: np.ndarray) -> LayerOutput:
    return scale_by(x > 0, x)


def prelu(weights: Weights, slope_key: str, x: np.ndarray) -> LayerOutput:
    factors = leaky_relu_factors(x, weights[slope_key])

    def backward(gradient, grads):
        grads[slope_key] += (gradient * np.minimum(x, 0)).sum(axis=0)
        return gradient * factors

    return x * factors, backward


def dropout(rng: np.random.Generator, probability: float, x: np.ndarray) -> LayerOutput:
    keep_mask = rng.random(x.shape, np.float32) >= probability
    return scale_by(keep_mask.astype(x.dtype) / (1 - probability), x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax_loss(
    logits: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax cross-entropy of each row and its gradient."""
    rows = np.arange(len(labels))
    shifted = logits - logits.max(axis=1, keepdims=True)
    gradient = np.exp(shifted)
    exp_sums = gradient.sum(axis=1)
    gradient /= exp_sums[:, None]
    gradient[rows, labels] -= 1
    return np.log(exp_sums) - shifted[rows, labels], gradient


def logistic_loss(
    logits: np.ndarray, labels: np.ndarray | bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binary cross-entropy of each logit against a boolean label, and its gradient."""
    return np.logaddexp(0, logits) - labels * logits, sigmoid(logits) - labels


def _stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, downcasting first: NumPy sorts up to 16 bits in linear time."""
    return np.argsort(
        numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable"
    )


class ScatterAdd:
    """Sum rows grouped by index, several times faster than ``np.add.at``.

    Groups are sorted by descending size, so the k-th rows of all groups are added as one contiguous block. The few
    heavily skewed groups, such as those of a popular cell or a high-degree node, are summed individually instead.
    ``rows`` maps each entry of ``index`` to its input row, if they are not in the same order.
    """

    def __init__(self, index: np.ndarray, size: int, rows: np.ndarray | None = None):
        counts, by_group = np.bincount(index, minlength=size), _stable_argsort(index)
        by_group = by_group if rows is None else rows[by_group]
        largest_first = _stable_argsort(counts.max(initial=0) - counts)
        starts, counts = (np.cumsum(counts) - counts)[largest_first], np.append(
            counts[largest_first], 0
        )
        large_count = np.argmin(np.arange(len(counts)) + counts)
        widths = np.searchsorted(-counts, -np.arange(counts[large_count]))
        self._large = [
            by_group[start : start + count]
            for start, count in zip(starts[:large_count], counts)
        ]
        self._waves = [
            by_group[starts[large_count:width] + k] for k, width in enumerate(widths)
        ]
        self._places = _stable_argsort(largest_first)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(self._places), values.shape[1]), values.dtype)
        for group_sum, rows in zip(sums, self._large):
            values.take(rows, axis=0).sum(axis=0, out=group_sum)
        small_group_sums = sums[len(self._large) :]
        for rows in self._waves:
            small_group_sums[: len(rows)] += values.take(rows, axis=0)
        return sums.take(self._places, axis=0)
