"""Functions for dense vectors, represented as array columns in Spark and NumPy matrices within tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.functions.draws import DeterministicRandom

# The increment and the two multipliers of the SplitMix64 generator.
_SPLIT_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type | None = None
) -> np.ndarray:
    """View a non-empty Arrow array of equal-length lists as a matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    matrix = lists.flatten().to_numpy().reshape(len(lists), -1)
    return matrix.astype(dtype, copy=False) if dtype else matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_matrix(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row losslessly, using byte stream split encoding so sign and exponent bytes compress well."""
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(*matrix.shape, matrix.itemsize)
        .mT
    )
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(planes.ravel())],
    )


def unpack_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize one or more rows produced by ``pack_matrix`` into a matrix."""
    planes = np.frombuffer(b"".join(rows.to_numpy()), np.uint8).reshape(
        len(rows), np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes.swapaxes(0, 1), axis=-1).view(dtype)[..., 0]


def map_vectors(
    vectors: ColumnOrName, transform: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to each Arrow batch of a vector column, in double precision."""

    @F.arrow_udf("array<double>")
    def transform_udf(batch: pa.Array) -> pa.Array:
        return to_list_array(transform(to_matrix(batch, np.float64)))

    return transform_udf(vectors)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vector columns in double precision."""

    @F.arrow_udf("double")
    def dot_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i",
                to_matrix(left_batch),
                to_matrix(right_batch),
                dtype=np.float64,
            )
        )

    return dot_udf(left, right)


def noise_vector(dim: int, rng: DeterministicRandom, *keys: ColumnOrName) -> Column:
    """Generate a vector of ``dim`` independent float32 values, uniform in [0, 1)."""

    @F.arrow_udf("array<float>")
    def noise_udf(seeds: pa.Array) -> pa.Array:
        increment, *multipliers = _SPLIT_MIX
        bits = (
            seeds.to_numpy().view(np.uint64)[:, None]
            + np.arange(1, dim + 1, dtype=np.uint64) * increment
        )
        for shift, multiplier in zip((30, 27), multipliers):
            bits = (bits ^ (bits >> shift)) * multiplier
        return to_list_array((bits >> 40).astype(np.float32) / 2**24)

    return noise_udf(rng.bits(*keys))
