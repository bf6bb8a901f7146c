"""Per-dimension statistics over an entire DataFrame of vectors."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName
from trailcast.functions.vectors import map_vectors, to_matrix
from trailcast.models.layers import WIDTH, standardize

VectorSource = Callable[[pa.RecordBatch], np.ndarray]


class Moments(NamedTuple):
    mean: np.ndarray
    variance: np.ndarray


def compute_vector_moments(
    df: DataFrame, sources: Mapping[str, VectorSource], width: int = WIDTH
) -> dict[str, Moments]:
    """Compute the mean and population variance of each named vector source in one pass over ``df``.

    A source may compute its vectors on the fly, and they never leave the task: each Arrow batch is reduced to one
    row per dimension, and Spark merges these partial aggregates. An empty DataFrame gives mean 0 and variance 1.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, source in sources.items():
                vectors = source(batch).astype(np.float64, copy=False)
                columns = (
                    [name] * width,
                    np.arange(width),
                    [len(vectors)] * width,
                    vectors.mean(0),
                    vectors.var(0),
                )
                yield pa.record_batch(
                    list(columns), ["source", "dimension", "n", "mean", "variance"]
                )

    batch_stats = df.mapInArrow(
        summarize_batches,
        "source string, dimension bigint, n bigint, mean double, variance double",
    )
    global_stats = batch_stats.groupBy("source", "dimension").agg(
        F.expr("sum(n * mean) / sum(n)"),
        F.expr("sum(n * (variance + mean * mean)) / sum(n)"),
    )
    moments = {name: Moments(np.zeros(width), np.ones(width)) for name in sources}
    for name, dimension, mean, mean_square in global_stats.collect():
        moments[name].mean[dimension] = mean
        moments[name].variance[dimension] = max(mean_square - mean * mean, 0)
    return moments


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Apply ``compute_vector_moments`` to existing vector columns."""

    def make_source(name: str) -> VectorSource:
        return lambda batch: to_matrix(batch[name])

    return compute_vector_moments(
        df.select(*columns), {name: make_source(name) for name in columns}
    )


def standardize_vectors(
    vectors: ColumnOrName,
    moments: Moments,
    scale: np.ndarray | float = 1.0,
    shift: np.ndarray | float = 0.0,
) -> Column:
    return map_vectors(
        vectors, lambda matrix: standardize(matrix, *moments) * scale + shift
    )
