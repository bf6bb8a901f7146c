"""Ranking functions and per-row metrics for score arrays.

Each array holds one score per cell, indexed from cell 0. Cells are ranked by descending score, with ties broken by
the lower cell ID. Spark interprets higher-order functions element by element, so per-score work uses Arrow UDFs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column
from trailcast.functions.numbers import is_finite
from trailcast.functions.vectors import to_list_array, to_matrix
from trailcast.models.layers import softmax_loss

# SQL expression for each metric's gain when the true cell is at ``true_rank``. The gain is 0 beyond the cutoff.
METRICS = {"hits": "1D", "map": "1D / true_rank", "ndcg": "1D / log2(true_rank + 1)"}
CUTOFFS = (1, 5, 10, 20, 50, 100)


def all_finite(scores: ColumnOrName) -> Column:
    return is_finite(F.array_max(scores)) & is_finite(F.array_min(scores))


def compute_ranks(scores: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the 1-based rank of each row's target cell by counting the cells ranked above it."""
    target_scores = np.take_along_axis(scores, cells[:, None], axis=1)
    ranks_higher = (scores > target_scores) | (
        (scores == target_scores) & (np.arange(scores.shape[1]) < cells[:, None])
    )
    return ranks_higher.sum(axis=1, dtype=np.int32) + 1


def cell_rank(scores: ColumnOrName, cell: ColumnOrName) -> Column:
    """Return the rank of ``cell`` in an array of finite scores."""

    @F.arrow_udf("int")
    def rank_udf(score_batch: pa.Array, cells: pa.Array) -> pa.Array:
        return pa.array(compute_ranks(to_matrix(score_batch), cells.to_numpy()))

    return rank_udf(scores, cell)


def best_cell(scores: ColumnOrName) -> Column:
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores. Only scores at or above the k-th largest are sorted."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    rows, cells = np.nonzero(scores >= threshold)
    ranked = cells[np.lexsort((-scores[rows, cells], rows))]
    row_offsets = np.searchsorted(rows, np.arange(len(scores)))
    return ranked[row_offsets[:, None] + np.arange(k)].astype(np.int32)


def top_cells(scores: ColumnOrName, k: int) -> Column:
    """Return the top ``k`` cells from an array of finite scores, in rank order."""

    @F.arrow_udf("array<int>")
    def top_k_udf(score_batch: pa.Array) -> pa.Array:
        return to_list_array(top_k_indices(to_matrix(score_batch), k))

    return top_k_udf(scores)


def cross_entropy(scores: ColumnOrName, cell: ColumnOrName) -> Column:
    """Compute softmax cross-entropy for the target ``cell``. The maximum score is subtracted to avoid overflow."""

    @F.arrow_udf("double")
    def loss_udf(score_batch: pa.Array, cells: pa.Array) -> pa.Array:
        return pa.array(
            softmax_loss(to_matrix(score_batch, np.float64), cells.to_numpy())[0]
        )

    return loss_udf(scores, cell)


def hit_ranks(ranked: ColumnOrName, relevant: ColumnOrName) -> Column:
    """Return the first rank of each ``relevant`` cell found in ``ranked``, ascending. ``relevant`` must be distinct."""
    return F.sort_array(
        F.array_remove(
            F.transform(relevant, lambda cell: F.array_position(ranked, cell)), 0
        )
    )


def average_precision_at(
    hits: ColumnOrName, relevant_count: ColumnOrName, k: ColumnOrName
) -> Column:
    """Compute AP@k: the sum of the precision at each hit up to rank ``k``, divided by ``min(relevant_count, k)``.

    Return 0 if the denominator is 0.
    """
    top_k_hits = F.filter(hits, lambda rank: rank <= as_column(k))
    precisions = F.transform(top_k_hits, lambda rank, index: (index + 1) / rank)
    total = F.aggregate(precisions, F.lit(0.0), lambda acc, precision: acc + precision)
    return F.coalesce(F.try_divide(total, F.least(relevant_count, k)), F.lit(0.0))
