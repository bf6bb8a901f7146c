"""Distributed inference with fitted models, one Arrow batch at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column
from trailcast.functions.arrays import array_literal
from trailcast.functions.ranking import top_k_indices, compute_ranks
from trailcast.functions.vectors import to_list_array, to_matrix
from trailcast.models.layers import Weights
from trailcast.models.next_cell import (
    encode,
    compute_head_scores,
    normalized_state,
    compute_probe_scores,
)
from trailcast.operators.examples import SPLITS
from trailcast.operators.normalization import (
    compute_column_moments,
    standardize_vectors,
)
from trailcast.workspace import checkpoint, repartition_if_small

TOP_CELLS = 10

_RANKING_SCHEMA = "true_rank int, top_cells array<int>, top_scores array<double>"
# Each row has one score per grid cell, so Arrow batches are scored in chunks of this many rows.
_SCORING_BATCH_SIZE = 2_048


def embed_cell(model: Weights, encoder: str, cell: ColumnOrName) -> Column:
    """Look up the encoder's input embedding for a cell."""
    embeddings = model[f"{encoder}.emb"]
    dim = embeddings.shape[1]
    return F.slice(
        array_literal(embeddings.ravel().tolist(), "float"),
        as_column(cell) * dim + 1,
        dim,
    )


def encode_history(
    model: Weights, encoder: str, cells: ColumnOrName, normalized: bool = False
) -> Column:
    """Encode an array of cells with the model's ``rec``, ``lstm`` or ``transformer`` encoder."""

    @F.arrow_udf("array<double>")
    def encode_udf(histories: pa.Array) -> pa.Array:
        return to_list_array(
            (normalized_state if normalized else encode)(model, encoder, histories)
        )

    return encode_udf(cells)


def encode_splits(
    examples: DataFrame, model: Weights, encoder: str, normalized: bool = False
) -> DataFrame:
    """Replace ``train_cells`` and ``test_cells`` with their encodings ``train_vec`` and ``test_vec``."""
    vectors = {
        f"{split}_vec": encode_history(model, encoder, f"{split}_cells", normalized)
        for split in SPLITS
    }
    return (
        repartition_if_small(examples)
        .withColumns(vectors)
        .drop(*[f"{split}_cells" for split in SPLITS])
    )


def build_node_features(examples: DataFrame, model: Weights) -> DataFrame:
    """Replace ``<split>_cells`` with ``<split>_features``: the ``rec`` states, standardised per split."""
    states = checkpoint(encode_splits(examples, model, "rec"))
    moments = compute_column_moments(states, [f"{split}_vec" for split in SPLITS])
    features = {
        f"{split}_features": standardize_vectors(
            f"{split}_vec", moments[f"{split}_vec"]
        )
        for split in SPLITS
    }
    return states.withColumns(features).drop(*moments)


def _build_ranking_column(
    score_fn: Callable[..., np.ndarray],
    inputs: list,
    true_cell: ColumnOrName | None,
    count: int,
) -> Column:
    def rank_chunk(labels: pa.Array, *arrays: pa.Array) -> pa.Array:
        scores = score_fn(*arrays)
        top_indices = top_k_indices(scores, count)
        fields = (
            compute_ranks(scores, labels.to_numpy()),
            to_list_array(top_indices),
            to_list_array(np.take_along_axis(scores, top_indices, 1)),
        )
        return pa.StructArray.from_arrays(
            fields, ["true_rank", "top_cells", "top_scores"]
        )

    @F.arrow_udf(_RANKING_SCHEMA)
    def rank_udf(*arrays: pa.Array) -> pa.Array:
        offsets = range(0, len(arrays[0]), _SCORING_BATCH_SIZE)
        return pa.concat_arrays(
            [
                rank_chunk(
                    *[array.slice(offset, _SCORING_BATCH_SIZE) for array in arrays]
                )
                for offset in offsets
            ]
        )

    return rank_udf(F.lit(0) if true_cell is None else true_cell, *inputs)


def rank_cells_for_history(
    model: Weights,
    cells: ColumnOrName,
    true_cell: ColumnOrName | None = None,
    side_features: ColumnOrName | None = None,
    encoder: str = "rec",
    count: int = TOP_CELLS,
) -> Column:
    """Rank all cells for a history and optional side features: ``true_rank``, ``top_cells``, ``top_scores``."""

    def score_histories(histories: pa.Array, *side_arrays: pa.Array) -> np.ndarray:
        features = [
            normalized_state(model, encoder, histories),
            *map(to_matrix, side_arrays),
        ]
        return compute_head_scores(model, encoder, np.hstack(features))

    return _build_ranking_column(
        score_histories,
        [cells] if side_features is None else [cells, side_features],
        true_cell,
        count,
    )


def rank_cells_for_vector(
    model: Weights,
    vectors: ColumnOrName,
    true_cell: ColumnOrName | None = None,
    count: int = TOP_CELLS,
) -> Column:
    """Rank all cells for a vector with the linear ``probe`` layers. The schema matches ``rank_cells_for_history``."""
    return _build_ranking_column(
        lambda batch: compute_probe_scores(model, to_matrix(batch, np.float64)),
        [vectors],
        true_cell,
        count,
    )


def predict_best_cell(
    model: Weights, cells: ColumnOrName, cell_count: int | None = None
) -> Column:
    """Predict the top-scoring cell, among the first ``cell_count`` if given. Return null for a null history."""

    @F.arrow_udf("int")
    def predict_udf(histories: pa.Array) -> pa.Array:
        states = normalized_state(model, "rec", histories.fill_null([]))
        chunks = np.split(
            states, range(_SCORING_BATCH_SIZE, len(states), _SCORING_BATCH_SIZE)
        )
        best_cells = np.concatenate(
            [
                compute_head_scores(model, "rec", chunk)[:, :cell_count].argmax(axis=1)
                for chunk in chunks
            ]
        )
        return pa.array(
            best_cells.astype(np.int32),
            mask=histories.is_null().to_numpy(zero_copy_only=False),
        )

    return predict_udf(cells)


def score_vector_pair(
    model: Weights, left_col: ColumnOrName, right_col: ColumnOrName
) -> Column:
    """Return raw scores for a vector pair: ``dot_score``, and ``linear_score`` from the model's link head."""
    left_weights, right_weights = model["link.w"].reshape(2, -1)
    bias = model["link.b"]

    @F.arrow_udf("dot_score double, linear_score double")
    def score_udf(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        left = to_matrix(left_vectors, np.float64)
        right = to_matrix(right_vectors, np.float64)
        fields = (
            np.einsum("ij,ij->i", left, right),
            left @ left_weights + right @ right_weights + bias,
        )
        return pa.StructArray.from_arrays(fields, ["dot_score", "linear_score"])

    return score_udf(left_col, right_col)
