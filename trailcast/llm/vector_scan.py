"""Exact cosine similarity search over posting lists, computed in tiles of bounded size.

In addition to ``vec_id`` and ``embedding``, the vector tables here have a ``lists`` column: the ids of the posting
lists that a row belongs to or that a query probes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions.arrays import array_literal
from trailcast.functions.vectors import to_matrix
from trailcast.session import Setting

# Approximate limit on both the number of queries and the number of posting list rows in a tile.
TILE_VECTORS = Setting("spark.trailcast.tileVectors", 8_192)

_QUERY_BATCH_SIZE = 256
_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each by a power of two to avoid overflow or underflow in squares."""
    matrix = to_matrix(vectors, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest rows per query. Identical vectors share a score, so ties go to the smaller id."""
    rows = rows.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vecs = to_scaled_matrix(queries["embedding"])
    row_vecs = to_scaled_matrix(rows["embedding"])
    query_norms = np.linalg.norm(query_vecs, axis=1)
    row_norms = np.linalg.norm(row_vecs, axis=1)
    _, unique_idx, inverse = np.unique(
        row_vecs.view(f"V{row_vecs[0].nbytes}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    unit_vecs = (row_vecs[unique_idx] / row_norms[unique_idx, None]).T
    results = []
    for start in range(0, len(query_vecs), _QUERY_BATCH_SIZE):
        batch = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(query_vecs)))
        similarity = np.where(
            query_ids[batch, None] == row_ids,
            -np.inf,
            (query_vecs[batch] @ unit_vecs).take(inverse, axis=1),
        )
        for _ in range(min(k, len(row_vecs))):
            best_idx = similarity.argmax(axis=1)
            has_candidate = similarity[batch - start, best_idx] > -np.inf
            similarity[row_ids[best_idx, None] == row_ids] = -np.inf
            query = batch[has_candidate]
            row = best_idx[has_candidate]
            scores = (query_vecs[query] * row_vecs[row]).sum(axis=1) / (
                query_norms[query] * row_norms[row]
            )
            results.append(
                pa.table(
                    {
                        "query_id": query_ids[query],
                        "vec_id": row_ids[row],
                        "score": scores,
                    }
                )
            )
    return pa.concat_tables(results)


def _tile_counts(df: DataFrame) -> Column:
    """Return the number of tiles to split the rows of each ``list_no`` into."""
    tile_size = TILE_VECTORS.get(df.sparkSession)
    counts = dict(df.groupBy("list_no").agg(F.ceil(F.count("*") / tile_size)).collect())
    return F.get(
        array_literal(map(counts.get, range(max(counts, default=-1) + 1)), "int"),
        "list_no",
    )


def _assign_tiles(
    df: DataFrame,
    salt_col: str,
    salt_count: Column,
    replica_col: str,
    replica_count: Column,
) -> DataFrame:
    salted = df.withColumn(salt_col, F.pmod(F.hash("vec_id"), salt_count))
    return salted.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), replica_count - 1))
    )


def scan_lists(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its posting lists, excluding its own id.

    The result has ``query_id``, ``rank``, ``vec_id`` and ``score``. Each list's rows are split into pages and its
    queries into blocks, which spreads a hot list across many tasks.
    """

    def search_tile(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
        if tile_queries.num_rows and tile_rows.num_rows:
            return _top_k_in_tile(tile_queries, tile_rows, k)
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()

    queries, rows = (
        df.select("vec_id", "embedding", F.explode("lists").alias("list_no"))
        for df in (queries, rows)
    )
    blocks = _tile_counts(queries)
    pages = _tile_counts(rows)
    tile_keys = ("list_no", "block", "page")
    query_tiles = _assign_tiles(queries, "block", blocks, "page", pages)
    row_tiles = _assign_tiles(rows, "page", pages, "block", blocks)
    candidates = (
        query_tiles.groupBy(*tile_keys)
        .cogroup(row_tiles.groupBy(*tile_keys))
        .applyInArrow(search_tile, _NEIGHBOURS_SCHEMA)
    )
    # Applying dense_rank before deduplication lets each task prune to its local top k.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
