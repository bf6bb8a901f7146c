"""Approximate nearest neighbour search using balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample and broadcast with their proximity graph. Each vector is assigned to the
posting list of its nearest centroid, and boundary vectors are replicated to several lists. A query searches the
graph and probes the lists whose centroid distance is within a given ratio of the nearest one. That ratio is tuned
by measuring recall against brute force on a sample, so poorly clustered data probes more lists instead of losing
recall.
"""

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.draws import DeterministicRandom
from trailcast.functions.numbers import is_finite
from trailcast.llm.centroid_graph import CentroidGraph, normalize_rows
from trailcast.llm.documents import slice_batches
from trailcast.llm.vector_scan import to_scaled_matrix, scan_lists
from trailcast.workspace import materialize, repartition_if_small

log = logging.getLogger(__name__)

MAX_SAMPLE_VALUES = 2**24
TUNING_QUERIES = 400
TARGET_RECALL = 0.97

_SAMPLE_PER_LIST = 32
_MIN_SAMPLE_PER_LIST = 8
_MAX_COPIES = 8
_BOUNDARY_RATIO = 1.25
_MIN_BEAM = 32


class SearchParams(NamedTuple):
    """Beam width for the centroid graph search and the distance ratio used to prune its results."""

    beam: int
    ratio: float


def filter_valid_vectors(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector without nulls, of dimension ``dim`` if given."""
    is_valid = F.forall("embedding", lambda value: is_finite(value)) & F.exists(
        "embedding", lambda x: x != 0
    )
    valid_vectors = (
        vectors.select(F.col("vec_id").cast("bigint"), "embedding")
        .dropna()
        .filter(is_valid)
    )
    return (
        valid_vectors
        if dim is None
        else valid_vectors.filter(F.size("embedding") == dim)
    )


def _sample_rows(
    vectors: DataFrame, row_count: int, sample_size: int, stream_name: str
) -> DataFrame:
    """Sample at most ``sample_size`` rows. Pre-filtering means few rows per task reach the sort and limit."""
    random_value = DeterministicRandom(stream_name, 0).uniform("vec_id")
    return (
        vectors.filter(random_value < 2 * sample_size / row_count)
        .orderBy(random_value)
        .limit(sample_size)
    )


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours by blockwise brute force. Vectors must be valid and of equal dimension."""
    single_list = F.array(F.lit(0))
    return scan_lists(
        queries.withColumn("lists", single_list),
        vectors.withColumn("lists", single_list),
        k,
    )


@dataclass(frozen=True)
class VectorIndex:
    """The centroid graph, the indexed rows with their posting ``lists``, and each list's primary assignment count."""

    graph: CentroidGraph
    rows: DataFrame
    home_counts: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, max_sample_values: int = MAX_SAMPLE_VALUES
    ) -> "VectorIndex | None":
        """Index all valid vectors of the most common dimension, or return None if there are none.

        Fits ``2 * sqrt(row_count)`` centroids on a sample of at most ``max_sample_values`` scalar values. That
        limit also caps the number of centroids.
        """
        dim_counts = (
            filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("width"))
            .count()
        )
        most_common = dim_counts.orderBy(F.desc("count"), "width").first()
        if most_common is None:
            return None
        dim, row_count = most_common
        valid_vectors = filter_valid_vectors(vectors, dim)
        max_sample = max(max_sample_values // dim, _MIN_SAMPLE_PER_LIST)
        list_count = min(
            math.ceil(2 * math.sqrt(row_count)), max_sample // _MIN_SAMPLE_PER_LIST
        )
        sample = _sample_rows(
            valid_vectors,
            row_count,
            min(list_count * _SAMPLE_PER_LIST, max_sample),
            "centroids",
        ).toArrow()
        graph = CentroidGraph.fit(
            normalize_rows(to_scaled_matrix(sample["embedding"])), list_count
        )
        graph_broadcast = vectors.sparkSession.sparkContext.broadcast(
            (graph.centroids, graph.edges)
        )

        @F.arrow_udf("array<int>")
        def assign_lists(embeddings: pa.Array) -> pa.Array:
            lists = []
            graph = CentroidGraph(*graph_broadcast.value)
            for batch in slice_batches([embeddings]):
                nearest, is_assigned = graph.assign(
                    normalize_rows(to_scaled_matrix(batch)),
                    _MAX_COPIES,
                    _BOUNDARY_RATIO,
                )
                offsets = np.append(0, is_assigned.sum(axis=1).cumsum())
                lists.append(
                    pa.ListArray.from_arrays(
                        offsets, nearest[is_assigned].astype(np.int32)
                    )
                )
            return pa.concat_arrays(lists)

        indexed = materialize(
            repartition_if_small(valid_vectors, "vec_id").withColumn(
                "lists", assign_lists("embedding")
            )
        )
        primary_counts = dict(indexed.groupBy(F.col("lists")[0]).count().collect())
        return cls(
            graph,
            indexed,
            np.array(
                [
                    primary_counts.get(list_id, 0)
                    for list_id in range(len(graph.centroids))
                ]
            ),
        )

    def tune(
        self, k: int, recall: float = TARGET_RECALL, sample_size: int = TUNING_QUERIES
    ) -> SearchParams:
        """Find the smallest search parameters that reach the target ``recall`` on ``sample_size`` random rows."""
        sample = materialize(
            _sample_rows(self.rows, int(self.home_counts.sum()), sample_size, "tuning")
        )
        ground_truth = F.broadcast(
            exact_neighbours(sample, self.rows, k).select("query_id", "vec_id")
        )
        neighbour_lists = (
            self.rows.join(ground_truth, "vec_id")
            .dropDuplicates(["query_id", "vec_id"])
            .select("query_id", "lists")
        )
        neighbour_lists, query_table = neighbour_lists.collect(), sample.toArrow()
        queries = dict(
            zip(
                query_table["vec_id"].to_pylist(),
                normalize_rows(to_scaled_matrix(query_table["embedding"])),
            )
        )
        beam = max(_MIN_BEAM, 4 * k)
        while neighbour_lists:
            ratios_by_query = {
                query_id: dict(zip(*self.graph.search(query, beam)))
                for query_id, query in queries.items()
            }
            required_ratios = np.array(
                [
                    min(
                        ratios_by_query[query_id].get(list_id, math.inf)
                        for list_id in lists
                    )
                    for query_id, lists in neighbour_lists
                ]
            )
            if np.isfinite(required_ratios).mean() >= (1 + recall) / 2 or beam >= len(
                self.home_counts
            ):
                params = SearchParams(
                    beam, float(np.quantile(required_ratios, recall, method="higher"))
                )
                log.info(
                    "%s has a recall of %.3f against brute force",
                    params,
                    (required_ratios <= params.ratio).mean(),
                )
                return params
            beam *= 2
        return SearchParams(beam, math.inf)

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return each valid query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id``, exact cosine ``score``."""
        graph_broadcast = queries.sparkSession.sparkContext.broadcast(
            (self.graph.centroids, self.graph.edges, self.home_counts)
        )

        @F.arrow_udf("array<int>")
        def select_probe_lists(embeddings: pa.Array) -> pa.Array:
            centroids, edges, primary_counts = graph_broadcast.value
            graph, lists = CentroidGraph(centroids, edges), []
            for query in normalize_rows(to_scaled_matrix(embeddings)):
                list_ids, ratios = graph.search(query, params.beam)
                needs_more_candidates = (
                    primary_counts[list_ids].cumsum() - primary_counts[list_ids] <= k
                )
                lists.append(
                    list_ids[(ratios <= params.ratio) | needs_more_candidates].astype(
                        np.int32
                    )
                )
            return pa.array(lists, pa.list_(pa.int32()))

        valid_queries = filter_valid_vectors(queries, self.graph.centroids.shape[1])
        probes = materialize(
            repartition_if_small(valid_queries, "vec_id").withColumn(
                "lists", select_probe_lists("embedding")
            )
        )
        return scan_lists(probes, self.rows, k)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Index ``vectors`` and find each query's ``k`` nearest neighbours by cosine similarity, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties are broken by the smaller id, and
    all candidates are returned if there are fewer than ``k``. Rows are skipped if the id or vector is null, or if
    the vector is zero, non-finite or not of the most common dimension. Duplicate rows count once. Rows that share
    only an id are separate candidates, but as queries they share one result set.
    """
    index = VectorIndex.build(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score double"
        )
    return index.search(queries, k, index.tune(k, recall))
