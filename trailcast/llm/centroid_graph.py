"""The in-memory part of the vector index: balanced centroids and the neighbour graph used to search them.

All vectors are L2-normalised, and distances are cosine distances (one minus cosine similarity).
"""

from dataclasses import dataclass

import numpy as np

_SPLIT_ROUNDS = 4
_REFINING_ROUNDS = 4
# Distance penalty per refinement round for a cluster of twice the mean size, as a fraction of the mean distance.
_SIZE_PENALTY = 0.02
_NEAR_EDGES = 24
_RANDOM_EDGES = 7
_EXPANSION_BATCH_SIZE = 8
# Added to every distance to keep distance ratios finite.
_DISTANCE_FLOOR = 1e-4
_BATCH_ROWS = 256


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _bottom_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, smallest first."""
    indices = np.argpartition(values, min(k, values.shape[1]) - 1, axis=1)[:, :k]
    return np.take_along_axis(
        indices,
        np.take_along_axis(values, indices, 1).argsort(axis=1, kind="stable"),
        1,
    )


def _split_into_batches(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_BATCH_ROWS, len(matrix), _BATCH_ROWS))


def _bisect(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of ``num_clusters`` equal-sized clusters, using bisecting k-means split at a fixed rank."""
    if num_clusters == 1:
        return [vectors.mean(axis=0)]
    split_index = len(vectors) * (num_clusters // 2) // num_clusters
    direction = rng.standard_normal(vectors.shape[1], np.float32)
    for _ in range(_SPLIT_ROUNDS):
        low, high = np.split(vectors[np.argsort(vectors @ direction)], [split_index])
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisect(low, num_clusters // 2, rng) + _bisect(
        high, num_clusters - num_clusters // 2, rng
    )


def _fit_balanced_centroids(
    sample: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids, penalties = normalize_rows(
        np.stack(_bisect(sample, num_clusters, rng))
    ), np.zeros(num_clusters, np.float32)
    for _ in range(_REFINING_ROUNDS):
        nearest = np.concatenate(
            [
                (batch @ centroids.T - penalties).argmax(axis=1)
                for batch in _split_into_batches(sample)
            ]
        )
        mean_distance = 1 - np.einsum("ij,ij", sample, centroids[nearest]) / len(sample)
        penalties += (
            _SIZE_PENALTY
            * mean_distance
            * (
                np.bincount(nearest, minlength=num_clusters)
                * num_clusters
                / len(sample)
                - 1
            )
        )
        np.add.at(centroids, nearest, sample)
        centroids = normalize_rows(centroids)
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Fit centroids and link each to its nearest neighbours, a few random ones and, for connectivity, the next."""
        sample = np.unique(sample, axis=0)
        rng = np.random.default_rng(0)
        num_clusters = min(num_clusters, len(sample))
        centroids = _fit_balanced_centroids(sample, num_clusters, rng)
        nearest = np.concatenate(
            [
                _bottom_k_indices(-batch @ centroids.T, _NEAR_EDGES + 1)
                for batch in _split_into_batches(centroids)
            ]
        )
        successors = np.roll(np.arange(num_clusters), -1)[:, None]
        return cls(
            centroids,
            np.hstack(
                [
                    nearest,
                    rng.integers(num_clusters, size=(num_clusters, _RANDOM_EDGES)),
                    successors,
                ]
            ),
        )

    def assign(
        self, vectors: np.ndarray, max_replicas: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroids and a mask of the posting lists it is assigned to.

        A boundary vector is replicated to lists within ``max_ratio`` times its minimum distance. A centroid is skipped
        if it is closer to an already assigned centroid than to the vector, since the same queries probe both lists.
        """
        distances = 1 + _DISTANCE_FLOOR - vectors @ self.centroids.T
        nearest = _bottom_k_indices(distances, max_replicas)
        distances = np.take_along_axis(distances, nearest, 1)
        candidates = self.centroids[nearest]
        pairwise_distances = (
            1 + _DISTANCE_FLOOR - candidates @ candidates.transpose(0, 2, 1)
        )
        is_assigned = distances <= max_ratio * distances[:, :1]
        for i in range(1, nearest.shape[1]):
            is_assigned[:, i] &= ~(
                is_assigned[:, :i]
                & (pairwise_distances[:, i, :i] < distances[:, i, None])
            ).any(axis=1)
        return nearest, is_assigned

    def search(
        self, query: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest centroids found by beam search and their distance ratios to the closest."""
        visited, expanded = np.zeros((2, len(self.centroids)), bool)
        candidates = np.empty(0, np.intp)
        distances = np.empty(0, np.float32)
        frontier = [0]
        while len(frontier):
            expanded[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            unvisited = neighbours[~visited[neighbours]]
            visited[unvisited] = True
            candidates = np.concatenate([candidates, unvisited])
            distances = np.concatenate(
                [distances, 1 + _DISTANCE_FLOOR - self.centroids[unvisited] @ query]
            )
            best = distances.argsort(kind="stable")[:beam_width]
            candidates = candidates[best]
            distances = distances[best]
            frontier = candidates[~expanded[candidates]][
                : max(_EXPANSION_BATCH_SIZE, beam_width // 4)
            ]
        return candidates, distances / distances[0]
