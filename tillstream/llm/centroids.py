"""The in-memory part of the vector index: balanced centroids and their nearest-neighbour graph.

All vectors are unit length, and distances are squared Euclidean: 2 - 2 cos.
"""

from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 5
_REFINING_STEPS = 6
_MAX_IMBALANCE = 3
_GRAPH_DEGREE = 16
_NUM_ENTRY_POINTS = 8
_BEAM_WIDTH = 8
_CHUNK_ROWS = 1024
# Distances are clamped to this minimum so that their ratios stay finite.
_MIN_DISTANCE = 1e-6


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph with one centroid per posting list."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> "CentroidGraph":
        points = np.unique(sample.astype(np.float32), axis=0)
        centroids = _refine_centroids(
            points, np.array(_bisect_balanced(points, min(num_lists, len(points))))
        )
        count = len(centroids)
        nearest = [
            np.argsort(_distances(chunk, centroids), axis=1, kind="stable")[
                :, 1 : _GRAPH_DEGREE + 1
            ]
            for chunk in _split_into_chunks(centroids)
        ]
        # A ring through all centroids keeps the graph connected regardless of how they cluster.
        ring = (np.arange(count) + 1) % count
        return cls(centroids, np.column_stack([np.concatenate(nearest), ring]))

    def closure(self, vectors: np.ndarray, replicas: int, slack: float) -> np.ndarray:
        """Assign each vector to at most ``replicas`` posting lists, padding the result with -1.

        A vector is assigned to its nearest list and replicated to those within ``1 + slack`` times
        that distance. A list is skipped if its centroid is closer to an already selected centroid
        than to the vector, since queries tend to probe both lists.
        """
        assignments = []
        for chunk in _split_into_chunks(vectors):
            distances = _distances(chunk, self.centroids)
            distances[
                distances > (1 + slack) * distances.min(axis=1, keepdims=True)
            ] = np.inf
            list_ids, row_indices = [], np.arange(len(chunk))
            for _ in range(replicas):
                nearest = distances.argmin(axis=1)
                list_ids.append(
                    np.where(np.isfinite(distances[row_indices, nearest]), nearest, -1)
                )
                distances[
                    _distances(self.centroids[nearest], self.centroids) < distances
                ] = np.inf
                distances[row_indices, nearest] = np.inf
            assignments.append(np.column_stack(list_ids))
        return np.concatenate(assignments)

    def select(
        self, query: np.ndarray, ratio: float, has_enough_candidates: np.ndarray
    ) -> np.ndarray:
        """Search the graph for posting lists within ``ratio`` times the nearest list's distance.

        The search expands every centroid within the radius or the beam. The radius always includes
        a list flagged in ``has_enough_candidates``, so that a query finds enough candidates.
        """
        count = len(self.centroids)
        query = query.astype(np.float32)
        distances = np.full(count, np.inf, np.float32)
        expanded = np.zeros(count, bool)
        to_visit = np.arange(0, count, count // _NUM_ENTRY_POINTS + 1)
        while len(to_visit):
            distances[to_visit] = _distances(query, self.centroids[to_visit])
            radius = max(
                ratio * distances.min(),
                distances[has_enough_candidates].min(initial=np.inf),
            )
            beam_cutoff = np.partition(distances, min(_BEAM_WIDTH, count - 1))[
                min(_BEAM_WIDTH, count - 1)
            ]
            frontier = (
                np.isfinite(distances)
                & (distances <= max(radius, beam_cutoff))
                & ~expanded
            )
            expanded |= frontier
            is_neighbour = (
                np.bincount(self.neighbours[frontier].ravel(), minlength=count) > 0
            )
            to_visit = np.flatnonzero(is_neighbour & np.isinf(distances))
        return np.flatnonzero(distances <= radius)

    def ratios(self, queries: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the minimum ratio each query needs to probe a list in its row of ``list_ids``."""
        distances = _distances(queries.astype(np.float32), self.centroids)
        list_distances = np.where(
            list_ids >= 0, np.take_along_axis(distances, list_ids, axis=1), np.inf
        )
        return list_distances.min(axis=1) / distances.min(axis=1)


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * (vectors @ centroids.T), _MIN_DISTANCE)


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float32), len(vectors) // _CHUNK_ROWS + 1)


def _normalized_mean(points: np.ndarray) -> np.ndarray:
    total = points.sum(axis=0)
    return total / norm if (norm := np.linalg.norm(total)) > 0 else points[0]


def _bisect_balanced(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Return the centroids of ``num_clusters`` equal-sized clusters, using bisecting k-means."""
    if num_clusters == 1:
        return [_normalized_mean(points)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    axis = points[-1] - points[0]
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(points @ axis, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        axis = _normalized_mean(right) - _normalized_mean(left)
    return _bisect_balanced(left, num_clusters // 2) + _bisect_balanced(
        right, num_clusters - num_clusters // 2
    )


def _refine_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run k-means, reusing undersized clusters' centroids to split oversized ones at each step."""
    for _ in range(_REFINING_STEPS):
        labels = np.concatenate(
            [
                (chunk @ centroids.T).argmax(axis=1)
                for chunk in _split_into_chunks(points)
            ]
        )
        sizes = np.bincount(labels, minlength=len(centroids))
        groups = np.split(
            points[np.argsort(labels, kind="stable")], np.cumsum(sizes)[:-1]
        )
        centroids = np.array(
            [_normalized_mean(g) if len(g) else c for g, c in zip(groups, centroids)]
        )
        order = np.argsort(sizes, kind="stable")
        for undersized, oversized in zip(order, order[::-1]):
            if sizes[oversized] < _MAX_IMBALANCE * sizes[undersized] + 2:
                break
            centroids[[undersized, oversized]] = _bisect_balanced(groups[oversized], 2)
    return centroids
