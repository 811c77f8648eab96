"""The in-memory part of the vector index: balanced centroids and a graph for nearest-centroid search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_GRAPH_DEGREE = 24
_BISECTION_STEPS = 5
_REFINEMENT_STEPS = 3
# Maximum number of distances held in memory at once.
_MAX_BLOCK_ELEMENTS = 1 << 21


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norm_sums = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * points @ centroids.T, 0)


def _split_into_blocks(points: np.ndarray, width: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * width // _MAX_BLOCK_ELEMENTS + 1)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's ``k`` nearest centroids and their squared distances by brute force, nearest first."""
    k = min(k, len(centroids))
    block_results = []
    for block in _split_into_blocks(points, len(centroids)):
        distances = _squared_distances(block, centroids)
        nearest = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argpartition(k - 1)[:, :k]
        )
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(distances, nearest, 1).argsort(), 1
        )
        block_results.append((nearest, np.take_along_axis(distances, nearest, 1)))
    return tuple(map(np.vstack, zip(*block_results)))


def _bisect(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the means of ``num_clusters`` equal-sized clusters, using bisecting k-means with balanced splits."""
    if num_clusters == 1:
        yield points.mean(axis=0)
        return
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_BISECTION_STEPS):
        low, high = np.split(
            points[np.argsort(points @ direction)],
            [len(points) * (num_clusters // 2) // num_clusters],
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    yield from _bisect(low, num_clusters // 2, rng)
    yield from _bisect(high, num_clusters - num_clusters // 2, rng)


def balanced_centroids(sample: np.ndarray, num_lists: int, seed: int) -> np.ndarray:
    """Fit up to ``num_lists`` centroids whose clusters are non-empty and have similar numbers of distinct points."""
    points = np.unique(sample, axis=0)
    centroids = np.array(
        list(_bisect(points, min(num_lists, len(points)), np.random.default_rng(seed)))
    )
    for _ in range(_REFINEMENT_STEPS):
        assignments = nearest_centroids(points, centroids, 1)[0].ravel()
        order = np.argsort(assignments, kind="stable")
        _, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids = (np.add.reduceat(points[order], starts) / sizes[:, None]).astype(
            np.float32
        )
    return centroids[np.unique(nearest_centroids(points, centroids, 1)[0])]


class CentroidGraph(NamedTuple):
    """Nearest-neighbour graph of centroids. Each also links to the next by index, keeping the graph connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        links, _ = nearest_centroids(centroids, centroids, _GRAPH_DEGREE)
        successors = np.roll(np.arange(len(centroids)), -1)
        # A centroid's first link is a self-loop, so that slot can be reused for its successor.
        links[:, 0] = np.where(
            (links == successors[:, None]).any(axis=1), links[:, 0], successors
        )
        return cls(centroids, links)

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Approximate ``nearest_centroids`` with a best-first search that keeps the ``beam`` nearest candidates."""
        beam = min(beam, len(self.centroids))
        width = max(len(self.centroids), self.centroids.shape[1] * _GRAPH_DEGREE)
        return tuple(
            map(
                np.vstack,
                zip(
                    *(
                        self._walk(block, beam)
                        for block in _split_into_blocks(points, width)
                    )
                ),
            )
        )

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))
        entry_nodes = np.arange(beam) * len(self.centroids) // beam
        candidates, distances = np.tile(
            entry_nodes, (len(points), 1)
        ), _squared_distances(points, self.centroids[entry_nodes])
        is_open = np.ones(candidates.shape, bool)
        is_visited = np.zeros((len(points), len(self.centroids)), bool)
        is_visited[:, entry_nodes] = True
        while is_open.any():
            closest = np.where(is_open, distances, np.inf).argmin(axis=1)
            is_open[rows, closest] = False
            neighbours = self.links[candidates[rows, closest]]
            is_new = ~is_visited[rows[:, None], neighbours]
            is_visited[rows[:, None], neighbours] = True
            deltas = self.centroids[neighbours[is_new]] - points[np.nonzero(is_new)[0]]
            neighbour_distances = np.full(neighbours.shape, np.inf, np.float32)
            neighbour_distances[is_new] = np.einsum("ij,ij->i", deltas, deltas)
            top_indices = np.hstack([distances, neighbour_distances]).argsort(
                kind="stable"
            )[:, :beam]
            candidates, distances, is_open = (
                np.take_along_axis(np.hstack(pair), top_indices, 1)
                for pair in (
                    (candidates, neighbours),
                    (distances, neighbour_distances),
                    (is_open, is_new),
                )
            )
        return candidates, distances
