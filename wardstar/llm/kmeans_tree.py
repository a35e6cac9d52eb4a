"""A hierarchical k-means tree over unit vectors, searched best bin first (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

KMEANS_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """A k-means tree rooted at node 0. Leaves have no children; siblings have consecutive ids."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int, seed: int
    ) -> "KMeansTree":
        """Split every cluster of more than ``leaf_size`` vectors, unless they are all identical."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            n_clusters = min(branching, math.ceil(len(vectors) / max(leaf_size, 1)))
            if n_clusters < 2:
                continue
            child_centres = _spherical_kmeans(vectors, n_clusters, rng)
            nearest = (vectors @ child_centres.T).argmax(axis=1)
            if len(nonempty := np.unique(nearest)) > 1:
                children[node] = range(len(centres), len(centres) + len(nonempty))
                stack += zip(
                    children[node],
                    (vectors[nearest == cluster] for cluster in nonempty),
                )
                centres += list(child_centres[nonempty])
                children += [range(0)] * len(nonempty)
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = (
                    vectors[rows] @ self.centres[children.start : children.stop].T
                ).argmax(axis=1)
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, restarting each descent from the nearest unexplored branch."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = -(self.centres[children.start : children.stop] @ query)
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _spherical_kmeans(vectors: np.ndarray, n_clusters: int, rng) -> np.ndarray:
    """Run Lloyd's algorithm with k-means++ seeding, which avoids duplicate initial centres."""
    centres = [rng.choice(vectors)]
    min_distances = np.full(len(vectors), np.inf)
    while len(centres) < n_clusters:
        min_distances = np.minimum(
            min_distances, (1 - vectors @ centres[-1]).round(12).clip(0)
        )
        if not min_distances.any():
            break
        centres.append(rng.choice(vectors, p=min_distances / min_distances.sum()))
    centres = np.array(centres)
    for _ in range(KMEANS_ITERATIONS):
        membership = (vectors @ centres.T).argmax(axis=1) == np.arange(len(centres))[
            :, None
        ]
        centres = unit_vectors(membership @ vectors)
    return centres
