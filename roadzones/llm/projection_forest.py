"""A forest of random-projection spill trees for unit vectors.

Each node splits its vectors by a random hyperplane through the origin, and those close to the plane go
to both children (Liu et al., "An investigation of practical approximate nearest neighbor algorithms", 2004;
Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search", 2013). Median splits
would break up every large cluster of near duplicates. With planes through the origin, the probability of
separating a pair depends only on its angle.

A node's plane is selected by hashing its id, so trees of any depth need no storage. Nodes that receive
enough sample vectors use the most balanced of a few candidate planes.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from statistics import NormalDist

import numpy as np

from roadzones.llm import arrays

LEAF_SIZE = 256
MIN_TREES = 8
TARGET_RECALL = 0.99

# Half-width of the spill band, whose vectors go to both children, in standard deviations of a projection.
SPILL = 0.1

_NUM_PLANES = 512
_SPLIT_ATTEMPTS = 4
_MIN_FIT_SAMPLES = 32


def _plane_index(nodes: np.ndarray, attempt: np.ndarray | int) -> np.ndarray:
    return (arrays.mix64(nodes * _SPLIT_ATTEMPTS + attempt) % _NUM_PLANES).astype(
        np.int64
    )


def _separation_probability(cosine: float, spill: float) -> float:
    """Estimate the probability that one split separates two vectors with this cosine similarity, despite the spill."""
    normal = NormalDist()
    distance = math.sqrt(max(2 - 2 * cosine, 1e-12))
    z = 2 * spill / distance
    return min(0.5, 2 * distance * normal.pdf(0) * (normal.pdf(z) - z * normal.cdf(-z)))


@dataclass(frozen=True)
class Forest:
    """Random-projection forest. Root ids start at ``trees``, and the children of node n are 2n and 2n + 1."""

    planes: np.ndarray
    trees: int
    depth: int
    spill: float
    fitted_nodes: np.ndarray
    fitted_attempts: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        cosine: float,
        leaf_size: int = LEAF_SIZE,
        spill: float = SPILL,
    ) -> "Forest":
        """Fit a forest with about ``leaf_size`` vectors per leaf and ``TARGET_RECALL`` for pairs at ``cosine``."""
        depth = math.ceil(
            math.log(max(1, n_vectors / leaf_size), 1 / NormalDist().cdf(spill))
        )
        miss_probability = max(
            1 - (1 - _separation_probability(cosine, spill)) ** depth, 1e-9
        )
        n_trees = (
            max(MIN_TREES, math.ceil(math.log(1 - TARGET_RECALL, miss_probability)))
            if depth
            else 1
        )
        planes = np.random.default_rng(0).normal(size=(sample.shape[1], _NUM_PLANES))
        forest = cls(
            planes, n_trees, depth, spill, np.zeros(1, np.int64), np.zeros(1, np.int64)
        )

        projected = sample @ planes
        rows, nodes = forest._roots(len(sample))
        for _ in range(depth):
            unique_nodes, node_idx, counts = np.unique(
                nodes, return_inverse=True, return_counts=True
            )
            margins = [
                projected[rows, _plane_index(nodes, attempt)]
                for attempt in range(_SPLIT_ATTEMPTS)
            ]
            costs = [
                np.bincount(node_idx, m < spill) ** 2
                + np.bincount(node_idx, m >= -spill) ** 2
                for m in margins
            ]
            can_fit = counts >= _MIN_FIT_SAMPLES
            forest = replace(
                forest,
                fitted_nodes=np.append(forest.fitted_nodes, unique_nodes[can_fit]),
                fitted_attempts=np.append(
                    forest.fitted_attempts, np.argmin(costs, axis=0)[can_fit]
                ),
            )
            rows, nodes = forest._split(
                projected, rows[can_fit[node_idx]], nodes[can_fit[node_idx]]
            )
        return forest

    def _roots(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(count), self.trees), np.tile(
            np.arange(self.trees, 2 * self.trees), count
        )

    def _split(
        self, projected: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        idx = np.searchsorted(self.fitted_nodes, nodes, "right") - 1
        margins = projected[
            rows,
            _plane_index(
                nodes, self.fitted_attempts[idx] * (self.fitted_nodes[idx] == nodes)
            ),
        ]
        left = margins < self.spill
        right = margins >= -self.spill
        return np.concatenate([rows[left], rows[right]]), np.concatenate(
            [2 * nodes[left], 2 * nodes[right] + 1]
        )

    @property
    def all_leaves(self) -> range:
        return range(self.trees << self.depth, 2 * self.trees << self.depth)

    def waves(self, sample: np.ndarray, leaves_per_vector: float) -> list[range]:
        """Partition the leaf ids into ranges, each with about ``leaves_per_vector`` assignments per sample vector."""
        leaf_ids = np.sort(self.leaves(sample, self.all_leaves)[1])
        step = max(1, math.ceil(leaves_per_vector * len(sample)))
        boundaries = sorted(
            {
                self.all_leaves.start,
                *leaf_ids[step::step].tolist(),
                self.all_leaves.stop,
            }
        )
        return [range(start, stop) for start, stop in pairwise(boundaries)]

    def leaves(
        self, vectors: np.ndarray, leaf_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and leaf id of every leaf assignment within ``leaf_range``, ordered by row."""
        projected = vectors @ self.planes
        rows, nodes = self._roots(len(vectors))
        for height in range(self.depth, -1, -1):
            in_range = (nodes >= leaf_range.start >> height) & (
                nodes <= (leaf_range.stop - 1) >> height
            )
            rows, nodes = rows[in_range], nodes[in_range]
            if height:
                rows, nodes = self._split(projected, rows, nodes)
        order = np.argsort(rows, kind="stable")
        return rows[order], nodes[order]
