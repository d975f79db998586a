"""Random-projection spill trees (Dasgupta and Sinha, 2013), applied to batches of unit vectors.

Each node splits on a hyperplane through the origin, selected from a shared pool by the node's hash.
Trees therefore need no storage, and the probability that two vectors share a leaf depends only on their angle.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from loglantern.errors import InputError
from loglantern.llm.words import GOLDEN_RATIO_64, mixed

_NUM_DIRECTIONS = 1024
_PROBE_PAIRS = 2000
_PROBE_DIMENSIONS = 64
_MAX_TREES = 512


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Forest:
    """A forest of random-projection spill trees.

    A vector within `overlap` standard deviations of a split goes to both children, at most `spills` times per path.
    """

    depth: int
    trees: int = 1
    overlap: float = 0.1
    spills: int = 2
    seed: int = 0

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and leaf IDs of all leaf assignments across all trees, sorted by row."""
        projections = self._heights(unit_vectors)
        assignments = [
            self._descend(projections, tree_index, unit_vectors.shape[1])
            for tree_index in range(self.trees)
        ]
        rows, leaf_ids = map(np.concatenate, zip(*assignments))
        order = np.argsort(rows, kind="stable")
        return rows[order], leaf_ids[order]

    def grown_to(self, recall: float, cosine: float) -> "Forest":
        """Return a copy with enough trees to reach `recall` on random pairs with the given cosine similarity."""
        anchors, orthogonal = np.random.default_rng(self.seed).normal(
            size=(2, _PROBE_PAIRS, _PROBE_DIMENSIONS)
        )
        anchors = l2_normalize(anchors)
        orthogonal = l2_normalize(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        pair_projections = self._heights(anchors), self._heights(
            cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        )
        matched_pairs = set()
        for tree_index in range(_MAX_TREES):
            left, right = (
                set(zip(*self._descend(projections, tree_index, _PROBE_DIMENSIONS)))
                for projections in pair_projections
            )
            matched_pairs.update(row for row, _ in left & right)
            if len(matched_pairs) >= recall * _PROBE_PAIRS:
                return replace(self, trees=tree_index + 1)
        raise InputError(
            f"{_MAX_TREES} trees do not reach this recall; raise the threshold or the leaf size."
        )

    def _heights(self, unit_vectors: np.ndarray) -> np.ndarray:
        dimensions = unit_vectors.shape[1]
        return unit_vectors @ np.random.default_rng([self.seed, dimensions]).normal(
            size=(dimensions, _NUM_DIRECTIONS)
        )

    def _descend(
        self, projections: np.ndarray, tree_index: int, dimensions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(projections))
        node_ids = mixed(
            np.full(len(rows), dimensions * _MAX_TREES + tree_index, np.uint64)
            * GOLDEN_RATIO_64
        )
        spill_counts = np.zeros(len(rows), np.int8)
        for _ in range(self.depth):
            margins = projections[rows, node_ids % _NUM_DIRECTIONS]
            spill_indices = np.flatnonzero(
                (np.abs(margins) < self.overlap) & (spill_counts < self.spills)
            )
            spill_counts[spill_indices] += 1
            is_right_child = np.concatenate([margins >= 0, margins[spill_indices] < 0])
            rows, node_ids, spill_counts = (
                np.concatenate([values, values[spill_indices]])
                for values in (rows, node_ids, spill_counts)
            )
            node_ids = mixed(node_ids + GOLDEN_RATIO_64 + is_right_child)
        return rows, node_ids.view(np.int64)
