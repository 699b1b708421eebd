"""Cover trees over angular distance, with dual-tree traversal of the cells in a single task.

Based on Beygelzimer, Kakade and Langford (2006). Each level covers its parent's points with balls
of half the radius, and a node's centre is also the centre of its first child.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import acos, cos, pi

import numpy as np

# Allows for rounding error in sums of angles. Pairs this close to a bound are checked further.
TOLERANCE = 1e-4

_RADIUS_LEVELS = 8
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class Level:
    """One tree level: each point's node, and each node's centre, covering radius and parent."""

    node_of: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray


class CoverTree:
    """A tree with levels of radius pi, pi/2, pi/4, etc., and a leaf level with one node per point."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = np.sqrt(_rowwise_dot(vectors, vectors))
        self.units = vectors / self.norms[:, None]
        root_ids = np.zeros(len(vectors), int)
        self.levels = [self._level(root_ids, root_ids)]
        for depth in range(1, _RADIUS_LEVELS + 1):
            parent_ids = self.levels[-1].node_of
            self.levels.append(
                self._level(self._cover(parent_ids, pi / 2**depth), parent_ids)
            )
        self.levels.append(
            self._level(np.arange(len(vectors)), self.levels[-1].node_of)
        )

    def _cover(self, node_ids: np.ndarray, radius: float) -> np.ndarray:
        """Greedily assign each point to a centre.

        Each uncovered point in turn becomes the centre for the uncovered points of the same node
        within ``radius``.
        """
        centre_ids = np.arange(len(node_ids))
        pending = np.flatnonzero(np.bincount(node_ids)[node_ids] > 1)
        while len(pending):
            candidates = pending[:_ROWS_PER_BATCH]
            covers = self.units[candidates] @ self.units[pending].T >= cos(radius)
            covers &= node_ids[candidates, None] == node_ids[pending]
            np.fill_diagonal(covers, True)
            is_uncovered = np.ones(len(pending), bool)
            for index, point in enumerate(candidates):
                if is_uncovered[index]:
                    centre_ids[pending[covers[index] & is_uncovered]] = point
                    is_uncovered &= ~covers[index]
            pending = pending[is_uncovered]
        return centre_ids

    def _level(self, centre_ids: np.ndarray, parent_ids: np.ndarray) -> Level:
        centres, node_ids = np.unique(centre_ids, return_inverse=True)
        radii = np.zeros(len(centres))
        np.maximum.at(
            radii, node_ids, _angles(_rowwise_dot(self.units, self.units[centre_ids]))
        )
        return Level(node_ids, centres, radii, parent_ids[centres])


def find_linked_node_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield batches (depth, left nodes, right nodes) of node pairs whose points all match.

    Every point pair that meets ``min_cosine`` belongs to exactly one node pair. A node pair is
    pruned if its centres are too far apart given the two radii, and accepted in full if even its
    furthest points meet the threshold. Leaves are compared directly by cosine similarity.
    """
    max_angle = acos(min_cosine)
    stack = [(1, 0, np.zeros(1, int))]
    while stack:
        depth, left_parent, right_parents = stack.pop()
        left_level = left.levels[depth]
        right_level = right.levels[depth]
        left_children = np.flatnonzero(left_level.parents == left_parent)
        right_children = np.flatnonzero(np.isin(right_level.parents, right_parents))
        right_units = right.units[right_level.centres[right_children]].T
        search_radius = max_angle + TOLERANCE + right_level.radii[right_children].max()
        for start in range(0, len(left_children), _ROWS_PER_BATCH):
            nodes = left_children[start : start + _ROWS_PER_BATCH]
            cosines = left.units[left_level.centres[nodes]] @ right_units
            thresholds = (
                np.cos(np.minimum(search_radius + left_level.radii[nodes], pi))
                - TOLERANCE
            )
            rows, columns = np.nonzero(cosines >= thresholds[:, None])
            a, b = nodes[rows], right_children[columns]
            distance = _angles(cosines[rows, columns])
            margin = left_level.radii[a] + right_level.radii[b] + TOLERANCE
            is_linked = distance + margin <= max_angle
            is_undecided = ~is_linked & (distance - margin <= max_angle)
            if depth == len(left.levels) - 1:
                is_linked[is_undecided] = (
                    _cosine_similarities(left, a[is_undecided], right, b[is_undecided])
                    >= min_cosine
                )
            else:
                stack += [
                    (depth + 1, n, b[is_undecided & (a == n)])
                    for n in np.unique(a[is_undecided])
                ]
            if is_linked.any():
                yield depth, a[is_linked], b[is_linked]


def _cosine_similarities(
    left: CoverTree, a: np.ndarray, right: CoverTree, b: np.ndarray
) -> np.ndarray:
    return _rowwise_dot(left.vectors[a], right.vectors[b]) / (
        left.norms[a] * right.norms[b]
    )


def _rowwise_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))
