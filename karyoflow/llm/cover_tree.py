"""Cover trees and dual-tree similarity search for bounded sets of unit vectors.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006. Centers at each level
are separated by more than the level's radius and cover their parent's points. Each level halves the radius
and retains the previous level's centers. The metric is chord distance, ``sqrt(2 - 2 cosine)``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from karyoflow.llm.arrays import segment_ids, concat_ranges, run_starts

# Unrelated unit vectors are about 1.4 apart, so a much larger radius would never prune a pair.
ROOT_RADIUS = 0.5
LEAF_SIZE = 16
# Distances computed from a cosine near 1 are accurate to about 1e-8. Pad the bounds well beyond that error.
TOLERANCE = 1e-6
_ROWS_PER_BATCH = 128


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * np.asarray(cosine), 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree in which each node is a contiguous range of points starting with its center.

    Node i of a level spans ``offsets[level][i]`` up to the next offset, and all its points are within
    ``radii[level][i]`` of its center. Nodes in the last level are single points.
    """

    points: np.ndarray
    offsets: list[np.ndarray]
    radii: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree and return it with each point's original row index in ``points``."""
        order, offsets, radius = (
            np.arange(len(points)),
            [np.array([0, len(points)])],
            ROOT_RADIUS,
        )
        while radius > TOLERANCE and np.diff(offsets[-1]).max() > LEAF_SIZE:
            centers = offsets[-1][segment_ids(offsets[-1])]
            for node in np.flatnonzero(np.diff(offsets[-1]) > 1):
                start, end = offsets[-1][node : node + 2]
                centers[start:end] = start + _assign_centers(
                    points[order[start:end]], radius
                )
            center_order = np.argsort(centers, kind="stable")
            order = order[center_order]
            offsets.append(
                np.append(
                    np.flatnonzero(run_starts(centers[center_order])), len(points)
                )
            )
            radius /= 2
        points, offsets = points[order], [*offsets[1:], np.arange(len(points) + 1)]
        distances = (
            np.linalg.norm(points - points[level[segment_ids(level)]], axis=1)
            for level in offsets
        )
        radii = [
            np.maximum.reduceat(distance, level[:-1])
            for distance, level in zip(distances, offsets, strict=True)
        ]
        return cls(points, offsets, radii), order

    def nodes(
        self, depth: int, node_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the center index, covering radius and point count of each given node."""
        level = min(depth, len(self.offsets) - 1)
        starts = self.offsets[level][node_ids]
        return (
            starts,
            self.radii[level][node_ids],
            self.offsets[level][node_ids + 1] - starts,
        )

    def children(self, depth: int, node_ids: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes. A node in the last level is treated as its own child."""
        if depth + 1 >= len(self.offsets):
            return node_ids
        starts, ends = np.searchsorted(
            self.offsets[depth + 1], self.offsets[depth][[node_ids, node_ids + 1]]
        )
        return concat_ranges(starts, ends - starts)


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield exactly the point pairs with similarity of at least ``min_cosine``, in (left, right, cosine) batches.

    The dual-tree traversal prunes a node pair when the distance between its centers exceeds the threshold
    plus both covering radii. A self-join yields each pair of points once.
    """
    max_distance = chord_distance(min_cosine) + TOLERANCE
    stack = [(0, np.arange(len(left.radii[0])), np.arange(len(right.radii[0])))]
    while stack:
        depth, left_nodes, right_nodes = stack.pop()
        right_centers, right_radii, right_sizes = right.nodes(depth, right_nodes)
        right_matrix = right.points[right_centers].T
        for start in range(0, len(left_nodes), _ROWS_PER_BATCH):
            left_batch = left_nodes[start : start + _ROWS_PER_BATCH]
            left_centers, left_radii, left_sizes = left.nodes(depth, left_batch)
            cosines = left.points[left_centers] @ right_matrix
            cosine_bounds = 1 - (max_distance + left_radii + right_radii.max()) ** 2 / 2
            row, col = np.divmod(
                np.flatnonzero(cosines >= cosine_bounds[:, None]), len(right_nodes)
            )
            cosine = cosines[row, col]
            left_idx = left_centers[row]
            right_idx = right_centers[col]

            is_leaf_pair = (left_sizes[row] == 1) & (right_sizes[col] == 1)
            is_match = is_leaf_pair & (cosine >= min_cosine)
            is_candidate = ~is_leaf_pair & (
                chord_distance(cosine)
                <= max_distance + left_radii[row] + right_radii[col]
            )
            if left is right:
                is_match = is_match & (left_idx < right_idx)
                is_candidate = is_candidate & (left_idx <= right_idx)
            if is_match.any():
                yield left_idx[is_match], right_idx[is_match], cosine[is_match]

            row, col = row[is_candidate], col[is_candidate]
            splits = np.flatnonzero(run_starts(row))
            for node, candidates in zip(
                left_batch[row[splits]],
                np.split(right_nodes[col], splits)[1:],
                strict=True,
            ):
                stack.append(
                    (
                        depth + 1,
                        left.children(depth, np.array([node])),
                        right.children(depth, candidates),
                    )
                )


def _assign_centers(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to an earlier center within ``radius``, or make it a new center if there is none."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centers, n_centers = np.empty_like(points), 0
    center_rows = np.empty(len(points), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        rows = np.arange(start, min(start + _ROWS_PER_BATCH, len(points)))
        if n_centers:
            cosines = points[rows] @ centers[:n_centers].T
            is_covered = cosines.max(axis=1) >= min_cosine
            assignments[rows[is_covered]] = center_rows[
                cosines[is_covered].argmax(axis=1)
            ]
            rows = rows[~is_covered]
        covers = np.triu(points[rows] @ points[rows].T >= min_cosine, 1)
        for index in np.flatnonzero(covers.any(axis=1)):
            if assignments[rows[index]] == rows[index]:
                assignments[rows[covers[index]]] = rows[index]
        rows = rows[assignments[rows] == rows]
        new_slots = slice(n_centers, n_centers + len(rows))
        centers[new_slots], center_rows[new_slots], n_centers = (
            points[rows],
            rows,
            new_slots.stop,
        )
    return assignments
