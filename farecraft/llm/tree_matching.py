"""Simple tree matching (Yang, 1991) over all siblings, for nodes with a label and children.

A matching depends only on the shapes (labels and structure) of two subtrees, and long sibling
lists tend to repeat a few shapes. Scores are therefore computed per pair of shapes rather than
per pair of nodes, filling the dynamic programming (DP) table one row at a time.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from math import isqrt

import numpy as np

# These limit memory without affecting results: evicted scores and DP rows are recomputed.
_MAX_CACHED_SCORES = 1 << 18
_MIN_ROWS_HELD = 256


class TreeMatcher:
    """Tree matcher that caches the scores of subtree shape pairs across calls."""

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._shapes: list[tuple[str, tuple[int, ...]]] = []
        self._sizes: list[int] = []
        self._score = lru_cache(_MAX_CACHED_SCORES)(self._count_pairs)

    def match(self, left, right) -> list[tuple]:
        """Return the largest set of node pairs that preserves labels, parents and sibling order."""
        if left.label != right.label:
            return []
        shape_ids, pairs, stack = {}, [], [(left, right)]
        self._number(left, shape_ids)
        self._number(right, shape_ids)
        while stack:
            pairs.append(stack.pop())
            left_nodes, right_nodes = (node.children for node in pairs[-1])
            alignment = self._align(
                [shape_ids[n] for n in left_nodes], [shape_ids[n] for n in right_nodes]
            )
            stack.extend((left_nodes[i], right_nodes[j]) for i, j in alignment)
        return pairs

    def _number(self, node, shape_ids: dict) -> int:
        """Record each node's shape ID and return the root's. Identical subtrees share an ID."""
        child_ids = tuple([self._number(child, shape_ids) for child in node.children])
        if (shape := (node.label, child_ids)) not in self._numbers:
            self._numbers[shape] = len(self._shapes)
            self._shapes.append(shape)
            self._sizes.append(1 + sum(self._sizes[child_id] for child_id in child_ids))
        shape_ids[node] = self._numbers[shape]
        return shape_ids[node]

    def _count_pairs(self, left: int, right: int) -> int:
        """Return the size of the maximum matching between two shapes."""
        if left == right:
            return self._sizes[left]
        (left_label, left_ids), (right_label, right_ids) = (
            self._shapes[left],
            self._shapes[right],
        )
        if left_label != right_label or not (left_ids and right_ids):
            return int(left_label == right_label)
        (last_row,) = islice(self._rows(left_ids, right_ids), len(left_ids), None)
        return 1 + int(last_row[-1])

    def _rows(
        self,
        left_ids: Sequence[int],
        right_ids: Sequence[int],
        first_row: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield the first DP row, then one per left shape. Each cell scores a pair of prefixes."""
        id_to_index = {}
        columns = np.array(
            [
                id_to_index.setdefault(right_id, len(id_to_index))
                for right_id in right_ids
            ]
        )
        prev_row = (
            np.zeros(len(right_ids) + 1, np.int32) if first_row is None else first_row
        )
        yield prev_row
        prev_id = None
        for left_id in left_ids:
            if left_id != prev_id:
                scores = [self._score(left_id, right_id) for right_id in id_to_index]
                gains = np.array(scores, np.int32)[columns]
                prev_id = left_id
            row = prev_row.copy()
            np.maximum(prev_row[1:], prev_row[:-1] + gains, out=row[1:])
            prev_row = np.maximum.accumulate(row)
            yield prev_row

    def _align(
        self, left_ids: list[int], right_ids: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of matched siblings in reverse order. Ties favour earlier siblings."""
        # Identical shapes are always an optimal match, so skip the DP for the common prefix.
        prefix_len, min_len = 0, min(len(left_ids), len(right_ids))
        while prefix_len < min_len and left_ids[prefix_len] == right_ids[prefix_len]:
            prefix_len += 1
        if prefix_len < min_len:
            yield from (
                (prefix_len + i, prefix_len + j)
                for i, j in self._trace(left_ids[prefix_len:], right_ids[prefix_len:])
            )
        yield from ((index, index) for index in reversed(range(prefix_len)))

    def _trace(
        self, left_ids: list[int], right_ids: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Backtrack through the DP table, recomputing each block of rows from its checkpoint."""
        block_size = max(_MIN_ROWS_HELD, isqrt(len(left_ids)))
        starts = range(0, len(left_ids), block_size)
        checkpoints = list(
            islice(self._rows(left_ids[: starts[-1]], right_ids), 0, None, block_size)
        )
        j = len(right_ids)
        for start in reversed(starts):
            block = list(
                self._rows(
                    left_ids[start : start + block_size], right_ids, checkpoints.pop()
                )
            )
            for i in reversed(range(len(block) - 1)):
                if (best_score := block[i + 1][j]) > block[i][j]:
                    j = int(block[i + 1].searchsorted(best_score)) - 1
                    yield start + i, j


def match_trees(left, right) -> list[tuple]:
    """Match a single pair of trees using a new ``TreeMatcher``."""
    return TreeMatcher().match(left, right)
