"""Exact Jaccard similarity join for a few thousand sets, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is indexed as a point: its vector of bucket counts.
The overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner bounds that sum for every point inside (Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes", 2017). Only candidate pairs that pass both bounds
are verified token by token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_MAX_LEAF_POINTS = 32


@dataclass(frozen=True)
class Similarity:
    """Match criteria: words per shingle and minimum Jaccard similarity, as a percentage."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def reached(self, overlap, size, other_size):
        """Return whether sets of these sizes with ``overlap`` shared tokens meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


class Box(NamedTuple):
    """An R-tree node: its points, their upper corner and their minimum and maximum set sizes."""

    points: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: list["Box"]


class CountVectors:
    """Non-empty sets of hashed tokens, delimited by ``offsets``, and their count vectors."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, similarity: Similarity):
        self._similarity = similarity
        self._sizes = np.diff(offsets)
        # About one token per bucket keeps the bound tight and the vectors smaller than the sets.
        n_sets = len(self._sizes)
        n_buckets = 1 << (len(tokens) // n_sets).bit_length()
        flat_indices = np.repeat(np.arange(n_sets) * n_buckets, self._sizes) + (
            tokens & n_buckets - 1
        )
        counts = np.bincount(flat_indices, minlength=n_sets * n_buckets).reshape(
            n_sets, n_buckets
        )
        self._counts = counts.astype(np.min_scalar_type(counts.max()))
        unique_tokens, token_ids = np.unique(tokens, return_inverse=True)
        self._sets = np.split(token_ids, offsets[1:-1])
        self._last_holder = np.full(len(unique_tokens), -1, np.int32)

    def links(
        self, indexed: np.ndarray, probes: np.ndarray, labels: np.ndarray | None = None
    ) -> list[tuple[int, int]]:
        """Return the distinct pairs of an indexed set and a probe set that meet the threshold.

        If ``labels`` is given, sets with the same label are treated as already connected and are
        not compared, and each match merges two labels in place. A large cluster then needs only
        one edge per member.
        """
        is_spanning = labels is not None
        labels = labels if is_spanning else np.arange(len(self._sizes))
        visited = np.zeros(len(self._sizes), bool)
        pairs = []
        for point, candidates in self._search(self._bulk_load(indexed), probes):
            visited[point] = True
            candidates = candidates[
                (labels[candidates] != labels[point]) & ~visited[candidates]
            ]
            candidates = (
                candidates[self._may_link(candidates, self._box([point]))]
                if len(candidates)
                else candidates
            )
            self._last_holder[self._sets[point]] = point
            for candidate in candidates.tolist():
                if labels[candidate] != labels[point] and self._verified(
                    point, candidate
                ):
                    pairs.append((point, candidate))
                    if is_spanning:
                        low, high = sorted(labels[[point, candidate]])
                        labels[labels == high] = low
        return pairs

    def _bulk_load(self, points: np.ndarray) -> Box:
        """Build the tree by splitting on the highest-variance axis, counting set size as an axis."""
        box = self._box(points)
        if len(points) > _MAX_LEAF_POINTS:
            counts = self._counts[points]
            sizes = self._sizes[points]
            axis_counts = counts[:, counts.var(axis=0, dtype=np.float32).argmax()]
            sorted_points = points[
                np.argsort(max(axis_counts, sizes, key=np.var), kind="stable")
            ]
            n_children = min(_FANOUT, -(-len(points) // _MAX_LEAF_POINTS))
            box.children.extend(
                map(self._bulk_load, np.array_split(sorted_points, n_children))
            )
        return box

    def _search(self, box: Box, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield points in ``box`` with the probes not pruned by any of their enclosing boxes."""
        probes = probes[self._may_link(probes, box)]
        if len(probes) and box.children:
            for child in box.children:
                yield from self._search(child, probes)
        elif len(probes):
            yield from ((point, probes) for point in box.points.tolist())

    def _box(self, points) -> Box:
        sizes = self._sizes[points]
        return Box(
            points, self._counts[points].max(axis=0), sizes.min(), sizes.max(), []
        )

    def _may_link(self, probes: np.ndarray, box: Box) -> np.ndarray:
        minima = np.minimum(self._counts[probes], box.upper)
        max_overlap = np.minimum(
            minima.sum(axis=1, dtype=np.uint32), box.largest, dtype=np.int64
        )
        best_case_size = np.maximum(max_overlap, box.smallest)
        return self._similarity.reached(
            max_overlap, self._sizes[probes], best_case_size
        )

    def _verified(self, point: int, candidate: int) -> bool:
        overlap = np.count_nonzero(self._last_holder[self._sets[candidate]] == point)
        return self._similarity.reached(
            overlap, self._sizes[point], self._sizes[candidate]
        )
