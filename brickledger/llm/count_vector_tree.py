"""An R-tree over count vectors for set similarity search.

Tokens are hashed into groups, and each set is mapped to a vector of its token counts per group.
The sum of the element-wise minima of two vectors is an upper bound on the sets' overlap, and the
upper corner of a bounding box gives the same bound for every set inside it. See Zhang et al.,
"A Transformation-Based Framework for KNN Set Similarity Search" (TKDE 2020).
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from brickledger.llm.arrays import lengths_to_parent_indices, segment_sums

SETS_PER_LEAF = 16
FAN_OUT = 8
# The bound is tight with one or two tokens per group; the limits keep the dimensionality practical.
TOKENS_PER_GROUP = 2
MIN_GROUPS, MAX_GROUPS = 16, 1024

# Takes a node's entries and some queries, and returns the queries that still need to search it.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Box:
    """An R-tree node, with the upper corner and set size range of its ``entries``."""

    entries: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: list["_Box"]


class CountVectorTree:
    """Similarity index over the first ``n_indexed`` of the given non-empty token hash sets."""

    def __init__(self, sets: Sequence[np.ndarray], n_indexed: int, threshold: Fraction):
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        hashes = np.concatenate(sets)
        n_groups = int(
            np.clip(np.median(self._sizes) // TOKENS_PER_GROUP, MIN_GROUPS, MAX_GROUPS)
        )
        flat_indices = lengths_to_parent_indices(self._sizes) * n_groups + (
            hashes % n_groups
        ).astype(np.int64)
        counts = np.bincount(flat_indices, minlength=len(sets) * n_groups)
        self._points = counts.astype(np.int32).reshape(-1, n_groups)
        tokens, token_ids = np.unique(hashes, return_inverse=True)
        self._sets = np.split(token_ids, np.cumsum(self._sizes)[:-1])
        self._marks = np.zeros(len(tokens), bool)
        self._root = self._pack(np.arange(n_indexed))

    def links(
        self, first_query: int = 0, candidate_filter: CandidateFilter | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed set with the later sets, from ``first_query`` on, that are similar."""
        for entry, candidates in self.candidates(first_query, candidate_filter):
            overlaps = self._overlaps(entry, candidates)
            is_similar = self._reaches(
                overlaps, self._sizes[candidates], self._sizes[entry]
            )
            if is_similar.any():
                yield entry, candidates[is_similar]

    def candidates(
        self, first_query: int = 0, candidate_filter: CandidateFilter | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed set with the later sets that the overlap bounds cannot prune."""
        stack = [(self._root, np.arange(first_query, len(self._sets)))]
        while stack:
            node, queries = stack.pop()
            queries = queries[queries > node.entries.min()]
            queries = self._within_reach(
                node,
                (
                    candidate_filter(node.entries, queries)
                    if candidate_filter
                    else queries
                ),
            )
            if len(queries) and node.children:
                stack += [(child, queries) for child in node.children]
            elif len(queries):
                yield node.entries[0], queries

    def _pack(self, entries: np.ndarray) -> _Box:
        """Bulk-load the tree top-down, splitting on the dimension with the highest variance."""
        points = self._points[entries]
        sizes = self._sizes[entries]
        children = []
        if len(entries) > 1:
            features = np.column_stack([points, sizes])
            sorted_entries = entries[
                np.argsort(features[:, features.var(axis=0).argmax()], kind="stable")
            ]
            n_children = len(entries) if len(entries) <= SETS_PER_LEAF else FAN_OUT
            children = [
                self._pack(chunk)
                for chunk in np.array_split(sorted_entries, n_children)
            ]
        return _Box(entries, points.max(axis=0), sizes.min(), sizes.max(), children)

    def _within_reach(self, node: _Box, queries: np.ndarray) -> np.ndarray:
        max_overlaps = np.minimum(
            np.minimum(self._points[queries], node.upper).sum(axis=1), node.largest
        )
        other_sizes = np.maximum(max_overlaps, node.smallest)
        return queries[self._reaches(max_overlaps, self._sizes[queries], other_sizes)]

    def _reaches(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes
    ) -> np.ndarray:
        union_sizes = sizes + other_sizes - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _overlaps(self, entry: int, others: np.ndarray) -> np.ndarray:
        self._marks[self._sets[entry]] = True
        is_shared = self._marks[
            np.concatenate([self._sets[other] for other in others.tolist()])
        ]
        self._marks[self._sets[entry]] = False
        return segment_sums(is_shared, self._sizes[others])
