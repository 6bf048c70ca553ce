"""Subword segmentation lattices with Viterbi decoding and n-best search.

Nodes are the byte boundaries of a word, and edges are pieces. The forward Viterbi pass is
vectorized over all words in a batch. Its scores are an exact heuristic for a backward A* search,
which therefore finds paths in score order.
"""

import heapq
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa

from brickledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from brickledger.llm.words import utf8_bytes

MAX_CACHED_NODES = 1 << 14
EXTRA_HYPOTHESES = 256


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level trie of pieces. State 0 is the root; as a target it means there is no transition.

    An out-of-vocabulary character falls back to ``byte_ids`` and scores ``fallback_score``.
    """

    next_state: np.ndarray
    piece_of_state: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    fallback_score: float

    @classmethod
    def of(cls, pieces: dict[bytes, int], **scoring) -> "PieceTrie":
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        next_state = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            next_state[states[prefix[:-1]], prefix[-1]] = states[prefix]
        return cls(
            next_state,
            np.array([pieces.get(p, -1) for p in prefixes], np.int32),
            **scoring,
        )

    def matches(self, data: np.ndarray, word_ends: np.ndarray) -> list[np.ndarray]:
        """Return the byte offset, size, id and score of every piece occurrence within a word."""
        is_char_start = data & 0xC0 != 0x80
        starts = np.flatnonzero(is_char_start)
        char_sizes = np.zeros(len(data), np.int64)
        char_sizes[starts] = np.diff(starts, append=len(data))
        is_unknown = is_char_start.copy()
        results = []
        states = np.zeros(len(starts), np.int64)
        for size in count(1):
            states = self.next_state[states, data[starts + size - 1]]
            ids = self.piece_of_state[states]
            hits, ids = starts[ids >= 0], ids[ids >= 0]
            results.append((hits, np.full(len(hits), size), ids, self.scores[ids]))
            is_unknown[hits[char_sizes[hits] == size]] = False
            is_active = (states > 0) & (starts + size < word_ends[starts])
            starts = starts[is_active]
            states = states[is_active]
            if not len(starts):
                break
        fallback_offsets = concat_ranges(
            np.flatnonzero(is_unknown), char_sizes[is_unknown]
        )
        scores = is_unknown[fallback_offsets] * self.fallback_score
        results.append(
            (
                fallback_offsets,
                np.ones_like(fallback_offsets),
                self.byte_ids[data[fallback_offsets]],
                scores,
            )
        )
        return [np.concatenate(column) for column in zip(*results)]


class Lattice:
    """Segmentation lattices for a batch of words, with the Viterbi pass run on construction.

    For each word, ``best_scores`` holds the best path's score, ``best_lengths`` its number of
    pieces in the flattened ``best_ids``, and ``margins`` the score gap to the second-best path
    (infinite if there is none).
    """

    def __init__(self, trie: PieceTrie, words: pa.StringArray):
        data, offsets = utf8_bytes(words)
        sizes = np.diff(offsets)
        word_indices = lengths_to_parent_indices(sizes)
        starts, piece_sizes, self._ids, scores = trie.matches(
            data, offsets[1:][word_indices]
        )
        # A word of n bytes has n + 1 nodes.
        node_offsets = lengths_to_offsets(sizes + 1)
        self._first_nodes = node_offsets[:-1]
        self._last_nodes = node_offsets[1:] - 1
        self._words = word_indices[starts]
        self._sources = starts + self._words
        self._targets = self._sources + piece_sizes

        forward = self._forward(scores, node_offsets[-1])
        self._losses = forward[self._targets] - (forward[self._sources] + scores)
        self.best_scores = forward[self._last_nodes]

        # Break ties between a node's incoming edges in favor of the longest piece.
        self._best_edges = np.full(node_offsets[-1], -1)
        optimal_edges = np.flatnonzero(self._losses == 0)
        np.maximum.at(self._best_edges, self._targets[optimal_edges], optimal_edges)
        on_path = self._trace_back(node_offsets[-1])
        self.best_ids = self._ids[self._best_edges[on_path]]
        self.best_lengths = segment_sums(on_path, sizes + 1)

        alt_edges = np.flatnonzero(on_path[self._targets])
        alt_edges = alt_edges[self._best_edges[self._targets[alt_edges]] != alt_edges]
        self.margins = np.full(len(words), np.inf)
        np.minimum.at(self.margins, self._words[alt_edges], self._losses[alt_edges])

    def _forward(self, scores: np.ndarray, n_nodes: int) -> np.ndarray:
        """Compute each node's best score from its word's start, vectorized per byte position."""
        forward = np.full(n_nodes, -np.inf)
        forward[self._first_nodes] = 0
        positions = self._targets - self._first_nodes[self._words]
        positions = positions.astype(np.min_scalar_type(positions.max(initial=0)))
        order = np.argsort(positions, kind="stable")
        for start, length in zip(*find_runs(positions[order])):
            edges = order[start : start + length]
            path_scores = forward[self._sources[edges]] + scores[edges]
            np.maximum.at(forward, self._targets[edges], path_scores)
        return forward

    def _trace_back(self, n_nodes: int) -> np.ndarray:
        """Return a mask of the nodes that end a piece on a best path."""
        on_path = np.zeros(n_nodes, bool)
        nodes = self._last_nodes
        while len(nodes := nodes[self._best_edges[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._sources[self._best_edges[nodes]]
        return on_path

    def search_over(self, word_indices: np.ndarray) -> "PathSearch":
        """Build a ``PathSearch`` restricted to the given words."""
        is_selected = np.zeros(len(self.margins), bool)
        is_selected[word_indices] = True
        edges = np.flatnonzero(is_selected[self._words])
        edges = edges[np.argsort(self._targets[edges], kind="stable")]
        edge_offsets = lengths_to_offsets(
            np.bincount(self._targets[edges], minlength=len(self._best_edges))
        )
        columns = [column[edges] for column in (self._losses, self._sources, self._ids)]

        @lru_cache(MAX_CACHED_NODES)
        def get_incoming_edges(node: int) -> list[tuple]:
            edge_slice = slice(edge_offsets[node], edge_offsets[node + 1])
            return list(zip(*(column[edge_slice].tolist() for column in columns)))

        return PathSearch(get_incoming_edges, self._last_nodes)


@dataclass(frozen=True)
class PathSearch:
    """Backward A* search. ``incoming`` returns a node's edges as (loss, source node, piece id).

    A hypothesis is ranked by the sum of its piece scores and the forward score of its current node.
    This is stored as a loss relative to the best path, accumulated edge by edge.
    """

    incoming: Callable[[int], list[tuple]]
    last_nodes: np.ndarray

    def paths(
        self, word_indices: Sequence[int], n_best: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return a word sequence's ``n_best`` paths as (loss, piece ids per word), best first."""
        results = []
        end_nodes = self.last_nodes[list(word_indices)].tolist()
        # Break ties in LIFO order, so that one path is completed before the next is expanded.
        tiebreaker = count(0, -1)
        heap = [(0.0, next(tiebreaker), len(word_indices), None, None)]
        while heap and len(results) < n_best:
            # Every hypothesis extends to a path with the same loss, so worse ones can be pruned.
            if len(heap) > n_best + EXTRA_HYPOTHESES:
                heap = heapq.nsmallest(n_best, heap)
            loss, _, word_pos, node, tail = heapq.heappop(heap)
            if node is None or not self.incoming(node):
                if word_pos == 0:
                    results.append((loss, _backtrack_pieces(tail, len(word_indices))))
                    continue
                word_pos -= 1
                node = end_nodes[word_pos]
            for edge_loss, source, piece_id in self.incoming(node):
                heapq.heappush(
                    heap,
                    (
                        loss + edge_loss,
                        next(tiebreaker),
                        word_pos,
                        source,
                        (word_pos, piece_id, tail),
                    ),
                )
        return results


def _backtrack_pieces(tail: tuple | None, n_words: int) -> list[list[int]]:
    pieces: list[list[int]] = [[] for _ in range(n_words)]
    while tail:
        word_pos, piece_id, tail = tail
        pieces[word_pos].append(piece_id)
    return pieces
