"""Batched subword lattices with a forward Viterbi pass and a backward A* search."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np

from emberline.llm.pieces import Vocabulary


class Lattice:
    """A lattice of all possible subword segmentations for a batch of words.

    `data` holds the concatenated words and `lengths` their byte lengths. Each word has a node
    before every byte and one after the last, and each edge represents a piece. `best` holds the
    minimum cost of reaching each node from the start of its word.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray):
        byte_to_word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        word_ends = np.cumsum(lengths, dtype=np.int32)
        remaining_bytes = word_ends[byte_to_word] - np.arange(len(data), dtype=np.int32)
        starts, edge_lengths, piece_ids = _build_edges(
            vocabulary, data, remaining_bytes
        )
        self.last = word_ends + np.arange(len(lengths), dtype=np.int32)
        self.first = self.last - lengths
        sources = starts + byte_to_word[starts]
        self.word_of_node = np.repeat(
            np.arange(len(lengths), dtype=np.int32), lengths + 1
        )

        # Process edges by end offset within their word to vectorize the pass across all words.
        end_offsets = (lengths[byte_to_word] - remaining_bytes)[starts] + edge_lengths
        sort_order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max(initial=0))),
            kind="stable",
        )
        self.sources = sources[sort_order]
        self.targets = (sources + edge_lengths)[sort_order]
        self.pieces = piece_ids[sort_order]
        self.costs = vocabulary.costs[self.pieces]
        self.best = np.full(len(self.word_of_node), np.iinfo(np.int64).max // 2)
        self.best[self.first] = 0
        for begin, end in pairwise(np.cumsum(np.bincount(end_offsets)).tolist()):
            candidate_costs = self.best[self.sources[begin:end]] + self.costs[begin:end]
            np.minimum.at(self.best, self.targets[begin:end], candidate_costs)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated best-path piece ids, and each word's piece count and margin.

        The margin is the extra cost of the second-best path, or a very large value if none exists.
        """
        slack = self.best[self.sources] + self.costs - self.best[self.targets]
        optimal_edges = np.flatnonzero(slack == 0)
        backpointers = np.full(len(self.best), -1)
        np.maximum.at(backpointers, self.targets[optimal_edges], optimal_edges)
        infinite_cost = np.iinfo(np.int64).max
        slack[backpointers[backpointers >= 0]] = infinite_cost
        node_margins = np.full(len(self.best), infinite_cost)
        np.minimum.at(node_margins, self.targets, slack)

        is_on_path = np.zeros(len(self.best), bool)
        nodes = self.last
        while len(nodes):
            is_on_path[nodes] = True
            nodes = self.sources[backpointers[nodes]]
            nodes = nodes[backpointers[nodes] >= 0]
        path_nodes = np.flatnonzero(is_on_path)
        counts = np.bincount(self.word_of_node[path_nodes], minlength=len(self.last))
        margins = np.minimum.reduceat(
            node_margins[path_nodes], np.cumsum(counts) - counts
        )
        return self.pieces[backpointers[path_nodes]], counts, margins


class BackwardSearch:
    """N-best A* search for segmentations of word sequences, over selected words of a lattice."""

    def __init__(self, lattice: Lattice, word_indices: np.ndarray):
        self._lattice = lattice
        is_selected = np.zeros(len(lattice.last), bool)
        is_selected[word_indices] = True
        edges = np.flatnonzero(is_selected[lattice.word_of_node][lattice.targets])
        sources = lattice.sources[edges]
        columns = (
            sources,
            lattice.best[sources],
            lattice.costs[edges],
            lattice.pieces[edges],
        )
        self._edges_into: dict[int, list[tuple]] = {}
        for target, edge in zip(
            lattice.targets[edges].tolist(), zip(*(c.tolist() for c in columns))
        ):
            self._edges_into.setdefault(target, []).append(edge)

    def paths(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield segmentations in cost order as (extra cost over the best, piece ids per word).

        A partial path's priority is its own cost plus the Viterbi cost of the remaining prefix.
        This heuristic is exact, so the search never expands a dead end. Ties go to the most
        recently added path.
        """
        end_nodes = self._lattice.last[word_indices]
        prefix_costs = [0, *np.cumsum(self._lattice.best[end_nodes]).tolist()]
        end_nodes = end_nodes.tolist()
        tie_breaker = count(0, -1)
        heap = [(prefix_costs[-1], next(tie_breaker), 0, len(word_indices), None, None)]
        while heap:
            _, _, cost, word_pos, node, path = heapq.heappop(heap)
            if node not in self._edges_into:
                if word_pos == 0:
                    yield cost - prefix_costs[-1], _group_pieces_by_word(
                        path, len(word_indices)
                    )
                    continue
                word_pos, node = word_pos - 1, end_nodes[word_pos - 1]
            for source, forward_cost, piece_cost, piece_id in self._edges_into[node]:
                backward_cost = cost + piece_cost
                priority = prefix_costs[word_pos] + forward_cost + backward_cost
                heapq.heappush(
                    heap,
                    (
                        priority,
                        next(tie_breaker),
                        backward_cost,
                        word_pos,
                        source,
                        (word_pos, piece_id, path),
                    ),
                )


def _group_pieces_by_word(path: tuple | None, num_words: int) -> list[list[int]]:
    pieces_by_word = [[] for _ in range(num_words)]
    while path:
        word_pos, piece_id, path = path
        pieces_by_word[word_pos].append(piece_id)
    return pieces_by_word


def _build_edges(
    vocabulary: Vocabulary, data: np.ndarray, remaining_bytes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each edge's start, length and piece id, using byte fallback for unknown characters."""
    # Character length for each UTF-8 leading byte, or 0 for continuation bytes.
    char_lengths = np.repeat(np.int8([1, 0, 2, 3, 4]), [128, 64, 32, 16, 16])[data]
    matches = list(vocabulary.matches(data, remaining_bytes))
    has_piece = np.zeros(len(data), bool)
    for length, starts, _ in matches[:4]:
        char_starts = starts[char_lengths[starts] == length]
        has_piece[np.add.outer(char_starts, np.arange(length))] = True
    fallback_offsets = np.flatnonzero(~has_piece).astype(np.int32)
    lengths, starts, piece_ids = zip(
        (1, fallback_offsets, vocabulary.byte_ids[data[fallback_offsets]]), *matches
    )
    edge_lengths = np.repeat(np.int32(lengths), [len(offsets) for offsets in starts])
    return np.concatenate(starts), edge_lengths, np.concatenate(piece_ids)
