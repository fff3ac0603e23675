"""SentencePiece vocabulary backed by a trie for vectorized piece matching."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

SPACE_MARK = "▁"
# Costs are fixed-point negative log probabilities, so that sums and ties are exact.
COST_PER_NAT = 1 << 20
# As in SentencePiece, byte fallback costs this many nats more than the rarest piece.
FALLBACK_PENALTY = 10


class Vocabulary:
    """The surface form and cost of each piece id.

    `scores` holds the log probability of each normal piece. `byte_ids` holds the ids of the 256
    byte fallback pieces, which encode out-of-vocabulary characters.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self.surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = np.array(byte_ids, np.int32)
        fallback_score = min(scores.values()) - FALLBACK_PENALTY
        neg_log_probs = np.array(
            [-scores.get(piece_id, fallback_score) for piece_id in range(len(surfaces))]
        )
        self.costs = np.rint(neg_log_probs * COST_PER_NAT).astype(np.int64)

        children, node_to_piece = {}, {}
        for piece_id in scores:
            node = 0
            for byte in surfaces[piece_id]:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece[node] = piece_id
        self._branches = np.array(list(children), np.int32)
        self._piece_at = np.array(
            [node_to_piece.get(n, -1) for n in range(len(children) + 1)], np.int32
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a model file with byte fallback. The file is only needed on the calling machine.

        BPE models store merge ranks instead of unigram log probabilities, so their pieces are
        assigned probabilities proportional to 1 / rank, following Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces, scores, byte_ids = [], {}, []
        for piece_id in range(model.vocab_size()):
            token = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(token[3:5]))
                byte_ids.append(piece_id)
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(token.replace(SPACE_MARK, " ").encode())
                scores[piece_id] = model.get_score(piece_id)
        if len(byte_ids) != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece_id: -math.log(rank * harmonic_sum)
                for rank, piece_id in enumerate(scores, 1)
            }
        return cls(surfaces, scores, sorted(byte_ids, key=surfaces.__getitem__))

    @cached_property
    def splits_at_words(self) -> bool:
        """True if no piece crosses a space-delimited word boundary."""
        return not pc.any(pc.match_substring_regex(self.surfaces, "[^ ] ")).as_py()

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, piece ids) for the matches of each length in `data`.

        `remaining_bytes` limits the match length at each offset. The trie is traversed from all
        offsets in lockstep, and an offset is dropped once it has no matching transition.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes, length = np.zeros(len(data), np.int32), 0
        while len(starts):
            nodes = self._children[nodes << 8 | data[starts + length]].astype(np.int32)
            length += 1
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            yield length, starts[matched], piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of piece ids to bytes, skipping null and unknown ids."""
        flat_ids = ids.values
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.surfaces))
        )
        surfaces = self.surfaces.take(pc.if_else(is_known, flat_ids, None)).fill_null(
            b""
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, surfaces), b"")
        decoded = pc.if_else(ids.is_valid(), joined, None).to_pylist()
        return [text and text.removeprefix(b" ") for text in decoded]

    @cached_property
    def _children(self) -> np.ndarray:
        """Trie transition table by node and byte. It is large, so each task builds its own."""
        num_nodes = len(self._piece_at)
        transitions = np.zeros(num_nodes << 8, np.min_scalar_type(num_nodes))
        transitions[self._branches] = np.arange(1, num_nodes)
        return transitions
