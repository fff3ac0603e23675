"""Encode texts as their N-best SentencePiece segmentations, and decode piece ids back to text.

Texts are not normalized, so decoding is lossless. As in SentencePiece, a leading space is added.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    arrow_udf,
    col,
    concat,
    explode,
    lit,
    reverse,
    size,
    struct,
    transform,
)

from emberline.llm.batches import map_text_batches
from emberline.llm.piece_lattice import BackwardSearch, Lattice
from emberline.llm.pieces import COST_PER_NAT, Vocabulary
from emberline.llm.text import with_struct_fields

_EDIT_SCHEMA = "struct<start:int, end:int, ids:array<int>>"
_ENCODING_SCHEMA = (
    "ids array<int>, score double, "
    f"runners_up array<struct<score:double, edits:array<{_EDIT_SCHEMA}>>>, round_trip boolean"
)


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add up to `n_best` segmentations of each full text.

    * `ids` and `score`: the best segmentation and its log probability;
    * `runners_up`: the alternatives, best first, each stored as its `score` and the `edits` to
      apply to `ids`. Use `explode_segmentations` to expand them;
    * `round_trip`: whether decoding `ids` reproduces the text byte for byte.

    Tie-breaking is deterministic and depends only on the text. A null or empty text has no ids, a
    score of 0 and no alternatives. All rows are returned. Input columns are preserved unless an
    output column has the same name.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")
    return map_text_batches(
        docs,
        text_col,
        lambda texts: _encode(texts, vocabulary, n_best),
        _ENCODING_SCHEMA,
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode `encode_pieces` output to a row per segmentation: 1-based `rank`, `ids`, `score`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["end"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alt: Column, index: Column) -> Column:
        ids = aggregate(reverse(alt["edits"]), col("ids"), apply_edit)
        return struct(
            (index + 2).alias("rank"), ids.alias("ids"), alt["score"].alias("score")
        )

    best = struct(lit(1).alias("rank"), "ids", "score")
    ranked = array_prepend(transform("runners_up", expand_alternative), best)
    return with_struct_fields(encoded, explode(ranked)).drop("runners_up")


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Decode each array of ids into a `decoded` text column. A null array decodes to null.

    Control, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        texts = vocabulary.decode(ids)
        return pa.array(
            [None if t is None else t.decode(errors="replace") for t in texts],
            pa.string(),
        )

    return df.withColumn("decoded", decode_udf(ids_col))


def _encode(texts: list[bytes], vocabulary: Vocabulary, n_best: int) -> list:
    """Build one lattice over the batch's distinct words, then run an N-best search per text."""
    word_ids, words, text_bounds = _split_words(texts, vocabulary.splits_at_words)
    lengths = pc.binary_length(words).to_numpy()
    lattice = Lattice(
        vocabulary, np.frombuffer(words.buffers()[2], np.uint8, lengths.sum()), lengths
    )
    pieces, counts, margins = lattice.best_paths()
    best = (
        pa.ListArray.from_arrays(_prefix_sums(counts), pieces)
        .take(word_ids)
        .flatten()
        .to_numpy()
    )
    piece_bounds = _prefix_sums(counts[word_ids])
    costs = np.diff(
        _prefix_sums(lattice.best[lattice.last][word_ids])[text_bounds]
    ).tolist()

    # Every path passes through each word boundary, so resegmenting one of the n_best - 1 words with
    # the smallest margins beats resegmenting any other word. Prune the other words from the search.
    margins = margins[word_ids]
    candidate_positions = [
        begin + np.sort(np.argsort(margins[begin:end], kind="stable")[: n_best - 1])
        for begin, end in pairwise(text_bounds.tolist())
    ]
    search = BackwardSearch(lattice, word_ids[np.concatenate(candidate_positions)])

    def iter_alternatives(
        positions: np.ndarray, cost: int, offset: int
    ) -> Iterator[tuple[float, list]]:
        spans = zip(
            piece_bounds[positions].tolist(), piece_bounds[positions + 1].tolist()
        )
        current = [
            (start - offset, end - offset, best[start:end].tolist())
            for start, end in spans
        ]
        for extra_cost, path in search.paths(word_ids[positions]):
            edits = [
                (*span, new) for (*span, old), new in zip(current, path) if new != old
            ]
            if edits:
                yield -(cost + extra_cost) / COST_PER_NAT, edits

    offsets = piece_bounds[text_bounds]
    ids = pa.ListArray.from_arrays(offsets, best)
    ranked = map(iter_alternatives, candidate_positions, costs, offsets.tolist())
    return [
        ids,
        [-cost / COST_PER_NAT for cost in costs],
        [list(islice(alternatives, n_best - 1)) for alternatives in ranked],
        [decoded == text for decoded, text in zip(vocabulary.decode(ids), texts)],
    ]


def _split_words(
    texts: list[bytes], split_on_spaces: bool
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return word ids, the distinct words with their leading spaces, and per-text word offsets."""
    prefixed = [b" " + text if text else text for text in texts]
    data = b"".join(prefixed)
    text_starts = _prefix_sums([len(text) for text in prefixed])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_on_spaces & is_space[1:] & ~is_space[:-1]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    return (
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(offsets, text_starts),
    )


def _prefix_sums(values) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
