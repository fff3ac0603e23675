"""Deduplicate long substrings across documents, using difference-cover anchors.

Anchors are short word n-grams, hashed only at start positions in a difference cover. For any two
occurrences of a window, some offset into the window is a cover position in both, so they share an
anchor. Shared anchors are then extended to the surrounding candidate windows, and only those are
hashed and compared. Duplicates are grouped by hash instead of compared pairwise, so the row count
is linear in the number of documents that contain a passage.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, flatten, md5, struct
from pyspark.sql.types import StructType

from emberline.functions.measures import max_measure, min_measure
from emberline.llm.batches import slice_batch, to_utf8, map_text_batches
from emberline.llm.text import document_key, apply_lookup
from emberline.llm.workspace import Workspace
from emberline.operators.ordering import Ordering, overall

_DOCUMENT_KEY_COLUMNS = ["id", "text_hash"]
_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_RESULT_SCHEMA = (
    "kept_text string, n_words long, n_removed long, "
    "removed_spans array<struct<start:int, end:int>>"
)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of residues whose pairwise differences cover every remainder modulo the period."""

    period: int
    residues: tuple[int, ...]

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is not a difference cover modulo {self.period}"
            )

    def positions(self, count: int) -> np.ndarray:
        """Return the positions below `count` that are in the cover."""
        grid = np.add.outer(
            np.arange(0, count, self.period), np.mod(self.residues, self.period)
        )
        return grid[grid < count]


# A perfect difference set: about one position in five is an anchor.
DEFAULT_COVER = DifferenceCover(31, (0, 1, 3, 8, 12, 18))


def dedup_substrings(
    docs: DataFrame,
    window: int = 50,
    cover: DifferenceCover = DEFAULT_COVER,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `kept_text`, `n_words`, `n_removed` and `removed_spans` (0-based, half-open word ranges).
    Words are split on ASCII whitespace and compared without normalization, using a 128-bit hash of
    each input window. Removing a word also removes its trailing whitespace.

    Repeats within the same id are kept. A null text has no words and an empty `kept_text`. Rows
    with a null id are excluded from matching and keep their full text. All rows are returned,
    including duplicates. Input columns are preserved unless an output column has the same name.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    key = document_key(id_col, text_col)
    keyed = docs.filter(col(id_col).isNotNull()).select(
        key.alias("key"), to_utf8(text_col)
    )

    def dedup_batch(texts: list[bytes], repeats: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    _remove_duplicate_spans(*pair, window)
                    for pair in zip(texts, repeats)
                )
            )
        )

    def remove_repeats(df: DataFrame, repeats: Column) -> DataFrame:
        return map_text_batches(
            df, text_col, dedup_batch, _RESULT_SCHEMA, repeats=repeats
        )

    return apply_lookup(
        docs,
        key,
        _find_duplicate_windows(keyed.select("key.*", "text"), window, cover),
        remove_repeats,
    )


def _find_duplicate_windows(
    docs: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return the `starts` of duplicate windows per affected document; null means all windows."""
    workspace = Workspace(docs.sparkSession)
    exact_duplicates = workspace.store(
        "copies", _find_exact_duplicates(docs, workspace)
    )
    shared_anchors = _find_shared_anchors(
        docs, window - cover.period + 1, cover, workspace
    )
    # Keep only the first of each group of identical texts as its representative.
    shared_anchors = workspace.store(
        "anchors",
        shared_anchors.join(exact_duplicates, _DOCUMENT_KEY_COLUMNS, "left_anti"),
    )

    def select_candidate_starts(count: int, anchors: pa.ListScalar) -> np.ndarray:
        ends = anchors.values.to_numpy() + 1
        return np.flatnonzero(_coverage_mask(ends - cover.period, ends, count))

    candidates = docs.join(shared_anchors, _DOCUMENT_KEY_COLUMNS)
    window_hashes = _hash_ngrams(
        candidates,
        window,
        select_candidate_starts,
        xxhash.xxh3_128_digest,
        ["high", "low"],
    )
    by_hash = Ordering(keys=["high", "low"], order=["id"])
    duplicates = (
        by_hash.scan(
            workspace.store("windows", window_hashes), first=overall(min_measure("id"))
        )
        .filter("id > first")
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(flatten(collect_set("starts")).alias("starts"))
        .unionByName(exact_duplicates, allowMissingColumns=True)
        .select(
            struct(*_DOCUMENT_KEY_COLUMNS).alias("document"),
            struct("starts").alias("repeats"),
        )
    )
    return workspace.finish("repeats", duplicates)


def _find_exact_duplicates(docs: DataFrame, workspace: Workspace) -> DataFrame:
    digests = workspace.store(
        "digests", docs.select(*_DOCUMENT_KEY_COLUMNS, md5("text").alias("digest"))
    )
    by_hash = Ordering(keys=["text_hash", "digest"], order=["id"])
    duplicates = by_hash.scan(digests, first=overall(min_measure("id"))).filter(
        "id > first"
    )
    return duplicates.select(_DOCUMENT_KEY_COLUMNS).distinct()


def _find_shared_anchors(
    docs: DataFrame, ngram_size: int, cover: DifferenceCover, workspace: Workspace
) -> DataFrame:
    """Return, per document, the start positions of `anchors` that also occur in another text."""
    anchors = _hash_ngrams(
        docs, ngram_size, cover.positions, xxhash.xxh3_64_digest, ["anchor"]
    )
    scanned = Ordering(keys=["anchor"], order=["id"]).scan(
        workspace.store("anchors", anchors),
        least=overall(min_measure("text_hash")),
        greatest=overall(max_measure("text_hash")),
    )
    shared = scanned.filter("least != greatest")
    return shared.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        flatten(collect_set("starts")).alias("anchors")
    )


def _hash_ngrams(
    docs: DataFrame,
    ngram_size: int,
    select_starts: Callable[..., np.ndarray],
    hash_fn: Callable[[bytes], bytes],
    hash_cols: list[str],
) -> DataFrame:
    """Return each document's distinct word n-grams as `starts` and a hash (longs in `hash_cols`).

    `select_starts` chooses the start positions to hash. It receives the number of n-grams in the
    text, followed by the values of any columns after `text`.
    """
    extra_cols = docs.columns[docs.columns.index("text") + 1 :]
    ngram_schema = StructType.fromDDL(
        ", ".join(["starts array<int>", *(f"{name} long" for name in hash_cols)])
    )
    schema = StructType([*docs.select(_DOCUMENT_KEY_COLUMNS).schema, *ngram_schema])

    def hash_text(text: bytes, *extra_values: pa.Scalar) -> tuple[np.ndarray, bytes]:
        words = text.split()
        starts = select_starts(max(len(words) - ngram_size + 1, 0), *extra_values)
        padded = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
        bounds = zip(spaces[starts].tolist(), spaces[starts + ngram_size].tolist())
        return starts, b"".join([hash_fn(padded[begin:end]) for begin, end in bounds])

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch):
                texts = chunk["text"].to_pylist()
                starts, digests = zip(
                    *map(hash_text, texts, *chunk.select(extra_cols).columns)
                )
                row_indices = np.repeat(
                    np.arange(len(chunk)), [len(row_starts) for row_starts in starts]
                )
                hashes = (
                    np.frombuffer(b"".join(digests), np.int64)
                    .reshape(-1, len(hash_cols))
                    .T
                )
                distinct, grouped_starts = _group_values_by_key(
                    np.vstack([hashes, row_indices]), np.concatenate(starts)
                )
                keys = chunk.select(_DOCUMENT_KEY_COLUMNS).take(distinct[-1]).columns
                yield pa.record_batch(
                    [*keys, grouped_starts, *distinct[:-1]], schema.names
                )

    return docs.mapInArrow(hash_batches, schema)


def _group_values_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the distinct columns of the `keys` matrix and the list of values for each."""
    order = np.lexsort(keys)
    keys = keys[:, order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    bounds = np.append(np.flatnonzero(is_group_start), len(order))
    return keys[:, is_group_start], pa.ListArray.from_arrays(
        bounds, values[order].astype(np.int32)
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of length `count` marking the positions inside any of the half-open ranges."""
    start_counts, end_counts = (
        np.bincount(bounds.clip(0, count), minlength=count + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:count] > 0


def _remove_duplicate_spans(
    text: bytes, repeats: pa.StructScalar, window: int
) -> tuple[str, int, int, list[tuple]]:
    n_words = len(text.split())
    if not repeats.is_valid or n_words < window:
        return text.decode(errors="replace"), n_words, 0, []
    repeat_starts = repeats["starts"]
    starts = (
        repeat_starts.values.to_numpy()
        if repeat_starts.is_valid
        else np.arange(n_words - window + 1)
    )
    is_removed = _coverage_mask(starts, starts + window, n_words)
    edges = np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()
    indent = text[: len(text) - len(text.lstrip())]
    kept_text = indent + b"".join(
        compress(_WORD_AND_SPACE.findall(text), (~is_removed).tolist())
    )
    spans = list(zip(edges[::2], edges[1::2]))
    return kept_text.decode(errors="replace"), n_words, int(is_removed.sum()), spans
