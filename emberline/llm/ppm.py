"""Prediction by partial matching over bytes, with escape method C and exclusions (Moffat, 1990).

Each n-gram holds up to seven bytes, packed into an integer after a leading sentinel 1 bit. Its last
byte is the symbol, so `gram >> 8` is its context, and 1 is the empty context.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode

from emberline.llm.batches import SLICE_BYTES, slice_batch, to_utf8
from emberline.llm.workspace import Workspace

MAX_ORDER = 6
MAX_LABELS = 1_000
# Texts are left-padded with a byte that never occurs in UTF-8.
PADDING = b"\xff"


def suffix(grams, length):
    """Return the last `length` bytes of packed n-grams. Accepts integers or arrays."""
    sentinel = 1 << 8 * length
    return grams & (sentinel - 1) | sentinel


def text_grams(texts: list[bytes], order: int) -> np.ndarray:
    """Return one packed n-gram per text byte, containing it and the preceding `order` bytes."""
    padded = b"".join(PADDING * 8 + text for text in texts)
    # Sliding 8-byte big-endian windows: window i ends at byte i + 7.
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    run_lengths = [length for text in texts for length in (8, len(text))]
    is_text = np.repeat([False, True] * len(texts), run_lengths)[7:]
    return suffix(windows.astype(np.int64)[is_text], order + 1)


@dataclass(frozen=True, eq=False)
class ContextTree:
    """An immutable PPM model holding symbol and escape code lengths, in bits, for each context.

    Both `grams` and `contexts` are sorted. Escape costs already account for the symbols excluded
    from the next shorter context, so computing code lengths takes only lookups and additions.
    """

    order: int
    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, grams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build a tree from counts of distinct n-grams, which must include all their suffixes."""
        sort_order = np.argsort(grams)
        grams = grams[sort_order]
        counts = counts[sort_order]
        lengths = np.searchsorted(1 << 8 * np.arange(1, order + 2), grams, side="right")
        contexts, context_starts, context_indices, num_symbols = np.unique(
            grams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts) + num_symbols
        probs = counts / context_totals[context_indices]

        # The empty context backs off to a uniform distribution over all 256 bytes.
        suffix_indices = np.searchsorted(grams, suffix(grams, lengths - 1))
        backoff_probs = np.where(lengths > 1, probs[suffix_indices], 1 / 256)
        remaining_mass = 1 - np.add.reduceat(backoff_probs, context_starts)
        with np.errstate(divide="ignore"):
            escape_bits = np.log2(remaining_mass) - np.log2(
                num_symbols / context_totals
            )
        return cls(order, grams, -np.log2(probs), contexts, escape_bits)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each full-length n-gram."""
        bits = np.full(len(grams), 8.0)
        if not len(self.grams):
            return bits
        for length in range(1, self.order + 2):
            suffixes = suffix(grams, length)
            indices, is_known = _search_sorted(self.contexts, suffixes >> 8)
            bits += np.where(is_known, self.escape_bits[indices], 0)
            indices, is_known = _search_sorted(self.grams, suffixes)
            bits = np.where(is_known, self.symbol_bits[indices], bits)
        return bits

    def code_length(self, gram: bytes) -> float:
        """Return the code length in bits of the last byte of `gram`, given the preceding bytes."""
        symbol_bits, escape_bits = self._lookups
        packed, escape_cost = int.from_bytes(gram), 0.0
        for length in range(min(len(gram), self.order + 1), 0, -1):
            packed = suffix(packed, length)
            if packed in symbol_bits:
                return escape_cost + symbol_bits[packed]
            escape_cost += escape_bits.get(packed >> 8, 0.0)
        return escape_cost + 8

    @cached_property
    def _lookups(self) -> tuple[dict[int, float], dict[int, float]]:
        return (
            dict(zip(self.grams.tolist(), self.symbol_bits.tolist())),
            dict(zip(self.contexts.tolist(), self.escape_bits.tolist())),
        )


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries


def train_context_trees(
    examples: DataFrame,
    order: int,
    max_grams: int | None = None,
    preprocess: Callable[[list[bytes]], list[bytes]] = list,
) -> dict[str, ContextTree]:
    """Train one tree per `label` with non-empty `text`, using all rows after `preprocess`.

    Each tree keeps every n-gram with its exact count and must fit in the memory of one process. If
    `max_grams` is set, n-grams with a count below 1 / `max_grams` of the label's total bytes are
    pruned. This leaves at most `max_grams` n-grams per length and makes code lengths approximate.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                for chunk in slice_batch(
                    batch.filter(pc.equal(batch["label"], label)), 3 * SLICE_BYTES
                ):
                    grams = text_grams(preprocess(chunk["text"].to_pylist()), order)
                    grams, counts = np.unique(grams, return_counts=True)
                    labels = pa.repeat(label, len(grams))
                    yield pa.record_batch({"label": labels, "gram": grams, "n": counts})

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("label", "gram").agg(F.sum("n").alias("n"))

    highest_order_counts = sum_counts(
        examples.select(col("label").cast("string"), to_utf8("text"))
        .dropna(subset="label")
        .mapInArrow(count_grams, "label string, gram long, n long")
    )
    sentinels = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = array(*[col("gram") % sentinel + sentinel for sentinel in sentinels])
    workspace = Workspace(examples.sparkSession)
    counts = workspace.store(
        "grams", sum_counts(highest_order_counts.withColumn("gram", explode(suffixes)))
    )

    unigram_counts = counts.filter(col("gram") < 2 * sentinels[0])
    label_totals = unigram_counts.groupBy("label").agg(F.sum("n").alias("total"))
    if label_totals.count() > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    if max_grams is not None:
        counts = counts.join(broadcast(label_totals), "label").filter(
            f"n >= total / {max_grams}"
        )
    table = counts.select("label", "gram", "n").toArrow()
    workspace.drop("grams")

    def build_tree(label: str) -> ContextTree:
        label_counts = table.filter(pc.field("label") == label)
        return ContextTree.from_counts(
            order, label_counts["gram"].to_numpy(), label_counts["n"].to_numpy()
        )

    return {
        label: build_tree(label)
        for label in sorted(table["label"].unique().to_pylist())
    }
