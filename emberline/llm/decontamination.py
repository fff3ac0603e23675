"""Detect benchmark contamination in training text using spaced seeds, tolerating substitutions.

A seed is a mask such as `##-#` that hashes the words at `#` and ignores those at `-`. A family of
masks is lossless if, for every placement of substitutions in a window, some mask fits in the window
without covering any of them. Every overlap then produces a seed hit, which is verified by comparing
the surrounding words. No Python code runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from emberline.llm.text import (
    evaluate_once,
    document_key,
    normalize_words,
    apply_lookup,
    anti_join_keys,
)
from emberline.llm.workspace import Workspace
from emberline.operators.lookup import join_lookup

# Benchmark seeds are broadcast as a 2^28-bit bitset: at most 2^22 longs for any benchmark size.
FILTER_BITS = 28
# Matches a character from a script written without spaces, plus its combining marks. The range
# check skips the Unicode script lookups for most text.
_UNSPACED_SCRIPT_PATTERN = (
    r"(?=[^\x00-෿])"
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*"
)


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks guaranteed to match any `window` words with at most `substitutions` mismatches."""

    masks: tuple[str, ...]
    window: int
    substitutions: int

    def __post_init__(self):
        if any(
            set(mask) - set("#-") or mask != mask.strip("-") or not mask
            for mask in self.masks
        ):
            raise ValueError("a mask is made of # and -, and begins and ends with #")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(f"these masks would miss substitutions at {positions}")

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [i for i, char in enumerate(mask) if char == "#"] for mask in self.masks
        ]


DEFAULT_SEEDS = SeedFamily(
    ("####-###", "##--#####", "###-#--#-##"), window=13, substitutions=2
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedFamily = DEFAULT_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's `overlaps` with benchmark items (`item_id`, `text`) and `contaminated`.

    Texts are compared as lowercase words without punctuation; in scripts without spaces, each
    character is a word. An overlap requires 13 aligned words with at most two substitutions, unless
    overridden by `seeds`. Shorter items must match exactly and in full. This applies even to
    single-word items, so an item that is a common phrase flags every text containing it.

    One overlap is reported per item and alignment, spanning the first to the last matching window:
    `start` and `item_start` (zero-based word offsets), `length`, `substitutions` and `item_id`.
    Null and empty texts have no overlaps. Null ids are treated like any other id, and duplicate
    items count once. All input rows and columns are preserved, even if the benchmark is empty.
    """
    overlap = struct("start", "length", "item_id", "item_start", "substitutions")
    overlaps_by_doc = (
        _compute_overlaps(docs, benchmark, seeds, id_col, text_col)
        .groupBy("document")
        .agg(sort_array(collect_set(overlap)))
    )

    def add_overlap_columns(df: DataFrame, overlaps: Column) -> DataFrame:
        return df.withColumns(
            {
                "contaminated": overlaps.isNotNull(),
                "overlaps": coalesce(overlaps, array()),
            }
        )

    return apply_lookup(
        docs, document_key(id_col, text_col), overlaps_by_doc, add_overlap_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedFamily = DEFAULT_SEEDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents that `find_overlaps` would flag as contaminated."""
    contaminated = _compute_overlaps(docs, benchmark, seeds, id_col, text_col).select(
        "document"
    )
    return anti_join_keys(docs, document_key(id_col, text_col), contaminated)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily, id_col: str, text_col: str
) -> DataFrame:
    workspace = Workspace(docs.sparkSession)
    docs = docs.select(document_key(id_col, text_col), text_col).toDF(
        "document", "text"
    )
    items = benchmark.select(document_key("item_id", "text"), _tokenize("text"))
    items = workspace.store("items", items.toDF("item", "item_words").distinct())
    sized_items = items.withColumn("item_length", size("item_words"))
    # An item shorter than every mask gets a single seed covering all its words.
    is_short = col("item_length").between(1, min(map(len, seeds.masks)) - 1)
    short_lengths = (
        sized_items.filter(is_short).select("item_length").distinct().collect()
    )
    exact_masks = [list(range(length)) for (length,) in sorted(short_lengths)]
    index = _explode_seed_hashes(sized_items, "item_words", seeds.offsets)
    for offsets in exact_masks:
        short_items = sized_items.filter(col("item_length") == len(offsets))
        index = index.unionByName(
            _explode_seed_hashes(short_items, "item_words", [offsets])
        )
    index = workspace.store(
        "seed-index", index.withColumnRenamed("place", "item_place")
    )
    probes = _explode_seed_hashes(
        docs.select("document", _tokenize("text").alias("words")),
        "words",
        seeds.offsets + exact_masks,
    )
    hits = workspace.store(
        "seed-hits",
        _prefilter_probes(probes, index)
        .join(index, "seed")
        .select(
            "document", "item", "item_length", expr("place - item_place AS diagonal")
        )
        .distinct(),
    )
    candidates = join_lookup(
        docs, hits.select("document"), ["document"], "left_semi"
    ).select("document", evaluate_once(_tokenize("text")).alias("words"))
    aligned = join_lookup(candidates, hits, ["document"]).selectExpr(
        "document",
        "item",
        "greatest(diagonal, 0) AS start",
        "greatest(-diagonal, 0) AS item_start",
        "slice(words, start + 1, item_length - item_start) AS passage",
    )
    return workspace.finish(
        "overlaps", _verify_alignments(aligned.join(items, "item"), seeds)
    )


def _tokenize(text_col: str) -> Column:
    return normalize_words(regexp_replace(text_col, _UNSPACED_SCRIPT_PATTERN, " $0 "))


def _explode_seed_hashes(
    df: DataFrame, words_col: str, masks: list[list[int]]
) -> DataFrame:
    """Explode `words_col` into one `seed` hash per position (`place`) and mask that fits there."""
    hashes = transform(words_col, lambda word: xxhash64(word))
    exploded = df.withColumn(words_col, evaluate_once(hashes)).select(
        "*", posexplode_outer(words_col).alias("place", "word")
    )

    def hash_seed(offsets: list[int]) -> Column:
        # Shifting makes the hash sensitive to word order and is much cheaper than rehashing.
        shifted = (
            shiftleft(get(words_col, col("place") + offset), offset)
            for offset in offsets
        )
        return reduce(lambda left, right: left.bitwiseXOR(right), shifted)

    seed_hashes = exploded.withColumn("seed", explode(array(*map(hash_seed, masks))))
    return seed_hashes.filter("seed IS NOT NULL").drop(words_col, "word")


def _prefilter_probes(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Filter corpus seeds with a broadcast bitset before any shuffle, with no false negatives."""
    cell = shiftrightunsigned("seed", 64 - FILTER_BITS + 6).alias("cell")
    bit_mask = expr(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63))"
    )
    bitset = index.groupBy(cell).agg(bit_or(bit_mask).alias("bits"))
    joined = probes.select("*", cell).join(broadcast(bitset), "cell")
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).select(probes.columns)


def _verify_alignments(aligned: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Compare each `passage` with its item word by word and return the span of matching windows."""
    item_slice = F.slice("item_words", col("item_start") + 1, size("passage"))
    mismatches = zip_with("passage", item_slice, lambda left, right: left != right)
    window = least(size("item_words"), lit(seeds.window))
    allowed = when(window == seeds.window, seeds.substitutions).otherwise(0)

    def count_mismatches(start: Column, length: Column) -> Column:
        return size(array_remove(F.slice("differs", start + 1, length), False))

    def is_match(start: Column) -> Column:
        return (start + window <= size("differs")) & (
            count_mismatches(start, window) <= allowed
        )

    match_starts = F.filter(sequence(lit(0), size("differs")), is_match)
    first_match = array_min("good")
    length = array_max("good") + window - first_match
    return (
        aligned.withColumn("differs", evaluate_once(mismatches))
        .withColumn("good", evaluate_once(match_starts))
        .filter(size("good") > 0)
        .select(
            "document",
            (col("start") + first_match).alias("start"),
            length.alias("length"),
            col("item.id").alias("item_id"),
            (col("item_start") + first_match).alias("item_start"),
            count_mismatches(first_match, length).alias("substitutions"),
        )
    )
