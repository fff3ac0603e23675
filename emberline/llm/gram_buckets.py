"""Bucket similar lines using MinHash LSH over character n-grams.

Two lines agree on a MinHash with probability equal to the Jaccard similarity of their n-grams, and
share a bucket if all four MinHashes in a band agree. Clustered edits affect few n-grams, so such
pairs almost always collide. Edits spread across a line affect many, so those pairs can be missed.

The shortest lines have too few n-grams for LSH, so they are also bucketed by their deletion
variants, which gives no false negatives.
"""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    col,
    concat,
    count,
    encode,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    overlay,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from emberline.llm.comparison import group_members_by_pass, in_passes
from emberline.llm.edit_distance import (
    allowed_edits,
    are_counted_lines_similar,
    with_character_counts,
)
from emberline.llm.hamming import BITS
from emberline.llm.node_sets import NodeBitmap
from emberline.llm.workspace import Workspace, large_agg_hash_map
from emberline.operators.lookup import join_lookup

HASHES = 64
# One band starts at each hash. All offset differences are distinct, so bands share at most a hash.
_BAND = (0, 1, 3, 7)
SHORT_LINE = 14
# N-grams are hash-partitioned into bins, and each bin produces only its subset of the MinHashes.
_BINS = 8
# Lines with n-grams up to this width have too few to fill the bins, so every bin gets all of them.
_NARROW = 4
# MinHashes are truncated to their low 16 bits and packed four per long. Equal hashes stay equal.
_PER_LONG = 4
# Up to this width, most collisions are false positives. Such lines have at most 160 characters.
_CHANCE_WIDTH = 5
# Sampling one in this many lines is enough to detect skewed buckets that would cause stragglers.
_ONE_IN = 1_000


def assign_gram_buckets(
    lines: DataFrame,
    num_parts: int,
    similarity: float,
    radius: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per `node` and `bucket` that its non-empty `line` shares with a candidate.

    Node ids are non-negative longs. Signatures are computed in `num_parts` parts, and more parts
    mean more passes over the bands. Each frees its shuffle files before the next starts. The
    `fingerprint` encodes line length: fingerprints of similar lines differ in at most `radius` bits.
    """
    parts = enumerate(_split_by_node_range(lines, num_parts))
    signature_parts = {
        f"signatures-{n}": compute_minhash_signatures(part, similarity)
        for n, part in parts
    }
    with large_agg_hash_map(lines.sparkSession):
        signatures = workspace.store_parts(signature_parts)
    deletion_buckets = (
        lines.filter(col("length") <= SHORT_LINE)
        .select(
            "node",
            explode(_deletion_variant_hashes(col("line"), similarity)).alias("bucket"),
        )
        .withColumn("bucket", _marked(col("bucket"), lit(True)))
    )
    large_buckets = workspace.store(
        "crowded",
        _find_large_buckets(
            _assign_band_buckets(signatures, range(HASHES)).union(deletion_buckets)
        ),
    )
    # A line's bands take more space than its text. Bands of the same bin read the same columns.
    bands_by_bin = sorted(range(HASHES), key=lambda band: band % _BINS)
    passes = [
        _assign_band_buckets(signatures, bands)
        for bands in batched(bands_by_bin, math.ceil(HASHES / num_parts**2))
    ]
    passes[0] = passes[0].union(deletion_buckets)
    candidate_parts = {
        f"bands-{n}": df
        for n, df in enumerate(_drop_singleton_buckets(passes, large_buckets))
    }
    candidates = workspace.store(
        "met", workspace.store_parts(candidate_parts).distinct()
    )
    workspace.drop(*signature_parts, *candidate_parts, "crowded")

    wide = candidates.filter(~_is_narrow_bucket()).join(lines.drop("line"), "node")
    narrow = _drop_unmatched_members(
        candidates.filter(_is_narrow_bucket()), lines, similarity, workspace
    )
    fingerprint = length_code(col("length"), similarity, radius).alias("fingerprint")
    return wide.unionByName(narrow).select("node", fingerprint, "bucket")


def length_code(length: Column, similarity: float, radius: int) -> Column:
    """Encode `length` in 64 bits, flipping one more bit each time it grows by a fixed factor.

    The codes of two similar lines are within Hamming distance `radius`.
    """
    # The margin prevents rounding errors from excluding pairs exactly at the threshold.
    flips_per_log = radius / -math.log(0.99 * similarity) if similarity > 0.001 else 0.0
    flips = (floor(log(length) * flips_per_log) % (2 * BITS)).cast("int")
    code = call_function("shiftleft", lit(-1).cast("long"), flips % BITS)
    return when(flips < BITS, code).otherwise(bitwise_not(code))


def compute_minhash_signatures(lines: DataFrame, similarity: float) -> DataFrame:
    """Compute a packed MinHash signature for each `node` and n-gram `width` used at its `length`.

    Each packed long is a column, starting at `least0`. Lines that can only match short lines need
    no signature and are skipped.
    """
    hashes_per_bin = HASHES // _BINS
    length = col("length")
    min_length = SHORT_LINE + 1 - allowed_edits(lit(SHORT_LINE + 1), similarity)
    # Two-byte code units allow constant-time slicing, whereas strings are scanned from the start.
    encoded = encode(concat(lit(" "), "line", lit(" ")), "UTF-16BE")
    target_bins = expr(f"if(width <= {_NARROW}, sequence(0, {_BINS - 1}), array(-1))")
    ngrams = (
        lines.filter(length >= min_length)
        # Shuffle the text, which is smaller than its bins, so merging the bins needs no shuffle.
        .repartition("node")
        .withColumn("width", explode(_gram_widths(length, similarity)))
        .withColumn("only", explode(target_bins))
        .withColumn("units", encoded)
        .selectExpr(
            "*", "explode(sequence(1, length(units) - 2 * width + 1, 2)) AS start"
        )
        .withColumn("gram", expr("xxhash64(only, substring(units, start, 2 * width))"))
        .withColumn(
            "slot", expr(f"width * {_BINS} + if(only < 0, gram & {_BINS - 1}, only)")
        )
    )

    def pack_hashes(start: int) -> Column:
        hashes = [
            f"min(xxhash64(gram ^ {start + n})) & 65535" for n in range(_PER_LONG)
        ]
        return expr(
            " | ".join(f"shiftleft({h}, {16 * n})" for n, h in enumerate(hashes))
        )

    long_indices = range(hashes_per_bin // _PER_LONG)
    # Combine width and bin into one grouping key, since every n-gram needs a group lookup.
    bins = ngrams.groupBy("node", "slot").agg(
        *[pack_hashes(_PER_LONG * n).alias(f"p{n}") for n in long_indices]
    )
    signature_cols = [
        expr(f"bit_or(if(slot % {_BINS} = {b}, p{n}, 0)) AS least{n * _BINS + b}")
        for n in long_indices
        for b in range(_BINS)
    ]
    return bins.groupBy("node", expr(f"slot div {_BINS} AS width")).agg(*signature_cols)


def _split_by_node_range(lines: DataFrame, num_parts: int) -> list[DataFrame]:
    """Split lines into roughly equal `node` ranges, so reading one skips the others' files."""
    quantiles = [n / num_parts for n in range(1, num_parts)]
    parts, remaining = [], lines
    for boundary in lines.approxQuantile("node", quantiles, 0.01) if quantiles else []:
        parts.append(remaining.filter(col("node") <= int(boundary)))
        remaining = remaining.filter(col("node") > int(boundary))
    return [*parts, remaining]


def _assign_band_buckets(signatures: DataFrame, bands: Sequence[int]) -> DataFrame:
    """Assign each signature one `bucket` per band. A band's MinHashes come from different bins."""

    def locate_hash(hash_index: int) -> tuple[str, int]:
        index_in_bin, bin_index = divmod(hash_index % HASHES, _BINS)
        long_index, index_in_long = divmod(index_in_bin, _PER_LONG)
        return f"least{long_index * _BINS + bin_index}", 16 * index_in_long

    signature_cols = sorted(
        {locate_hash(band + offset)[0] for band in bands for offset in _BAND}
    )

    def build_band_struct(band: int) -> str:
        fields = [f"{band} AS band"]
        for n, (col_name, bit) in enumerate(
            locate_hash(band + offset) for offset in _BAND
        ):
            fields += [
                f"{signature_cols.index(col_name)} AS long{n}",
                f"{bit} AS bit{n}",
            ]
        return f"struct({', '.join(fields)})"

    # One expression per band would make the generated method too large for the JVM to compile.
    banded = signatures.select(
        "node", "width", array(*signature_cols).alias("least")
    ).selectExpr("*", f"inline(array({', '.join(map(build_band_struct, bands))}))")
    hashes = [
        f"shiftleft(shiftright(least[long{n}], bit{n}) & 65535, {16 * n})"
        for n in range(len(_BAND))
    ]
    bucket = expr(f"xxhash64(width * {HASHES} + band, {' | '.join(hashes)})")
    return banded.select(
        "node", _marked(bucket, col("width") <= _CHANCE_WIDTH).alias("bucket")
    )


def _marked(bucket: Column, is_narrow: Column) -> Column:
    """Pack the narrow n-gram flag into the bucket's low bit to avoid shuffling an extra column."""
    return shiftleft(bucket, 1).bitwiseOR(is_narrow.cast("long"))


def _is_narrow_bucket() -> Column:
    return col("bucket").bitwiseAND(1) == 1


def _find_large_buckets(assignments: DataFrame) -> DataFrame:
    sampled_counts = (
        assignments.filter(xxhash64("node") % _ONE_IN == 0).groupBy("bucket").count()
    )
    return sampled_counts.filter("count > 4").select("bucket")


def _drop_singleton_buckets(
    passes: list[DataFrame], crowded: DataFrame
) -> list[DataFrame]:
    """Drop single-row buckets from each pass. Known large buckets (`crowded`) skip the count.

    Other buckets are rekeyed by a hash of their members, so buckets with the same members merge.
    """

    def drop_singletons(df: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy("bucket")
        # Most rows are singletons. Drop them first so that node hashes never need to be shuffled.
        candidates = df.withColumn("size", count("*").over(bucket_window)).filter(
            "size > 1"
        )
        rekeyed = candidates.withColumn(
            "name", bit_xor(xxhash64("node")).over(bucket_window)
        )
        return rekeyed.select(
            "node", _marked(col("name"), _is_narrow_bucket()).alias("bucket")
        )

    def drop_singletons_with_skew(df: DataFrame) -> DataFrame:
        skewed = join_lookup(df, crowded, ["bucket"], "left_semi")
        return drop_singletons(
            join_lookup(df, crowded, ["bucket"], "left_anti")
        ).unionByName(skewed)

    return list(
        map(drop_singletons if crowded.isEmpty() else drop_singletons_with_skew, passes)
    )


def _drop_unmatched_members(
    candidates: DataFrame, lines: DataFrame, similarity: float, workspace: Workspace
) -> DataFrame:
    """Keep narrow-bucket members that match another line in their bucket, and add their `length`.

    The comparison runs inside a semi join that stops at each row's first match, so false-positive
    pairs are never written or shuffled.
    """
    narrow = workspace.store(
        "narrow", NodeBitmap(workspace, "narrow-nodes", candidates).inside(lines)
    )
    memberships = group_members_by_pass(candidates, ["node"])
    with_counts = workspace.store(
        "counted", with_character_counts(narrow, similarity).join(memberships, "node")
    )
    is_candidate_pair = expr("own.bucket = other.bucket AND own.node != other.node")
    is_match = is_candidate_pair & are_counted_lines_similar("own", "other")

    def filter_matched(df: DataFrame) -> DataFrame:
        matched = df.alias("own").join(
            df.alias("other").hint("merge"), is_match, "left_semi"
        )
        return matched.select("node", "length", "bucket")

    members = in_passes(with_counts, filter_matched, workspace, "matched")
    workspace.drop("narrow", "narrow-nodes", "counted")
    return members


def _deletion_variant_hashes(line: Column, similarity: float) -> Column:
    """Hash every variant within the allowed number of deletions. Similar lines share a variant."""
    min_length = F.length(line) - allowed_edits(F.length(line), similarity)

    def expand_deletions(text: Column) -> Column:
        # Deleting at the position past the end keeps the original text.
        positions = sequence(lit(1), F.length(text) + 1)
        deletions = transform(positions, lambda pos: overlay(text, lit(""), pos, 1))
        return when(F.length(text) > min_length, deletions).otherwise(array(text))

    variants = array(line)
    for _ in range(math.ceil(SHORT_LINE * (1 - similarity))):
        variants = array_distinct(flatten(transform(variants, expand_deletions)))
    return transform(variants, lambda text: xxhash64(text))


def _gram_widths(length: Column, similarity: float) -> Column:
    """Return the n-gram widths for a line of this length and any longer lines it could match.

    Longer lines use wider n-grams, since all long lines in a language share the same narrow ones.
    """

    def get_width(size: Column) -> Column:
        return least(greatest(ceil(log2(size / 5)), lit(2)), lit(10)).cast("int")

    return sequence(get_width(length), get_width(length / max(similarity, 1e-6)))
