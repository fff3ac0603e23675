"""Remove exact and near-duplicate lines across a corpus. All processing runs in the JVM."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from emberline.llm.comparison import LineComparator
from emberline.llm.edit_distance import allowed_edits, is_within_edit_distance
from emberline.llm.gram_buckets import assign_gram_buckets
from emberline.llm.hamming import (
    BITS,
    assign_hamming_buckets,
    connect_members,
    pigeonhole_masks,
)
from emberline.llm.node_sets import NodeBitmap
from emberline.llm.text import evaluate_once, document_key, normalize_text, apply_lookup
from emberline.llm.workspace import Workspace
from emberline.operators.lookup import join_lookup

_BYTE_ONES = 0x0101010101010101
# Process a large corpus in parts so that only one part's shuffle data is on disk at a time.
LINES_PER_PART = 300_000
_MOST_PARTS = 4


def dedup_lines(
    docs: DataFrame,
    radius: int = 3,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate similar lines and add `removed_lines`, the zero-based numbers of those removed.

    Lines are split on LF and compared as lowercase words without punctuation. Two lines match if
    1 - edit distance / longer length is at least `similarity`. Each connected component keeps the
    occurrence with the lowest id and line number.

    Two lines are candidates if the SimHashes of their distinct words differ in at most `radius`
    bits, or if they share a MinHash band of character n-grams. Every match is verified, but a pair
    with many edits spread across the line can be missed.

    Lines without a letter or digit are always kept. Null text stays null, and text with every line
    removed becomes empty. Rows with a null id are excluded from matching and left unchanged. All
    rows are returned, including duplicates. Input columns are preserved unless an output column
    has the same name.
    """
    if not 0 <= similarity <= 1:
        raise ValueError("the similarity must be from 0 to 1")
    doc_key = document_key(id_col, text_col)
    keyed_docs = (
        docs.filter(col(id_col).isNotNull())
        .select(doc_key, text_col)
        .toDF("document", "text")
    )

    def remove_lines(df: DataFrame, removed_indices: Column) -> DataFrame:
        lines = split(text_col, "\n")
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        # Bind the lines in the outer lambda to avoid splitting the text again for each index.
        retained_lines = transform(
            array(lines), lambda arr: transform(retained_indices, lambda i: arr[i])
        )[0]
        text = when(removed_indices.isNull(), col(text_col)).otherwise(
            array_join(retained_lines, "\n")
        )
        return df.withColumns(
            {text_col: text, "removed_lines": coalesce(removed_indices, array())}
        )

    return apply_lookup(
        docs,
        doc_key,
        _find_duplicate_lines(keyed_docs, radius, similarity),
        remove_lines,
    )


def choose_num_blocks(num_lines: int, radius: int) -> int:
    """Return the minimum number of pigeonhole blocks that gives at least eight buckets per line.

    More blocks mean more hash tables but fewer random collisions. The block count does not affect
    the deduplication result.
    """
    required_bits = math.log2(8 * max(num_lines, 1))
    return next(
        (
            n
            for n in range(radius + 1, BITS)
            if BITS * (n - radius) / n >= required_bits
        ),
        BITS,
    )


def with_simhash(df: DataFrame, hashes_col: str) -> DataFrame:
    """Replace an array of longs with its SimHash `fingerprint`: the bits set in over half of them.

    The remaining columns must form a unique key. Each long packs eight one-byte counters, so up to
    127 hashes need 8 sums rather than 64. Only longer arrays need partial sums unpacked and added.
    """
    key_cols = [name for name in df.columns if name != hashes_col]
    exploded_hashes = df.withColumn("size", size(hashes_col)).select(
        *key_cols, "size", posexplode_outer(hashes_col)
    )
    packed_sums = [
        f"sum(shiftright(col, {n}) & {_BYTE_ONES}) AS packed{n}" for n in range(8)
    ]
    partial_counts = exploded_hashes.groupBy(*key_cols, expr("pos div 127")).agg(
        F.max("size").alias("size"), count("*").alias("n"), *map(expr, packed_sums)
    )

    # With this bias, a counter reaches 64 if and only if its bit is set in most of the hashes.
    bias = f"(63 - n div 2) * {_BYTE_ONES}"
    packed_majorities = [
        f"shiftleft(shiftright(packed{n} + {bias}, 6) & {_BYTE_ONES}, {n})"
        for n in range(8)
    ]
    bit_counts = [
        f"sum(shiftright(packed{bit % 8}, {bit - bit % 8}) & 255)"
        for bit in range(BITS)
    ]
    bit_majorities = [
        f"shiftleft(bigint(2 * {n} > sum(n)), {bit})"
        for bit, n in enumerate(bit_counts)
    ]
    short_simhashes = partial_counts.filter("size <= 127").select(
        *key_cols, expr(" | ".join(packed_majorities))
    )
    long_simhashes = (
        partial_counts.filter("size > 127")
        .groupBy(key_cols)
        .agg(expr(" | ".join(bit_majorities)))
    )
    return (
        short_simhashes.union(long_simhashes)
        .toDF(*key_cols, "fingerprint")
        .fillna({"fingerprint": 0})
    )


def _find_duplicate_lines(docs: DataFrame, radius: int, similarity: float) -> DataFrame:
    """Return the line numbers to remove from each affected `document`."""
    # Ids are usually unique, and checking that is much cheaper than shuffling the texts.
    if docs.groupBy("document.id").count().filter("count > 1").count():
        docs = docs.distinct()
    workspace = Workspace(docs.sparkSession)
    # Store this table compactly, since it holds all the text and is retained until the end.
    occurrences = workspace.store_compactly(
        "occurrences", _extract_line_occurrences(docs)
    )
    locations = occurrences.select("node", "place")
    exact_duplicates = workspace.store(
        "copies", _find_group_duplicates(occurrences, ["hash", "check"], workspace)
    )
    near_duplicates = _group_near_duplicates(
        occurrences, exact_duplicates.select("node"), radius, similarity, workspace
    )

    roots = near_duplicates.select(
        col("component").alias("node"), "component"
    ).distinct()
    components = workspace.store("groups", near_duplicates.unionByName(roots))
    component_locations = workspace.store(
        "grouped", join_lookup(locations, components, ["node"])
    )
    duplicates = exact_duplicates.unionByName(
        _find_group_duplicates(component_locations, ["component"], workspace)
    ).select("place.*")
    line_numbers = sort_array(collect_set("number")).alias("numbers")
    return workspace.finish(
        "repeated-lines", duplicates.groupBy("document").agg(line_numbers)
    )


def _find_group_duplicates(
    df: DataFrame, group: list[str], workspace: Workspace
) -> DataFrame:
    """Return `node` and `place` for all but the first row per group. `df` must be materialized."""
    first_occurrences = df.groupBy(group).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicate_groups = workspace.store(
        "firsts", first_occurrences.filter("n > 1").drop("n")
    )
    return (
        join_lookup(df, duplicate_groups, group)
        .filter("place != first")
        .select("node", "place")
    )


def _group_near_duplicates(
    occurrences: DataFrame,
    exact_duplicates: DataFrame,
    radius: int,
    similarity: float,
    workspace: Workspace,
) -> DataFrame:
    """Cluster lines not in `exact_duplicates`, returning the same format as `connect_members`."""

    def are_similar(a: Column, b: Column) -> Column:
        return is_within_edit_distance(
            a, b, allowed_edits(greatest(length(a), length(b)), similarity)
        )

    lines = occurrences.select("node", "line", "length")
    num_lines = occurrences.count()
    distinct_lines = NodeBitmap(workspace, "copy-nodes", exact_duplicates).outside(
        lines
    )
    word_hashes = array_distinct(
        transform(split("line", " "), lambda word: xxhash64(word))
    )
    word_sets = distinct_lines.select("node", evaluate_once(word_hashes).alias("words"))
    fingerprints = workspace.store("fingerprints", with_simhash(word_sets, "words"))
    masks = pigeonhole_masks(radius, choose_num_blocks(fingerprints.count(), radius))
    simhash_members = assign_hamming_buckets(fingerprints, masks, radius)

    num_parts = min(num_lines // LINES_PER_PART + 1, _MOST_PARTS)
    minhash_members = assign_gram_buckets(
        distinct_lines, num_parts, similarity, radius, workspace
    )
    members = workspace.store_parts(
        {"by-words": simhash_members, "by-grams": minhash_members}
    )
    candidate_lines = workspace.store(
        "texts", NodeBitmap(workspace, "compared", members).inside(lines.drop("length"))
    )
    return connect_members(
        members, radius, LineComparator(candidate_lines, are_similar, workspace)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    # Evaluate the key once, or the generated code would rehash the whole text for each line.
    keyed_docs = docs.withColumn("document", evaluate_once(col("document")))
    return keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )


def _extract_line_occurrences(docs: DataFrame) -> DataFrame:
    """Return `place`, the normalized `line`, `length` and two hashes for each line with a word.

    Each row also gets a `node` id, which is only stable once the result is materialized.
    """
    normalized_line = evaluate_once(normalize_text("line"))
    lines = _explode_lines(docs).select(
        struct("document", "number").alias("place"), normalized_line.alias("line")
    )
    return lines.filter("line != ''").withColumns(
        {
            "length": length("line"),
            "hash": xxhash64("line"),
            "check": xxhash64(lit(1), "line"),
            "node": monotonically_increasing_id(),
        }
    )
