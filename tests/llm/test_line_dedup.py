import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    expr,
    greatest,
    lit,
    raise_error,
    when,
)

from emberline.llm import comparison, gram_buckets, line_dedup
from emberline.llm.comparison import LineComparator
from emberline.llm.edit_distance import (
    are_counted_lines_similar,
    is_within_edit_distance,
    piecewise_upper_bound,
    with_character_counts,
)
from emberline.llm.hamming import connect_members, signed
from emberline.llm.line_dedup import choose_num_blocks, dedup_lines, with_simhash
from emberline.llm.node_sets import NodeBitmap
from emberline.llm.queries import read_corpus_table, deduplicated_lines
from emberline.llm.text import normalize_text, normalize_words
from emberline.llm.workspace import Workspace
from tests.helpers import get_plan_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    brute_force_components,
    generate_words,
)


def reference_simhash(hashes: list[int]) -> int:
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def edit_distance(left: str, right: str) -> int:
    """Compute edit distance with Myers's bit-parallel algorithm, which is fast enough for all pairs."""
    match_masks = {
        c: sum(1 << i for i, left_char in enumerate(left) if left_char == c)
        for c in set(right)
    }
    full_mask = vertical_pos = (1 << len(left)) - 1
    vertical_neg, distance = 0, len(left)
    for char in right:
        diagonal_zero = (
            ((match_masks[char] & vertical_pos) + vertical_pos ^ vertical_pos)
            | match_masks[char]
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> len(left) - 1 & 1) - (
            horizontal_neg >> len(left) - 1 & 1
        )
        horizontal_pos = horizontal_pos << 1 | 1
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos)
        ) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return distance


def normalize_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def trigrams(line: str) -> set[str]:
    """Return character trigrams, numbering repeats so that the set acts as a multiset."""
    counts = Counter(line[i : i + 3] for i in range(len(line) - 2))
    return {f"{gram}{n}" for gram, count in counts.items() for n in range(count)}


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines by comparing all pairs on edit similarity alone."""
    first_positions = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate(text.split("\n")):
            first_positions.setdefault(normalize_line(line), (doc_id, line_number))
    lines = {position: line for line, position in first_positions.items() if line}
    line_trigrams = {position: trigrams(line) for position, line in lines.items()}

    def is_near_duplicate(a: tuple, b: tuple) -> bool:
        min_length, max_length = sorted((len(lines[a]), len(lines[b])))
        max_edits = max_length // 5
        # Each edit changes the length by at most one and affects at most three trigrams.
        return (
            max_length - min_length <= max_edits
            and len(line_trigrams[a] & line_trigrams[b])
            >= max_length - 2 - 3 * max_edits
            and edit_distance(lines[a], lines[b]) <= max_edits
        )

    representatives = set(brute_force_components(lines, is_near_duplicate).values())
    result = []
    for doc_id, text in sorted(rows):
        doc_lines = list(enumerate(text.split("\n")))
        removed = [
            n
            for n, line in doc_lines
            if normalize_line(line) and (doc_id, n) not in representatives
        ]
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in doc_lines if n not in removed),
                removed,
            )
        )
    return result


def test_simhash_packed_counters_match_reference_across_lengths(spark):
    rng = random.Random(0)
    lengths = (0, 1, 2, 7, 126, 127, 128, 254, 255, 256, 1000)
    hash_lists = [[rng.getrandbits(64) for _ in range(n)] for n in lengths]
    hash_lists += [[2**64 - 1] * n for n in (127, 255, 65_535, 65_536)] + [
        [2**64 - 1, 0] * 127
    ]
    rows = [(n, list(map(signed, hashes))) for n, hashes in enumerate(hash_lists)]
    result_df = with_simhash(
        spark.createDataFrame(rows, "id int, hashes array<long>"), "hashes"
    )
    assert sorted(result_df.collect()) == [
        (n, signed(reference_simhash(hashes))) for n, hashes in enumerate(hash_lists)
    ]


def test_num_blocks_increases_with_line_count():
    assert [choose_num_blocks(n, 3) for n in (0, 10**6, 10**8, 10**11)] == [4, 5, 6, 8]


@pytest.mark.parametrize("radius", [3, 7])
def test_near_duplicate_removal_matches_brute_force(spark, radius):
    rng, lines = random.Random(3), []
    for seed in range(6):
        base_words = generate_words(seed, 30 * (seed + 1))
        for _ in range(12):
            edited_words = list(base_words)
            edited_words[rng.randrange(len(base_words))] = f"other{rng.randrange(5)}"
            lines.append(" ".join(edited_words))
        # Reordered words have the same fingerprint but fail the edit similarity check.
        lines += [
            " ".join(rng.sample(base_words, len(base_words))),
            ", ".join(base_words).upper(),
            "---",
        ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::20])) for n in range(20)]
    result_df = dedup_lines(create_documents_df(spark, rows), radius).select(
        "doc_id", "text", "removed_lines"
    )
    expected = brute_force_line_dedup(rows)
    assert sorted(result_df.collect()) == expected
    assert sum(len(removed) for *_, removed in expected) > 15


def test_sample_document_dedup_matches_brute_force(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = deduplicated_lines(spark, small_dir)
    assert sorted(result_df.collect()) == brute_force_line_dedup(rows)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_plan_text(result_df))


def test_removes_near_duplicates_with_low_word_overlap(spark):
    # Synthetic lines with intentional typos.
    unspaced_line = "".join(chr(0x4E00 + 7 * n) for n in range(60))
    pairs = [
        ("enble", "enle"),
        ("eauque par", "eauque au"),
        (unspaced_line, f"{unspaced_line[:50]}x"),
    ]
    for seed in range(30):
        line = " ".join(generate_words(seed, 3 + seed))
        pairs.append(
            (line, "".join("x" if i % 20 == 3 else c for i, c in enumerate(line)))
        )
    originals, variants = zip(*pairs, ("abcde", "abcxy"))
    rows = [(0, "\n".join(originals)), (1, "\n".join(variants))]
    result_df = dedup_lines(create_documents_df(spark, rows)).select("doc_id", "text")
    assert sorted(result_df.collect()) == [rows[0], (1, "abcxy")]


def test_edge_case_rows(spark):
    long_line = " ".join(generate_words(0, 20_000))
    rows = [
        (1, "Hello, world\n\nhello world!\n---\n---", "Hello, world\n\n---\n---"),
        (2, "twice\nHELLO\tWORLD\r", "twice"),
        (2, "twice\nHELLO\tWORLD\r", "twice"),
        (2, "hello world\nsame id", "same id"),
        (3, "hello world", ""),
        (4, None, None),
        (5, "", ""),
        (6, long_line, long_line),
        (7, f"{long_line} more\nend", "end"),
        (None, "hello world", "hello world"),
    ]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, expected string"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert [row.text == row.expected for row in result_df.collect()] == [True] * len(
        rows
    )


def test_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


def create_numbered_lines_df(spark, lines):
    rows = [(n, line, len(line)) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "node long, line string, length int")


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    """Return a copy of the line with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        index = rng.randrange(len(line))
        line = (
            line[:index]
            + rng.choice(["", "é", "𝒳", f" {line[index]}"])
            + line[index + 1 :]
        )
    return line


def are_similar(a: str, b: str) -> bool:
    return edit_distance(a, b) <= max(len(a), len(b)) // 5


def test_distance_bounds_agree_with_exact_edit_distance(spark):
    rng, rows = random.Random(1), []
    for seed in range(60):
        a = " ".join(generate_words(seed, 4 + 3 * seed))
        b = apply_random_edits(
            rng, a[seed % 3 * len(a) // 9 :], rng.randrange(len(a) // 3)
        )
        distance = edit_distance(a, b)
        rows += [
            (a, b, n, distance <= n)
            for n in (max(distance - 1, 0), distance, 2 * distance)
        ]
    pairs_df = spark.createDataFrame(
        rows, "a string, b string, edits int, expected boolean"
    )
    result_df = pairs_df.select(
        is_within_edit_distance(pairs_df.a, pairs_df.b, pairs_df.edits)
        == pairs_df.expected
    )
    assert result_df.collect() == [(True,)] * len(rows)


def test_piecewise_upper_bound_is_tight_for_long_lines_with_shifted_words(spark):
    words = generate_words(2, 5_000)
    a = " ".join(words)
    b = " ".join(word for n, word in enumerate(words) if n % 20)
    pair_df = spark.createDataFrame([(a, b)], "a string, b string")
    (bound,) = pair_df.select(
        piecewise_upper_bound(pair_df.a, pair_df.b, lit(len(a) // 5))
    ).first()
    assert len(a) - len(b) <= bound <= 1.2 * (len(a) - len(b))


def test_character_count_and_length_filters_have_no_false_negatives(spark):
    rng, lines = random.Random(2), [
        "a" * 200,
        "a" * 160,
        "a" * 159,
        "b" * 40 + "a" * 160,
    ]
    for seed in range(15):
        line = " ".join(generate_words(seed, 2 + seed))[:160]
        lines += [line, line[len(line) // 5 :]]
        lines += [
            apply_random_edits(rng, line, len(line) // divisor)
            for divisor in (3, 4, 5, 6)
        ]
    char_counts_df = with_character_counts(create_numbered_lines_df(spark, lines), 0.8)
    encoded_df = char_counts_df.withColumn(
        "bits", gram_buckets.length_code(col("length"), 0.8, 3)
    )
    join_condition = expr(
        "bit_count(a.bits ^ b.bits) <= 3"
    ) & are_counted_lines_similar("a", "b")
    pairs_df = (
        encoded_df.alias("a")
        .join(encoded_df.alias("b"), join_condition)
        .select("a.node", "b.node")
    )
    nodes = range(len(lines))
    expected = [(a, b) for a in nodes for b in nodes if are_similar(lines[a], lines[b])]
    assert sorted(pairs_df.collect()) == expected


def test_spurious_bucket_collisions_do_not_inflate_candidate_pairs(spark, monkeypatch):
    # Synthetic lines with a common prefix; only the first and last are near-duplicates.
    rng = random.Random(4)
    original_connect = line_dedup.connect_members
    pair_counts = []
    suffixes = [
        "".join(chr(0x4E00 + rng.randrange(9_000)) for _ in range(20))
        for _ in range(200)
    ]
    lines = [f"everylinebeginswiththisphrase{suffix}" for suffix in suffixes]
    lines.append(f"{lines[0]}x")

    def connect_spy(members, radius, verify):
        return original_connect(
            members,
            radius,
            lambda pairs_df: pair_counts.append(pairs_df.count()) or verify(pairs_df),
        )

    monkeypatch.setattr(line_dedup, "connect_members", connect_spy)
    result_df = dedup_lines(create_documents_df(spark, list(enumerate(lines))))
    assert result_df.filter("text = ''").select("doc_id").collect() == [(200,)]
    assert sum(pair_counts) < len(lines)


def test_multiple_parts_and_oversized_buckets_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_PART", 40)
    monkeypatch.setattr(gram_buckets, "_ONE_IN", 1)
    rng = random.Random(5)
    table_names = []
    original_store = Workspace.store

    def store_spy(workspace, name, df):
        table_names.append(name)
        return original_store(workspace, name, df)

    monkeypatch.setattr(Workspace, "store", store_spy)
    lines = [
        " ".join([*generate_words(n % 6, 8 + n % 6 * 9), str(n)]) for n in range(60)
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::10])) for n in range(10)]
    result_df = dedup_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text", "removed_lines"
    )
    assert sorted(result_df.collect()) == brute_force_line_dedup(rows)
    assert {"signatures-1", "bands-3"} <= set(table_names)


def capture_materialized_tables(spark, monkeypatch, lines, describe) -> list[tuple]:
    """Check dedup against brute force and return `(name, describe(name, df, stored_df))` per table."""
    captured, original_store = [], Workspace.store

    def store_spy(workspace, name, df):
        stored_df = original_store(workspace, name, df)
        captured.append((name, describe(name, df, stored_df)))
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    rows = list(enumerate(lines))
    result_df = dedup_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text", "removed_lines"
    )
    assert sorted(result_df.collect()) == brute_force_line_dedup(rows)
    return captured


def test_shared_passage_does_not_materialize_all_pairs(spark, monkeypatch):
    passage = generate_words(0, 22)
    lines = [" ".join(passage + generate_words(seed, 12)) for seed in range(1, 151)]
    lines += [f"{line} too" for line in lines[:5]]

    def count_pairs(name, df, stored_df):
        return stored_df.count() if name.startswith(("pairs", "links")) else 0

    pair_counts = capture_materialized_tables(spark, monkeypatch, lines, count_pairs)
    assert sum(count for _, count in pair_counts) < 20 * len(lines)


@pytest.mark.parametrize("slice_rows", [1, 7])
def test_within_bucket_comparison_matches_brute_force_components(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(comparison, "MEMBERS_PER_PASS", 200)
    rng, nodes = random.Random(6), range(120)
    # Fingerprints vary by bucket, so a pair can exceed the radius in one bucket and match in a later one.
    fingerprints = [
        {b: rng.choice([0, 1, 15]) for b in rng.sample(range(6), 2)} for _ in nodes
    ]
    fingerprints = [
        {**by_bucket, 100 + node % 60: node % 7}
        for node, by_bucket in enumerate(fingerprints)
    ]
    rows = [
        (node, fingerprint, bucket)
        for node in nodes
        for bucket, fingerprint in fingerprints[node].items()
    ]
    workspace = Workspace(spark)
    members_df = spark.createDataFrame(rows, "node long, fingerprint long, bucket long")
    texts_df = workspace.store(
        "texts",
        create_numbered_lines_df(spark, [str(node % 30) for node in nodes]).drop(
            "length"
        ),
    )

    def has_edge(a: int, b: int) -> bool:
        hamming_distances = [
            (fingerprints[a][n] ^ fingerprints[b][n]).bit_count()
            for n in fingerprints[a]
            if n in fingerprints[b]
        ]
        return a % 30 == b % 30 and any(distance <= 1 for distance in hamming_distances)

    comparator = LineComparator(texts_df, lambda a, b: a == b, workspace)
    components_df = connect_members(
        workspace.store("members", members_df), 1, comparator, slice_rows
    )
    expected = brute_force_components(nodes, has_edge)
    assert dict(components_df.collect()) == {
        n: label for n, label in expected.items() if n != label
    }


def test_large_node_bitmap_filters_without_shuffle(spark):
    nodes_df = spark.range(2**33 - 300_000, 2**33 + 300_000).toDF("node")
    bitmap = NodeBitmap(Workspace(spark), "chosen", nodes_df.filter("node % 3 > 0"))
    matched_df = bitmap.inside(nodes_df)
    unmatched_df = bitmap.outside(nodes_df)
    assert matched_df.groupBy(expr("node % 3 > 0")).count().collect() == [
        (True, 400_000)
    ]
    assert unmatched_df.groupBy(expr("node % 3 > 0")).count().collect() == [
        (False, 200_000)
    ]
    assert "hashpartitioning" not in get_plan_text(matched_df)


def test_band_passes_skip_character_counts_and_text_is_zstd_compressed(
    spark, monkeypatch
):
    lines = [
        " ".join([*generate_words(n % 4, 8 + n % 4 * 9), str(n)]) for n in range(12)
    ]
    original_codec = spark.conf.get("spark.sql.parquet.compression.codec")

    def get_file_paths(name, df, stored_df):
        return df.inputFiles(), stored_df.inputFiles()

    files_by_table = dict(
        capture_materialized_tables(spark, monkeypatch, lines, get_file_paths)
    )
    (input_files, _), (_, output_files) = (
        files_by_table["bands-0"],
        files_by_table["occurrences"],
    )
    assert input_files and not any("/counted-" in path for path in input_files)
    assert output_files and all(path.endswith(".zstd.parquet") for path in output_files)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == original_codec


def count_generated_rows(df) -> int:
    """Run a shuffle-free query and return the total output row count of its Generate nodes."""
    df.collect()
    row_count = 0
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Generate":
            row_count += node.longMetric("numOutputRows").value()
    return row_count


def test_each_member_is_exploded_once_across_passes(spark, monkeypatch):
    monkeypatch.setattr(comparison, "MEMBERS_PER_PASS", 40)
    input_counts, exploded_counts = [], []

    def in_passes_spy(bucketed_df, search, workspace, name):
        def search_spy(batch_df):
            input_counts.append(batch_df.count())
            exploded_counts.append(count_generated_rows(batch_df))
            return search(batch_df)

        return comparison.in_passes(bucketed_df, search_spy, workspace, name)

    monkeypatch.setattr(gram_buckets, "in_passes", in_passes_spy)
    lines = [" ".join([*generate_words(n // 2, 10), str(n)]) for n in range(100)]
    result_df = gram_buckets.assign_gram_buckets(
        create_numbered_lines_df(spark, lines), 1, 0.8, 3, Workspace(spark)
    )
    assert {row.node for row in result_df.collect()} == set(range(100))
    assert len(input_counts) >= 3
    assert exploded_counts == input_counts


@pytest.mark.parametrize(
    "before, shared, after", [(40, 0, 0), (40, 70, 0), (0, 70, 40)]
)
def test_rejects_dissimilar_lines_without_full_edit_distance(
    spark, monkeypatch, before, shared, after
):
    def compare_substrings_only(a, b, max_edits):
        is_within = call_function("levenshtein", a, b, max_edits) >= 0
        return when(F.length(a) <= 2 * max_edits, is_within).otherwise(
            raise_error("whole lines")
        )

    def generate_line(seed: int) -> str:
        return " ".join(
            generate_words(seed, before)
            + generate_words(0, shared)
            + generate_words(seed, after)
        )

    monkeypatch.setattr(
        "emberline.llm.edit_distance._is_exactly_within", compare_substrings_only
    )
    line_pairs = [
        (generate_line(seed), generate_line(seed + 20)) for seed in range(1, 21)
    ]
    assert not any(are_similar(a, b) for a, b in line_pairs)
    rows = [(a, b, max(len(a), len(b)) // 5) for a, b in line_pairs]
    pairs_df = spark.createDataFrame(rows, "a string, b string, edits int")
    assert (
        pairs_df.select(
            is_within_edit_distance(pairs_df.a, pairs_df.b, pairs_df.edits)
        ).collect()
        == [(False,)] * 20
    )


def test_lower_bounds_keep_pairs_at_edit_threshold(spark):
    # Synthetic lines, shifted by the full edit threshold or with every third character replaced.
    rng, line_pairs = random.Random(7), []
    for length in range(3, 60, 4):
        a = "".join(
            chr(rng.choice([0x4E00, 0x20000]) + rng.randrange(999))
            for _ in range(length)
        )
        corrupted = "".join("x" if i % 3 == 1 else c for i, c in enumerate(a))
        line_pairs += [(a, a), (a, corrupted), (a, f"x{corrupted}")]
        for n in (1, 2, length // 3):
            line_pairs += [
                (a, a[n:]),
                (a, a[:-n]),
                (a, a[n:] + "x" * n),
                (a, a[n:] + "x"),
            ]
    rows = [
        (*pair, max_edits, max_edits >= edit_distance(a, b))
        for a, b in line_pairs
        for pair in ((a, b), (b, a))
        for max_edits in range(max(edit_distance(a, b) - 1, 0), edit_distance(a, b) + 2)
    ]
    pairs_df = spark.createDataFrame(
        rows, "a string, b string, edits int, expected boolean"
    )
    result_df = pairs_df.select(
        is_within_edit_distance(pairs_df.a, pairs_df.b, pairs_df.edits)
        == pairs_df.expected
    )
    assert result_df.collect() == [(True,)] * len(rows)


def test_normalize_text_matches_joined_normalized_words(spark):
    # Random sequences of letters, combining marks, digits and separators.
    rng = random.Random(8)
    characters = "aZé𝒳Σİ字7½\u0301   ,_\t\r\u00a0😀"
    texts = ["".join(rng.choices(characters, k=n % 12)) for n in range(2_000)]
    texts_df = spark.createDataFrame(
        [(text,) for text in [*texts, *EDGE_CASE_TEXTS]], "text string"
    )
    is_equal = normalize_text("text").eqNullSafe(
        array_join(normalize_words("text"), " ")
    )
    assert texts_df.filter(~is_equal).collect() == []


def test_each_band_pass_reads_only_required_minhash_columns(spark, monkeypatch):
    columns_per_pass = []
    original_store = Workspace.store

    def store_spy(workspace, name, df):
        if name.startswith("bands"):
            columns_per_pass.append(set(re.findall(r"least\d+", get_plan_text(df))))
        return original_store(workspace, name, df)

    monkeypatch.setattr(Workspace, "store", store_spy)
    lines = [" ".join([*generate_words(n // 2, 40), str(n)]) for n in range(21)]
    result_df = gram_buckets.assign_gram_buckets(
        create_numbered_lines_df(spark, lines), 2, 0.8, 3, Workspace(spark)
    )
    assert {row.node for row in result_df.collect()} == set(range(20))
    assert len(set().union(*columns_per_pass)) == 16
    assert [len(columns) for columns in columns_per_pass] == [12] * 4


def test_matches_long_repetitive_lines_without_full_edit_distance(spark, monkeypatch):
    def fail_if_evaluated(a, b, max_edits):
        return raise_error("whole lines").cast("boolean")

    monkeypatch.setattr(
        "emberline.llm.edit_distance._is_exactly_within", fail_if_evaluated
    )
    # Synthetic lines that repeat one phrase, with an intentional typo in the second line's phrase.
    a = "again and again we wonder " * 400
    b = "again and again we wonderr " * 400
    pair_df = spark.createDataFrame([(a, b)], "a string, b string")
    assert pair_df.select(
        is_within_edit_distance(pair_df.a, pair_df.b, lit(400))
    ).first() == (True,)


def guard_edit_distance_length(monkeypatch, max_length: int) -> None:
    original_call = call_function

    def call_with_length_check(name, *args):
        if name != "levenshtein":
            return original_call(name, *args)
        is_within_limit = greatest(*map(F.length, args[:2])) <= max_length
        return when(is_within_limit, original_call(name, *args)).otherwise(
            raise_error("too long")
        )

    monkeypatch.setattr(F, "call_function", call_with_length_check)


def evaluate_is_within(spark, rows: list[tuple]) -> list[bool]:
    pairs_df = spark.createDataFrame(rows, "a string, b string, edits int")
    return [
        row[0]
        for row in pairs_df.select(
            is_within_edit_distance(pairs_df.a, pairs_df.b, pairs_df.edits)
        ).collect()
    ]


def test_trims_common_prefix_and_suffix_before_edit_distance(spark, monkeypatch):
    guard_edit_distance_length(monkeypatch, 180)
    lines = [
        " ".join(
            generate_words(0, 25) + generate_words(seed, 20) + generate_words(1, 25)
        )
        for seed in range(2, 22)
    ]
    pairs = zip(lines[::2], lines[1::2])
    rows = [(a, b, edit_distance(a, b) - delta) for a, b in pairs for delta in (0, 1)]
    assert evaluate_is_within(spark, rows) == [True, False] * 10


def test_rejects_long_repetitive_lines_by_character_counts(spark, monkeypatch):
    guard_edit_distance_length(monkeypatch, 100)
    # Synthetic lines that repeat the same two words in different proportions.
    a = "sun sun sun fog " * 500
    b = "fog fog fog sun " * 500
    assert (
        evaluate_is_within(spark, [(a, b, len(a) // 5)])
        == [are_similar(a, b)]
        == [False]
    )


def test_affix_trimming_and_character_counts_keep_pairs_at_edit_threshold(spark):
    # Synthetic lines use a small alphabet so that the common prefix and suffix often overlap.
    rng = random.Random(9)

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("aa𝒳é ", k=rng.randint(1, max_length)))

    line_pairs = [("a" * 40, "a" * n) for n in (15, 16, 17, 31, 32, 40)]
    line_pairs += [("ab𝒳 " * 600, "ab" * 600), ("sun " * 900, "su" * 900)]
    for _ in range(80):
        prefix, suffix = generate_text(70), generate_text(70)
        line_pairs += [
            (prefix + generate_text(20) + suffix, prefix + middle + suffix)
            for middle in ("", generate_text(20))
        ]
    rows = [
        (*pair, max_edits, max_edits >= distance)
        for a, b in line_pairs
        for distance in [edit_distance(a, b)]
        for pair in ((a, b), (b, a))
        for max_edits in range(max(distance - 1, 0), distance + 1)
    ]
    assert evaluate_is_within(spark, [row[:3] for row in rows]) == [
        row[3] for row in rows
    ]


def test_within_buckets_skips_previously_compared_pairs(spark):
    workspace = Workspace(spark)
    texts_df = workspace.store(
        "texts", create_numbered_lines_df(spark, ["a", "b", "c"]).drop("length")
    )
    comparator = LineComparator(texts_df, lambda a, b: a != b, workspace)
    assert comparator(spark.createDataFrame([(2, 0)], "a long, b long")).collect() == [
        (0, 2)
    ]
    members_df = texts_df.selectExpr(
        "node", "0L AS fingerprint", "7L AS bucket", "3L AS size"
    )
    new_pairs_df = comparator.within_buckets(
        members_df, lit(True), expr("own.node < other.node")
    )
    assert sorted(new_pairs_df.collect()) == [(0, 1), (1, 2)]


def test_store_parts_propagates_job_group_and_restores_config(spark):
    sc = spark.sparkContext
    workspace = Workspace(spark)
    parts = {f"part-{n}": spark.range(n, 50, 5) for n in range(5)}
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "parts")
    try:
        stored_df = workspace.store_parts(parts)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.id for row in stored_df.collect()) == list(range(50))
    assert len(sc.statusTracker().getJobIdsForGroup("parts")) == len(parts)
    assert spark.conf.getAll == original_conf
