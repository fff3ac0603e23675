import random
import re
from itertools import combinations

import pytest

from emberline.llm.decontamination import SeedFamily, drop_contaminated, find_overlaps
from emberline.llm.queries import benchmark_overlaps, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    words: list[str], items: list[list[str]], window: int, max_substitutions: int
) -> list[tuple]:
    overlaps = []
    for item_id, item in enumerate(items):
        for offset in range(-len(item), len(words)):
            mismatches = {
                i: words[i + offset] != w
                for i, w in enumerate(item)
                if 0 <= i + offset < len(words)
            }
            match_starts = [
                i
                for i in mismatches
                if sum(mismatches.get(i + j, window) for j in range(window))
                <= max_substitutions
            ]
            if match_starts:
                span = range(match_starts[0], match_starts[-1] + window)
                overlaps.append(
                    (
                        match_starts[0] + offset,
                        len(span),
                        item_id,
                        match_starts[0],
                        sum(map(mismatches.get, span)),
                    )
                )
    return sorted(overlaps)


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedFamily(("#####",), window=13, substitutions=2)


def test_matches_up_to_two_substitutions_but_not_three(spark):
    item = generate_words(0, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            " ".join(
                "changed" if i in positions else word for i, word in enumerate(item)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows),
        create_documents_df(spark, [(0, " ".join(item))], ITEM_SCHEMA),
    )
    assert {row.doc_id for row in clean_df.collect()} == {
        n for n, positions in enumerate(substitutions) if len(positions) == 3
    }


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    items = [rng.choices("ab", k=rng.randint(13, 30)) for _ in range(6)]
    texts = [rng.choices("ab", k=rng.randint(0, 40)) for _ in range(40)]
    docs_df = create_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    benchmark_df = create_documents_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(items)], ITEM_SCHEMA
    )
    overlaps = [
        row.overlaps
        for row in find_overlaps(docs_df, benchmark_df).orderBy("doc_id").collect()
    ]
    assert overlaps == [
        brute_force_contamination(words, items, 13, 2) for words in texts
    ]
    assert 10 < sum(map(bool, overlaps)) < 40


def test_flags_all_sample_documents_containing_benchmark_ngrams(spark, sample_dir):
    def extract_ngrams(text: str, length: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(length))))

    items = [
        row.text for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, sample_dir, "documents").collect()

    def find_matching_doc_ids(length: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(extract_ngrams(item, length) for item in items)
        )
        return {
            row.doc_id
            for row in docs
            if extract_ngrams(row.text, length) & benchmark_ngrams
        }

    flagged_ids = {
        row.doc_id
        for row in benchmark_overlaps(spark, sample_dir).collect()
        if row.contaminated
    }
    assert set() < find_matching_doc_ids(13) <= flagged_ids <= find_matching_doc_ids(4)


def test_short_items_require_full_exact_match(spark):
    items = {n: generate_words(n, n) for n in range(1, 13)}
    rows = [(n, " ".join(["before", *item])) for n, item in items.items()]
    rows += [(-n, " ".join([*item[:-1], "changed"])) for n, item in items.items()]
    benchmark_df = create_documents_df(
        spark, [(n, " ".join(item)) for n, item in items.items()], ITEM_SCHEMA
    )
    contaminated_rows = (
        find_overlaps(create_documents_df(spark, rows), benchmark_df)
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id: row.overlaps for row in contaminated_rows} == {
        n: [(1, n, n, 0, 0)] for n in items
    }


def test_scripts_without_spaces_are_compared_by_character(spark):
    # Synthetic Han, Hiragana and Thai strings, each embedded in a document with one substitution.
    items = [
        "".join(chr(start + n) for n in range(20)) for start in (0x4E00, 0x3042, 0x0E01)
    ]
    rows = [
        (n, item[-3:] + item[:9] + item[0] + item[10:]) for n, item in enumerate(items)
    ]
    result_df = find_overlaps(
        create_documents_df(spark, rows),
        create_documents_df(spark, [*enumerate(items)], ITEM_SCHEMA),
    )
    assert {row.doc_id: row.overlaps for row in result_df.collect()} == {
        n: [(3, 20, n, 0, 1)] for n in range(3)
    }


def test_edge_case_rows(spark):
    item = " ".join(generate_words(1, 20))
    short_item = " ".join(generate_words(2, 9))
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (2, None),
        (3, ""),
        (4, "too short to tell"),
    ]
    rows = [
        (1, f"“{item.upper().replace(' ', ', ')}”", [1]),
        (1, "the same id, but too short to tell", [4]),
        (1, "the same id, but too short to say", []),
        (2, f"{' '.join(generate_words(3, 30_000))} {item}", [1]),
        (3, short_item, [None]),
        (3, short_item, [None]),
        (4, f"{short_item}x", []),
        (None, item, [1]),
        *[(5, text, []) for text in EDGE_CASE_TEXTS],
    ]
    docs_df = create_documents_df(
        spark, rows, "doc_id long, text string, expected array<long>"
    )
    result_rows = find_overlaps(
        docs_df, create_documents_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert len(result_rows) == len(rows)
    assert all(
        [overlap.item_id for overlap in row.overlaps] == row.expected
        for row in result_rows
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(0, "a " * 20)]), ([(0, "a " * 20)], [])]
)
def test_empty_documents_or_benchmark(spark, rows, items):
    result_df = find_overlaps(
        create_documents_df(spark, rows), create_documents_df(spark, items, ITEM_SCHEMA)
    )
    assert [row.contaminated for row in result_df.collect()] == [False] * len(rows)
