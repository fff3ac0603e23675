import random

import duckdb
import pytest

from emberline.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from emberline.llm.substring_dedup import DifferenceCover, dedup_substrings
from tests.helpers import assert_same_table
from tests.llm.corpus import create_documents_df, generate_words, split_on_whitespace


def brute_force_substring_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        words = split_on_whitespace(text)
        ngrams = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window_size)
        }
        seen.update(ngrams)
        result.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                sorted(removed_indices),
            )
        )
    return result


def collect_dedup_results(result_df) -> list[tuple]:
    return sorted(
        (
            row.doc_id,
            split_on_whitespace(row.kept_text),
            [i for span in row.removed_spans for i in range(*span)],
        )
        for row in result_df.collect()
    )


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="not a difference cover"):
        DifferenceCover(7, (0, 1, 2))


def test_removes_only_full_window_matches_at_every_alignment(spark):
    rows = []
    for shift in range(40):
        passage = generate_words(1000 + shift, 50)
        for copy_index, (prefix_length, words) in enumerate(
            [(shift % 7, passage), (shift, passage), (3, passage[1:])]
        ):
            doc_id = 3 * shift + copy_index
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [f"a{doc_id}"] * prefix_length
                        + words
                        + [f"z{doc_id}"] * (shift % 3)
                    ),
                )
            )
    actual = collect_dedup_results(dedup_substrings(create_documents_df(spark, rows)))
    assert actual == brute_force_substring_dedup(rows, 50)
    assert [len(removed_indices) for *_, removed_indices in actual] == [0, 50, 0] * 40


def test_overlapping_frequent_and_periodic_passages_match_brute_force(
    spark, either_plan
):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [f"{n} {'a ' * rng.randint(8, 30)}" for n in range(30)] + [texts[5]] * 20
    rows = list(zip(rng.sample(range(len(texts)), len(texts)), texts))
    result_df = dedup_substrings(
        create_documents_df(spark, rows), 10, DifferenceCover(7, (0, 1, 3))
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 10)


def test_sample_documents_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    actual = repeated_passages(spark, sample_dir).drop("removed_spans").toArrow()
    assert_same_table(actual, connection.sql(REPEATED_PASSAGES_SQL).to_arrow_table())
    assert sum(actual["n_removed"].to_pylist()) > 0


def test_edge_case_rows(spark):
    passage = " ".join(generate_words(0, 50))
    long_text = " ".join(generate_words(1, 60_000))
    rows = [
        (1, f"{passage} {passage}", f"{passage} {passage}"),
        (1, passage, passage),
        (2, f" before\t{passage.replace(' ', chr(10))}  after\n", " before\tafter\n"),
        (3, passage, ""),
        (3, passage, ""),
        (4, passage.upper(), passage.upper()),
        (5, None, ""),
        (6, "", ""),
        (7, "short copy", "short copy"),
        (8, "short copy", "short copy"),
        (9, long_text, long_text),
        (10, f"x {long_text}", "x "),
        (None, passage, passage),
    ]
    result_df = dedup_substrings(
        create_documents_df(spark, rows, "doc_id long, text string, expected string")
    )
    actual = result_df.collect()
    assert [row.kept_text == row.expected for row in actual] == [True] * len(rows)
    assert all(
        row.n_words - row.n_removed == len(split_on_whitespace(row.expected))
        for row in actual
    )


def test_empty_input(spark):
    assert dedup_substrings(create_documents_df(spark, [])).collect() == []
