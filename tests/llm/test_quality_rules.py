import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import struct

from emberline.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from emberline.llm.examples import is_held_out, sample_labelled_examples
from emberline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from emberline.llm.queries import read_corpus_table, quality_verdicts
from tests.helpers import get_plan_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    split_on_whitespace,
)

STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(c in "#*$%&|<>" for c in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_match_reference(spark):
    half_repeated_text = " ".join(
        [*generate_words(0, 15), *generate_words(1, 30), *generate_words(0, 15)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "x\nx\n \n \nx\r\n<#> |",
        half_repeated_text,
        half_repeated_text,
    ]
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    verdicts_df = apply_quality_rules(docs_df, DecisionList((), default=True))
    actual = verdicts_df.select(*STAT_COLUMNS, "kept").collect()
    assert actual == [
        (*reference_statistics(text), text == half_repeated_text) for text in texts
    ]
    # Filtering on the verdict must not duplicate sort_array in the plan, which would make
    # processing long texts quadratic.
    assert get_plan_text(verdicts_df.filter("kept")).count("sort_array") == 1


def test_sample_statistics_match_reference_and_rules_generalize_to_held_out_labels(
    spark, sample_dir
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow", get_plan_text(verdicts_df))
    labels_df = read_corpus_table(spark, sample_dir, "labels").filter(is_held_out())
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        verdicts_df.join(docs_df, "doc_id").join(labels_df, "doc_id", "left").collect()
    )
    assert all(
        tuple(row[name] for name in STAT_COLUMNS) == reference_statistics(row.text)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.kept == label
            for row in rows
            if row.quality == label and not row.base_failed
        ]
        assert np.mean(is_correct) > 0.85


def test_sequential_covering_recovers_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    is_good = ~((features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9))
    model = learn_decision_list(features, is_good ^ (rng.random(6000) < 0.03))
    is_rejected = np.any([rule.holds(features) for rule in model.rules], axis=0)
    assert model.default and np.mean(is_rejected != is_good) > 0.99
    assert sum(len(rule.conditions) for rule in model.rules) <= 7


def test_first_matching_rule_takes_precedence(spark):
    high_x = Threshold("x", True, 5.0)
    low_y = Threshold("y", False, 1.0)
    rules = DecisionList(
        (Rule((high_x, low_y), True), Rule((high_x,), False)), default=True
    )
    df = spark.createDataFrame(
        [(6.0, 1.0), (6.0, 2.0), (5.0, 0.0), (None, None)], "x double, y double"
    )
    features = struct("x", "y")
    assert df.select(rules.verdict(features), rules.reason(features)).collect() == [
        (True, "x > 5 and y <= 1"),
        (False, "x > 5"),
        (True, "default"),
        (True, "default"),
    ]


def test_sampling_respects_limit_with_duplicate_ids(spark):
    docs_df = create_documents_df(
        spark, [(n % 10, f"text {n}") for n in range(50)] + [(None, "no id")]
    )
    labels_df = spark.createDataFrame(
        [(n % 10, 1) for n in range(30)] + [(None, 0), (3, None)], LABEL_SCHEMA
    )
    examples_df = sample_labelled_examples(
        docs_df, labels_df, "quality", 4, "doc_id", "text"
    )
    assert [row.label for row in examples_df.collect()] == [True] * 4


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    rules = learn_quality_rules(docs_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert str(rules) == "otherwise: True"
    assert apply_quality_rules(docs_df, rules).collect() == []
