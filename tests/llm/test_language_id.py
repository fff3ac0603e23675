import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from emberline.llm.language_id import identify_language, train_language_model
from emberline.llm.ppm import PADDING
from emberline.llm.queries import read_corpus_table, predicted_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words

LABELLED_TEXT_SCHEMA = "lang string, text string"
# Two synthetic languages.
TRAINING_TEXTS = {
    "ka": " ".join(generate_words(0, 300, "kt", "aä")),
    "mo": " ".join(generate_words(1, 300, "mnt", "oua")),
}


def reference_ppm_bits(training_text: bytes, text: bytes, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""
    context_counts = defaultdict(Counter)
    padded = PADDING * order + training_text
    for i in range(order, len(padded)):
        for length in range(order + 1):
            context_counts[padded[i - length : i]][padded[i]] += 1
    bits, padded = 0.0, PADDING * order + text
    for i in range(order, len(padded)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts[padded[i - length : i]]:
                total = sum(
                    n for byte, n in counts.items() if byte not in excluded
                ) + len(counts)
                bits -= math.log2(counts.get(padded[i], len(counts)) / total)
                if padded[i] in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    return create_documents_df(
        spark,
        [*TRAINING_TEXTS.items(), (None, "ignored"), ("none", None)],
        LABELLED_TEXT_SCHEMA,
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(training, order):
    model = train_language_model(training, order)
    texts = [
        text.encode() for text in ("katä taka", "", "monu tamo?", "😀 unseen", "k")
    ]
    expected = [
        [
            reference_ppm_bits(corpus.encode(), text, order)
            for corpus in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    np.testing.assert_allclose(model.code_lengths(texts), expected)


def test_preserves_rare_ngram_counts_in_large_corpus(spark):
    text = "ta " * 200_000 + "quiz"
    model = train_language_model(
        create_documents_df(spark, [("ta", text)], LABELLED_TEXT_SCHEMA)
    )
    expected = reference_ppm_bits(text.encode(), b"ta quiz", model.order)
    np.testing.assert_allclose(model.code_lengths([b"ta quiz"]), [[expected]])


def test_pruned_tree_is_bounded_and_probabilities_sum_to_one(training):
    tree = train_language_model(training, max_grams=40).trees["mo"]
    assert 0 < len(tree.grams) <= 4 * 40
    for context in (b"", b"m", b" mo", b"xyz"):
        probabilities = [
            2 ** -tree.code_length(context + bytes([byte])) for byte in range(256)
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        predicted_languages(spark, sample_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 100 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_edge_case_rows(spark, training):
    texts = [*EDGE_CASE_TEXTS, "12 34 ?!", "katä", "katä", "monu"]
    docs_df = create_documents_df(spark, [(None, text) for text in texts])
    predictions = identify_language(docs_df, train_language_model(training)).collect()
    assert [row.text for row in predictions if row.lang_pred == "und"] == [
        *EDGE_CASE_TEXTS[:3],
        "12 34 ?!",
    ]
    assert [row.lang_pred for row in predictions[-3:]] == ["ka", "ka", "mo"]
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_documents_df(
        spark, [("b", "same"), ("a", "same")], LABELLED_TEXT_SCHEMA
    )
    predictions_df = identify_language(docs_df, train_language_model(docs_df)).select(
        "lang_pred", "score"
    )
    assert predictions_df.collect() == [("a", 0.5)] * 2


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [], LABELLED_TEXT_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_language(empty_df, model).collect() == []
    assert (
        identify_language(create_documents_df(spark, [(0, "text")]), model)
        .first()
        .lang_pred
        == "und"
    )
