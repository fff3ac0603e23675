import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from emberline.llm.deobfuscation import build_lattice, restore_text, train_deobfuscator
from emberline.llm.queries import (
    read_corpus_table,
    toxicity_scores,
    read_training_labels,
)
from emberline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words

LABEL_SCHEMA = "doc_id long, toxic int"
# These insults and their obfuscated variants are synthetic test data.
OBFUSCATED_VARIANTS = {
    "idiot": [
        "1d10t",
        "!diot!!",
        "I.D.I.O.T",
        "idiooooot",
        "id*ot",
        "*idiot*",
        "іdіоt",
        "1 d 1 0 t",
    ],
    "stupid": ["$tup1d", "s t u p i d", "stuuuupiiid", "5-t-u-p-i-d!", "stupid$$$"],
    "worthless": ["w0r7hl3ss", "worthle$$", "w o r t h l e s s", "worthlessssss"],
}
OBFUSCATORS = {
    "leetspeak": lambda word: word.translate(str.maketrans("aeiost", "431057")),
    "spaces": " ".join,
    "wide spaces": "  ".join,
    "slashes": "/".join,
    "initials": ". ".join,
    "one hyphen": lambda word: f"{word[:2]}-{word[2:]}",
    "some dots": lambda word: ".".join(word[:4]) + word[4:],
    "stretched": lambda word: word[0] + word[1] * 4 + word[2:],
    "doubled": lambda word: re.sub(".", r"\g<0>\g<0>", word),
    "zero width": "\u200b".join,
    "full width": lambda word: re.sub(
        "[a-z]", lambda match: chr(ord(match[0]) + 0xFEE0), word
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    insults = [*OBFUSCATED_VARIANTS, "", "", "", ""]
    texts = [
        f"{' '.join(generate_words(n, 30))} {insults[n % 7]} hello there"
        for n in range(210)
    ]
    labels = [(n, int(n % 7 < 3)) for n in range(210)] + [
        (0, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), (300, None)])
    return train_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_model_learns_only_insults(model):
    assert {
        word for word, probability in model.lexicon.items() if probability > 0.1
    } == set(OBFUSCATED_VARIANTS)


def test_obfuscated_insults_are_restored_and_scored(spark, model):
    rows = [
        (word, f"Hello {variant} there")
        for word, variants in OBFUSCATED_VARIANTS.items()
        for variant in variants
    ]
    for row in score_toxicity(
        create_documents_df(spark, rows, "word string, text string"), model
    ).collect():
        assert (row.toxic_words, row.score > 0.9) == ([row.word], True), row.text


@pytest.mark.parametrize("way", OBFUSCATORS)
def test_reverses_each_obfuscation_method(model, way):
    texts = [
        f"Hello {OBFUSCATORS[way](word)} there".encode() for word in OBFUSCATED_VARIANTS
    ]
    assert model.evidence(texts) == [[word] for word in OBFUSCATED_VARIANTS]


def test_adjacent_insults_are_detected_separately(model):
    texts = [b"you-stupid-idiot", b"s t u p i d i d i o t", b"$tup1d.1d10t"]
    assert model.evidence(texts) == [["idiot", "stupid"]] * len(texts)


def test_watchlist_causes_no_false_positives_in_plain_text(model):
    decoder = replace(model.deobfuscator, watched=frozenset({"loser", "scum", "rat"}))
    texts = [
        "a looser fit",
        "a looser-fit shirt",
        "his cum laude degree",
        "first-rate pirates",
    ]
    assert decoder.restore([text.encode() for text in texts]) == texts


def test_sample_lexicon_is_detected_when_obfuscated(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    model = train_toxicity_model(docs_df, read_training_labels(spark, sample_dir))
    assert len(model.lexicon) >= 10
    for method, obfuscate in OBFUSCATORS.items():
        evidence = model.evidence(
            [f"the {obfuscate(word)} and".encode() for word in model.lexicon]
        )
        assert (
            np.mean([word in matches for word, matches in zip(model.lexicon, evidence)])
            >= 0.85
        ), method


def test_duplicate_examples_do_not_add_words_to_lexicon(spark):
    rows = [(n, " ".join(generate_words(min(n, 20), 5))) for n in range(40)]
    labels_df = spark.createDataFrame(
        [(n, int(n >= 20)) for n in range(40)], LABEL_SCHEMA
    )
    assert (
        train_toxicity_model(create_documents_df(spark, rows), labels_df).lexicon == {}
    )


def test_plain_text_is_unchanged(spark, model):
    texts = [
        "hello there, 42 times!",
        "a cat... or two",
        "key 3e5cb3f9186ce4f749644b48",
        "hello$$$",
    ]
    restored_df = restore_text(
        create_documents_df(spark, list(enumerate(texts))), model.deobfuscator
    )
    assert [row.restored_text for row in restored_df.collect()] == texts


def test_viterbi_finds_minimum_cost_decoding(model):
    decoder = model.deobfuscator
    for span in ("1d10t", "b a 5 e", "h3lll0", "$*|1!", "t.h-3_r*e"):
        costs = {}
        for path in product(*build_lattice(span)):
            text = "".join(candidate.text for candidate in path)
            cost_bits = (
                sum(candidate.channel_bits for candidate in path)
                + decoder.advance(b" ", f"{text} ")[1]
            )
            costs[text] = min(cost_bits, costs.get(text, cost_bits))
        assert costs[decoder.decode(span)] == pytest.approx(min(costs.values()))


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    rows = (
        toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.5
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.05


def test_edge_case_rows(spark, model):
    non_toxic_texts = [*EDGE_CASE_TEXTS, "a " * 2_000, "a1" * 2_000 + "x", "one"]
    rows = [
        *[(None, text) for text in non_toxic_texts],
        (1, "hello " * 50_000 + "1diot"),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert filtered_df.select("text", "score").collect() == [
        (text, "extra") for text in non_toxic_texts
    ]


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = train_toxicity_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(0, "1d10t")]), model).first().score
        == 0
    )


def test_character_model_retains_singleton_word_in_large_corpus(spark):
    docs_df = create_documents_df(
        spark, [(n, "la " * 10_000) for n in range(70)] + [(70, "quiz")]
    )
    assert int.from_bytes(b"\x01quiz") in train_deobfuscator(docs_df).characters.grams
