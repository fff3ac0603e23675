"""Deobfuscate texts and score them for toxicity.

The classifier is a noisy-OR over the deobfuscated words: each word in a learned lexicon has an
independent probability of making a text toxic, so its contribution does not depend on text length.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, log, struct

from emberline.llm.batches import map_text_batches
from emberline.llm.deobfuscation import Deobfuscator, train_deobfuscator
from emberline.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from emberline.llm.text import temp_column_name
from emberline.llm.workspace import Workspace

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-word probabilities (`lexicon`) and a leak term (`background`)."""

    deobfuscator: Deobfuscator
    lexicon: dict[str, float]
    background: float

    def evidence(self, texts: list[bytes]) -> list[list[str]]:
        """Return the lexicon words found in each deobfuscated text."""
        return [
            sorted(self.lexicon.keys() & words)
            for words in _extract_word_sets(self.deobfuscator, texts)
        ]

    def score(self, evidence: Sequence[str]) -> float:
        return 1 - (1 - self.background) * math.prod(
            1 - self.lexicon[word] for word in evidence
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_words: int = 2_000,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train a deobfuscator on all texts, and a lexicon on at most `max_examples` labelled ones.

    The lexicon has at most `max_words` words, which become the deobfuscator's watchlist. Null
    labels are ignored. Examples are deduplicated by label and word set, so duplicate texts cannot
    inflate their words' probabilities. With no toxic examples, the model scores every text 0.
    """
    deobfuscator = train_deobfuscator(docs, text_col=text_col)
    workspace = Workspace(docs.sparkSession)
    examples = map_text_batches(
        sample_labelled_examples(
            docs, labels, label_col, max_examples, id_col, text_col
        ),
        "text",
        lambda texts: [list(map(sorted, _extract_word_sets(deobfuscator, texts)))],
        "words array<string>",
    )
    examples = workspace.store("examples", examples.drop("text").distinct())
    candidates = _select_candidate_words(examples, max_words)
    hits = F.filter("words", lambda word: word.isin(candidates))
    table = examples.select("label", hits.alias("hits")).toArrow()
    workspace.drop("examples")

    word_probs, background = fit_noisy_or(
        pc.list_parent_indices(table["hits"]).to_numpy(),
        np.searchsorted(candidates, pc.list_flatten(table["hits"]).to_pylist()),
        table["label"].to_numpy(),
    )
    lexicon = {
        word: prob for word, prob in zip(candidates, word_probs.tolist()) if prob > 0.01
    }
    return ToxicityModel(
        replace(deobfuscator, watched=frozenset(lexicon)), lexicon, background
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score`, the toxicity probability, and `toxic_words`, the deobfuscated lexicon matches.

    Null and empty texts get the model's background probability. All rows are returned, including
    duplicates. Input columns are preserved unless an output column has the same name.
    """

    def score_batch(texts: list[bytes]) -> list[list]:
        evidence = model.evidence(texts)
        return [list(map(model.score, evidence)), evidence]

    return map_text_batches(
        docs, text_col, score_batch, "score double, toxic_words array<string>"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    row_col = temp_column_name()
    scored = score_toxicity(
        docs.select(struct("*").alias(row_col), text_col), model, text_col
    )
    return scored.filter(col("score") < threshold).select(f"{row_col}.*")


def fit_noisy_or(
    example_ids: np.ndarray, word_ids: np.ndarray, labels: np.ndarray, n_iter: int = 300
) -> tuple[np.ndarray, float]:
    """Estimate per-word and background probabilities by EM over (example, word) occurrences.

    Each word is smoothed with one non-toxic pseudocount. This shrinks a word's probability
    toward 0 if other words already explain its toxic examples.
    """
    occurrences = np.bincount(word_ids) + 1
    word_probs = np.full(len(occurrences), 0.05)
    background = 0.05
    for _ in range(n_iter):
        log_prob_nontoxic = np.bincount(
            example_ids, np.log1p(-word_probs)[word_ids], len(labels)
        )
        weights = labels / np.maximum(
            1 - (1 - background) * np.exp(log_prob_nontoxic), 1e-12
        )
        word_probs *= np.bincount(word_ids, weights[example_ids]) / occurrences
        background *= weights.sum() / (len(labels) + 1)
    return word_probs.round(6), round(float(background), 6)


def _extract_word_sets(
    deobfuscator: Deobfuscator, texts: list[bytes]
) -> list[set[str]]:
    return [set(_WORD.findall(text)) for text in deobfuscator.restore(texts)]


def _select_candidate_words(examples: DataFrame, max_words: int) -> list[str]:
    """Return the top majority-toxic words by log-likelihood ratio, sorted alphabetically."""
    base_rate = examples.agg(avg(col("label").cast("int"))).first()[0]
    if not base_rate:
        return []
    counts = (
        examples.select("label", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("label").alias("toxic"), count("*").alias("n"))
    )
    llr_score = col("toxic") * log(col("toxic") / col("n") / base_rate)
    ranked = counts.filter("toxic >= 2 AND 2 * toxic > n").orderBy(
        llr_score.desc(), "word"
    )
    return sorted(row.word for row in ranked.limit(max_words).collect())
