"""Identify a text's language by selecting the PPM model that encodes it in the fewest bits."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from emberline.llm.batches import map_text_batches
from emberline.llm.ppm import ContextTree, text_grams, train_context_trees

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language."""
        # Deduplicate n-grams so that each is scored only once per tree.
        gram_indices, grams = pd.factorize(text_grams(texts, self.order))
        lengths = np.array([len(text) for text in texts])
        is_nonempty = lengths > 0
        starts = (np.cumsum(lengths) - lengths)[is_nonempty]
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[is_nonempty, column] = np.add.reduceat(
                tree.code_lengths(grams)[gram_indices], starts
            )
        return bits

    def predict(self, texts: list[bytes]) -> list[tuple[str, float, float | None]]:
        """Return the predicted language, posterior probability and bits per byte for each text."""
        languages, predictions = list(self.trees), []
        for text, bits in zip(texts, self.code_lengths(texts).tolist()):
            if not text or not languages:
                predictions.append((UNDETERMINED, 0.0, None))
                continue
            min_bits = min(bits)
            posterior = 1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits)
            predictions.append(
                (languages[bits.index(min_bits)], posterior, min_bits / len(text))
            )
        return predictions


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_grams: int | None = None,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a PPM model per language with contexts of up to `order` bytes.

    Rows with a null language are ignored, and duplicate rows are each counted. All n-grams are
    kept unless `max_grams` is set, which limits their number per language and n-gram length.
    """
    examples = docs.select(lang_col, text_col).toDF("label", "text")
    return LanguageModel(order, train_context_trees(examples, order, max_grams))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` (the posterior under a uniform prior) and `bits_per_byte` columns.

    Ties are broken alphabetically by language. If the text is null or has no letters, or the model
    is empty, the result is `und` with a score of 0 and null `bits_per_byte`. All rows are returned,
    including duplicates. Input columns are preserved unless an output column has the same name.
    """
    valid_text = when(col(text_col).rlike(r"\p{L}"), col(text_col))
    # Broadcast the model so that it is loaded once per worker rather than once per task.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_text_batches(
        docs,
        valid_text,
        lambda texts: list(zip(*broadcast_model.value.predict(texts))),
        "lang_pred string, score double, bits_per_byte double",
    )
