"""Filter documents with interpretable rules over text statistics. No Python runs on executors."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from emberline.llm.decision_list import DecisionList, learn_decision_list
from emberline.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from emberline.llm.text import (
    evaluate_once,
    or_empty,
    temp_column_name,
    with_struct_fields,
    split_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add full-text statistics and a `base_failed` flag. All counts are 0 for null or empty text.

    * `n_words` and `word_chars`: the number of words and their total length in code points;
    * `n_symbols`, `n_capitals` and `n_punctuation`: character counts;
    * `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    * `n_repeat_words`: words covered by a trigram that occurs more than once;
    * `base_failed`: true if there are fewer than 50 words, or over half are in repeated trigrams.
    """
    text = or_empty(text_col)
    words_col = temp_column_name()
    ngrams_col = temp_column_name()
    tokenized = docs.withColumn(words_col, evaluate_once(split_words(text))).withColumn(
        ngrams_col, evaluate_once(_sorted_windows(col(words_col)))
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_punctuation": regexp_count(text, lit("[.,;:!?]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col(ngrams_col)),
    }
    stats = struct(*[count.cast("long").alias(name) for name, count in counts.items()])
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        with_struct_fields(tokenized, evaluate_once(stats))
        .drop(words_col, ngrams_col)
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DecisionList:
    """Learn a decision list from at most `max_examples` documents labelled 1 (keep) or 0 (drop).

    Features are computed in Spark, so no text is collected to the driver. Documents that fail the
    base checks or have a null label are excluded. With no examples, the rules keep everything.
    """
    examples = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    stats = with_statistics(examples).filter("NOT base_failed")
    train_df = stats.select("label", _ratio_features().alias("features")).select(
        "label", "features.*"
    )
    # Sort so that the learned rules do not depend on partitioning.
    values = np.array(sorted(train_df.collect()), float).reshape(
        -1, len(train_df.columns)
    )
    return learn_decision_list(
        dict(zip(train_df.columns[1:], values.T[1:])), values[:, 0] == 1
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the `with_statistics` columns, a `kept` flag, and the `rule` that determined it.

    Documents that fail the base checks, including null and empty texts, always have `kept` false.
    All rows are returned, including duplicates. Input columns are preserved unless an output
    column has the same name.
    """
    failed = col("base_failed")
    features = _ratio_features()
    return with_statistics(docs, text_col).withColumns(
        {
            "kept": ~failed & rules.verdict(features),
            "rule": when(failed, "base checks").otherwise(rules.reason(features)),
        }
    )


def _ratio_features() -> Column:
    """Build the feature struct. Only ratios are used, so rules apply to documents of any length."""
    ratios = {
        "symbols_per_word": ("n_symbols", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "repeat_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "punctuation_per_word": ("n_punctuation", "n_words"),
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    return struct(
        *[
            expr(f"{numerator} / greatest({denominator}, 1) AS {name}")
            for name, (numerator, denominator) in ratios.items()
        ]
    )


def _sorted_windows(words: Column) -> Column:
    """Return trigram structs (words in fields 0-2, then the start), sorted to group duplicates."""
    count = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    shifted = [F.slice(words, 1 + shift, count) for shift in range(REPEAT_WINDOW)]
    return sort_array(arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count)))


def _count_repeated_words(ngrams: Column) -> Column:
    start_field = str(REPEAT_WINDOW)

    def get_repeated_positions(ngram: Column, index: Column) -> Column:
        next_ngram = get(ngrams, index + 1)
        # Compare the last word first, since adjacent sorted n-grams most often differ there.
        is_repeated = lit(True)
        for field in map(str, reversed(range(REPEAT_WINDOW))):
            is_repeated &= ngram[field] == next_ngram[field]
        positions = [
            g[start_field] + shift
            for g in (ngram, next_ngram)
            for shift in range(REPEAT_WINDOW)
        ]
        return when(is_repeated, array(*positions)).otherwise(array())

    return size(array_distinct(flatten(transform(ngrams, get_repeated_positions))))
