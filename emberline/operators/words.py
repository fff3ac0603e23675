"""Split lines into words or fields, and count words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct, when

from emberline.functions.measures import count
from emberline.functions.text import prefix_with_label, split_line, utf16_length
from emberline.operators.ordering import Ordering, cumulative

BY_WORD = Ordering(keys=["word"], order=["seq", "pos"])


def split_lines(
    lines: DataFrame, separator: str, output_col: str, line_col: str = "line"
) -> DataFrame:
    """Explode lines into one row per token, replacing `line_col` with 0-based `pos` and `output_col`."""
    return lines.select(
        "*", posexplode(split_line(line_col, separator)).alias("pos", output_col)
    ).drop(line_col)


def split_words(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one row per `word`. Leading or repeated spaces yield empty words if `keep_empty`."""
    words = split_lines(lines, " ", "word")
    return words if keep_empty else words.filter(col("word") != "")


def count_words(lines: DataFrame) -> DataFrame:
    """Return each `word` with its occurrence count `n`."""
    return split_words(lines).groupBy("word").agg(F.count("*").alias("n"))


def running_word_counts(lines: DataFrame, ordering: Ordering = BY_WORD) -> DataFrame:
    """Return every occurrence of a word with its inclusive running count `n`."""
    return ordering.scan(
        split_words(lines.select("seq", "line")), n=cumulative(count())
    )


def fan_out_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Apply three labelled transformations to each non-null line in a single pass.

    `map` emits its length, `flatMap` its comma-separated fields, and `filter` the line itself if
    it starts with `prefix`. Returns `label`, `seq`, `pos` and the formatted output, `printed`.
    """
    line = col("line")
    transforms = {
        "map": array(utf16_length(line).cast("string")),
        "flatMap": split_line(line, ","),
        "filter": when(line.startswith(prefix), array(line)),
    }
    outputs = [
        struct(lit(label).alias("label"), values.alias("values"))
        for label, values in transforms.items()
    ]
    return (
        lines.filter(line.isNotNull())
        .select("seq", inline(array(*outputs)))
        .select("label", "seq", posexplode("values").alias("pos", "value"))
        .select(
            "label",
            "seq",
            "pos",
            prefix_with_label(col("label"), "value").alias("printed"),
        )
    )
