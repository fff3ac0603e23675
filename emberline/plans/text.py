"""Word count queries and transformations of raw text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, unix_seconds

from emberline.functions.text import utf16_length
from emberline.jobs import batch
from emberline.operators.time_windows import (
    WINDOW_END,
    top_n_per_window,
    group_by_tumbling_window,
)
from emberline.operators.words import running_word_counts, split_lines, split_words
from emberline.plans.inputs import load_raw_lines, run_job, tokens_sql
from emberline.sensors import WATCHED_PREFIX
from emberline.sources.tables import load_table

_WORDS = tokens_sql("text_lines", " ", "word")
_FIELDS = tokens_sql("sensor_lines", ",", "field")


def utf16_length_sql(text_col: str) -> str:
    return rf"CAST(length(regexp_replace({text_col}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) AS INT)"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the text feed and write the counts."""
    return run_job(spark, batch.word_count, data_dir, "text_lines")


WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM {_WORDS} GROUP BY word"


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text feed into one row per word, with its line's `seq` and its position."""
    return split_words(load_table(spark, data_dir, "text_lines")).select(
        "seq", "pos", "word"
    )


TOKENIZE_WORDS_SQL = f"SELECT seq, pos, word FROM {_WORDS}"


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count at every occurrence."""
    return running_word_counts(load_table(spark, data_dir, "text_lines"))


RUNNING_WORD_COUNT_SQL = f"""
SELECT seq, pos, word, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS n FROM {_WORDS}"""


def top_words_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per one-minute ingestion-time window."""
    words_df = split_words(load_table(spark, data_dir, "text_lines"), keep_empty=False)
    grouped = group_by_tumbling_window(
        words_df, ["word"], unix_seconds("ingest_time"), 60
    )
    counts_df = grouped.agg(count("*").alias("n"))
    return top_n_per_window(counts_df, 5, desc("n"), "word").select(
        WINDOW_END, "place", "word", "n"
    )


TOP_WORDS_PER_WINDOW_SQL = f"""
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, word) AS INT) AS place,
       word, n
FROM (SELECT epoch_us(ingest_time) // 60000000 * 60 + 60 AS window_end, word, count(*) AS n
      FROM {_WORDS} WHERE word <> '' GROUP BY ALL)
QUALIFY place <= 5"""


def line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each raw sensor line in UTF-16 code units."""
    return load_raw_lines(spark, data_dir).select(
        "seq", utf16_length("line").alias("units")
    )


LINE_LENGTH_SQL = f"""
SELECT seq, {utf16_length_sql("line")} AS units FROM sensor_lines WHERE line IS NOT NULL"""


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each raw sensor line into one row per comma-separated field."""
    return split_lines(load_raw_lines(spark, data_dir), ",", "field")


SPLIT_FIELDS_SQL = f"SELECT seq, pos, field FROM {_FIELDS}"


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sensor lines that start with `WATCHED_PREFIX`."""
    return load_raw_lines(spark, data_dir).filter(
        col("line").startswith(WATCHED_PREFIX)
    )


FILTER_PREFIX_SQL = (
    "SELECT seq, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')"
)


def labelled_line_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write line lengths, split fields and prefix-filtered lines as three labelled outputs."""
    return run_job(spark, batch.fan_out, data_dir, "sensor_lines")


LABELLED_LINE_FANOUT_SQL = f"""
SELECT 'map' AS label, seq, 0 AS pos, 'map> ' || units AS printed FROM ({LINE_LENGTH_SQL})
UNION ALL SELECT 'flatMap', seq, pos, 'flatMap> ' || field FROM ({SPLIT_FIELDS_SQL})
UNION ALL SELECT 'filter', seq, 0, 'filter> ' || line FROM ({FILTER_PREFIX_SQL})"""
