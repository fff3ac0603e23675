"""Queries that run the corpus operators with default settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `conversations` (conv_id, turn, role, text). Models are trained on
80% of the ids; the rest are held out for evaluation.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, lower, lpad, sha2

from emberline.llm.chat import load_chat_tokenizer, render_chat_examples
from emberline.llm.decontamination import find_overlaps
from emberline.llm.examples import is_held_out
from emberline.llm.language_id import identify_language, train_language_model
from emberline.llm.line_dedup import dedup_lines
from emberline.llm.near_dedup import find_near_duplicate_groups
from emberline.llm.pieces import Vocabulary
from emberline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from emberline.llm.segmentation import encode_pieces
from emberline.llm.sharding import build_shard_manifest, shard_of
from emberline.llm.substring_dedup import dedup_substrings
from emberline.llm.text import split_words
from emberline.llm.toxicity import score_toxicity, train_toxicity_model
from emberline.sources.tables import table_path
from emberline.storage import Folder

SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
CHAT_RANKS = "byte_bpe_50k.tiktoken"
# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input splits to use all cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    row_groups = Folder(spark, data_dir).size("documents.parquet") / _ROW_GROUP_BYTES
    needs_repartition = 2 * max(len(documents.inputFiles()), row_groups) <= cores
    return documents.repartition(cores, "doc_id") if needs_repartition else documents


def _select_documents(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text", *extra_cols)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality filter result, and the rule that determined it."""
    docs = _select_documents(spark, data_dir)
    classified = apply_quality_rules(
        docs, learn_quality_rules(docs, read_training_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and its shard after resizing to 41."""
    return build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(_select_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    docs = _select_documents(spark, data_dir, "lang").withColumn(
        "held_out", is_held_out()
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).drop("text", "lang")


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations, and whether the best one round-trips."""
    vocabulary = Vocabulary.load(tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_pieces(_select_documents(spark, data_dir), vocabulary).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and report the removed spans and remaining text's SHA-256."""
    digest = sha2(array_join(split_words("kept_text"), " "), 256).alias("kept_sha256")
    deduplicated = dedup_substrings(_select_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place, passage FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), kept AS (
    SELECT doc_id, place, word
    FROM placed LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(passage) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) = 0
), remains AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN remains USING (doc_id)
"""


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation as one masked training example per participant's perspective."""
    tokenizer = load_chat_tokenizer(tokenizer_path(CHAT_RANKS, tokenizer_dir))
    return render_chat_examples(
        read_corpus_table(spark, data_dir, "conversations"), tokenizer
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and locate the overlaps."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_overlaps(_select_documents(spark, data_dir), benchmark).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Held-out labels are excluded from training."""
    docs = _select_documents(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "toxic_words"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicate_groups(_select_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


QUERIES = (
    quality_verdicts,
    deduplicated_lines,
    shard_assignments,
    predicted_languages,
    piece_segmentations,
    repeated_passages,
    chat_perspectives,
    benchmark_overlaps,
    toxicity_scores,
    simhash_groups,
)
