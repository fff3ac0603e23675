"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    "id",
    "document",
    "node",
    "words",
    "line",
    "start",
    "score",
    "label",
    "key",
    "row",
    "n_words",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "a\0b   İß ǅ 😀 ▁x",
    "x" * 70_000,
    "la " * 30_000,
]


def generate_words(
    seed: int, count: int, consonants: str = "bcdfghklmnprst", vowels: str = "aeiou"
) -> list[str]:
    """Generate words of two to four random syllables."""
    rng = random.Random(seed)
    return [
        "".join(
            rng.choice(consonants) + rng.choice(vowels)
            for _ in range(rng.randint(2, 4))
        )
        for _ in range(count)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a cached, two-partition DataFrame with extra columns to expose name collisions."""
    docs_df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    extra_columns = [
        name
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in docs_df.columns
    ]
    return docs_df.withColumns({name: lit("extra") for name in extra_columns}).cache()


def brute_force_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, checking all pairs."""
    labels = {node: node for node in nodes}
    edges = [(a, b) for a in labels for b in labels if a < b and has_edge(a, b)]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
