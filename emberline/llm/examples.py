"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

MAX_EXAMPLES = 30_000


def is_held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Flag one in `folds` ids as held out from training, by CRC-32. Null ids are held out too."""
    return coalesce(crc32(col(id_col).cast("string")) % folds == 0, lit(True))


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_examples` ids by hash and return their `text` and boolean `label`.

    Null ids and labels are ignored. Duplicate ids resolve to the maximum label and text.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("boolean").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
