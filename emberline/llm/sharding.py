"""Assign shards with jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no lookup table is needed. When
shards are added, only the rows assigned to the new shards move.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, crc32, octet_length, xxhash64

from emberline.functions.columns import ColumnOrName, as_column
from emberline.functions.measures import count
from emberline.llm.text import or_empty
from emberline.operators.ordering import Ordering, cumulative
from emberline.storage import materialize, store


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized, with about ln(n_shards) jumps per key."""
    result = np.zeros(len(keys), np.int32)
    states = keys.astype(np.uint64)
    active = np.arange(len(keys))
    while len(active):
        # The paper's linear congruential generator.
        states = states * np.uint64(2862933555777941757) + np.uint64(1)
        targets = (result[active] + 1.0) * (2.0**31 / ((states >> np.uint64(33)) + 1.0))
        in_range = targets < n_shards
        states = states[in_range]
        active = active[in_range]
        result[active] = targets[in_range]
    return result


def shard_of(key: ColumnOrName, n_shards: int) -> Column:
    """Return the key's 0-based shard. Keys are hashed as strings, and null is a valid key."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(as_column(key).cast("string")))


def write_shards(
    docs: DataFrame, path: str, n_shards: int, id_col: str = "doc_id"
) -> DataFrame:
    """Add a `shard` column, write the rows to a new path partitioned by it, and read them back.

    Large shards are written by multiple tasks.
    """
    sharded = docs.withColumn("shard", shard_of(id_col, n_shards))
    return store(sharded.hint("rebalance", "shard"), path, partition_by="shard")


def find_rows_to_move(
    docs: DataFrame, n_shards: int, new_n_shards: int, id_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their `shard` and `new_shard`."""
    shard_cols = {
        "shard": shard_of(id_col, n_shards),
        "new_shard": shard_of(id_col, new_n_shards),
    }
    return docs.withColumns(shard_cols).filter("shard != new_shard")


def build_shard_manifest(
    docs: DataFrame,
    n_shards: int,
    header_bytes: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a manifest containing only each row's id, `size`, `text_crc32`, `shard` and `slot`.

    `size` is the UTF-8 byte length plus a record header; a null text has length 0 and checksum 0.
    `slot` is the 0-based row number within the shard, ordered by id with nulls first. Duplicate
    rows get consecutive slots. Large shards are numbered in parallel, and no text is shuffled.
    """
    text = or_empty(text_col)
    entries = docs.select(
        col(id_col).alias("id"),
        (octet_length(text).cast("long") + header_bytes).alias("size"),
        crc32(text).alias("text_crc32"),
    ).withColumn("shard", shard_of("id", n_shards))
    by_shard = Ordering(keys=["shard"], order=["id", "text_crc32", "size"])
    numbered = by_shard.scan(materialize(entries), slot=cumulative(count()))
    return numbered.withColumn("slot", col("slot") - 1).withColumnRenamed("id", id_col)
