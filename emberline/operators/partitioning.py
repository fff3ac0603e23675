"""Helpers for grouping, repartitioning and sharding rows."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from emberline.functions.columns import ColumnOrName


def key_by(df: DataFrame, *keys: int | ColumnOrName) -> GroupedData:
    """Group by any mix of zero-based column positions, column names and expressions."""
    return df.groupBy(
        *[df.columns[key] if isinstance(key, int) else key for key in keys]
    )


def repartition_small_scan(df: DataFrame, hash_col: str) -> DataFrame:
    """Repartition a scan only if it has so few input splits that most cores would be idle.

    `hash_col` should be nearly unique. Hash partitioning is deterministic without a sort.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, hash_col)
        if 4 * df.rdd.getNumPartitions() <= cores
        else df
    )


def with_shard(df: DataFrame, num_shards: int, *hash_cols: ColumnOrName) -> DataFrame:
    """Add `shard`, from 0 to `num_shards` - 1, by hashing `hash_cols`.

    Hash a key to colocate its rows, or a unique column to distribute rows evenly. A shard is a
    label rather than a task: partitioning output by it needs no shuffle, a large shard is written
    by many tasks, and a retried task assigns the same shards.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return df.withColumn(
        "shard", pmod(xxhash64(*hash_cols), lit(num_shards)).cast("int")
    )


def with_modulo_shard(
    df: DataFrame, num_shards: int, position_col: str = "seq"
) -> DataFrame:
    """Add `shard` as the integer column `position_col` modulo `num_shards`."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return df.withColumn("shard", pmod(position_col, lit(num_shards)).cast("int"))
