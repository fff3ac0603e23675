"""Intermediate tables on the cluster's shared storage."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from emberline.session import unsorted_writes
from emberline.storage import Folder, get_shared_root, store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CODEC_CONF = "spark.sql.parquet.compression.codec"
_HASH_MAP_CAPACITY_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_MAX_CONCURRENT_PARTS = 2


class Workspace:
    """Named tables that survive executor loss and persist until dropped or the application ends."""

    def __init__(self, spark: SparkSession):
        self._root = Folder(spark, get_shared_root(spark))
        self._folders: dict[str, str] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` and read it back, then drop any previous table with the same name.

        This truncates the lineage, so upstream shuffle files are cleaned up immediately.
        """
        folder = self._root.new_scratch(name)
        with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            stored = store(df, f"{self._root.child(folder)}/rows")
        if name in self._folders:
            self.drop(name)
        self._folders[name] = folder
        return stored

    def store_compactly(self, name: str, df: DataFrame) -> DataFrame:
        """Like `store`, but use zstd, which compresses text better than the default codec."""
        with _override_conf(df.sparkSession, _CODEC_CONF, "zstd"):
            return self.store(name, df)

    def store_parts(self, parts: Mapping[str, DataFrame]) -> DataFrame:
        """Store each part under its name, and return their union.

        Two writes run concurrently, so one keeps the cores busy while the other starts or finishes.
        """
        spark = self._root.spark
        # Each write inherits its own copy of the caller's job group, tags and scheduler pool.
        writers = {name: inheritable_thread_target(spark)(self.store) for name in parts}
        # Configs are session-wide, so keep the overrides in place until all writes finish.
        with (
            _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"),
            unsorted_writes(spark),
            ThreadPoolExecutor(_MAX_CONCURRENT_PARTS) as pool,
        ):
            stored = list(
                pool.map(lambda name: writers[name](name, parts[name]), parts)
            )
        return reduce(DataFrame.unionByName, stored)

    def drop(self, *names: str) -> None:
        for name in names:
            self._root.withdraw(self._folders.pop(name))

    def finish(self, name: str, df: DataFrame) -> DataFrame:
        """Store the final result and drop all intermediate tables."""
        result = self.store(name, df)
        self.drop(*(self._folders.keys() - {name}))
        return result


def large_agg_hash_map(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily grow the fast aggregation hash map from 65,536 to 524,288 groups per task."""
    return _override_conf(spark, _HASH_MAP_CAPACITY_CONF, "19")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
