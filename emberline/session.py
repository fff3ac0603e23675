"""Spark session setup and performance tuning. These settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Once a task reaches this many output partitions, it falls back to sorting its remaining rows.
OPEN_FILES = 8

STREAM_SETTINGS = {
    # Otherwise a small cached micro-batch is written as one tiny file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Micro-batches are cached too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The default state store keeps all state on the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "emberline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` or `settings`."""
    # Recording the call site of every column operation makes each micro-batch slower to plan.
    settings = {
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(settings or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers to avoid sorting in partitioned writes."""
    return _temporary_conf_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}
    )


def stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply any STREAM_SETTINGS that are not already set on the session.

    A streaming query retains the settings it was started with.
    """
    settings = dict(STREAM_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each partition has its own state store, and extra partitions do not help in local mode.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return _temporary_conf_defaults(spark, settings)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
