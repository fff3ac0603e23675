"""Processing-time timestamps and timeouts, based on the cluster's clock.

Event-time timers fire only while some sensor keeps sending data. Processing-time timers also fire
when the whole stream is idle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    current_timestamp,
    lit,
    reflect,
    session_window,
    unix_millis,
)

from emberline.streaming.micro_batches import MicroBatch


def with_processing_time(batch: MicroBatch) -> DataFrame:
    """Return the batch's rows with `seen_ms`, the time at which an executor processed each row.

    The timestamps are persisted before use, so retries see the same values.
    """
    now_ms = reflect(lit("java.lang.System"), lit("currentTimeMillis")).cast("bigint")
    timestamped_df = batch.rows.withColumn("seen_ms", now_ms)
    batch.carry("arrivals", timestamped_df)
    return batch.log("state/arrivals").read([batch.number], timestamped_df.schema)


def detect_idle_keys(
    stream_df: DataFrame, key_col: str, timeout_seconds: int
) -> DataFrame:
    """Emit a row whenever a key has been idle for `timeout_seconds`, then evict its state.

    The row holds the key's first and last seen times, the row count `n` over that period, and
    `alert_ms`. Spark's built-in session windows run over micro-batch timestamps, so hot keys are
    pre-aggregated before the shuffle. A heartbeat on every trigger closes sessions even when no
    input arrives.
    """
    heartbeat_reader = stream_df.sparkSession.readStream.format(
        "rate-micro-batch"
    ).option("rowsPerBatch", 1)
    heartbeats_df = (
        heartbeat_reader.option("numPartitions", 1)
        .load()
        .select(lit(False).alias("_is_input"))
    )
    arrivals_df = stream_df.select(key_col, lit(True).alias("_is_input"))
    return (
        arrivals_df.unionByName(heartbeats_df, allowMissingColumns=True)
        .withColumn("_seen", current_timestamp())
        .withWatermark("_seen", "0 seconds")
        .groupBy(
            key_col, "_is_input", session_window("_seen", f"{timeout_seconds} seconds")
        )
        .agg(
            unix_millis(F.min("_seen")).alias("first_seen_ms"),
            unix_millis(F.max("_seen")).alias("last_seen_ms"),
            count_if("_is_input").alias("n"),
        )
        # A filter on `_is_input` itself would be pushed down and drop the heartbeats too early.
        .filter("n > 0")
        .drop("_is_input", "session_window")
        .withColumn("alert_ms", unix_millis(current_timestamp()))
    )
