"""Jobs that derive tables from parsed readings: backfills, rollups, sharded layouts and models.

`source` is a Parquet table of readings. The `output` directory must not contain a previous result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from emberline import schemas, sensors
from emberline.functions.measures import (
    count,
    build_agg_exprs,
    max_measure,
    min_measure,
    sum_measure,
)
from emberline.functions.numbers import is_finite
from emberline.operators import forecast, statistics
from emberline.operators import lateness as late
from emberline.operators.alerts import combined_alerts
from emberline.operators.backfill import accepted_sums, backfill
from emberline.operators.offsets import MESSAGE_KEY_COLUMNS, dedup_messages
from emberline.operators.parsing import parse_lines, filter_valid_readings
from emberline.operators.partitioning import with_shard
from emberline.operators.quality import merge_feeds
from emberline.operators.routing import union_all
from emberline.operators.time_windows import (
    WINDOW_END,
    roll_up_windows,
    group_by_tumbling_window,
)
from emberline.operators.watermarks import WATERMARK, with_watermark
from emberline.sinks.batch_log import BatchLog
from emberline.sources.tables import read_table
from emberline.sources.text_files import read_lines
from emberline.storage import materialize, store

ROLLUP_SIZES = (15, 60, 3600)


def divert_late_readings(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    delay: int = sensors.WATERMARK_DELAY,
    lateness: int = sensors.ALLOWED_LATENESS,
    with_sums: bool = False,
) -> DataFrame:
    """Write readings that arrived after their window expired to `late`.

    `with_sums` also writes window sums of the accepted readings to `sums`, for `backfill_sums`.
    """
    readings_df = _load_readings(spark, source, timed=True)
    watermarked_df = with_watermark(readings_df, "ts", "seq", delay)
    classified_df = late.classify_arrivals(watermarked_df, "ts", size, lateness)
    if with_sums:
        classified_df = late.store_by_arrival_class(classified_df)
    late_df = late.filter_too_late(classified_df).select(
        *readings_df.columns, WINDOW_END, WATERMARK
    )
    stored_df = store(late_df, f"{output}/late")
    if with_sums:
        sums_df = accepted_sums(
            late.filter_accepted(classified_df), ["id"], "temperature"
        )
        BatchLog(spark, f"{output}/sums").append(0, sums_df)
    return stored_df


def backfill_sums(spark: SparkSession, output: str) -> DataFrame:
    """Backfill `sums` with the `late` readings under `output`, writing a new table version."""
    sums_log = BatchLog(spark, f"{output}/sums")
    current_version = sums_log.latest()
    if current_version is None:
        raise FileNotFoundError(f"{output} holds no window sums to repair")
    late_df = spark.read.parquet(f"{output}/late")
    backfilled_df = backfill(
        sums_log.read([current_version]), late_df, ["id"], "temperature"
    )
    sums_log.append(current_version + 1, backfilled_df)
    return sums_log.read([current_version + 1], backfilled_df.schema)


def roll_up(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write 15-second, one-minute and hourly rollups per sensor, each to its own directory.

    The readings are scanned once. Each rollup is derived from the previous one for consistency.
    """
    measures = {
        "n": count(),
        "lowest": min_measure("temperature"),
        "highest": max_measure("temperature"),
        "total": sum_measure("temperature"),
    }
    rollup_dfs = []
    for size in ROLLUP_SIZES:
        if rollup_dfs:
            rollup_df = roll_up_windows(rollup_dfs[-1], ["id"], size, **measures)
        else:
            readings_df = _load_readings(spark, source, finite=True, timed=True)
            rollup_df = group_by_tumbling_window(readings_df, ["id"], "ts", size).agg(
                *build_agg_exprs(measures)
            )
        rollup_df = rollup_df.withColumn("mean", col("total") / col("n"))
        stored_df = store(rollup_df, f"{output}/size_s={size}")
        rollup_dfs.append(stored_df.select(lit(size).alias("size_s"), "*"))
    return union_all(*rollup_dfs).drop("total")


def collect_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    limit: float = sensors.HIGH_TEMPERATURE,
    jump: float = sensors.JUMP_THRESHOLD,
    timeout: int = sensors.ALERT_INTERVAL,
) -> DataFrame:
    """Write the threshold, jump and timeout alerts for all sensors to one table."""
    readings_df = _load_readings(spark, source, finite=True, timed=True)
    return store(combined_alerts(readings_df, limit, jump, timeout), f"{output}/table")


def merge_file_and_topic(
    spark: SparkSession, lines: str, messages: str, output: str, topic: str = "sensor"
) -> DataFrame:
    """Merge the file feed and a captured topic into one deduplicated table of readings."""
    messages_df = read_table(spark, messages, schemas.MESSAGES).filter(
        col("topic") == topic
    )
    feeds = {
        "file": parse_lines(read_lines(spark, lines)),
        "topic": parse_lines(
            dedup_messages(messages_df.select(*MESSAGE_KEY_COLUMNS, "payload")),
            "payload",
        ),
    }
    valid_feeds = {
        name: df.filter(is_finite("temperature")) for name, df in feeds.items()
    }
    return store(merge_feeds(valid_feeds), f"{output}/table")


def shard_lines(
    spark: SparkSession, source: str, output: str, shards: int = 4
) -> DataFrame:
    """Distribute raw lines evenly across shards, regardless of data skew."""
    sharded_df = with_shard(read_table(spark, source, schemas.LINES), shards, "seq")
    return store(sharded_df, f"{output}/table", partition_by="shard")


def shard_by_sensor(
    spark: SparkSession, source: str, output: str, shards: int = 4
) -> DataFrame:
    """Shard readings by sensor ID, so each sensor's readings are in a single shard."""
    sharded_df = with_shard(_load_readings(spark, source), shards, "id")
    return store(sharded_df, f"{output}/table", partition_by="shard")


def learn_jump_limits(
    spark: SparkSession,
    source: str,
    output: str,
    percentile: int = 99,
    training_percent: int = 80,
    min_training: int = 20,
) -> DataFrame:
    """Fit per-sensor jump thresholds, write them to `limits`, and flag held-out deltas above them."""
    ordering = sensors.BY_ARRIVAL
    readings_df = _load_readings(spark, source, finite=True).drop("ts")
    deltas_df = materialize(
        statistics.split_train_test_deltas(
            readings_df, ordering, "temperature", training_percent, min_training
        )
    )
    limits_df = store(
        statistics.fit_jump_limits(deltas_df, ordering, percentile), f"{output}/limits"
    )
    return store(
        statistics.flag_jumps(deltas_df, limits_df, ordering.keys), f"{output}/table"
    )


def learn_forecast(
    spark: SparkSession, source: str, output: str, training_percent: int = 80
) -> DataFrame:
    """Fit a next-temperature `model` on earlier readings, and forecast the held-out later ones."""
    readings_df = _load_readings(spark, source, finite=True).drop("ts")
    examples_df = materialize(
        forecast.build_forecast_examples(
            readings_df, sensors.BY_ARRIVAL, "temperature", training_percent
        )
    )
    model_df = store(forecast.fit_blends(examples_df, "temperature"), f"{output}/model")
    forecasts_df = forecast.predict(examples_df.filter(~col("is_training")), model_df)
    output_cols = ("seq", "id", "temperature", "baseline", "predicted")
    return store(forecasts_df.select(*output_cols), f"{output}/table")


def _load_readings(spark: SparkSession, source: str, **checks: bool) -> DataFrame:
    return filter_valid_readings(read_table(spark, source, schemas.READINGS), **checks)
