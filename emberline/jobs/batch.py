"""Batch jobs.

The input is a Parquet table with `seq` and `line`, or text files if `input_format` is `text`.
Sensor jobs skip malformed lines; `validate` reports them. The output directory must not contain a
previous result. Jobs write Parquet to `table` and any text output to `lines`.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from emberline import sensors
from emberline.functions.numbers import format_double
from emberline.functions.text import prefix_with_label, format_reading, format_tuple
from emberline.functions.times import MILLIS, is_epoch_seconds
from emberline.operators import lateness as late
from emberline.operators.alerts import detect_jumps, detect_timeouts
from emberline.operators.count_windows import moving_aggregates
from emberline.operators.custom import map_partitions_with_resource
from emberline.operators.parsing import OK, parse_lines, validate_lines
from emberline.operators.rising import rising_alerts
from emberline.operators.rolling import first_per_key, running_maxima
from emberline.operators.routing import assign_route, filter_by_tags
from emberline.operators.time_windows import WINDOW_END, group_by_tumbling_window
from emberline.operators.watermarks import with_watermark
from emberline.operators.words import count_words, fan_out_lines
from emberline.sinks.files import write_single_file, write_table_and_lines, write_lines
from emberline.sources.text_files import (
    read_lines,
    read_numbered_lines,
    read_unordered_lines,
)
from emberline.storage import Folder, store

READING = ("seq", "id", "ts", "temperature")


def word_count(
    spark: SparkSession, source: str, output: str, input_format: str = "parquet"
) -> DataFrame:
    """Count the occurrences of each word in the input."""
    counts_df = count_words(read_unordered_lines(spark, source, input_format))
    return write_table_and_lines(counts_df, output, format_tuple("word", "n"))


def number_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each text line with its source file and line number, for lineage."""
    return store(read_numbered_lines(spark, source), f"{output}/table")


def fan_out(
    spark: SparkSession,
    source: str,
    output: str,
    prefix: str = sensors.WATCHED_PREFIX,
    input_format: str = "parquet",
) -> DataFrame:
    """Write three labelled views of raw lines: lengths, fields, and lines starting with `prefix`."""
    views_df = fan_out_lines(read_lines(spark, source, input_format), prefix)
    return write_table_and_lines(
        views_df, output, col("printed"), partition_lines_by="label"
    )


def validate(
    spark: SparkSession, source: str, output: str, input_format: str = "parquet"
) -> DataFrame:
    """Parse and validate sensor lines, writing malformed ones to `quarantine` with the reason."""
    validated_df = store(
        validate_lines(read_lines(spark, source, input_format)), f"{output}/table"
    )
    rejected_df = validated_df.filter(col("status") != OK)
    store(rejected_df.select("seq", "line", "status"), f"{output}/quarantine")
    return validated_df.drop("line")


def print_readings(
    spark: SparkSession,
    source: str,
    output: str,
    label: str = "data",
    with_task: bool = False,
    input_format: str = "parquet",
) -> DataFrame:
    """Write each reading as a labelled text line, optionally including the task index."""
    line_col = prefix_with_label(lit(label), format_reading(), with_task)
    write_lines(
        _load_unordered_readings(spark, source, input_format),
        f"{output}/lines",
        line_col,
    )
    return spark.read.text(f"{output}/lines", lineSep="\n").toDF("printed")


def hottest_so_far(
    spark: SparkSession, source: str, output: str, input_format: str = "parquet"
) -> DataFrame:
    """For each reading, emit the sensor's running maximum with that maximum's timestamp."""
    running_max_df = _running_max_readings(
        _load_readings(spark, source, input_format), ts="highest_ts"
    )
    return write_table_and_lines(running_max_df, output, format_reading())


def maximum_so_far(
    spark: SparkSession, source: str, output: str, input_format: str = "parquet"
) -> DataFrame:
    """For each reading, emit the sensor's running maximum with the current reading's timestamp."""
    running_max_df = _running_max_readings(
        _load_readings(spark, source, input_format), ts="ts"
    )
    return write_table_and_lines(running_max_df, output, format_reading())


def status_feed(
    spark: SparkSession,
    source: str,
    output: str,
    limit: float = sensors.HIGH_TEMPERATURE,
    sides: str = "high,low",
    input_format: str = "parquet",
) -> DataFrame:
    """Tag readings as high or low, and build a status feed from those whose tag is in `sides`."""
    tagged_df = sensors.split_high_low(
        _load_readings(spark, source, input_format), limit
    )
    feed_df = sensors.build_status_feed(filter_by_tags(tagged_df, *sides.split(",")))
    return write_table_and_lines(
        feed_df, output, format_tuple("id", format_double("temperature"), "status")
    )


def route_low_readings(
    spark: SparkSession,
    source: str,
    output: str,
    limit: float = sensors.HIGH_TEMPERATURE,
    input_format: str = "parquet",
) -> DataFrame:
    """Write readings above `limit` to the `main` partition and all others to `lowTemp`."""
    readings_df = _load_readings(spark, source, input_format)
    routed_df = assign_route(readings_df, {sensors.LOW_ROUTE: ~sensors.is_high(limit)})
    return store(routed_df, f"{output}/table", partition_by="route")


def tag_with_task(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    *,
    set_up: Callable[[TaskContext], Any] = lambda context: None,
    tear_down: Callable[[Any], None] = lambda resource: None,
) -> DataFrame:
    """Tag each reading with the index of the task that processes it.

    Each task calls `set_up` with its TaskContext before its first row, and passes the result to
    `tear_down` after its last row.
    """

    def set_up_task(context: TaskContext) -> tuple:
        return pa.scalar(context.partitionId(), pa.int32()), set_up(context)

    def add_task_index(task_state: tuple, batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("task_index", pa.repeat(task_state[0], len(batch)))

    tagged_df = map_partitions_with_resource(
        _load_readings(spark, source, input_format).select("seq", "id"),
        "seq bigint, id string, task_index int",
        set_up=set_up_task,
        apply=add_task_index,
        tear_down=lambda task_state: tear_down(task_state[1]),
    )
    return store(tagged_df, f"{output}/table")


def summarize_to_one_file(
    spark: SparkSession, source: str, output: str, input_format: str = "parquet"
) -> DataFrame:
    """Count each sensor's readings in parallel, and write the counts as a single file."""
    readings_df = _load_unordered_readings(spark, source, input_format)
    table_dir = Folder(spark, f"{output}/table")
    counts_df = write_single_file(
        readings_df.groupBy("id").agg(count("*").alias("n")), table_dir.path
    )
    return counts_df.withColumn("n_files", lit(len(table_dir.names())))


def count_per_window(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = 1,
    input_format: str = "parquet",
) -> DataFrame:
    """Count each sensor's readings per tumbling event-time window."""
    readings_df = _load_unordered_readings(spark, source, input_format)
    counts_df = (
        group_by_tumbling_window(
            readings_df.filter(is_epoch_seconds("ts")), ["id"], "ts", size
        )
        .agg(count("*").alias("n"))
        .select("id", (col(WINDOW_END) * MILLIS).alias("window_end_ms"), "n")
    )
    return write_table_and_lines(counts_df, output, format_tuple(*counts_df.columns))


def sum_with_lateness(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    delay: int = sensors.WATERMARK_DELAY,
    lateness: int = sensors.ALLOWED_LATENESS,
    input_format: str = "parquet",
) -> DataFrame:
    """Sum temperatures per sensor and window, emitting an update for each accepted late reading.

    Readings beyond the allowed lateness are written to `late`.
    """
    watermarked_df = with_watermark(
        _load_timestamped_readings(spark, source, input_format), "ts", "seq", delay
    )
    classified_df = late.store_by_arrival_class(
        late.classify_arrivals(watermarked_df, "ts", size, lateness)
    )
    store(late.filter_too_late(classified_df).select(*READING), f"{output}/late")
    firings_df = late.window_firings(
        classified_df, ["id"], "seq", **sensors.temperature_sum_measures()
    )
    return store(sensors.with_first_ts(firings_df), f"{output}/table")


def coldest_per_window(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    delay: int = sensors.WATERMARK_DELAY,
    input_format: str = "parquet",
) -> DataFrame:
    """Find each sensor's minimum-temperature reading per window, excluding late arrivals."""
    watermarked_df = with_watermark(
        _load_timestamped_readings(spark, source, input_format), "ts", "seq", delay
    )
    on_time_df = late.filter_accepted(
        late.classify_arrivals(watermarked_df, "ts", size)
    )
    candidates_df = on_time_df.select("id", WINDOW_END, "seq", "ts", "temperature")
    coldest_df = first_per_key(
        candidates_df, ["id", WINDOW_END], ["temperature", "seq"]
    )
    return store(coldest_df, f"{output}/table")


def moving_average(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = 10,
    slide: int = 2,
    input_format: str = "parquet",
) -> DataFrame:
    """Compute the mean of each sensor's last `size` readings, once every `slide` readings."""
    readings_df = _load_readings(spark, source, input_format).drop("ts")
    means_df = moving_aggregates(
        readings_df, sensors.BY_ARRIVAL, size, slide, mean=avg("temperature")
    )
    return store(means_df.drop("temperature"), f"{output}/table")


def alert_on_jumps(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = sensors.JUMP_THRESHOLD,
    input_format: str = "parquet",
) -> DataFrame:
    """Alert when a sensor's consecutive readings differ by at least `threshold` degrees."""
    readings_df = _load_readings(spark, source, input_format).drop("ts")
    return store(
        detect_jumps(readings_df, sensors.BY_ARRIVAL, "temperature", threshold),
        f"{output}/table",
    )


def alert_on_rises(
    spark: SparkSession,
    source: str,
    output: str,
    interval: int = sensors.ALERT_INTERVAL,
    input_format: str = "parquet",
) -> DataFrame:
    """Alert when a sensor's temperature has not fallen for `interval` seconds after a rise."""
    readings_df = _load_timestamped_readings(spark, source, input_format)
    alerts_df = rising_alerts(
        readings_df, sensors.BY_EVENT_TIME, "temperature", interval
    )
    return write_table_and_lines(
        sensors.with_rising_message(alerts_df, interval), output, col("message")
    )


def alert_on_silence(
    spark: SparkSession,
    source: str,
    output: str,
    timeout: int = sensors.ALERT_INTERVAL,
    input_format: str = "parquet",
) -> DataFrame:
    """Alert when a sensor sends no readings for more than `timeout` seconds of event time."""
    readings_df = _load_unordered_readings(spark, source, input_format)
    alerts_df = detect_timeouts(
        readings_df.filter(is_epoch_seconds("ts")), ["id"], "ts", timeout
    )
    return store(alerts_df, f"{output}/table")


def _load_readings(spark: SparkSession, source: str, input_format: str) -> DataFrame:
    return parse_lines(read_lines(spark, source, input_format))


def _load_unordered_readings(
    spark: SparkSession, source: str, input_format: str
) -> DataFrame:
    return parse_lines(read_unordered_lines(spark, source, input_format))


def _load_timestamped_readings(
    spark: SparkSession, source: str, input_format: str
) -> DataFrame:
    return _load_readings(spark, source, input_format).filter(is_epoch_seconds("ts"))


def _running_max_readings(readings_df: DataFrame, ts: str) -> DataFrame:
    """Return running maxima in the readings schema. `ts` names the timestamp column to use."""
    running_max_df = running_maxima(
        readings_df, sensors.BY_ARRIVAL, "temperature", "ts"
    )
    return running_max_df.select("seq", "id", ts, "highest").toDF(*READING)
