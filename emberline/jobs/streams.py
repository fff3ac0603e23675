"""Structured Streaming jobs.

`source` is a directory where Parquet files arrive in `seq` order; line-based jobs also accept plain
text files if `input_format` is `text`. `output` holds the job's checkpoint, state and results, and
restarting a job on the same directory resumes it. A job processes the available input and stops,
unless `every` sets a trigger interval. `end_of_input` signals the end of the stream to jobs with
open windows or pending timers.

`per_trigger` caps the number of files per micro-batch, oldest first, leaving the remaining backlog
to later batches. The files must then cover non-overlapping `seq` ranges; order-dependent jobs fail
if a file arrives out of order.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct
from pyspark.sql.types import StructType

from emberline import schemas, sensors
from emberline.functions.measures import count, min_measure, sum_measure
from emberline.functions.text import format_tuple
from emberline.functions.times import MILLIS
from emberline.operators import lateness as late
from emberline.operators import rolling
from emberline.operators.alerts import detect_jumps
from emberline.operators.count_windows import moving_aggregates
from emberline.operators.folds import exponential_smoothing
from emberline.operators.keyed_process import KeyedProcess
from emberline.operators.overheating import overheating_alarm
from emberline.operators.parsing import parse_lines, filter_valid_readings
from emberline.operators.partitioning import with_modulo_shard
from emberline.operators.routing import MAIN, filter_by_tags, union_all
from emberline.operators.sessions import END, START, merge_sessions, sessionize
from emberline.operators.statistics import compute_medians
from emberline.operators.time_windows import (
    WINDOW_END,
    aggregate_sliding_windows,
    group_by_tumbling_window,
    with_window,
)
from emberline.operators.words import BY_WORD, running_word_counts
from emberline.sinks.merged_table import MergedTable, keep_latest
from emberline.sources.tables import stream_table
from emberline.streaming import event_time
from emberline.streaming.folds import run_fold
from emberline.streaming.line_feed import run_on_lines
from emberline.streaming.micro_batches import (
    MicroBatch,
    append_to_table,
    read_output,
    run_micro_batches,
)
from emberline.streaming.ordering import stateful_ordering
from emberline.streaming.repeats import deduplicate_resends
from emberline.streaming.wall_clock import detect_idle_keys, with_processing_time

_SESSIONS = f"id string, {START} bigint, {END} bigint, n bigint"


def follow_word_counts(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Emit each word's running count at every occurrence, to `table` and as text to `lines`."""
    schema = "seq bigint, pos int, word string, n bigint"

    def process_batch(batch: MicroBatch, lines: DataFrame) -> None:
        batch.emit(
            "table", running_word_counts(lines, stateful_ordering(batch, BY_WORD))
        )
        counts = batch.log("table").read([batch.number], schema)
        batch.emit("lines", counts.select(format_tuple("word", "n")), "text")

    run_on_lines(spark, source, input_format, output, process_batch, every, per_trigger)
    return read_output(spark, output, "table", schema)


def follow_shard_counts(
    spark: SparkSession,
    source: str,
    output: str,
    shards: int = 4,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Maintain a running count of well-formed sensor lines per shard."""

    def process_batch(batch: MicroBatch, lines: DataFrame) -> None:
        sharded = with_modulo_shard(parse_lines(lines).select("seq"), shards)
        batch.emit(
            "table",
            rolling.running_count(sharded, stateful_ordering(batch, sensors.BY_SHARD)),
        )

    run_on_lines(spark, source, input_format, output, process_batch, every, per_trigger)
    return read_output(spark, output, "table", "seq bigint, shard int, n bigint")


def follow_side_outputs(
    spark: SparkSession,
    source: str,
    output: str,
    limit: float = sensors.HIGH_TEMPERATURE,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Append high readings to `main`, the rest to `lowTemp`, and all with a status to `merged`.

    Returns the union of the three outputs, distinguished by the `route` column.
    """
    tags_by_route = {MAIN: "high", sensors.LOW_ROUTE: "low"}
    merged_route = "merged"

    def process_batch(batch: MicroBatch, lines: DataFrame) -> None:
        tagged = sensors.split_high_low(batch.keep(parse_lines(lines)), limit)
        for route, tag in tags_by_route.items():
            batch.emit(route, filter_by_tags(tagged, tag).drop("tags"))
        batch.emit(merged_route, sensors.build_status_feed(tagged))

    def read_route(route: str) -> DataFrame:
        df = read_output(spark, output, route, f"{schemas.READINGS}, status string")
        return df.select(lit(route).alias("route"), "*")

    run_on_lines(spark, source, input_format, output, process_batch, every, per_trigger)
    return union_all(*map(read_route, [*tags_by_route, merged_route]))


def follow_maxima(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Emit the sensor's running maximum per reading, with first, peak and current timestamps."""

    def compute_maxima(batch: MicroBatch) -> DataFrame:
        ordering = stateful_ordering(batch, sensors.BY_ARRIVAL)
        return rolling.running_maxima(batch.rows, ordering, "temperature", "ts")

    schema = "seq bigint, id string, ts bigint, highest double, highest_ts bigint, first_ts bigint"
    readings = _stream_readings(spark, source, per_trigger)
    return _append_stream(readings, output, compute_maxima, schema, every)


def follow_sensor_state(
    spark: SparkSession,
    source: str,
    output: str,
    history: int = 10,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Enrich each reading with its sensor's count, recent values, and last high and low values."""

    def enrich_readings(batch: MicroBatch) -> DataFrame:
        conditions = {"last_high": sensors.is_high(), "last_low": ~sensors.is_high()}
        ordering = stateful_ordering(batch, sensors.BY_ARRIVAL)
        return rolling.with_key_state(
            batch.rows, ordering, "temperature", history, conditions
        )

    schema = "seq bigint, id string, n bigint, history array<double>, last_high double, last_low double"
    readings = _stream_readings(spark, source, per_trigger, finite=True).drop("ts")
    return _append_stream(readings, output, enrich_readings, schema, every)


def follow_jumps(
    spark: SparkSession,
    source: str,
    output: str,
    threshold: float = sensors.JUMP_THRESHOLD,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Alert as soon as a sensor's consecutive readings differ by `threshold` degrees or more."""

    def compute_alerts(batch: MicroBatch) -> DataFrame:
        return detect_jumps(
            batch.rows,
            stateful_ordering(batch, sensors.BY_ARRIVAL),
            "temperature",
            threshold,
        )

    schema = "seq bigint, id string, temperature double, previous double"
    readings = _stream_readings(spark, source, per_trigger).drop("ts")
    return _append_stream(readings, output, compute_alerts, schema, every)


def follow_moving_average(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = 10,
    slide: int = 2,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Emit the mean of each sensor's last `size` readings, once every `slide` readings."""

    def compute_means(batch: MicroBatch) -> DataFrame:
        ordering = stateful_ordering(batch, sensors.BY_ARRIVAL)
        return moving_aggregates(
            batch.rows, ordering, size, slide, mean=avg("temperature")
        )

    schema = "seq bigint, id string, nth bigint, n bigint, mean double"
    readings = _stream_readings(spark, source, per_trigger).drop("ts")
    return _append_stream(readings, output, compute_means, schema, every)


def follow_smoothed(
    spark: SparkSession,
    source: str,
    output: str,
    weight: float = 0.1,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Maintain each sensor's exponentially smoothed temperature."""
    smoothing = exponential_smoothing("temperature", "ts", weight)
    readings = _stream_readings(spark, source, per_trigger, finite=True)
    return run_fold(readings, output, sensors.BY_ARRIVAL, smoothing, every)


def follow_without_resends(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = 60,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Deduplicate readings against those from the last `within` seconds of arrival time."""
    readings = filter_valid_readings(
        stream_table(spark, source, schemas.TIMED_READINGS, per_trigger)
    )
    return _append_stream(
        readings,
        output,
        lambda batch: deduplicate_resends(batch, within),
        schemas.READINGS,
        every,
    )


def follow_rises(
    spark: SparkSession,
    source: str,
    output: str,
    interval: int = sensors.ALERT_INTERVAL,
    delay: int = sensors.WATERMARK_DELAY,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
) -> DataFrame:
    """Alert when a sensor's temperature has not fallen for `interval` seconds after a rise."""

    def compute_alerts(batch: MicroBatch) -> DataFrame:
        watermarked = event_time.advance_watermark(batch, "ts", "seq", delay)
        alerts = event_time.emit_rising_alerts(
            watermarked, ["id"], "temperature", interval
        )
        return sensors.with_rising_message(alerts, interval)

    schema = "id string, alert_ts bigint, message string"
    readings = _stream_readings(spark, source, per_trigger, timed=True)
    return _append_stream(readings, output, compute_alerts, schema, every, end_of_input)


def follow_silences(
    spark: SparkSession,
    source: str,
    output: str,
    timeout: int = sensors.ALERT_INTERVAL,
    delay: int = sensors.WATERMARK_DELAY,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
) -> DataFrame:
    """Alert when event time advances more than `timeout` seconds past a sensor's last reading."""

    def compute_alerts(batch: MicroBatch) -> DataFrame:
        watermarked = event_time.advance_watermark(batch, "ts", "seq", delay)
        return event_time.emit_inactivity_alerts(watermarked, ["id"], timeout)

    schema = "id string, alert_ts bigint"
    readings = _stream_readings(spark, source, per_trigger, timed=True)
    return _append_stream(readings, output, compute_alerts, schema, every, end_of_input)


def follow_keyed_process(
    spark: SparkSession,
    source: str,
    output: str,
    delay: int = sensors.WATERMARK_DELAY,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
    *,
    process: KeyedProcess | None = None,
) -> DataFrame:
    """Run a keyed process with per-sensor state and timers.

    The default process raises and clears an overheating alarm. The process receives only finite
    readings that were not behind the watermark when they arrived.
    """
    process = process or overheating_alarm(
        sensors.HIGH_TEMPERATURE, sensors.ALERT_INTERVAL
    )

    def apply_process(batch: MicroBatch) -> DataFrame:
        watermarked = event_time.advance_watermark(batch, "ts", "seq", delay)
        return event_time.emit_process_results(watermarked, ["id"], process)

    readings = _stream_readings(spark, source, per_trigger, finite=True, timed=True)
    return _append_stream(
        readings,
        output,
        apply_process,
        f"id string, {process.result}",
        every,
        end_of_input,
    )


def follow_offline_sensors(
    spark: SparkSession,
    source: str,
    output: str,
    timeout: int = sensors.ALERT_INTERVAL,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
) -> DataFrame:
    """Alert when nothing has arrived from a sensor for `timeout` seconds of processing time.

    Timers persist across runs, so a sensor that reports again in time for the next run raises no
    alert. At the end of input, the job waits for pending timers to expire.
    """
    alerts = detect_idle_keys(
        _stream_readings(spark, source, per_trigger), "id", timeout
    )
    if end_of_input:
        append_to_table(alerts, output)
        time.sleep(timeout)
    return append_to_table(alerts, output, every)


def follow_window_medians(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    delay: int = sensors.WATERMARK_DELAY,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
) -> DataFrame:
    """Emit the exact median of a sensor's finite, on-time readings when their window closes."""

    def compute_window_medians(batch: MicroBatch) -> DataFrame:
        watermarked = event_time.advance_watermark(batch, "ts", "seq", delay)
        closed_window_rows = event_time.emit_closed_window_rows(watermarked, size)
        return compute_medians(
            closed_window_rows, ["id", WINDOW_END], "temperature", tie_break="seq"
        )

    schema = f"id string, {WINDOW_END} bigint, n bigint, median double"
    readings = _stream_readings(spark, source, per_trigger, finite=True, timed=True)
    return _append_stream(
        readings, output, compute_window_medians, schema, every, end_of_input
    )


def follow_window_sums(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    delay: int = sensors.WATERMARK_DELAY,
    lateness: int = sensors.ALLOWED_LATENESS,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
) -> DataFrame:
    """Emit a window's sum to `firings` when it closes, and again for each late reading.

    Readings that arrive more than `lateness` seconds after it closes go to `late`. Returns the
    current state of each closed window: `on_time`, `late` and `diverted` counts and the `total`.
    """

    def process_batch(batch: MicroBatch) -> None:
        watermarked = event_time.advance_watermark(batch, "ts", "seq", delay)
        classified = late.classify_arrivals(watermarked.rows, "ts", size, lateness)
        batch.emit("late", late.filter_too_late(classified).select(batch.rows.columns))
        measures = {"n": count(), "total": sum_measure("temperature")}
        batch.emit(
            "firings",
            event_time.emit_window_firings(
                watermarked, classified, ["id"], lateness, **measures
            ),
        )

    readings = _stream_readings(spark, source, per_trigger, timed=True)
    run_micro_batches(readings, output, process_batch, every, end_of_input)
    schema = f"id string, {WINDOW_END} bigint, firing bigint, n bigint, total double"
    firings = read_output(spark, output, "firings", schema)
    too_late = with_window(
        read_output(spark, output, "late", schemas.READINGS), "ts", size
    )
    return late.summarize_window_outcomes(firings, too_late, ["id"], "total")


def follow_coldest(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    delay: int = sensors.WATERMARK_DELAY,
    every: str | None = None,
    end_of_input: bool = False,
    per_trigger: int = 0,
) -> DataFrame:
    """Emit each sensor's coldest on-time reading per window, once, when the window closes."""

    def compute_window_minima(batch: MicroBatch) -> DataFrame:
        watermarked = event_time.advance_watermark(batch, "ts", "seq", delay)
        coldest = min_measure(struct("temperature", "seq", "ts"))
        closed_windows = event_time.emit_window_aggregates(
            watermarked, ["id"], size, n=count(), coldest=coldest
        )
        return closed_windows.select("*", "coldest.*")

    schema = f"id string, {WINDOW_END} bigint, n bigint, seq bigint, ts bigint, temperature double"
    readings = _stream_readings(spark, source, per_trigger, timed=True)
    return _append_stream(
        readings, output, compute_window_minima, schema, every, end_of_input
    )


def follow_totals(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Maintain a table of each sensor's count, sum, min and max, counting every reading once."""
    totals = (
        _stream_readings(spark, source, per_trigger, finite=True)
        .groupBy("id")
        .agg(
            F.count("*").alias("n"),
            F.sum("temperature").alias("total"),
            F.min("temperature").alias("lowest"),
            F.max("temperature").alias("highest"),
        )
    )
    table = MergedTable(
        spark, f"{output}/table", totals.schema, keep_latest(["id"], ["n"])
    )
    return _merge_stream(
        totals, output, table, lambda batch: batch.rows, every, output_mode="update"
    )


def follow_sliding_means(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    slide: int = 1,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Maintain a table of each sensor's mean per sliding window, with no limit on lateness."""

    def compute_updates(batch: MicroBatch) -> DataFrame:
        sums = aggregate_sliding_windows(
            batch.rows,
            ["id"],
            "ts",
            size,
            slide,
            n=count(),
            total=sum_measure("temperature"),
        )
        return sums.select(
            "id", WINDOW_END, "n", (col("total") / col("n")).alias("mean")
        )

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        weighted_mean = F.sum(col("n") * col("mean")) / F.sum("n")
        windows = existing.unionByName(updates).groupBy("id", WINDOW_END)
        return windows.agg(F.sum("n").alias("n"), weighted_mean.alias("mean"))

    schema = f"id string, {WINDOW_END} bigint, n bigint, mean double"
    table = MergedTable(spark, f"{output}/table", schema, merge)
    readings = _stream_readings(spark, source, per_trigger, finite=True, timed=True)
    return _merge_stream(readings, output, table, compute_updates, every)


def follow_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    gap: int = sensors.SESSION_GAP,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Maintain a table of sessions per sensor. Late readings may create, extend or merge them."""

    def compute_updates(batch: MicroBatch) -> DataFrame:
        return batch.keep(sessionize(batch.rows, ["id"], "ts", gap, n=count()))

    table = _session_table(spark, f"{output}/table", gap)
    readings = _stream_readings(spark, source, per_trigger, timed=True)
    return _merge_stream(readings, output, table, compute_updates, every)


def follow_wall_clock(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = sensors.WINDOW_SECONDS,
    gap: int = sensors.SESSION_GAP,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Count each sensor's readings in processing-time `windows` and `sessions`.

    A reading is timestamped when an executor processes it. Returns the union of both tables,
    distinguished by the `kind` column.
    """
    size_ms, gap_ms = size * MILLIS, gap * MILLIS

    def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates)
            .groupBy("id", WINDOW_END)
            .agg(F.sum("n").alias("n"))
        )

    schema = f"id string, {WINDOW_END} bigint, n bigint"
    windows = MergedTable(spark, f"{output}/windows", schema, merge_counts)
    sessions = _session_table(spark, f"{output}/sessions", gap_ms)

    def process_batch(batch: MicroBatch) -> None:
        counts_by_time = batch.keep(
            with_processing_time(batch).groupBy("id", "seen_ms").count()
        )
        window_counts = group_by_tumbling_window(
            counts_by_time, ["id"], "seen_ms", size_ms
        ).agg(F.sum("count").alias("n"))
        windows.apply(batch.number, window_counts)
        sessions.apply(
            batch.number,
            sessionize(
                counts_by_time, ["id"], "seen_ms", gap_ms, n=sum_measure("count")
            ),
        )

    run_micro_batches(
        _stream_readings(spark, source, per_trigger).select("id"),
        output,
        process_batch,
        every,
    )
    window_end = col(WINDOW_END)
    return (
        windows.read()
        .select(lit("window"), "id", window_end - size_ms, window_end, "n")
        .union(sessions.read().select(lit("session"), "id", START, END, "n"))
        .toDF("kind", "id", "start_ms", "end_ms", "n")
    )


def _stream_readings(
    spark: SparkSession, source: str, per_trigger: int, **checks: bool
) -> DataFrame:
    return filter_valid_readings(
        stream_table(spark, source, schemas.READINGS, per_trigger), **checks
    )


def _append_stream(
    stream: DataFrame,
    output: str,
    transform: Callable[[MicroBatch], DataFrame],
    schema: str,
    every: str | None,
    end_of_input: bool = False,
) -> DataFrame:
    """Append each transformed micro-batch to the `table` output and return its full contents."""
    columns = StructType.fromDDL(schema).names

    def process_batch(batch: MicroBatch) -> None:
        batch.emit("table", transform(batch).select(columns))

    run_micro_batches(stream, output, process_batch, every, end_of_input)
    return read_output(stream.sparkSession, output, "table", schema)


def _merge_stream(
    stream: DataFrame,
    output: str,
    table: MergedTable,
    compute_updates: Callable[[MicroBatch], DataFrame],
    every: str | None,
    output_mode: str = "append",
) -> DataFrame:
    """Merge each micro-batch's updates into the table and return its latest contents."""

    def process_batch(batch: MicroBatch) -> None:
        table.apply(batch.number, compute_updates(batch))

    run_micro_batches(stream, output, process_batch, every, output_mode=output_mode)
    return table.read()


def _session_table(spark: SparkSession, path: str, gap: int) -> MergedTable:
    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_sessions(existing.unionByName(updates), ["id"], gap, n=count())

    return MergedTable(spark, path, _SESSIONS, merge)
