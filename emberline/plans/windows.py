"""Batch time-window and session queries over stored readings. Late readings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    min_by,
    unix_micros,
    unix_seconds,
)

from emberline.functions.measures import count, max_measure, sum_measure
from emberline.functions.times import MICROS, epoch_unit, event_time
from emberline.jobs import batch, maintenance
from emberline.operators.sessions import sessionize
from emberline.operators.statistics import compute_medians
from emberline.operators.time_windows import (
    WINDOW_END,
    fill_gaps,
    first_per_window,
    aggregate_sliding_windows,
    top_n_per_window,
    group_by_tumbling_window,
    with_window,
)
from emberline.plans.inputs import parsed_sql, load_readings, readings_sql, run_job
from emberline.sensors import SESSION_GAP, WINDOW_SECONDS
from emberline.sources.tables import load_table

_TIMED = readings_sql(timed=True)
_CLEAN = readings_sql(finite=True, timed=True)
_EVENT_WINDOW = "ts // 15 * 15 + 15 AS window_end"
_ARRIVAL_WINDOW = "epoch_us(ingest_time) // 15000000 * 15 + 15 AS window_end"


def _sessions_sql(source: str, time: str, gap: int, start: str, end: str) -> str:
    return f"""
    SELECT id, min(t) AS {start}, max(t) + {gap} AS {end}, count(*) AS n
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY id ORDER BY t) AS number
          FROM (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY id ORDER BY t) > {gap}, true)
                          AS opens
                FROM (SELECT id, {time} AS t FROM {source})))
    GROUP BY id, number"""


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sensor timestamp from epoch seconds or milliseconds to an event time."""
    return load_table(spark, data_dir, "sensor_readings").select(
        "seq",
        "id",
        "ts",
        epoch_unit("ts").alias("unit"),
        event_time("ts").alias("event_time"),
    )


ASSIGN_EVENT_TIME_SQL = """
SELECT seq, id, ts,
       CASE WHEN ts BETWEEN 0 AND 9999999999 THEN 's'
            WHEN ts BETWEEN 0 AND 9999999999999 THEN 'ms' ELSE 'invalid' END AS unit,
       epoch_ms(CASE unit WHEN 's' THEN ts * 1000 WHEN 'ms' THEN ts END) AS event_time
FROM sensor_readings"""


def second_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write each sensor's reading count per second."""
    return run_job(spark, batch.count_per_window, data_dir, "sensor_lines")


SECOND_WINDOW_COUNTS_SQL = f"""
SELECT id, (ts + 1) * 1000 AS window_end_ms, count(*) AS n
FROM {parsed_sql(timed=True)} GROUP BY ALL"""


def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds and reading count of each sensor's 15-second event-time windows."""
    grouped = group_by_tumbling_window(
        load_readings(spark, data_dir, timed=True), ["id"], "ts", WINDOW_SECONDS
    )
    window_start = (col(WINDOW_END) - WINDOW_SECONDS).alias("window_start")
    return grouped.agg(F.count("*").alias("n")).select(
        "id", window_start, WINDOW_END, "n"
    )


WINDOW_TUMBLING_SQL = f"""
SELECT id, ts // 15 * 15 AS window_start, {_EVENT_WINDOW}, count(*) AS n
FROM {_TIMED} GROUP BY ALL"""


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum temperatures per sensor and 15-second window, with the first arrival's timestamp."""
    return group_by_tumbling_window(
        load_readings(spark, data_dir, timed=True), ["id"], "ts", WINDOW_SECONDS
    ).agg(
        F.count("*").alias("n"),
        F.sum("temperature").alias("total"),
        min_by("ts", "seq").alias("first_ts"),
    )


WINDOW_SUM_SQL = f"""
SELECT id, {_EVENT_WINDOW}, count(*) AS n, sum(temperature) AS total, arg_min(ts, seq) AS first_ts
FROM {_TIMED} GROUP BY ALL"""


def window_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's coldest reading per 15-second window, including late readings.

    Ties are broken by earliest arrival.
    """
    readings_df = load_readings(spark, data_dir, timed=True).drop("ingest_time")
    coldest_df = first_per_window(
        readings_df, ["id"], "ts", WINDOW_SECONDS, order=["temperature", "seq"]
    )
    return coldest_df.select("id", WINDOW_END, "seq", "ts", "temperature")


WINDOW_MIN_BY_SQL = f"""
SELECT id, {_EVENT_WINDOW}, seq, ts, temperature FROM {_TIMED}
QUALIFY row_number() OVER (PARTITION BY id, window_end ORDER BY temperature, seq) = 1"""


def window_tumbling_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings per 15-second ingestion-time window."""
    grouped = group_by_tumbling_window(
        load_readings(spark, data_dir),
        ["id"],
        unix_seconds("ingest_time"),
        WINDOW_SECONDS,
    )
    return grouped.agg(F.count("*").alias("n"))


WINDOW_TUMBLING_PROCESSING_SQL = f"""
SELECT id, {_ARRIVAL_WINDOW}, count(*) AS n FROM {readings_sql()} GROUP BY ALL"""


def window_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first reading per 15-second ingestion-time window."""
    readings_df = load_readings(spark, data_dir).withColumn(
        "ingest_time", unix_seconds("ingest_time")
    )
    first_df = first_per_window(
        readings_df, ["id"], "ingest_time", WINDOW_SECONDS, order=["seq"]
    )
    return first_df.select("id", WINDOW_END, "seq", "ts", "temperature")


WINDOW_FIRST_SQL = f"""
SELECT id, {_ARRIVAL_WINDOW}, seq, ts, temperature FROM {readings_sql()}
QUALIFY row_number() OVER (PARTITION BY id, window_end ORDER BY seq) = 1"""


def window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's mean and max temperature over 15-second windows sliding by 1 second."""
    measures = {
        "n": count(),
        "total": sum_measure("temperature"),
        "highest": max_measure("temperature"),
    }
    valid_df = load_readings(spark, data_dir, finite=True, timed=True)
    mean = (col("total") / col("n")).alias("mean")
    windows_df = aggregate_sliding_windows(
        valid_df, ["id"], "ts", WINDOW_SECONDS, 1, **measures
    )
    return windows_df.select("id", WINDOW_END, "n", mean, "highest")


WINDOW_SLIDING_SQL = f"""
SELECT id, window_end, count(*) AS n, avg(temperature) AS mean, max(temperature) AS highest
FROM (SELECT *, unnest(range(ts + 1, ts + 16)) AS window_end FROM {_CLEAN}) GROUP BY ALL"""


def window_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings by event time, splitting at gaps over one second."""
    return sessionize(
        load_readings(spark, data_dir, timed=True), ["id"], "ts", SESSION_GAP, n=count()
    )


WINDOW_SESSION_SQL = _sessions_sql(_TIMED, "ts", 1, "session_start", "session_end")


def window_session_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings by ingestion time, with bounds in microseconds."""
    ingest_time_us = unix_micros("ingest_time")
    sessions_df = sessionize(
        load_readings(spark, data_dir),
        ["id"],
        ingest_time_us,
        SESSION_GAP * MICROS,
        n=count(),
    )
    return sessions_df.toDF("id", "start_us", "end_us", "n")


WINDOW_SESSION_PROCESSING_SQL = _sessions_sql(
    readings_sql(), "epoch_us(ingest_time)", 1_000_000, "start_us", "end_us"
)


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics across all sensors per 15-second window."""
    return group_by_tumbling_window(
        load_readings(spark, data_dir, finite=True, timed=True),
        [],
        "ts",
        WINDOW_SECONDS,
    ).agg(
        F.count("*").alias("n"),
        count_distinct("id").alias("sensors"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        avg("temperature").alias("mean"),
    )


WINDOW_ALL_SQL = f"""
SELECT {_EVENT_WINDOW}, count(*) AS n, count(DISTINCT id) AS sensors,
       min(temperature) AS lowest, max(temperature) AS highest, avg(temperature) AS mean
FROM {_CLEAN} GROUP BY ALL"""


def window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact median temperature per 15-second window."""
    windowed_df = with_window(
        load_readings(spark, data_dir, finite=True, timed=True), "ts", WINDOW_SECONDS
    )
    return compute_medians(
        windowed_df, ["id", WINDOW_END], "temperature", tie_break="seq"
    )


WINDOW_APPLY_SQL = f"""
SELECT id, {_EVENT_WINDOW}, count(*) AS n, median(temperature) AS median
FROM {_CLEAN} GROUP BY ALL"""


def window_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-sensor rollups at 15-second, minute and hour granularity."""
    return run_job(spark, maintenance.roll_up, data_dir, "sensor_readings")


WINDOW_ROLLUP_LEVELS_SQL = f"""
SELECT size_s, id, ts // size_s * size_s + size_s AS window_end, count(*) AS n,
       min(temperature) AS lowest, max(temperature) AS highest, avg(temperature) AS mean
FROM (SELECT *, unnest([15, 60, 3600]) AS size_s FROM {_CLEAN}) GROUP BY ALL"""


def hottest_sensors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sensors by peak temperature in each 15-second window."""
    grouped = group_by_tumbling_window(
        load_readings(spark, data_dir, finite=True, timed=True),
        ["id"],
        "ts",
        WINDOW_SECONDS,
    )
    peaks_df = grouped.agg(F.max("temperature").alias("peak"))
    return top_n_per_window(peaks_df, 3, desc("peak"), "id").select(
        WINDOW_END, "place", "id", "peak"
    )


HOTTEST_SENSORS_PER_WINDOW_SQL = f"""
SELECT window_end,
       CAST(row_number() OVER (PARTITION BY window_end ORDER BY peak DESC, id) AS INT) AS place,
       id, peak
FROM (SELECT id, {_EVENT_WINDOW}, max(temperature) AS peak FROM {_CLEAN} GROUP BY ALL)
QUALIFY place <= 3"""


def window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor to 15-second intervals, forward-filling gaps for up to a minute."""
    valid_df = load_readings(spark, data_dir, finite=True, timed=True).drop(
        "ingest_time"
    )
    filled_df = fill_gaps(
        valid_df, ["id"], "ts", WINDOW_SECONDS, carry=4, tie_break="seq"
    )
    return filled_df.select(
        "id", WINDOW_END, "temperature", col("ts").alias("source_ts"), "carried"
    )


WINDOW_GAP_FILL_SQL = f"""
SELECT id, ts // 15 * 15 + 15 * (age + 1) AS window_end, temperature, ts AS source_ts,
       age > 0 AS carried
FROM (SELECT *, unnest(range(5)) AS age FROM {_CLEAN})
QUALIFY row_number() OVER (PARTITION BY id, window_end ORDER BY ts DESC, seq DESC) = 1"""
