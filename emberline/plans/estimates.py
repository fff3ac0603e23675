"""Approximate aggregations, and thresholds and forecasts fitted to the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, unix_seconds

from emberline.functions.times import MILLIS
from emberline.jobs import maintenance
from emberline.operators.sketches import (
    approx_distinct_per_window,
    find_frequent_items,
    approx_quantiles,
)
from emberline.operators.statistics import compute_stable_thresholds
from emberline.operators.time_windows import WINDOW_END, with_window
from emberline.operators.words import split_words
from emberline.plans.inputs import load_readings, readings_sql, run_job
from emberline.sources.tables import load_table

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sensors reporting per minute and per hour."""
    counts = approx_distinct_per_window(
        load_readings(spark, data_dir, timed=True), "id", "ts", [60, 3600]
    )
    return counts.withColumnsRenamed({"size": "size_s", "distinct": "sensors"})


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's median and upper percentiles, to help set alert thresholds."""
    return approx_quantiles(
        load_readings(spark, data_dir, finite=True), ["id"], "temperature", PERCENTILES
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay percentiles per minute, to tune watermarks and allowed lateness."""
    readings = load_readings(spark, data_dir, timed=True)
    delay_ms = unix_millis("ingest_time") - col("ts") * MILLIS
    quantiles = {f"{name}_ms": quantile for name, quantile in PERCENTILES.items()}
    windowed = with_window(readings, unix_seconds("ingest_time"), 60)
    return approx_quantiles(windowed, [WINDOW_END], delay_ms, quantiles)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words with a frequency of at least 0.1%, with estimated counts."""
    words = split_words(load_table(spark, data_dir, "text_lines"), keep_empty=False)
    return find_frequent_items(words, "word", one_in=1_000, error_one_in=4_000)


def iterative_high_low_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a stable threshold per sensor that separates its high and low readings."""
    return compute_stable_thresholds(
        load_readings(spark, data_dir, finite=True), ["id"], "temperature", "seq"
    )


def learned_jump_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each sensor's jump limit, and flag the held-out deltas that exceed it."""
    return run_job(spark, maintenance.learn_jump_limits, data_dir, "sensor_readings")


LEARNED_JUMP_LIMITS_SQL = f"""
WITH steps AS (
    SELECT seq, id, abs(temperature - lag(temperature) OVER w) AS step,
           row_number() OVER w - 1 AS nth,
           (count(*) OVER (PARTITION BY id) - 1) * 4 // 5 AS m
    FROM {readings_sql(finite=True)} WINDOW w AS (PARTITION BY id ORDER BY seq)
), limits AS (
    SELECT id, list(step ORDER BY step)[(99 * m + 99) // 100] AS jump_limit
    FROM steps WHERE m >= 20 AND nth BETWEEN 1 AND m GROUP BY id, m
)
SELECT seq, id, step, jump_limit, step > jump_limit AS flagged
FROM steps JOIN limits USING (id) WHERE nth > m"""


def learned_next_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a model that forecasts the next temperature, and score held-out readings."""
    return run_job(spark, maintenance.learn_forecast, data_dir, "sensor_readings")
