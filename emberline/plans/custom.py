"""Example queries built on user-defined Python functions."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from emberline.functions.measures import count, max_measure, min_measure
from emberline.jobs import batch
from emberline.operators import custom
from emberline.operators.arrow_groups import Chunk
from emberline.operators.folds import exponential_smoothing, mean_and_variance
from emberline.operators.routing import union_all
from emberline.plans.inputs import (
    load_raw_lines,
    load_readings,
    readings_sql,
    run_job,
    tokens_sql,
)
from emberline.plans.text import FILTER_PREFIX_SQL, utf16_length_sql
from emberline.sensors import BY_ARRIVAL, JUMP_THRESHOLD, WATCHED_PREFIX, WINDOW_SECONDS


def custom_row_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw lines, explode them into fields and compute field lengths with Python UDFs."""

    def has_watched_prefix(lines: pd.Series) -> pd.Series:
        return lines.str.startswith(WATCHED_PREFIX)

    def split_fields(lines: pd.Series) -> pd.Series:
        return lines.str.rstrip(",").str.split(",")

    def count_utf16_units(texts: pd.Series) -> pd.Series:
        return texts.str.encode("utf-16-le").str.len() // 2

    filtered = custom.filter_with(
        load_raw_lines(spark, data_dir), has_watched_prefix, "line"
    )
    exploded = custom.expand_with(
        filtered, split_fields, "line", result="field string"
    ).drop("line")
    return custom.map_with(exploded, count_utf16_units, "field", result="units int")


CUSTOM_ROW_LOGIC_SQL = f"""
SELECT seq, pos, field, {utf16_length_sql("field")} AS units
FROM {tokens_sql(f"({FILTER_PREFIX_SQL})", ",", "field")}"""


def task_tagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write each reading tagged with the task that processed it."""
    return run_job(spark, batch.tag_with_task, data_dir, "sensor_lines")


def custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature in arrival order."""
    smoothing = exponential_smoothing("temperature", "ts", weight=0.1)
    return custom.fold_in_order(
        load_readings(spark, data_dir, finite=True), BY_ARRIVAL, smoothing
    )


CUSTOM_REDUCE_SQL = f"""
SELECT id, count(*) AS n, arg_max(ts, seq) AS ts,
       list_reduce(list(temperature ORDER BY seq), lambda so_far, t: 0.9 * so_far + 0.1 * t)
           AS temperature
FROM {readings_sql(finite=True)} GROUP BY id"""


def custom_rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's running exponentially smoothed temperature."""
    smoothing = exponential_smoothing("temperature", "ts", weight=0.1)
    readings = load_readings(spark, data_dir, finite=True).drop("ingest_time")
    smoothed = custom.rolling_fold(readings, BY_ARRIVAL, smoothing, "so_far")
    return smoothed.select(
        *readings.columns, col("so_far.temperature").alias("smoothed")
    )


CUSTOM_ROLLING_REDUCE_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT seq, id, ts, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS nth
    FROM {readings_sql(finite=True)}
), series AS (
    SELECT *, temperature AS smoothed FROM numbered WHERE nth = 1
    UNION ALL
    SELECT later.*, 0.9 * smoothed + 0.1 * later.temperature
    FROM series JOIN numbered later ON later.id = series.id AND later.nth = series.nth + 1
)
SELECT * EXCLUDE (nth) FROM series"""


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's count, mean and variance by merging partial aggregates."""
    readings = load_readings(spark, data_dir, finite=True)
    return custom.aggregate_with(readings, ["id"], mean_and_variance("temperature"))


CUSTOM_AGGREGATE_SQL = f"""
SELECT id, count(*) AS n, avg(temperature) AS mean, var_pop(temperature) AS variance
FROM {readings_sql(finite=True)} GROUP BY id"""


def custom_window_aggregate(
    spark: SparkSession,
    data_dir: str,
    rows: int = 10,
    slide: int = 2,
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Compute count, mean and variance over count and ingestion-time windows with the same fold."""
    moments = mean_and_variance("temperature")
    readings = load_readings(spark, data_dir, finite=True).withColumn(
        "arrived", unix_seconds("ingest_time")
    )
    results_by_kind = {
        "count": custom.fold_count_windows(readings, BY_ARRIVAL, rows, slide, moments),
        "time": custom.fold_time_windows(readings, ["id"], "arrived", seconds, moments),
    }
    return union_all(
        *[
            df.select(lit(kind).alias("kind"), "*")
            for kind, df in results_by_kind.items()
        ]
    )


CUSTOM_WINDOW_AGGREGATE_SQL = f"""
SELECT 'count' AS kind, id, row_number() OVER w AS window_end, count(*) OVER w AS n,
       avg(temperature) OVER w AS mean, var_pop(temperature) OVER w AS variance
FROM {readings_sql(finite=True)} WINDOW w AS (PARTITION BY id ORDER BY seq ROWS 9 PRECEDING)
QUALIFY window_end % 2 = 0
UNION ALL
SELECT 'time', id, epoch_us(ingest_time) // 15000000 * 15 + 15, count(*),
       avg(temperature), var_pop(temperature)
FROM {readings_sql(finite=True)} GROUP BY ALL"""


def window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings at least ten degrees above their sensor's 15-second window minimum."""

    def emit_outliers(
        window: custom.WindowInfo, chunks: Iterator[Chunk]
    ) -> Iterator[tuple]:
        min_temperature = window.summary["lowest"]
        n = window.summary["n"]
        for chunk in chunks:
            is_outlier = chunk["temperature"] - min_temperature >= JUMP_THRESHOLD
            for seq, temperature in zip(
                chunk["seq"][is_outlier], chunk["temperature"][is_outlier]
            ):
                yield seq, temperature, min_temperature, n

    rule = custom.WindowRule(
        inputs=["seq", "temperature"],
        result="seq bigint, temperature double, lowest double, n bigint",
        emit=emit_outliers,
        summary={
            "lowest": min_measure("temperature"),
            "highest": max_measure("temperature"),
            "n": count(),
        },
        only_if=col("highest") - col("lowest") >= JUMP_THRESHOLD,
    )
    readings = load_readings(spark, data_dir, finite=True, timed=True)
    outliers = custom.process_windows(readings, BY_ARRIVAL, "ts", WINDOW_SECONDS, rule)
    return outliers.select("seq", "id", "window_end", "temperature", "lowest", "n")


WINDOW_PROCESS_SQL = f"""
SELECT seq, id, ts // 15 * 15 + 15 AS window_end, temperature,
       min(temperature) OVER w AS lowest, count(*) OVER w AS n
FROM {readings_sql(finite=True, timed=True)} WINDOW w AS (PARTITION BY id, ts // 15)
QUALIFY temperature - lowest >= 10"""
