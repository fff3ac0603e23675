"""Queries for watermarks and late data handling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from emberline.functions.times import MILLIS
from emberline.jobs import batch, maintenance
from emberline.operators.lateness import compare_delays
from emberline.operators.watermarks import WATERMARK, with_watermark
from emberline.plans.inputs import (
    parsed_sql,
    load_readings,
    readings_sql,
    run_job,
    with_watermark_sql,
)
from emberline.sensors import ALLOWED_LATENESS, WATERMARK_DELAY, WINDOW_SECONDS
from emberline.sources.tables import table_path
from emberline.storage import create_work_folder

CANDIDATE_DELAYS = [0, 1, 2, 5, 15, 60, 300]

_STAMPED_READINGS = with_watermark_sql(readings_sql(timed=True))
_STAMPED_LINES = with_watermark_sql(parsed_sql(timed=True))


def _load_watermarked_readings(
    spark: SparkSession, data_dir: str, delay: int
) -> DataFrame:
    return with_watermark(
        load_readings(spark, data_dir, timed=True), "ts", "seq", delay
    )


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark at each reading's arrival, using a one-second watermark delay."""
    watermark = col(WATERMARK)
    is_late = coalesce(col("ts") <= watermark, lit(False))
    return _load_watermarked_readings(spark, data_dir, WATERMARK_DELAY).select(
        "seq",
        "id",
        "ts",
        (watermark * MILLIS).alias("watermark_ms"),
        is_late.alias("behind"),
    )


WATERMARK_BOUNDED_SQL = f"""
SELECT seq, id, ts, watermark * 1000 AS watermark_ms, coalesce(ts <= watermark, false) AS behind
FROM {_STAMPED_READINGS}"""


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order readings from a feed expected to have ascending timestamps."""
    max_prior_ts = col(WATERMARK)
    late_df = _load_watermarked_readings(spark, data_dir, delay=0).filter(
        col("ts") < max_prior_ts
    )
    return late_df.select(
        "seq",
        "id",
        "ts",
        (max_prior_ts * MILLIS - 1).alias("watermark_ms"),
        (max_prior_ts - col("ts")).alias("behind_s"),
    )


WATERMARK_ASCENDING_SQL = f"""
SELECT seq, id, ts, latest * 1000 - 1 AS watermark_ms, latest - ts AS behind_s
FROM {_STAMPED_READINGS} WHERE ts < latest"""


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and too-late readings for each candidate watermark delay."""
    readings_df = _load_watermarked_readings(spark, data_dir, delay=0)
    counts_df = compare_delays(
        readings_df, "ts", WINDOW_SECONDS, ALLOWED_LATENESS, CANDIDATE_DELAYS
    )
    return counts_df.withColumnRenamed("delay", "delay_s")


WATERMARK_DELAY_TUNING_SQL = f"""
SELECT delay_s,
       count(seq) FILTER (latest IS NULL OR latest - delay_s < window_end) AS on_time,
       count(seq) FILTER (latest - delay_s BETWEEN window_end AND window_end + 59) AS late,
       count(seq) FILTER (latest - delay_s >= window_end + 60) AS too_late
FROM (SELECT unnest({CANDIDATE_DELAYS}) AS delay_s) LEFT JOIN {_STAMPED_READINGS} ON true
GROUP BY delay_s"""


def coldest_reading_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write each sensor's coldest on-time reading per 15-second window."""
    return run_job(spark, batch.coldest_per_window, data_dir, "sensor_lines")


COLDEST_READING_PER_WINDOW_SQL = f"""
SELECT id, window_end, seq, ts, temperature FROM {_STAMPED_LINES}
WHERE watermark IS NULL OR watermark < window_end
QUALIFY row_number() OVER (PARTITION BY id, window_end ORDER BY temperature, seq) = 1"""


def window_sum_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write window sums, late updates and a side output of too-late rows."""
    return run_job(spark, batch.sum_with_lateness, data_dir, "sensor_lines")


WINDOW_SUM_ALLOWED_LATENESS_SQL = f"""
SELECT id, window_end, firing, n, total, first_ts
FROM (SELECT *, count(*) FILTER (watermark >= window_end) OVER arrival AS firing,
             count(*) OVER arrival AS n, sum(temperature) OVER arrival AS total,
             first_value(ts) OVER arrival AS first_ts
      FROM {_STAMPED_LINES} WHERE watermark IS NULL OR watermark < window_end + 60
      WINDOW arrival AS (PARTITION BY id, window_end ORDER BY seq))
QUALIFY row_number() OVER (PARTITION BY id, window_end, firing ORDER BY seq DESC) = 1"""


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings past their window's one-minute allowed lateness to a side output."""
    return run_job(spark, maintenance.divert_late_readings, data_dir, "sensor_readings")


LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, ts, temperature, window_end, watermark FROM {_STAMPED_READINGS}
WHERE watermark >= window_end + 60"""


def late_data_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write window sums that exclude too-late readings, then backfill those readings."""
    source = table_path(data_dir, "sensor_readings")
    output = create_work_folder(spark, "backfill")
    maintenance.divert_late_readings(spark, source, output, with_sums=True)
    return maintenance.backfill_sums(spark, output).drop("accepted_total")


LATE_DATA_BACKFILL_SQL = f"""
SELECT id, window_end, count(*) AS n,
       count(*) FILTER (watermark >= window_end + 60) AS backfilled, sum(temperature) AS total
FROM {_STAMPED_READINGS} GROUP BY ALL"""
