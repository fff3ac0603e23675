"""Streaming queries run on a replay of the stored feeds, restarting after each input batch."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import streams
from emberline.plans.alerts import jumps_sql, rises_sql, silences_sql
from emberline.plans.custom import CUSTOM_REDUCE_SQL
from emberline.plans.inputs import (
    IS_HIGH_SQL,
    parsed_sql,
    readings_sql,
    replay_job,
    with_watermark_sql,
)
from emberline.plans.rolling import (
    KEYED_HISTORY_SQL,
    SHARD_RUNNING_COUNT_SQL,
    moving_average_sql,
    running_maxima_sql,
)
from emberline.plans.text import RUNNING_WORD_COUNT_SQL
from emberline.plans.windows import WINDOW_SESSION_SQL, WINDOW_SLIDING_SQL
from emberline.sources.tables import load_table

_STAMPED = with_watermark_sql(readings_sql(timed=True))
_STAMPED_FINITE = with_watermark_sql(readings_sql(finite=True, timed=True))
_PUNCTUAL = f"(SELECT * FROM {_STAMPED} WHERE watermark IS NULL OR ts >= watermark)"


def _load_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_readings").drop("ingest_time")


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each word's running count at every occurrence."""
    lines_df = load_table(spark, data_dir, "text_lines").select("seq", "line")
    return replay_job(spark, streams.follow_word_counts, lines_df)


STREAM_RUNNING_WORD_COUNT_SQL = RUNNING_WORD_COUNT_SQL


def stream_shard_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a running count of parsed lines for each of four shards."""
    lines_df = load_table(spark, data_dir, "sensor_lines").select("seq", "line")
    return replay_job(spark, streams.follow_shard_counts, lines_df)


STREAM_SHARD_RUNNING_COUNT_SQL = SHARD_RUNNING_COUNT_SQL


def stream_side_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each reading to the main or side output, and also to the merged status feed."""
    lines_df = load_table(spark, data_dir, "sensor_lines").select("seq", "line")
    return replay_job(spark, streams.follow_side_outputs, lines_df)


STREAM_SIDE_OUTPUTS_SQL = f"""
WITH sides AS (SELECT *, {IS_HIGH_SQL} AS is_high FROM {parsed_sql()})
SELECT if(is_high, 'main', 'lowTemp') AS route, seq, id, ts, temperature, NULL AS status FROM sides
UNION ALL
SELECT 'merged', seq, id, NULL, temperature, if(is_high, 'warning message!', 'normal') FROM sides"""


def stream_rolling_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's running maximum with its first, peak and current reading timestamps."""
    return replay_job(
        spark, streams.follow_maxima, _load_sensor_readings(spark, data_dir)
    )


STREAM_ROLLING_MAXIMA_SQL = f"""
SELECT seq, id, ts, highest, highest_ts, first_ts FROM {running_maxima_sql(readings_sql())}"""


def stream_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the sensor's state at each reading: count, recent history, last high and last low."""
    return replay_job(
        spark, streams.follow_sensor_state, _load_sensor_readings(spark, data_dir)
    )


STREAM_KEYED_STATE_SQL = f"""
SELECT seq, id, row_number() OVER w AS n, history,
       last_value(if(temperature > 30, temperature, NULL) IGNORE NULLS) OVER w AS last_high,
       last_value(if(temperature <= 30, temperature, NULL) IGNORE NULLS) OVER w AS last_low
FROM ({KEYED_HISTORY_SQL}) WINDOW w AS (PARTITION BY id ORDER BY seq)"""


def stream_jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor's consecutive readings differ by ten degrees or more."""
    return replay_job(
        spark, streams.follow_jumps, _load_sensor_readings(spark, data_dir)
    )


STREAM_JUMP_ALERT_SQL = jumps_sql(readings_sql())


def stream_count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's 10-row moving average every two readings."""
    return replay_job(
        spark, streams.follow_moving_average, _load_sensor_readings(spark, data_dir)
    )


STREAM_COUNT_WINDOW_AVERAGE_SQL = moving_average_sql(readings_sql())


def stream_resumable_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor totals, counting each reading exactly once across restarts."""
    return replay_job(
        spark, streams.follow_totals, _load_sensor_readings(spark, data_dir)
    )


STREAM_RESUMABLE_AGGREGATE_SQL = f"""
SELECT id, count(*) AS n, sum(temperature) AS total,
       min(temperature) AS lowest, max(temperature) AS highest
FROM {readings_sql(finite=True)} GROUP BY id"""


def stream_custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exponentially smoothed temperature with a user-defined reducer."""
    return replay_job(
        spark, streams.follow_smoothed, _load_sensor_readings(spark, data_dir)
    )


STREAM_CUSTOM_REDUCE_SQL = CUSTOM_REDUCE_SQL


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings that duplicate one ingested within the previous minute."""
    readings_df = load_table(spark, data_dir, "sensor_readings")
    return replay_job(spark, streams.follow_without_resends, readings_df)


STREAM_RESEND_DEDUP_SQL = f"""
SELECT seq, id, ts, temperature FROM {readings_sql()}
WINDOW w AS (PARTITION BY id, ts, temperature ORDER BY seq)
QUALIFY coalesce(epoch_us(ingest_time) - lag(epoch_us(ingest_time)) OVER w > 60000000, true)"""


def stream_rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when the temperature rises and does not fall for ten seconds; drop late readings."""
    return replay_job(
        spark, streams.follow_rises, _load_sensor_readings(spark, data_dir)
    )


STREAM_RISING_ALERT_SQL = rises_sql(_PUNCTUAL)


def stream_inactivity_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor is inactive for more than ten seconds of event time."""
    return replay_job(
        spark, streams.follow_silences, _load_sensor_readings(spark, data_dir)
    )


STREAM_INACTIVITY_ALERT_SQL = f"SELECT id, alert_ts FROM ({silences_sql(_PUNCTUAL)})"


def stream_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear overheating alarms using user-defined logic with keyed state and timers."""
    return replay_job(
        spark, streams.follow_keyed_process, _load_sensor_readings(spark, data_dir)
    )


STREAM_KEYED_PROCESS_SQL = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (temperature <= 30) OVER (
        PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM {_STAMPED_FINITE} WHERE watermark IS NULL OR ts >= watermark
), alarms AS (
    SELECT id, min([ts, seq]) FILTER (temperature > 30) AS warm,
           min([ts, seq]) FILTER (temperature <= 30) AS cool
    FROM numbered GROUP BY id, spell
    HAVING warm IS NOT NULL AND coalesce(warm[1] + 10 < cool[1], true)
)
SELECT id, 'raised' AS kind, warm[2] AS seq, warm[1] + 10 AS alert_ts FROM alarms
UNION ALL
SELECT id, 'cleared', cool[2], cool[1] FROM alarms WHERE cool IS NOT NULL"""


def stream_offline_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a sensor is inactive for five seconds of processing time."""
    readings_df = _load_sensor_readings(spark, data_dir)
    return replay_job(spark, streams.follow_offline_sensors, readings_df, timeout=5)


def stream_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the exact median of each sensor's on-time readings when their window closes."""
    return replay_job(
        spark, streams.follow_window_medians, _load_sensor_readings(spark, data_dir)
    )


STREAM_WINDOW_APPLY_SQL = f"""
SELECT id, window_end, count(*) AS n, median(temperature) AS median FROM {_STAMPED_FINITE}
WHERE watermark IS NULL OR watermark < window_end GROUP BY ALL"""


def stream_coldest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's coldest reading once per 15-second window, when the window closes."""
    return replay_job(
        spark, streams.follow_coldest, _load_sensor_readings(spark, data_dir)
    )


STREAM_COLDEST_READING_SQL = f"""
SELECT id, window_end, count(*) OVER w AS n, seq, ts, temperature FROM {_STAMPED}
WHERE watermark IS NULL OR watermark < window_end WINDOW w AS (PARTITION BY id, window_end)
QUALIFY row_number() OVER (w ORDER BY temperature, seq) = 1"""


def stream_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor means in 15-second windows sliding every second, updated for late data."""
    return replay_job(
        spark, streams.follow_sliding_means, _load_sensor_readings(spark, data_dir)
    )


STREAM_WINDOW_SLIDING_SQL = (
    f"SELECT id, window_end, n, mean FROM ({WINDOW_SLIDING_SQL})"
)


def stream_window_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor session windows, merging sessions that a late reading connects."""
    return replay_job(
        spark, streams.follow_sessions, _load_sensor_readings(spark, data_dir)
    )


STREAM_WINDOW_SESSION_SQL = WINDOW_SESSION_SQL


def stream_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final sums of 15-second windows with one minute of allowed lateness."""
    return replay_job(
        spark, streams.follow_window_sums, _load_sensor_readings(spark, data_dir)
    )


STREAM_ALLOWED_LATENESS_SQL = f"""
SELECT id, window_end,
       count(*) FILTER (overdue < 0) AS on_time,
       count(*) FILTER (overdue BETWEEN 0 AND 59) AS late,
       count(*) FILTER (overdue >= 60) AS diverted,
       sum(temperature) FILTER (overdue < 60) AS total
FROM (SELECT *, coalesce(watermark - window_end, -1) AS overdue FROM {_STAMPED}) GROUP BY ALL"""


def stream_wall_clock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's readings in processing-time windows and sessions."""
    return replay_job(
        spark, streams.follow_wall_clock, _load_sensor_readings(spark, data_dir)
    )
