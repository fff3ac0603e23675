"""Alert queries over stored readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from emberline.functions.measures import count, max_measure, min_measure
from emberline.jobs import batch, maintenance
from emberline.operators.sessions import END, START, find_episodes
from emberline.plans.inputs import (
    is_nan_sql,
    parsed_sql,
    load_readings,
    readings_sql,
    run_job,
)
from emberline.sensors import ALERT_INTERVAL, BY_EVENT_TIME, is_high

_CLEAN = readings_sql(finite=True, timed=True)


def jumps_sql(relation: str) -> str:
    return f"""
    SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous
    FROM {relation} QUALIFY abs(temperature - previous) >= 10 AND NOT isnan(temperature - previous)"""


def silences_sql(relation: str) -> str:
    return f"""
    SELECT id, ts + 10 AS alert_ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts
    FROM (SELECT DISTINCT id, ts FROM {relation}) QUALIFY next_ts IS NULL OR next_ts > ts + 10"""


def rises_sql(relation: str) -> str:
    """Build recursive SQL over readings that set a timer, which `fires` unless a drop cancels it."""
    return f"""
    WITH RECURSIVE moves AS (
        SELECT id, ts, temperature AS v, row_number() OVER w AS nth,
               lag(temperature, 1, '-inf'::DOUBLE) OVER w AS p,
               NOT ({is_nan_sql("v")} OR {is_nan_sql("p")}) AS comparable,
               v > '-inf'::DOUBLE AND NOT {is_nan_sql("v")} AS rises_after_reset
        FROM {relation} WINDOW w AS (PARTITION BY id ORDER BY ts, seq)
    ), ahead AS MATERIALIZED (
        SELECT id, ts, nth, rises_after_reset,
               min(nth) FILTER (comparable AND v > p) OVER (w ROWS UNBOUNDED PRECEDING)
                   AS next_rise,
               min(nth) FILTER (comparable AND v < p)
                   OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_fall,
               max(nth) OVER (PARTITION BY id ORDER BY ts
                              RANGE BETWEEN CURRENT ROW AND 10 FOLLOWING) AS last_in_time
        FROM moves WINDOW w AS (PARTITION BY id ORDER BY nth DESC)
    ), links AS MATERIALIZED (
        SELECT a.id, a.nth, a.ts, a.fires,
               if(a.fires AND b.rises_after_reset, b.nth, b.next_rise) AS next_setter
        FROM (SELECT *, coalesce(next_fall > last_in_time, true) AS fires FROM ahead) a
        LEFT JOIN ahead b ON b.id = a.id AND b.nth = if(a.fires, a.last_in_time + 1, a.next_fall)
    ), setters AS (
        SELECT l.* FROM ahead a JOIN links l ON l.id = a.id AND l.nth = a.next_rise WHERE a.nth = 1
        UNION ALL
        SELECT l.* FROM setters s JOIN links l ON l.id = s.id AND l.nth = s.next_setter
    )
    SELECT id, ts + 10 AS alert_ts, 'sensor' || id || ' temperature 10 increase.' AS message
    FROM setters WHERE fires"""


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write an alert for each temperature change of ten degrees or more."""
    return run_job(spark, batch.alert_on_jumps, data_dir, "sensor_lines")


JUMP_ALERT_SQL = jumps_sql(parsed_sql())


def rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write an alert when no drop follows a temperature rise in ten seconds."""
    return run_job(spark, batch.alert_on_rises, data_dir, "sensor_lines")


RISING_ALERT_SQL = rises_sql(parsed_sql(timed=True))


def inactivity_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write an alert when a sensor is inactive for more than ten seconds."""
    return run_job(spark, batch.alert_on_silence, data_dir, "sensor_lines")


INACTIVITY_ALERT_SQL = silences_sql(parsed_sql(timed=True))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write threshold, jump and inactivity alerts to a single table."""
    return run_job(spark, maintenance.collect_alerts, data_dir, "sensor_readings")


ALERT_FEED_SQL = f"""
WITH seen AS (
    SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous,
           lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next_ts
    FROM {_CLEAN})
SELECT 'high' AS kind, seq, id, ts AS alert_ts FROM seen
WHERE temperature > 30 AND (previous IS NULL OR previous <= 30)
UNION ALL SELECT 'jump', seq, id, ts FROM seen WHERE abs(temperature - previous) >= 10
UNION ALL SELECT 'silent', seq, id, ts + 10 FROM seen WHERE next_ts IS NULL OR next_ts > ts + 10"""


def high_temperature_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a sensor continuously reported more than 30 degrees."""
    episodes = find_episodes(
        load_readings(spark, data_dir, finite=True, timed=True),
        BY_EVENT_TIME,
        is_high(),
        ALERT_INTERVAL,
        first=min_measure(struct("ts", "seq")),
        n=count(),
        peak=max_measure("temperature"),
    )
    return episodes.select(
        "id",
        col("first.seq").alias("first_seq"),
        col(START).alias("start_ts"),
        (col(END) - ALERT_INTERVAL).alias("end_ts"),
        "n",
        "peak",
    )


HIGH_TEMPERATURE_EPISODES_SQL = f"""
SELECT id, min([ts, seq])[2] AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS n, max(temperature) AS peak
FROM (SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY id ORDER BY ts, seq) AS episode
      FROM (SELECT *, lag(temperature) OVER w <= 30 OR ts - lag(ts) OVER w > 10 AS opens
            FROM {_CLEAN} WINDOW w AS (PARTITION BY id ORDER BY ts, seq)))
WHERE temperature > 30 GROUP BY id, episode"""
