"""Per-sensor running aggregates and count-based windows, in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by

from emberline.jobs import batch
from emberline.operators import rolling
from emberline.operators.count_windows import count_windows
from emberline.operators.partitioning import with_modulo_shard
from emberline.plans.inputs import (
    IS_HIGH_SQL,
    load_parsed_lines,
    parsed_sql,
    load_readings,
    readings_sql,
    run_job,
)
from emberline.sensors import BY_ARRIVAL, BY_SHARD, temperature_band
from emberline.sources.tables import load_table

_ARRIVAL = "WINDOW arrival AS (PARTITION BY id ORDER BY seq)"


def running_maxima_sql(relation: str) -> str:
    """Build a subquery that adds `highest` (running max), `highest_ts` and `first_ts`."""
    return f"""(
    SELECT *, first_value(ts) OVER (PARTITION BY id, highest ORDER BY seq) AS highest_ts
    FROM (SELECT *, max(temperature) OVER arrival AS highest,
                 first_value(ts) OVER arrival AS first_ts
          FROM {relation} {_ARRIVAL}))"""


def moving_average_sql(relation: str) -> str:
    return f"""
    SELECT seq, id, row_number() OVER arrival AS nth, least(nth, 10) AS n,
           avg(temperature) OVER (arrival ROWS 9 PRECEDING) AS mean
    FROM {relation} {_ARRIVAL} QUALIFY nth % 2 = 0"""


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's running maximum with the timestamp of its first reading."""
    readings_df = load_readings(spark, data_dir).drop("ingest_time")
    maxima_df = rolling.running_maxima(readings_df, BY_ARRIVAL, "temperature", "ts")
    return maxima_df.select("seq", "id", "first_ts", "highest").toDF(
        *readings_df.columns
    )


ROLLING_MAX_SQL = f"""
SELECT seq, id, first_ts AS ts, highest AS temperature FROM {running_maxima_sql(readings_sql())}"""


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each parsed line, write the sensor's reading with the highest temperature so far."""
    return run_job(spark, batch.hottest_so_far, data_dir, "sensor_lines")


ROLLING_MAX_BY_SQL = f"""
SELECT seq, id, highest_ts AS ts, highest AS temperature FROM {running_maxima_sql(parsed_sql())}"""


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each parsed line, write the sensor's running maximum with that line's timestamp."""
    return run_job(spark, batch.maximum_so_far, data_dir, "sensor_lines")


ROLLING_REDUCE_SQL = f"""
SELECT seq, id, ts, highest AS temperature FROM {running_maxima_sql(parsed_sql())}"""


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a running count of readings per sensor, in arrival order."""
    return rolling.running_count(
        load_readings(spark, data_dir).select("seq", "id"), BY_ARRIVAL
    )


RUNNING_COUNT_SQL = f"""
SELECT seq, id, row_number() OVER arrival AS n FROM {readings_sql()} {_ARRIVAL}"""


def shard_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parsed lines to four shards and return a running count per shard."""
    sharded_df = with_modulo_shard(load_parsed_lines(spark, data_dir).select("seq"), 4)
    return rolling.running_count(sharded_df, BY_SHARD)


SHARD_RUNNING_COUNT_SQL = f"""
SELECT seq, shard, row_number() OVER (PARTITION BY shard ORDER BY seq) AS n
FROM (SELECT seq, CAST((seq % 4 + 4) % 4 AS INT) AS shard FROM {parsed_sql()})"""


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sensor's readings in tumbling windows of 100 rows."""
    size = 100
    aggs = {
        "first_seq": F.min("seq"),
        "last_seq": F.max("seq"),
        "mean": avg("temperature"),
    }
    windows_df = count_windows(
        load_readings(spark, data_dir, finite=True), BY_ARRIVAL, size, **aggs
    )
    return windows_df.select(
        "id", (col("nth") / size).cast("bigint").alias("window_no"), *aggs
    )


COUNT_WINDOW_TUMBLING_SQL = f"""
SELECT id, (nth + 99) // 100 AS window_no,
       min(seq) AS first_seq, max(seq) AS last_seq, avg(temperature) AS mean
FROM (SELECT *, row_number() OVER arrival AS nth FROM {readings_sql(finite=True)} {_ARRIVAL})
GROUP BY ALL HAVING count(*) = 100"""


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's min and max temperature over 100-row windows that slide by 10 rows."""
    aggs = {
        "seq": F.max("seq"),
        "lowest": F.min("temperature"),
        "highest": F.max("temperature"),
    }
    windows_df = count_windows(
        load_readings(spark, data_dir, finite=True), BY_ARRIVAL, 100, 10, **aggs
    )
    return windows_df.select("seq", "id", "nth", "n", "lowest", "highest")


COUNT_WINDOW_SLIDING_SQL = f"""
SELECT seq, id, row_number() OVER arrival AS nth, least(nth, 100) AS n,
       min(temperature) OVER (arrival ROWS 99 PRECEDING) AS lowest,
       max(temperature) OVER (arrival ROWS 99 PRECEDING) AS highest
FROM {readings_sql(finite=True)} {_ARRIVAL} QUALIFY nth % 10 = 0"""


def count_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lines and write each sensor's 10-row moving average every two readings."""
    return run_job(spark, batch.moving_average, data_dir, "sensor_lines")


COUNT_WINDOW_AVERAGE_SQL = moving_average_sql(parsed_sql())


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its sensor's previous ten temperatures."""
    readings_df = load_readings(spark, data_dir, finite=True).select(
        "seq", "id", "temperature"
    )
    return rolling.with_history(readings_df, BY_ARRIVAL, "temperature", 10)


KEYED_HISTORY_SQL = f"""
SELECT seq, id, temperature,
       coalesce(list(temperature) OVER (arrival ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), [])
           AS history
FROM {readings_sql(finite=True)} {_ARRIVAL}"""


def keyed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per sensor and temperature band (high or low)."""
    entries_df = load_readings(spark, data_dir).select(
        "id", temperature_band().alias("entry"), "seq", "temperature"
    )
    return rolling.last_per_key(entries_df, ["id", "entry"], ["seq"])


KEYED_MAP_SQL = f"""
SELECT id, if({IS_HIGH_SQL}, 'high', 'low') AS entry, seq, temperature FROM {readings_sql()}
QUALIFY row_number() OVER (PARTITION BY id, entry ORDER BY seq DESC) = 1"""


def keyed_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's maximum temperature and the timestamp of its last-arriving reading."""
    by_sensor = load_readings(spark, data_dir).groupBy("id")
    return by_sensor.agg(
        max_by("ts", "seq").alias("ts"), F.max("temperature").alias("temperature")
    )


KEYED_FOLD_SQL = f"""
SELECT id, arg_max(ts, seq) AS ts, max(temperature) AS temperature
FROM {readings_sql()} GROUP BY id"""


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log from upserting readings into the latest-temperature table."""
    target_df = load_table(spark, data_dir, "sensor_temp")
    return rolling.build_change_log(
        load_readings(spark, data_dir), target_df, "id", "seq", "temperature"
    )


UPSERT_CHANGE_LOG_SQL = f"""
SELECT seq, id, temperature,
       if(row_number() OVER arrival = 1 AND copies IS NULL, 'insert', 'update') AS change,
       coalesce(lag(temperature) OVER arrival, stored) AS old_temperature,
       lead(seq) OVER arrival AS next_seq
FROM {readings_sql()}
LEFT JOIN (SELECT id, count(*) AS copies, max(temperature) AS stored FROM sensor_temp GROUP BY id)
USING (id) {_ARRIVAL}"""
