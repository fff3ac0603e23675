"""Queries that format, route, union and partition readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, unix_micros

from emberline import sensors
from emberline.functions.text import format_reading
from emberline.jobs import batch, maintenance
from emberline.operators import partitioning
from emberline.operators.offsets import MESSAGE_KEY_COLUMNS, dedup_messages
from emberline.operators.parsing import parse_lines
from emberline.operators.routing import co_map, filter_by_tags, union_all
from emberline.plans.inputs import (
    IS_HIGH_SQL,
    READING_TEXT_SQL,
    load_parsed_lines,
    parsed_sql,
    load_readings,
    readings_sql,
    run_job,
    with_temperature_text_sql,
)
from emberline.sources.tables import load_table


def format_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each parsed line as a `SensorReading{...}` string."""
    return load_parsed_lines(spark, data_dir).select(
        "seq", format_reading().alias("text")
    )


FORMAT_READINGS_SQL = f"""
SELECT seq, {READING_TEXT_SQL} AS text FROM {with_temperature_text_sql(parsed_sql())}"""


def sink_labelled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed lines to a labelled text log and read it back."""
    return run_job(spark, batch.print_readings, data_dir, "sensor_lines")


SINK_LABELLED_TEXT_SQL = f"""
SELECT unnest(string_split('data> ' || text, chr(10))) AS printed FROM ({FORMAT_READINGS_SQL})"""


def _load_tagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    is_watched = col("id").startswith(sensors.WATCHED_PREFIX)
    tagged_df = sensors.split_high_low(
        load_readings(spark, data_dir), watched=is_watched
    )
    return tagged_df.select("seq", "id", "temperature", "tags")


def split_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reading as `high` or `low`, plus `watched` if its ID has the watched prefix."""
    return _load_tagged_readings(spark, data_dir).withColumn(
        "tags", array_join("tags", ",")
    )


SPLIT_BY_TAGS_SQL = f"""
SELECT seq, id, temperature,
       if({IS_HIGH_SQL}, 'high', 'low') || if(starts_with(id, 'sensor_1'), ',watched', '') AS tags
FROM {readings_sql()}"""


def select_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings tagged `high`, `watched` or both."""
    filtered_df = filter_by_tags(
        _load_tagged_readings(spark, data_dir), "high", "watched"
    )
    return filtered_df.withColumn("tags", array_join("tags", ","))


SELECT_TAGS_SQL = f"SELECT * FROM ({SPLIT_BY_TAGS_SQL}) WHERE tags <> 'low'"


def status_split_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split parsed lines into high and low readings and write their union as a status feed."""
    return run_job(spark, batch.status_feed, data_dir, "sensor_lines")


STATUS_SPLIT_UNION_SQL = f"""
SELECT seq, id, temperature, if({IS_HIGH_SQL}, 'warning message!', 'normal') AS status
FROM {parsed_sql()}"""


def low_temperature_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write high-temperature readings to the main output and the rest to a side output."""
    return run_job(spark, batch.route_low_readings, data_dir, "sensor_lines")


LOW_TEMPERATURE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, ts, temperature, if({IS_HIGH_SQL}, 'main', 'lowTemp') AS route
FROM {parsed_sql()}"""


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed and file feeds, keeping duplicates; `feed` identifies the source."""
    typed_df = (
        load_readings(spark, data_dir)
        .drop("ingest_time")
        .withColumn("feed", lit("typed"))
    )
    return union_all(
        typed_df, load_parsed_lines(spark, data_dir).withColumn("feed", lit("file"))
    )


UNION_STREAMS_SQL = f"""
SELECT seq, id, ts, temperature, 'typed' AS feed FROM {readings_sql()}
UNION ALL SELECT seq, id, ts, temperature, 'file' FROM {parsed_sql()}"""


def connect_co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project typed readings and topic messages to a common schema and union them."""
    topic_df = load_table(spark, data_dir, "sensor_messages").filter(
        col("topic") == "sensor"
    )
    messages_df = dedup_messages(
        topic_df.select(*MESSAGE_KEY_COLUMNS, "msg_time", "payload")
    )

    def build_projection(feed: str, time_col: str) -> dict:
        at_us = unix_micros(time_col)
        return {
            "feed": lit(feed),
            "id": "id",
            "band": sensors.temperature_band(),
            "at_us": at_us,
        }

    return co_map(
        (load_readings(spark, data_dir), build_projection("typed", "ingest_time")),
        (parse_lines(messages_df, "payload"), build_projection("topic", "msg_time")),
    )


CONNECT_CO_MAP_SQL = f"""
SELECT 'typed' AS feed, id, if({IS_HIGH_SQL}, 'high', 'low') AS band, epoch_us(ingest_time) AS at_us
FROM {readings_sql()}
UNION ALL SELECT 'topic', id, if({IS_HIGH_SQL}, 'high', 'low'), epoch_us(msg_time)
FROM {parsed_sql("(SELECT DISTINCT * FROM sensor_messages WHERE topic = 'sensor')", "payload")}"""


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by sensor and derived temperature band (high or low)."""
    grouped = partitioning.key_by(
        load_readings(spark, data_dir), "id", sensors.temperature_band().alias("band")
    )
    return grouped.agg(
        count("*").alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


KEY_BY_SQL = f"""
SELECT id, if({IS_HIGH_SQL}, 'high', 'low') AS band,
       count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq
FROM {readings_sql()} GROUP BY ALL"""


def repartition_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines as four shards of roughly equal size."""
    return run_job(spark, maintenance.shard_lines, data_dir, "sensor_lines")


def repartition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings as four shards, partitioned by sensor ID."""
    return run_job(spark, maintenance.shard_by_sensor, data_dir, "sensor_readings")


def single_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-sensor reading counts to a single file."""
    return run_job(spark, batch.summarize_to_one_file, data_dir, "sensor_lines")


SINGLE_FILE_SUMMARY_SQL = (
    f"SELECT id, count(*) AS n, 1 AS n_files FROM {parsed_sql()} GROUP BY id"
)
