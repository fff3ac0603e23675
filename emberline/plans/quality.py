"""Data quality and monitoring queries for the input feeds."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import batch, maintenance
from emberline.operators.offsets import consumer_lag
from emberline.operators.quality import build_health_report
from emberline.plans.inputs import validated_lines_sql, parsed_sql, run_job
from emberline.sources.tables import load_table


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid sensor lines and quarantine invalid ones with their failure reason."""
    return run_job(spark, batch.validate, data_dir, "sensor_lines")


PARSE_READINGS_SQL = f"""
SELECT seq, status, if(status = 'ok', id, NULL) AS id, if(status = 'ok', ts, NULL) AS ts,
       if(status = 'ok', temperature, NULL) AS temperature
FROM {validated_lines_sql()}"""


def sensor_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and out-of-order readings per sensor."""
    return build_health_report(load_table(spark, data_dir, "sensor_readings"))


SENSOR_HEALTH_REPORT_SQL = """
SELECT id, count(*) AS n,
       count(*) FILTER (ts IS NULL OR temperature IS NULL) AS incomplete,
       count(*) FILTER (NOT isfinite(temperature)) AS non_finite,
       count(*) FILTER (NOT in_range) AS bad_ts,
       count(*) FILTER (copy > 1 AND ts IS NOT NULL AND temperature IS NOT NULL) AS repeats,
       count(*) FILTER (in_range AND ts < latest) AS out_of_order
FROM (SELECT *, row_number() OVER (PARTITION BY id, ts, temperature ORDER BY seq) AS copy,
             max(ts) FILTER (in_range) OVER (PARTITION BY id ORDER BY seq) AS latest
      FROM (SELECT *, ts BETWEEN 0 AND 9999999999 AS in_range FROM sensor_readings))
WHERE id IS NOT NULL GROUP BY id"""


def merged_feeds_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the file and topic feeds and write one table of deduplicated readings."""
    return run_job(
        spark,
        maintenance.merge_file_and_topic,
        data_dir,
        "sensor_lines",
        "sensor_messages",
    )


MERGED_FEEDS_DEDUP_SQL = f"""
WITH messages AS (SELECT DISTINCT * FROM sensor_messages WHERE topic = 'sensor')
SELECT id, ts, temperature,
       count(*) FILTER (is_file) AS n_file, count(*) FILTER (NOT is_file) AS n_topic
FROM (SELECT id, ts, temperature, true AS is_file FROM {parsed_sql()}
      UNION ALL SELECT id, ts, temperature, false FROM {parsed_sql("messages", "payload")})
WHERE isfinite(temperature) GROUP BY ALL"""


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per topic partition."""
    messages_df = load_table(spark, data_dir, "sensor_messages")
    return consumer_lag(messages_df, load_table(spark, data_dir, "group_offsets"))


TOPIC_CONSUMER_LAG_SQL = """
SELECT group_id, topic, partition_no, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (msg_offset >= next_offset) AS pending,
       min(epoch_us(msg_time)) FILTER (msg_offset >= next_offset) AS oldest_pending_us
FROM group_offsets LEFT JOIN (SELECT DISTINCT * FROM sensor_messages) USING (topic, partition_no)
GROUP BY ALL"""
