"""Queries that replay stored data through the connector jobs, using simulated external stores."""

from pyspark.sql import DataFrame, SparkSession

from emberline.jobs import connectors
from emberline.plans.inputs import (
    READING_TEXT_SQL,
    parsed_sql,
    replay_job,
    with_temperature_text_sql,
)
from emberline.sources.tables import load_table, table_path

_PRINTED = with_temperature_text_sql(parsed_sql())
_LATEST = f"""(
    SELECT * FROM {_PRINTED} QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)"""


def _load_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sensor_lines").select("seq", "line")


def stream_resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines into a typed table exactly once, quarantining malformed lines."""
    return replay_job(
        spark, connectors.ingest_lines, _load_sensor_lines(spark, data_dir)
    )


STREAM_RESUMABLE_INGEST_SQL = f"SELECT seq, id, ts, temperature FROM {parsed_sql()}"


def stream_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the sensor topic, starting from the consumer group's committed offsets."""
    messages = load_table(spark, data_dir, "sensor_messages")
    offsets_path = table_path(data_dir, "group_offsets")
    return replay_job(
        spark, connectors.consume_topic, messages, "msg_offset", offsets=offsets_path
    )


STREAM_TOPIC_CONSUME_SQL = """
SELECT DISTINCT partition_no, msg_offset, payload
FROM sensor_messages JOIN group_offsets USING (topic, partition_no)
WHERE group_id = 'consumer-group' AND topic = 'sensor' AND msg_offset >= next_offset"""


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each sensor's latest message on the sensor topic."""
    messages = load_table(spark, data_dir, "sensor_messages")
    return replay_job(spark, connectors.topic_to_table, messages, "msg_offset")


STREAM_TOPIC_TO_TABLE_SQL = f"""
SELECT id, ts, temperature, partition_no, msg_offset FROM {parsed_sql("sensor_messages", "payload")}
WHERE topic = 'sensor'
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY msg_time DESC, partition_no DESC, msg_offset DESC) = 1"""


def stream_topic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alert for each change of ten degrees or more, per sensor and topic partition."""
    messages = load_table(spark, data_dir, "sensor_messages")
    return replay_job(spark, connectors.alert_from_topic, messages, "msg_offset")


STREAM_TOPIC_ALERTS_SQL = f"""
SELECT partition_no, msg_offset, id, ts, temperature,
       lag(temperature) OVER (PARTITION BY partition_no, id ORDER BY msg_offset) AS previous
FROM {parsed_sql("(SELECT DISTINCT * FROM sensor_messages WHERE topic = 'sensor')", "payload")}
QUALIFY abs(temperature - previous) >= 10 AND NOT isnan(temperature - previous)"""


def stream_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each parsed line as a formatted message."""
    return replay_job(
        spark, connectors.publish_readings, _load_sensor_lines(spark, data_dir)
    )


STREAM_TOPIC_PUBLISH_SQL = f"""
SELECT 'sinktest' AS topic, CAST(NULL AS VARCHAR) AS msg_key, {READING_TEXT_SQL} AS payload
FROM {_PRINTED}"""


def stream_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each parsed line as a search document."""
    return replay_job(
        spark, connectors.index_readings, _load_sensor_lines(spark, data_dir)
    )


STREAM_SEARCH_DOCUMENTS_SQL = f"""
SELECT 'sensor' AS index_name, 'readingdata' AS doc_type,
       id, temperature_text AS temp, CAST(ts AS VARCHAR) AS ts
FROM {_PRINTED}"""


def stream_latest_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest temperature, by arrival order, into the stored hash."""
    initial_path = table_path(data_dir, "sensor_hash")
    lines = _load_sensor_lines(spark, data_dir)
    return replay_job(
        spark, connectors.keep_latest_in_hash, lines, initial=initial_path
    )


STREAM_LATEST_HASH_SQL = f"""
SELECT coalesce(id, hash_field) AS hash_field, coalesce(temperature_text, hash_value) AS hash_value
FROM sensor_hash FULL JOIN {_LATEST} ON id = hash_field"""


def stream_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each sensor's latest temperature, by arrival order, into the stored table."""
    initial_path = table_path(data_dir, "sensor_temp")
    lines = _load_sensor_lines(spark, data_dir)
    return replay_job(
        spark, connectors.keep_latest_in_table, lines, initial=initial_path
    )


STREAM_TABLE_UPSERT_SQL = f"""
SELECT id, coalesce(latest.temperature, sensor_temp.temperature) AS temperature
FROM sensor_temp FULL JOIN {_LATEST} latest USING (id)"""
