"""Publish messages to a Kafka broker or a directory-backed topic."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from emberline.sources.topics import parse_bootstrap_servers, connection_options

PUBLISHED_MESSAGE_SCHEMA = "topic string, msg_key string, payload string"


def to_messages(
    df: DataFrame, topic: str, payload: Column, key: Column | None = None
) -> DataFrame:
    """Convert each row to a message. Messages without a key are spread across all partitions."""
    key = lit(None) if key is None else key
    return df.select(
        lit(topic).alias("topic"),
        key.cast("string").alias("msg_key"),
        payload.alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        "topic", col("msg_key").alias("key"), col("payload").alias("value")
    )


def topic_writer(
    messages_df: DataFrame, location: str, properties: Mapping[str, str] | None = None
) -> DataStreamWriter:
    """Return a writer for `kafka://servers` (at-least-once) or a directory (exactly-once)."""
    servers = parse_bootstrap_servers(location)
    if servers is None:
        return messages_df.writeStream.format("parquet").option("path", location)
    writer = to_kafka_records(messages_df).writeStream.format("kafka")
    return writer.options(**connection_options(servers, properties))
