"""Read a partitioned topic from a Kafka broker or a directory of captured messages."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.schemas import MESSAGES
from emberline.sources.tables import stream_table

KAFKA_SCHEME = "kafka://"
# The Kafka connector's sentinel value for the latest offset.
_AT_THE_END = -1


def parse_bootstrap_servers(location: str) -> str | None:
    """The servers in a location such as `kafka://a:9092,b:9092`; None if it is a folder."""
    return (
        location.removeprefix(KAFKA_SCHEME)
        if location.startswith(KAFKA_SCHEME)
        else None
    )


def stream_topic(
    spark: SparkSession,
    location: str,
    topic: str,
    start: str | Mapping[int, int] = "earliest",
    per_trigger: int = 0,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream messages from all partitions of a topic, with the schema `schemas.MESSAGES`.

    `start` sets where a new Kafka stream begins: `earliest`, `latest`, or an offset per partition.
    The stream fails to start if a partition is missing. A directory is always read in full.
    `per_trigger` limits the number of messages (Kafka) or files (directory) per micro-batch.
    Reading from a broker requires Spark's Kafka connector.
    """
    servers = parse_bootstrap_servers(location)
    if servers is None:
        return stream_table(spark, location, MESSAGES, per_trigger).filter(
            col("topic") == topic
        )
    options = connection_options(servers, properties) | consumer_options(
        topic, start, per_trigger
    )
    return from_kafka_records(kafka_records(spark, options))


def kafka_records(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return spark.readStream.format("kafka").options(**options).load()


def starting_offsets(committed_df: DataFrame, min_partitions: int) -> dict[int, int]:
    """Return a consumer group's offsets for one topic, using latest where none is committed.

    Covers at least `min_partitions` partitions, and all up to the highest with a committed offset.
    """
    committed_offsets = dict(
        committed_df.select("partition_no", "next_offset").collect()
    )
    num_partitions = max(
        [min_partitions, *(partition + 1 for partition in committed_offsets)]
    )
    if not num_partitions:
        raise ValueError(
            "the group has no offsets, so the number of partitions must be given"
        )
    return dict.fromkeys(range(num_partitions), _AT_THE_END) | committed_offsets


def connection_options(
    servers: str, properties: Mapping[str, str] | None
) -> dict[str, str]:
    """The connector's options for Kafka client properties, such as `security.protocol`."""
    properties = {**(properties or {}), "bootstrap.servers": servers}
    return {f"kafka.{name}": value for name, value in properties.items()}


def consumer_options(
    topic: str, start: str | Mapping[int, int], per_trigger: int
) -> dict[str, str]:
    """Build consumer options, using `subscribe` rather than `assign` to discover new partitions."""
    offsets = start if isinstance(start, str) else json.dumps({topic: dict(start)})
    rate_limit = {"maxOffsetsPerTrigger": str(per_trigger)} if per_trigger else {}
    return {"subscribe": topic, "startingOffsets": offsets, **rate_limit}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka connector records to messages with string keys and payloads."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
