"""Streaming jobs that move readings between files, Kafka topics and data stores.

See `jobs.streams` for the common parameters. Jobs that support an external sink fall back to
writing under `output` when none is configured. `broker_properties` are passed unchanged to the
Kafka client, and `search_url` accepts a comma-separated list of hosts.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import StructType

from emberline import schemas, sensors
from emberline.functions.numbers import is_finite, format_double
from emberline.functions.text import format_reading
from emberline.operators.alerts import detect_jumps
from emberline.operators.offsets import MESSAGE_KEY_COLUMNS, filter_unconsumed
from emberline.operators.ordering import Ordering
from emberline.operators.parsing import OK, parse_lines, validate_lines
from emberline.operators.rolling import last_per_key
from emberline.sinks import search, topics
from emberline.sinks.jdbc import upsert_rows
from emberline.sinks.key_value import HashClient, redis_connector, set_hash_fields
from emberline.sinks.merged_table import MergedTable, keep_latest, upsert
from emberline.sources.tables import read_table, stream_table
from emberline.sources.text_files import is_text, stream_text
from emberline.sources.topics import (
    parse_bootstrap_servers,
    starting_offsets,
    stream_topic,
)
from emberline.streaming.line_feed import run_on_lines
from emberline.streaming.micro_batches import (
    MicroBatch,
    append_to_table,
    read_output,
    run_micro_batches,
    run_stream,
)
from emberline.streaming.ordering import stateful_ordering
from emberline.streaming.repeats import deduplicate_messages, get_next_offsets


def copy_text_files(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Append all lines from a directory of text files to `table`, reading each file once."""
    return append_to_table(stream_text(spark, source, per_trigger), output, every)


def ingest_lines(
    spark: SparkSession,
    source: str,
    output: str,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
) -> DataFrame:
    """Ingest raw lines exactly once, into `table` if valid and `quarantine` otherwise.

    Quarantined lines include the rejection reason. The parsed readings in `table` can be used as
    the source for the jobs in `jobs.streams`.
    """

    def process_batch(batch: MicroBatch, lines_df: DataFrame) -> None:
        validated_df = batch.keep(validate_lines(lines_df))
        is_valid = col("status") == OK
        batch.emit("table", validated_df.filter(is_valid).drop("line", "status"))
        batch.emit(
            "quarantine", validated_df.filter(~is_valid).select("seq", "line", "status")
        )

    run_on_lines(spark, source, input_format, output, process_batch, every, per_trigger)
    return read_output(spark, output, "table", schemas.READINGS)


def consume_topic(
    spark: SparkSession,
    source: str,
    offsets: str,
    output: str,
    topic: str = "sensor",
    group: str = "consumer-group",
    partitions: int = 0,
    every: str | None = None,
    per_trigger: int = 0,
    *,
    broker_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append a topic's messages to `messages`, starting at a consumer group's committed offsets.

    `source` is a topic capture directory or `kafka://servers`. A partition with no entry in the
    `offsets` table starts at its latest offset, so it yields no rows from a capture. All partitions
    of a live topic are read; if the highest-numbered one has no entry, `partitions` must be set to
    the partition count. The `offsets` output records the group's progress after every micro-batch.
    """
    committed_df = read_table(spark, offsets, schemas.GROUP_OFFSETS).filter(
        (col("group_id") == group) & (col("topic") == topic)
    )
    is_live = parse_bootstrap_servers(source) is not None

    def process_batch(batch: MicroBatch) -> None:
        unconsumed_df = filter_unconsumed(
            batch.rows.select(*MESSAGE_KEY_COLUMNS, "payload"),
            committed_df,
            keep_unlisted=is_live,
        )
        batch.emit("messages", deduplicate_messages(batch, unconsumed_df))
        next_offsets_df = get_next_offsets(batch, committed_df).withColumn(
            "group_id", lit(group)
        )
        batch.emit("offsets", next_offsets_df.select(committed_df.columns))

    start_offsets = (
        starting_offsets(committed_df, partitions) if is_live else "earliest"
    )
    stream_df = stream_topic(
        spark, source, topic, start_offsets, per_trigger, broker_properties
    )
    run_micro_batches(stream_df, output, process_batch, every)
    schema = "partition_no bigint, msg_offset bigint, payload string"
    return read_output(spark, output, "messages", schema)


def topic_to_table(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = "sensor",
    start: str = "earliest",
    every: str | None = None,
    per_trigger: int = 0,
    *,
    broker_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert each sensor's latest message into `table`, writing invalid payloads to `quarantine`.

    `source` is a topic capture directory or `kafka://servers`.
    """
    order_cols = ["msg_time", "partition_no", "msg_offset"]
    schema = (
        "id string, ts bigint, temperature double, "
        "msg_time timestamp, partition_no bigint, msg_offset bigint"
    )
    table = MergedTable(
        spark, f"{output}/table", schema, keep_latest(["id"], order_cols)
    )

    def process_batch(batch: MicroBatch) -> None:
        validated_df = batch.keep(validate_lines(batch.rows.drop("msg_key"), "payload"))
        is_valid = col("status") == OK
        rejected_df = validated_df.filter(~is_valid).select(
            *MESSAGE_KEY_COLUMNS, "payload", "status"
        )
        batch.emit("quarantine", deduplicate_messages(batch, rejected_df))
        readings_df = validated_df.filter(is_valid).select(
            "id", "ts", "temperature", *order_cols
        )
        table.apply(batch.number, last_per_key(readings_df, ["id"], order_cols))

    stream_df = stream_topic(
        spark, source, topic, start, per_trigger, broker_properties
    )
    run_micro_batches(stream_df, output, process_batch, every)
    return table.read().drop("msg_time")


def alert_from_topic(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = "sensor",
    threshold: float = sensors.JUMP_THRESHOLD,
    index: str = "sensor-alerts",
    search_url: str | None = None,
    every: str | None = None,
    per_trigger: int = 0,
    *,
    broker_properties: Mapping[str, str] | None = None,
    transport: search.Transport | None = None,
) -> DataFrame:
    """Detect jumps of at least `threshold` degrees in a topic and write them to `alerts` as JSON.

    `source` is a topic capture directory or `kafka://servers`. Kafka only guarantees order within a
    partition, so each reading is compared with the sensor's previous one in the same partition. If
    `search_url` is set, alerts are also indexed, with document IDs derived from message offsets.
    """
    schema = StructType.fromDDL(
        "partition_no bigint, msg_offset bigint, id string, ts bigint, "
        "temperature double, previous double"
    )
    transport = transport or (search.http_transport(search_url) if search_url else None)
    offset_ordering = Ordering(
        keys=["partition_no", "id"], order=["msg_offset"], sample_by=MESSAGE_KEY_COLUMNS
    )

    def process_batch(batch: MicroBatch) -> None:
        messages_df = deduplicate_messages(
            batch, batch.rows.select(*MESSAGE_KEY_COLUMNS, "payload")
        )
        readings_df = parse_lines(messages_df, "payload")
        ordering = stateful_ordering(batch, offset_ordering)
        alerts_df = detect_jumps(
            readings_df, ordering, "temperature", threshold
        ).select(schema.names)
        batch.emit("alerts", alerts_df, "json")
        if transport:
            documents_df = alerts_df.withColumns(
                {"index_name": lit(index), "doc_type": lit("")}
            )
            document_id = _document_id(batch, "partition_no", "msg_offset")
            search.index_documents(documents_df, document_id, transport, schema.names)

    stream_df = stream_topic(
        spark, source, topic, "earliest", per_trigger, broker_properties
    )
    run_micro_batches(stream_df, output, process_batch, every)
    return read_output(spark, output, "alerts", schema, "json")


def publish_readings(
    spark: SparkSession,
    source: str,
    output: str,
    topic: str = "sinktest",
    broker: str | None = None,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
    *,
    broker_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish each well-formed line as a formatted message to a `kafka://servers` broker."""
    readings_df = _stream_readings(spark, source, input_format, per_trigger)
    messages_df = topics.to_messages(readings_df, topic, format_reading())
    writer = topics.topic_writer(
        messages_df, broker or f"{output}/messages", broker_properties
    )
    run_stream(spark, writer, output, every)
    return read_output(spark, output, "messages", topics.PUBLISHED_MESSAGE_SCHEMA)


def index_readings(
    spark: SparkSession,
    source: str,
    output: str,
    index: str = "sensor",
    doc_type: str = "readingdata",
    search_url: str | None = None,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
    *,
    transport: search.Transport | None = None,
) -> DataFrame:
    """Add a JSON document per well-formed line to the search index at `search_url`."""
    transport = transport or (search.http_transport(search_url) if search_url else None)

    def index_batch(batch: MicroBatch, lines_df: DataFrame) -> None:
        documents_df = search.to_documents(parse_lines(lines_df), index, doc_type)
        search.index_documents(documents_df, _document_id(batch, "seq"), transport)

    if transport:
        run_on_lines(
            spark, source, input_format, output, index_batch, every, per_trigger
        )
    else:
        readings_df = _stream_readings(spark, source, input_format, per_trigger)
        documents_df = search.to_documents(readings_df, index, doc_type)
        writer = documents_df.writeStream.format("json").partitionBy(
            *search.ADDRESS_COLUMNS
        )
        run_stream(spark, writer.option("path", f"{output}/documents"), output, every)
    return read_output(spark, output, "documents", search.DOCUMENT_SCHEMA, "json")


def keep_latest_in_hash(
    spark: SparkSession,
    source: str,
    output: str,
    initial: str | None = None,
    name: str = "sensor_tmp",
    redis_url: str | None = None,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
    *,
    connect: Callable[[], HashClient] | None = None,
) -> DataFrame:
    """Store each sensor's latest temperature, by arrival order, as a string in a key-value hash.

    The hash is seeded from `initial`, if given, and stored under `output`. If `redis_url` is set,
    changed fields are also written to Redis.
    """
    schema = f"{schemas.HASH_FIELDS}, seq bigint"
    table = MergedTable(
        spark, f"{output}/{name}", schema, keep_latest(["hash_field"], ["seq"])
    )
    if initial:
        table.start_from(read_table(spark, initial, schemas.HASH_FIELDS))
    connect = connect or (redis_connector(redis_url) if redis_url else None)

    def process_batch(batch: MicroBatch, lines_df: DataFrame) -> None:
        latest_df = _get_latest_temperatures(lines_df).select(
            col("id").alias("hash_field"),
            format_double("temperature").alias("hash_value"),
            "seq",
        )
        table.apply(batch.number, latest_df)
        if connect:
            set_hash_fields(
                table.read().join(latest_df, "hash_field", "left_semi"), name, connect
            )

    run_on_lines(spark, source, input_format, output, process_batch, every, per_trigger)
    return table.read().drop("seq")


def keep_latest_in_table(
    spark: SparkSession,
    source: str,
    output: str,
    initial: str | None = None,
    name: str = "sensor_temp",
    jdbc_url: str | None = None,
    input_format: str = "parquet",
    every: str | None = None,
    per_trigger: int = 0,
    non_finite_as_null: bool = False,
    *,
    jdbc_properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert each sensor's latest temperature, by arrival order, into a table.

    The table is seeded from `initial`, if given, and stored under `output`. If `jdbc_url` is set,
    changed rows are also upserted into the database table `name`, with columns `id` and `temp`.
    Values are sent unchanged; set `non_finite_as_null` if the database rejects NaN and infinities.
    """
    schema = f"{schemas.LATEST_TEMPERATURES}, seq bigint"
    table = MergedTable(spark, f"{output}/{name}", schema, upsert(["id"], ["seq"]))
    if initial:
        table.start_from(read_table(spark, initial, schemas.LATEST_TEMPERATURES))

    def process_batch(batch: MicroBatch, lines_df: DataFrame) -> None:
        latest_df = batch.keep(_get_latest_temperatures(lines_df))
        table.apply(batch.number, latest_df)
        if jdbc_url:
            changed_df = table.read().join(latest_df, "id", "left_semi")
            temperature = col("temperature")
            temperature = (
                when(is_finite(temperature), temperature)
                if non_finite_as_null
                else temperature
            )
            updates_df = changed_df.select("id", temperature.alias("temp")).distinct()
            upsert_rows(updates_df, jdbc_url, name, ["id"], jdbc_properties)

    run_on_lines(spark, source, input_format, output, process_batch, every, per_trigger)
    return table.read().drop("seq")


def _stream_readings(
    spark: SparkSession, source: str, input_format: str, per_trigger: int
) -> DataFrame:
    """Stream readings parsed from well-formed lines, for jobs that do not depend on row order."""
    if is_text(input_format):
        return parse_lines(stream_text(spark, source, per_trigger).select("line"))
    return parse_lines(
        stream_table(spark, source, schemas.LINES, per_trigger).select("line")
    )


def _document_id(batch: MicroBatch, *position_cols: str) -> Column:
    """Build a document ID, prefixed with the job ID so feeds do not collide in a shared index."""
    return concat_ws("-", lit(batch.job_identity()), *position_cols)


def _get_latest_temperatures(lines_df: DataFrame) -> DataFrame:
    return last_per_key(parse_lines(lines_df).drop("ts"), ["id"], ["seq"])
