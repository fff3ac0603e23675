"""Index readings as search documents through an Elasticsearch-style bulk API."""

import json
import random
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, nullif, struct, to_json

from emberline.functions.numbers import format_double

ADDRESS_COLUMNS = ("index_name", "doc_type")
FIELDS = ("id", "temp", "ts")
DOCUMENT_SCHEMA = ", ".join(f"{name} string" for name in (*ADDRESS_COLUMNS, *FIELDS))

# Sends the body of a bulk request and returns the parsed response.
Transport = Callable[[bytes], dict]


def to_documents(readings_df: DataFrame, index: str, doc_type: str) -> DataFrame:
    """Convert each reading to a document with an index name, type and three string fields.

    Any other columns are passed through.
    """
    columns = {
        "index_name": lit(index),
        "doc_type": lit(doc_type),
        "temp": format_double("temperature"),
        "ts": col("ts").cast("string"),
    }
    return readings_df.withColumns(columns).drop("temperature")


def build_bulk_actions(
    documents_df: DataFrame, document_id: Column, fields: Sequence[str]
) -> DataFrame:
    """Build an `action` column containing each document's NDJSON action and source lines.

    Retrying a batch is idempotent if document IDs are unique within the index. An empty document
    type is omitted, for servers that no longer support mapping types.
    """
    metadata = struct(
        col("index_name").alias("_index"),
        nullif("doc_type", lit("")).alias("_type"),
        document_id.alias("_id"),
    )
    lines = [
        to_json(struct(metadata.alias("index"))),
        to_json(struct(*fields)),
        lit(""),
    ]
    return documents_df.select(concat_ws("\n", *lines).alias("action"))


def http_transport(urls: str, timeout_seconds: float = 60) -> Transport:
    """Return a transport that posts to a random host in comma-separated `urls`, with failover."""
    hosts = [url.strip().rstrip("/") for url in urls.split(",")]

    def post(body: bytes) -> dict:
        headers = {"Content-Type": "application/x-ndjson"}
        errors = []
        for host in random.sample(hosts, len(hosts)):
            request = urllib.request.Request(f"{host}/_bulk", body, headers)
            try:
                with urllib.request.urlopen(
                    request, timeout=timeout_seconds
                ) as response:
                    return json.load(response)
            except OSError as error:
                errors.append(error)
        raise ExceptionGroup("no search host took the documents", errors)

    return post


def index_documents(
    documents_df: DataFrame,
    document_id: Column,
    transport: Transport,
    fields: Sequence[str] = FIELDS,
) -> None:
    """Index documents in parallel, one request per batch. A rejected document fails its task."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            response = transport("".join(batch["action"].to_pylist()).encode())
            if response.get("errors"):
                errors = [item["index"].get("error") for item in response["items"]]
                raise RuntimeError(
                    f"documents were refused: {next(filter(None, errors))}"
                )
        return iter(())

    actions_df = build_bulk_actions(documents_df, document_id, fields)
    actions_df.mapInArrow(index_partition, actions_df.schema).write.format("noop").mode(
        "append"
    ).save()
