import gzip
import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from emberline import cli, schemas
from emberline.jobs.connectors import copy_text_files
from emberline.operators.lookup import join_lookup
from emberline.operators.partitioning import repartition_small_scan
from emberline.sources import topics
from emberline.sources.literals import from_sequence, from_values, create_empty_df
from emberline.sources.replay import replay
from emberline.sources.text_files import (
    BLOCKS_CHANGED_ERROR,
    read_lines,
    read_numbered_lines,
)
from tests.helpers import assert_rows, get_plan_text


def test_sequence_bounds_are_inclusive(spark):
    assert_rows(from_sequence(spark, 1, 100), [(value,) for value in range(1, 101)])


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, small_blocks):
    files = {
        "a b+c%41.txt": ["", "same", "same", "温度"],
        "big.txt": [f"{n % 7}" * (n % 11) for n in range(500)] + ["x" * 1_000, "last"],
        "empty.txt": [],
        "packed.gz": ["one", "two"],
        "tiny.txt": ["only"],
    }
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    expected = [
        (name, *row) for name, lines in files.items() for row in enumerate(lines, 1)
    ]
    assert_rows(read_numbered_lines(spark, str(tmp_path)), expected)
    expected_with_seq = list(enumerate((line for *_, line in expected), 1))
    assert_rows(read_lines(spark, str(tmp_path), "text"), expected_with_seq)


def test_line_numbering_fails_if_file_splits_change(spark, tmp_path, request):
    (tmp_path / "big.txt").write_text("line\n" * 500)
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert "FileScan text" in get_plan_text(numbered_df)
    request.getfixturevalue("small_blocks")
    with pytest.raises(Exception, match=BLOCKS_CHANGED_ERROR):
        numbered_df.select("line_no").collect()


def test_restarted_text_stream_reads_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a 1.txt").write_text("x\n\nx\n")
    initial_rows = [("a 1.txt", line) for line in ("x", "", "x")]
    assert_rows(copy_text_files(spark, str(input_dir), output_dir), initial_rows)
    (input_dir / "b.txt").write_text(" y ")
    assert_rows(
        copy_text_files(spark, str(input_dir), output_dir),
        [*initial_rows, ("b.txt", " y ")],
    )


def test_replay_delivers_every_row_once_and_in_order(spark, tmp_path):
    df = from_values(spark, range(90), "int")
    input_dir = str(tmp_path)
    row_counts = []
    for is_last in replay(df, "seq", input_dir, deliveries=3):
        delivered_seqs = sorted(
            row.seq for row in spark.read.parquet(input_dir).collect()
        )
        assert delivered_seqs == list(range(len(delivered_seqs)))
        assert is_last == (len(delivered_seqs) == 90)
        row_counts.append(len(delivered_seqs))
    assert len(set(row_counts)) == 3


def test_replay_of_empty_table_yields_one_empty_batch(spark, tmp_path):
    assert list(
        replay(create_empty_df(spark, schemas.LINES), "seq", str(tmp_path), 2)
    ) == [True]


def test_repartitions_only_scans_with_few_splits(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_plan_text(
        repartition_small_scan(spark.range(0, 99, 1, parallelism), "id")
    )
    assert (
        "Exchange"
        in get_plan_text(repartition_small_scan(spark.range(0, 99, 1, 1), "id"))
    ) == (parallelism >= 4)


def test_builds_kafka_connection_and_consumer_options():
    assert topics.parse_bootstrap_servers("/captures/sensor") is None
    servers = topics.parse_bootstrap_servers("kafka://a:9092,b:9092")
    assert topics.connection_options(servers, {"security.protocol": "SSL"}) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topics.consumer_options("sensor", "latest", per_trigger=500) == {
        "subscribe": "sensor",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    options = topics.consumer_options("sensor", {3: 70, 0: 5}, per_trigger=0)
    assert options.keys() == {"subscribe", "startingOffsets"}
    assert json.loads(options["startingOffsets"]) == {"sensor": {"0": 5, "3": 70}}


def test_loads_broker_properties_from_file(tmp_path):
    (tmp_path / "client").write_text(
        "# A comment\n\nsecurity.protocol = SSL\nclient.id=a=b\n"
    )
    argv = [
        "alert-from-topic",
        "in",
        "out",
        "--broker-properties",
        str(tmp_path / "client"),
    ]
    properties = cli.build_parser().parse_args(argv).broker_properties
    assert properties == {"security.protocol": "SSL", "client.id": "a=b"}


def test_partitions_without_committed_offset_start_at_latest(spark):
    committed_df = spark.createDataFrame([("g", "t", 1, 70)], schemas.GROUP_OFFSETS)
    assert topics.starting_offsets(committed_df, 3) == {0: -1, 1: 70, 2: -1}
    assert topics.starting_offsets(committed_df, 0) == {0: -1, 1: 70}
    with pytest.raises(ValueError, match="number of partitions"):
        topics.starting_offsets(committed_df.limit(0), 0)


def test_converts_kafka_records_to_message_schema(spark):
    sent_at = datetime(2025, 3, 14, tzinfo=UTC)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [(None, "é,1,2".encode(), "sensor", 3, 9, sent_at)], schema
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.schema == StructType.fromDDL(schemas.MESSAGES)
    assert_rows(messages_df, [(9, "sensor", 3, sent_at, None, "é,1,2")])


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(spark, limit, is_broadcast):
    df = from_values(spark, [7, 7, 9], "int")
    lookup_df = from_values(spark, [6, 7, 8], "int").drop("seq")
    joined_df = join_lookup(df, lookup_df, ["value"], "inner", limit)
    assert ("Broadcast" in get_plan_text(joined_df)) == is_broadcast
    assert_rows(joined_df, [(7, 0), (7, 1)])
