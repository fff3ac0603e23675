"""Tests for sinks, with file-backed fakes or an embedded database replacing external systems."""

import io
import json
import urllib.request
import uuid
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from emberline import schemas
from emberline.jobs import batch, connectors
from emberline.sinks import search, topics
from emberline.sinks.batch_log import BatchLog
from emberline.sinks.jdbc import build_upsert_statements
from emberline.sinks.merged_table import MergedTable, upsert
from emberline.sources.replay import replay
from emberline.storage import Folder, get_shared_root, store, create_work_folder
from tests.helpers import INF, NAN, assert_rows, write_stream_input, text_lines


def test_work_folders_are_unique_and_under_shared_root(spark):
    first = create_work_folder(spark, "job")
    second = create_work_folder(spark, "job")
    assert first != second and first.startswith(get_shared_root(spark))


def test_cluster_without_shared_root_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("the disk is full")

    with pytest.raises(OSError):
        Folder(spark, str(tmp_path)).publish("batch=0", write_then_fail)
    log = BatchLog(spark, str(tmp_path))
    assert log.numbers() == []
    log.append(0, spark.range(1))
    log.append(0, spark.range(2))
    assert_rows(spark.read.parquet(str(tmp_path)), [(0, 0)])


def test_batch_log_purges_only_entries_from_current_run(spark, tmp_path):
    BatchLog(spark, str(tmp_path)).append_note(0, "earlier run")
    log = BatchLog(spark, str(tmp_path))
    for batch_id in (1, 2, 10):
        log.append_note(batch_id, "é")
    log.forget_before(10)
    assert log.numbers() == [0, 10] and log.read_note(10) == "é"


def test_merged_table_applies_each_batch_once_and_compacts_infrequently(
    spark, tmp_path
):
    def merge_counts(existing_df, changes_df):
        return (
            existing_df.unionByName(changes_df).groupBy("id").agg(F.sum("n").alias("n"))
        )

    table = MergedTable(spark, str(tmp_path), "id bigint, n bigint", merge_counts)
    assert table.read().isEmpty()
    batch_sizes = [20_000, 1, 1, 1, 1, 1, 20_000, 1, 1]
    for batch_id, size in enumerate(batch_sizes):
        for _ in range(2):
            table.apply(
                batch_id, spark.range(size).withColumn("n", lit(1).cast("bigint"))
            )
        totals_df = table.read().agg(count("*"), F.sum("n"))
        assert_rows(totals_df, [(20_000, sum(batch_sizes[: batch_id + 1]))])
    assert BatchLog(spark, str(tmp_path / "snapshots")).numbers() == [0, 6]


def test_upsert_updates_all_matching_rows_and_ignores_stale_changes(spark):
    schema = "id string, value double, seq bigint"
    existing = [
        ("twice", 1.0, None),
        ("twice", 2.0, None),
        (None, 3.0, None),
        ("newer", 4.0, 9),
    ]
    changes = [("twice", 5.0, 1), ("twice", NAN, 2), ("newer", 6.0, 3), ("new", 7.0, 4)]
    merged_df = upsert(["id"], ["seq"])(
        *(spark.createDataFrame(rows, schema) for rows in (existing, changes))
    )
    assert_rows(
        merged_df, [changes[1], changes[1], existing[2], existing[3], changes[3]]
    )


def run_batches_with_replay(spark, tmp_path, job, **options):
    """Run the job on two input batches in order, then replay the first batch."""
    first_batch = [(1, "a,9,1"), (2, 'q"\\é,1,1e7'), (3, "bad")]
    second_batch = [(4, "a,3,2"), (5, "b,+01,3")]
    for lines in (first_batch, second_batch, first_batch):
        write_stream_input(tmp_path / "in", lines, schemas.LINES)
        job(spark, str(tmp_path / "in"), str(tmp_path / "out"), **options)


def test_jdbc_sink_keeps_latest_values_by_arrival_order(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    initial_df = spark.createDataFrame(
        [("a", 0.0), ("a", 0.5), ("old", 9.0)], "ID string, TEMP double"
    )
    initial_df.write.option("createTableColumnTypes", "ID VARCHAR(40)").jdbc(
        url, "sensor_temp"
    )
    initial_path = str(tmp_path / "initial")
    initial_df.toDF("id", "temperature").write.parquet(initial_path)
    job = partial(connectors.keep_latest_in_table, initial=initial_path, jdbc_url=url)
    run_batches_with_replay(spark, tmp_path, job)
    expected = [("a", 2.0), ("a", 2.0), ("old", 9.0), ('q"\\é', 1e7), ("b", 3.0)]
    assert_rows(spark.read.jdbc(url, "sensor_temp"), expected)

    write_stream_input(tmp_path / "in", [(6, "b,2,NaN")], schemas.LINES)
    stored_df = job(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), non_finite_as_null=True
    )
    assert_rows(stored_df, [*expected[:-1], ("b", NAN)])
    assert_rows(spark.read.jdbc(url, "sensor_temp"), [*expected[:-1], ("b", None)])
    tables_df = (
        spark.read.jdbc(url, "SYS.SYSTABLES")
        .filter("TABLETYPE = 'T'")
        .select("TABLENAME")
    )
    assert_rows(tables_df, [("SENSOR_TEMP",)])


def test_jdbc_sink_sends_nan_and_infinity_by_default(spark, tmp_path, monkeypatch):
    upserted_rows = []
    monkeypatch.setattr(
        connectors, "upsert_rows", lambda df, *_: upserted_rows.extend(df.collect())
    )
    write_stream_input(
        tmp_path / "in", [(1, "a,1,NaN"), (2, "b,1,-Infinity")], schemas.LINES
    )
    connectors.keep_latest_in_table(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), jdbc_url="-"
    )
    assert_rows(spark.createDataFrame(upserted_rows), [("a", NAN), ("b", -INF)])


def test_upsert_rejects_invalid_sql_identifiers():
    with pytest.raises(ValueError, match="plain SQL name"):
        build_upsert_statements("two words", "stage", ["id", "temp"], ["id"])


def test_hash_sink_keeps_latest_values_by_arrival_order(spark, tmp_path):
    class FakeRedisClient:
        def hset(self, name, *, mapping):
            Path(tmp_path, name).mkdir(exist_ok=True)
            for field, value in mapping.items():
                Path(tmp_path, name, field).write_text(value)

        def close(self):
            pass

    run_batches_with_replay(
        spark, tmp_path, connectors.keep_latest_in_hash, connect=FakeRedisClient
    )
    fields = {
        path.name: path.read_text() for path in (tmp_path / "sensor_tmp").iterdir()
    }
    assert fields == {"a": "2.0", 'q"\\é': "1.0E7", "b": "3.0"}


def test_document_ids_are_stable_on_replay_and_unique_across_feeds(spark, tmp_path):
    def fake_transport(body):
        (tmp_path / f"{uuid.uuid4().hex}.request").write_bytes(body)
        return {"errors": False}

    run_batches_with_replay(
        spark, tmp_path, connectors.index_readings, transport=fake_transport
    )
    write_stream_input(tmp_path / "other", [(1, "c,5,4")], schemas.LINES)
    other_feed_dirs = str(tmp_path / "other"), str(tmp_path / "other-out")
    connectors.index_readings(spark, *other_feed_dirs, transport=fake_transport)
    feed_id, other_feed_id = (
        (tmp_path / output_dir / "_identity").read_text()
        for output_dir in ("out", "other-out")
    )
    index = {}
    for request_file in tmp_path.glob("*.request"):
        *lines, trailing_text = request_file.read_text().split("\n")
        assert trailing_text == ""
        for action, document in zip(lines[::2], lines[1::2], strict=True):
            index[tuple(json.loads(action)["index"].values())] = json.loads(document)
    assert index == {
        ("sensor", "readingdata", f"{other_feed_id}-1"): {
            "id": "c",
            "temp": "4.0",
            "ts": "5",
        },
        ("sensor", "readingdata", f"{feed_id}-1"): {
            "id": "a",
            "temp": "1.0",
            "ts": "9",
        },
        ("sensor", "readingdata", f"{feed_id}-2"): {
            "id": 'q"\\é',
            "temp": "1.0E7",
            "ts": "1",
        },
        ("sensor", "readingdata", f"{feed_id}-4"): {
            "id": "a",
            "temp": "2.0",
            "ts": "3",
        },
        ("sensor", "readingdata", f"{feed_id}-5"): {
            "id": "b",
            "temp": "3.0",
            "ts": "1",
        },
    }


def test_rejected_document_fails_write(spark):
    readings_df = spark.createDataFrame([(1, "a", 1, 1.0)], schemas.READINGS)
    response = {
        "errors": True,
        "items": [{"index": {}}, {"index": {"error": "index is read-only"}}],
    }
    documents_df = search.to_documents(readings_df, "sensor", "")
    with pytest.raises(PythonException, match="index is read-only"):
        search.index_documents(documents_df, col("seq"), lambda body: response)


def test_http_transport_fails_over_to_next_search_host(monkeypatch):
    def fake_urlopen(request, timeout):
        if request.full_url != "http://up.invalid/_bulk":
            raise ConnectionRefusedError
        return io.BytesIO(b'{"errors": false}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    post = search.http_transport("http://down.invalid, http://up.invalid/")
    assert all(post(b"") == {"errors": False} for _ in range(20))
    with pytest.raises(ExceptionGroup, match="no search host"):
        search.http_transport("http://down.invalid")(b"")


def test_converts_messages_to_kafka_records(spark):
    records_df = topics.to_kafka_records(
        topics.to_messages(spark.range(1), "out", lit("text"))
    )
    assert records_df.first().asDict() == {"topic": "out", "key": None, "value": "text"}


def measure_execution_memory(spark, action):
    """Run `action` and return the peak sort and hash memory, in bytes, of its last job's final stage."""
    context = spark.sparkContext._jsc.sc()
    action()
    context.listenerBus().waitUntilEmpty()
    job = spark.sparkContext.statusTracker().getJobInfo(
        context.dagScheduler().nextJobId() - 1
    )
    return (
        context.statusStore().lastStageAttempt(max(job.stageIds)).peakExecutionMemory()
    )


def test_labelled_lines_are_written_without_sorting(spark, tmp_path):
    write_stream_input(
        tmp_path / "in", [(1, "sensor_1,5"), (2, "x")], "seq bigint, line string"
    )
    run_job = partial(batch.fan_out, spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert measure_execution_memory(spark, run_job) == 0
    lines_by_partition = {
        path.name: text_lines(path) for path in (tmp_path / "out/lines").glob("label=*")
    }
    assert lines_by_partition == {
        "label=map": ["map> 1", "map> 10"],
        "label=flatMap": ["flatMap> 5", "flatMap> sensor_1", "flatMap> x"],
        "label=filter": ["filter> sensor_1,5"],
    }


def test_writes_sort_only_tables_with_many_partitions(spark, tmp_path):
    df = spark.range(2_000).selectExpr(
        "id", "int(id % 3) AS few", "int(id % 20) AS many"
    )
    assert (
        measure_execution_memory(spark, lambda: store(df, str(tmp_path / "few"), "few"))
        == 0
    )
    assert (
        measure_execution_memory(
            spark, lambda: list(replay(df, "id", str(tmp_path / "in"), 2))
        )
        == 0
    )
    assert sorted(store(df, str(tmp_path / "many"), "many").collect()) == df.collect()
