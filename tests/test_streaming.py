"""Test that streaming results are independent of batch boundaries and restarts."""

import json
import os
import threading
import time
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from emberline import schemas
from emberline.jobs import connectors, streams
from emberline.operators.custom import WindowRule, process_windows
from emberline.operators.ordering import lead_field
from emberline.operators.parsing import parse_lines
from emberline.operators.routing import assign_route
from emberline.operators.sessions import find_episodes
from emberline.plans import connectors as connector_plans
from emberline.plans import streams as plans
from emberline.plans.inputs import readings_sql, replay_job
from emberline.sensors import BY_ARRIVAL, is_high, split_high_low, build_status_feed
from emberline.sinks.batch_log import BatchLog
from emberline.sources import topics
from emberline.sources.literals import create_empty_df
from emberline.sources.tables import load_table, stream_table, table_path
from emberline.streaming import repeats
from emberline.streaming.event_time import advance_watermark, emit_closed_window_rows
from emberline.streaming.micro_batches import (
    OUT_OF_ORDER_ERROR,
    append_to_table,
    run_micro_batches,
)
from emberline.streaming.ordering import stateful_ordering
from tests.helpers import (
    NAN,
    assert_rows,
    assert_same_table,
    group_by_key,
    write_stream_input,
    connect_duckdb,
    text_lines,
)

COUNTS_SQL = f"SELECT id, count(*) FROM {readings_sql()} GROUP BY id"


class StreamingJobHarness:
    """Write test input to a source directory, run a streaming job, and read its output."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "in"
        self.output = base_dir / "out"

    def run(self, job, rows=None, schema=schemas.READINGS, **options):
        if rows is not None:
            write_stream_input(self.inbox, rows, schema)
        return job(
            self.spark, source=str(self.inbox), output=str(self.output), **options
        )

    def read(self, name):
        return self.spark.read.parquet(str(self.output / name)).drop("batch")


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def split_into_uneven_batches(table):
    """Split a table into four batches: the first third, one row, no rows, and the remainder."""
    third = len(table) // 3
    return [table[:third], table[third : third + 1], table[:0], table[third + 1 :]]


@pytest.mark.parametrize(
    ("job", "sql", "needs_closing"),
    [
        (streams.follow_sensor_state, plans.STREAM_KEYED_STATE_SQL, False),
        (streams.follow_without_resends, plans.STREAM_RESEND_DEDUP_SQL, False),
        (streams.follow_smoothed, plans.STREAM_CUSTOM_REDUCE_SQL, False),
        (streams.follow_window_medians, plans.STREAM_WINDOW_APPLY_SQL, True),
        (streams.follow_rises, plans.STREAM_RISING_ALERT_SQL, True),
        (streams.follow_keyed_process, plans.STREAM_KEYED_PROCESS_SQL, True),
        (streams.follow_silences, plans.STREAM_INACTIVITY_ALERT_SQL, True),
        (streams.follow_window_sums, plans.STREAM_ALLOWED_LATENESS_SQL, True),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_independent_of_batch_boundaries(
    rig, awkward_dir, job, sql, needs_closing
):
    table = pq.read_table(table_path(awkward_dir, "sensor_readings")).sort_by("seq")
    for batch in split_into_uneven_batches(table):
        result_df = rig.run(job, batch, schema=None)
    if needs_closing:
        result_df = rig.run(job, end_of_input=True)
    assert_same_table(
        result_df.toArrow(), connect_duckdb(awkward_dir).sql(sql).to_arrow_table()
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (streams.follow_sessions, "sensor_readings", plans.STREAM_WINDOW_SESSION_SQL),
        (
            streams.follow_sliding_means,
            "sensor_readings",
            plans.STREAM_WINDOW_SLIDING_SQL,
        ),
        (
            connectors.topic_to_table,
            "sensor_messages",
            connector_plans.STREAM_TOPIC_TO_TABLE_SQL,
        ),
        (
            connectors.consume_topic,
            "sensor_messages",
            connector_plans.STREAM_TOPIC_CONSUME_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_are_independent_of_arrival_order(rig, awkward_dir, job, table, sql):
    needs_offsets = job is connectors.consume_topic
    options = (
        {"offsets": table_path(awkward_dir, "group_offsets")} if needs_offsets else {}
    )
    for batch in split_into_uneven_batches(
        pq.read_table(table_path(awkward_dir, table))
    ):
        result_df = rig.run(job, batch, schema=None, **options)
    assert_same_table(
        result_df.toArrow(), connect_duckdb(awkward_dir).sql(sql).to_arrow_table()
    )


@pytest.fixture
def crash_after_each_write(rig, monkeypatch):
    """Return a runner that crashes a job after each new batch log write and retries it."""
    original_append = BatchLog.append

    def append_and_crash(log, batch_id, *args):
        is_new = batch_id not in log.numbers()
        original_append(log, batch_id, *args)
        if is_new:
            raise SystemError("simulated crash")

    def run_with_retries(job, rows, schema=schemas.READINGS):
        write_stream_input(rig.inbox, rows, schema)
        with monkeypatch.context() as patch:
            patch.setattr(BatchLog, "append", append_and_crash)
            for attempt in range(9):
                try:
                    result_df = rig.run(job)
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)
                else:
                    assert attempt > 0
                    return result_df
        pytest.fail("the job makes no progress")

    return run_with_retries


def test_word_counts_recover_from_crashes(rig, crash_after_each_write):
    rig.run(
        streams.follow_word_counts,
        [(1, "hello world"), (2, "hello spark")],
        schemas.LINES,
    )
    crash_after_each_write(
        streams.follow_word_counts, [(3, "hello hello")], schemas.LINES
    )
    rig.run(streams.follow_word_counts, [(4, "world hello")], schemas.LINES)
    expected = [f"(hello,{n})" for n in range(1, 6)] + [
        "(spark,1)",
        "(world,1)",
        "(world,2)",
    ]
    assert text_lines(rig.output / "lines") == expected


def test_small_batches_write_state_only_for_updated_keys(rig, crash_after_each_write):
    lines = [
        " ".join(f"w{n}" for n in range(20_000)),
        "w1",
        "w2",
        "w1 new",
        "w3 w1",
        "new w2 w1",
    ]
    for seq, line in enumerate(lines):
        run_job = crash_after_each_write if seq == 4 else rig.run
        counts_df = run_job(streams.follow_word_counts, [(seq, line)], schemas.LINES)
    assert_rows(
        rig.read("state/keys/changes/batch=4").select("word"), [("w1",), ("w3",)]
    )
    assert_rows(
        counts_df.filter("seq = 5").select("word", "n"),
        [("new", 2), ("w2", 3), ("w1", 5)],
    )
    assert BatchLog(rig.spark, str(rig.output / "state/keys/snapshots")).numbers() == [
        0
    ]

    # The large batch writes the new snapshot instead of deferring it to the next batch.
    for seq, line in [
        (6, " ".join(f"w{n}" for n in range(90_000))),
        (7, "w1"),
        (8, "w9 new"),
    ]:
        counts_df = rig.run(streams.follow_word_counts, [(seq, line)], schemas.LINES)
    assert rig.read("state/keys/snapshots/batch=6").count() == 90_001
    assert_rows(
        counts_df.filter("seq > 6").select("word", "n"),
        [("w1", 7), ("w9", 3), ("new", 3)],
    )


def test_lines_are_ingested_or_quarantined_exactly_once_after_crashes(
    rig, crash_after_each_write
):
    lines = [(1, "a,1,2"), (2, None), (3, "a,1,x")]
    parsed_df = crash_after_each_write(connectors.ingest_lines, lines, schemas.LINES)
    assert_rows(parsed_df, [(1, "a", 1, 2.0)])
    assert_rows(
        rig.read("quarantine"),
        [(2, None, "null_line"), (3, "a,1,x", "bad_temperature")],
    )


def test_totals_recover_from_crashes_without_rereading_input(
    rig, crash_after_each_write
):
    crash_after_each_write(streams.follow_totals, [(1, "a", 0, 1.0), (2, "b", 0, 5.0)])
    for processed_file in rig.inbox.iterdir():
        processed_file.write_text("no longer Parquet")
    expected = [("a", 2, 4.0, 1.0, 3.0), ("b", 1, 5.0, 5.0, 5.0)]
    assert_rows(
        crash_after_each_write(streams.follow_totals, [(3, "a", 0, 3.0)]), expected
    )
    assert_rows(rig.run(streams.follow_totals), expected)


def test_window_is_emitted_on_close_and_on_late_updates(rig, crash_after_each_write):
    job = streams.follow_window_sums
    rig.run(job, [(1, "a", 5, 1.0), (2, "b", 15, 0.0)])
    assert rig.read("firings").isEmpty()
    rig.run(job, [(3, "a", 4, 2.0), (4, "b", 16, 0.0)])
    first_firing = ("a", 15, 0, 2, 3.0)
    assert_rows(rig.read("firings"), [first_firing])
    crash_after_each_write(job, [(5, "a", 6, 4.0), (6, "b", 76, 0.0), (7, "a", 7, 8.0)])
    assert_rows(
        rig.read("firings"), [first_firing, ("a", 15, 1, 3, 7.0), ("b", 30, 0, 2, 0.0)]
    )
    assert_rows(rig.read("late"), [(7, "a", 7, 8.0)])
    assert {row.id for row in rig.read("state/windows/batch=2").collect()} == {"b"}


@pytest.mark.parametrize("job", [streams.follow_silences, streams.follow_rises])
def test_timer_fires_when_other_sensors_advance_watermark(rig, job):
    assert rig.run(job, [(1, "a", 0, 1.0), (2, "b", 11, 1.0)]).isEmpty()
    assert_rows(rig.run(job, [(3, "b", 12, 1.0)]).select("id", "alert_ts"), [("a", 10)])


def test_closed_job_rejects_new_input(rig):
    job = streams.follow_silences
    assert_rows(rig.run(job, [(1, "a", 0, 1.0)], end_of_input=True), [("a", 10)])
    assert_rows(rig.run(job, end_of_input=True), [("a", 10)])
    with pytest.raises(StreamingQueryException, match="was closed"):
        rig.run(job, [(2, "a", 5, 1.0)])


@pytest.mark.parametrize(
    "job", [streams.follow_jumps, streams.follow_smoothed, streams.follow_coldest]
)
def test_out_of_order_input_raises(rig, job):
    rig.run(job, [(5, "a", 0, 1.0)])
    with pytest.raises(StreamingQueryException, match=OUT_OF_ORDER_ERROR):
        rig.run(job, [(4, "a", 0, 50.0)])


def test_per_trigger_limit_processes_backlog_in_order(rig):
    for seq in range(3):
        write_stream_input(rig.inbox, [(seq, "a", 0, 20.0 * seq)], schemas.READINGS)
        latest_file = max(rig.inbox.iterdir(), key=os.path.getmtime)
        os.utime(latest_file, (time.time() - 100 + seq,) * 2)
    alerts_df = rig.run(streams.follow_jumps, per_trigger=2)
    assert_rows(alerts_df, [(1, "a", 20.0, 0.0), (2, "a", 40.0, 20.0)])
    assert_rows(rig.read("table/batch=1").select("seq"), [(2,)])


def count_rows_read_and_written(spark, action):
    """Return the total input and output record count of the stages triggered by `action`."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().nextJobId()
    action()
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().nextJobId())
    tracker = spark.sparkContext.statusTracker()
    store = sc.statusStore()
    stage_ids = {
        sid for job in map(tracker.getJobInfo, job_ids) for sid in job.stageIds
    }
    # Long sessions evict skipped stages immediately. All completed stages must still be tracked.
    stages = [
        store.lastStageAttempt(sid) for sid in stage_ids if tracker.getStageInfo(sid)
    ]
    num_completed = sum(stage.status().toString() == "COMPLETE" for stage in stages)
    assert num_completed == sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(stage.inputRecords() + stage.outputRecords() for stage in stages)


@pytest.mark.parametrize("job", [streams.follow_jumps, streams.follow_rises])
def test_small_batch_reads_and_writes_only_a_fraction_of_state(spark, rig, job):
    num_keys = 300_000
    seq = np.arange(num_keys)
    data = {
        "seq": seq,
        "id": seq.astype(str),
        "ts": seq // (num_keys - 1) * 2,
        "temperature": np.ones(num_keys),
    }
    rig.run(job, pa.table(data), schema=None)
    one_row = [(num_keys, "7", 3, 50.0)]
    assert (
        0
        < count_rows_read_and_written(spark, lambda: rig.run(job, one_row))
        < 0.05 * num_keys
    )


@pytest.mark.parametrize("hot_rows", [0, 20_000])
def test_large_batch_has_bounded_partition_sizes(rig, small_tasks, hot_rows):
    seq = np.arange(60_000)
    ids = np.where(seq < hot_rows, -1, seq % 3_000)
    data = {
        "seq": seq,
        "id": ids.astype(str),
        "ts": seq,
        "temperature": np.ones(len(seq)),
    }
    enriched_df = rig.run(streams.follow_sensor_state, pa.table(data), schema=None)
    expected_counts = [
        (str(key), int(n)) for key, n in zip(*np.unique(ids, return_counts=True))
    ]
    assert_rows(enriched_df.groupBy("id").max("n"), expected_counts)
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in (rig.output / "table").rglob("part-*")
    ]
    assert sum(rows_per_file) == len(seq)
    assert max(rows_per_file) < 3_000


def test_state_and_timers_recover_from_crashes(rig, crash_after_each_write):
    job = streams.follow_keyed_process
    assert rig.run(job, [(1, "a", 0, 31.0), (2, "b", 11, 1.0)]).isEmpty()
    raised_alert = ("a", "raised", 1, 10)
    assert_rows(crash_after_each_write(job, [(3, "b", 12, 1.0)]), [raised_alert])
    rig.run(job, [(4, "a", 13, 1.0), (5, "a", 14, 31.0)])
    expected = [raised_alert, ("a", "cleared", 4, 13), ("a", "raised", 5, 24)]
    assert_rows(rig.run(job, end_of_input=True), expected)


def test_window_medians_exclude_nan(rig):
    rows = [
        (1, "a", 0, 20.0),
        (2, "a", 0, NAN),
        (3, "b", 0, 1.0),
        (4, "b", 0, 2.0),
        (5, "b", 0, NAN),
    ]
    medians_df = rig.run(streams.follow_window_medians, rows, end_of_input=True)
    assert_rows(medians_df, [("a", 15, 1, 20.0), ("b", 15, 2, 1.5)])


def test_side_outputs_are_complete_after_crashes(rig, crash_after_each_write):
    lines = [(1, "a,1,30.5"), (2, "a,2,30"), (3, "bad")]
    crash_after_each_write(streams.follow_side_outputs, lines, schemas.LINES)
    assert_rows(rig.read("main"), [(1, "a", 1, 30.5)])
    assert_rows(rig.read("lowTemp"), [(2, "a", 2, 30.0)])
    assert_rows(
        rig.read("merged"),
        [(1, "a", 30.5, "warning message!"), (2, "a", 30.0, "normal")],
    )


def test_stream_rejects_lookahead_operators(spark):
    ordering = stateful_ordering(batch=None, by=BY_ARRIVAL)
    df = create_empty_df(spark, schemas.READINGS)
    with pytest.raises(ValueError, match="supports only"):
        ordering.scan(df, next=lead_field("ts"))
    with pytest.raises(ValueError, match="cannot be continued"):
        find_episodes(df, ordering, is_high(), 10)


def test_deduplicates_resends_when_clock_moves_backward(rig):
    def make_reading(seq, sensor_id, arrival_seconds):
        return seq, sensor_id, 0, 1.0, datetime.fromtimestamp(arrival_seconds, UTC)

    batches = [
        [make_reading(1, "a", 0), make_reading(2, "b", 1_000)],
        [make_reading(3, "b", 0), make_reading(4, "c", 5_000)],
        [make_reading(5, "a", 60), make_reading(6, "b", 1_001)],
    ]
    for batch in batches:
        deduplicated_df = rig.run(
            streams.follow_without_resends, batch, schemas.TIMED_READINGS
        )
    # Row 3 is timestamped before row 2, so it is a resend. Row 6 is compared with row 3, not row 2.
    assert sorted(row.seq for row in deduplicated_df.collect()) == [1, 2, 4, 6]


def test_outlier_timestamp_does_not_trigger_full_history_scan(rig, monkeypatch):
    def make_reading(seq, sensor_id, arrival_seconds):
        return seq, sensor_id, 0, 1.0, datetime.fromtimestamp(arrival_seconds, UTC)

    job = streams.follow_without_resends
    scanned_row_counts = []
    rig.run(job, [make_reading(0, "bad clock", 4_000_000_000)], schemas.TIMED_READINGS)
    rig.run(
        job, [make_reading(n, str(n), n) for n in range(1, 500)], schemas.TIMED_READINGS
    )
    monkeypatch.setattr(
        repeats,
        "drop_resends",
        lambda df, _: scanned_row_counts.append(df.count()) or df,
    )
    rig.run(job, [make_reading(500, "new", 9_000)], schemas.TIMED_READINGS)
    assert scanned_row_counts == [1]


def test_consumer_commits_offsets(rig, tmp_path):
    sent_at = datetime(2025, 3, 14, tzinfo=UTC)
    offsets_dir = tmp_path / "offsets"
    write_stream_input(
        offsets_dir, [("g", "t", 0, 5), ("g", "t", 1, 3)], schemas.GROUP_OFFSETS
    )
    for offsets in ([4, 5, 7], [7, 9]):
        messages = [
            (offset, "t", partition, sent_at, None, None)
            for offset in offsets
            for partition in (0, 2)
        ]
        options = {"offsets": str(offsets_dir), "topic": "t", "group": "g"}
        consumed_df = rig.run(
            connectors.consume_topic, messages, schemas.MESSAGES, **options
        )
    assert_rows(consumed_df, [(0, offset, None) for offset in (5, 7, 9)])
    assert_rows(rig.read("offsets/batch=1"), [("g", "t", 0, 10), ("g", "t", 1, 3)])


def sensor_messages(*messages):
    sent_at = datetime(2025, 3, 14, tzinfo=UTC)
    return [
        (offset, "sensor", partition, sent_at, None, payload)
        for partition, offset, payload in messages
    ]


@pytest.fixture
def broker(spark, rig, monkeypatch):
    """Stub the Kafka source with the input directory and return the captured reader options."""
    captured_options = {}

    def fake_kafka_records(_, options):
        captured_options.update(options)
        messages_df = stream_table(spark, str(rig.inbox), schemas.MESSAGES)
        return messages_df.toDF(
            "offset", "topic", "partition", "timestamp", "key", "value"
        )

    monkeypatch.setattr(topics, "kafka_records", fake_kafka_records)
    return captured_options


def test_consumer_reads_kafka_partitions_without_committed_offsets(
    spark, rig, broker, tmp_path
):
    offsets = [("consumer-group", "sensor", partition, 5) for partition in (0, 2)]
    write_stream_input(tmp_path / "offsets", offsets, schemas.GROUP_OFFSETS)
    expected = [(0, 5, "listed"), (1, 1, "between"), (3, 0, "added later")]
    write_stream_input(
        rig.inbox, sensor_messages((0, 4, "consumed"), *expected), schemas.MESSAGES
    )
    paths = str(tmp_path / "offsets"), str(rig.output)
    assert_rows(connectors.consume_topic(spark, "kafka://a:9092", *paths), expected)
    assert broker["subscribe"] == "sensor"
    assert json.loads(broker["startingOffsets"]) == {
        "sensor": {"0": 5, "1": -1, "2": 5}
    }


def test_alerts_from_kafka_are_indexed_once(spark, rig, broker, tmp_path):
    def fake_transport(body):
        (tmp_path / f"{uuid.uuid4().hex}.request").write_bytes(body)
        return {}

    first_batch = [(0, 1, "a,1,0"), (1, 1, "a,2,50"), (0, 2, "a,3,10")]
    options = {
        "broker_properties": {"security.protocol": "SSL"},
        "transport": fake_transport,
    }
    for messages in (first_batch, [*first_batch, (0, 3, "bad"), (1, 7, "a,4,40")]):
        write_stream_input(rig.inbox, sensor_messages(*messages), schemas.MESSAGES)
        alerts_df = connectors.alert_from_topic(
            spark, "kafka://a:9092", str(rig.output), **options
        )
    expected = [(0, 2, "a", 3, 10.0, 0.0), (1, 7, "a", 4, 40.0, 50.0)]
    assert_rows(alerts_df, expected)
    bodies = [
        request.read_text().splitlines()[1] for request in tmp_path.glob("*.request")
    ]
    assert sorted(tuple(json.loads(body).values()) for body in bodies) == expected
    assert broker["kafka.security.protocol"] == "SSL"


def test_redelivered_malformed_message_is_quarantined_once(rig):
    for messages in ([(0, 2, "bad")], [(0, 2, "bad"), (0, 1, "bad")]):
        rig.run(connectors.topic_to_table, sensor_messages(*messages), schemas.MESSAGES)
    assert_rows(rig.read("quarantine").select("msg_offset"), [(1,), (2,)])


def test_coldest_reading_windows_are_emitted_once_and_evicted(rig):
    job = streams.follow_coldest
    assert rig.run(job, [(1, "a", 5, 3.0), (2, "a", 15, 9.0)]).isEmpty()
    first_window = ("a", 15, 2, 3, 6, 2.0)
    assert_rows(rig.run(job, [(3, "a", 6, 2.0), (4, "a", 16, 9.0)]), [first_window])
    final_df = rig.run(job, [(5, "a", 7, 1.0)], end_of_input=True)
    assert_rows(final_df, [first_window, ("a", 30, 2, 2, 15, 9.0)])
    with pytest.raises(StreamingQueryException, match="was closed"):
        rig.run(job, [(6, "a", 99, 1.0)])


@pytest.mark.parametrize("deliveries", [1, 5])
def test_coldest_reading_windows_are_independent_of_batch_count(
    spark, awkward_dir, deliveries
):
    readings_df = load_table(spark, awkward_dir, "sensor_readings")
    result_df = replay_job(
        spark, streams.follow_coldest, readings_df, deliveries=deliveries
    )
    expected = connect_duckdb(awkward_dir).sql(plans.STREAM_COLDEST_READING_SQL)
    assert_same_table(result_df.toArrow(), expected.to_arrow_table())


def test_processing_time_windows_count_all_readings_and_overlap_job_run(
    spark, awkward_dir
):
    run_start_ms = time.time() * 1000
    rows = plans.stream_wall_clock_windows(spark, awkward_dir).collect()
    run_end_ms = time.time() * 1000
    expected_counts = connect_duckdb(awkward_dir).sql(COUNTS_SQL).fetchall()
    for kind, windows in group_by_key(rows).items():
        actual_counts = {
            key: sum(row.n for row in group)
            for key, group in group_by_key(windows, 1).items()
        }
        assert actual_counts == dict(expected_counts)
        for row in windows:
            assert run_start_ms < row.end_ms and row.start_ms <= run_end_ms
            if kind == "window":
                assert (row.start_ms % 15_000, row.end_ms - row.start_ms) == (0, 15_000)
    assert group_by_key(rows).keys() == {"window", "session"}


def test_processing_time_timers_fire_without_new_input(spark, awkward_dir):
    alerts_df = plans.stream_offline_sensors(spark, awkward_dir)
    assert alerts_df.filter(
        "alert_ms < last_seen_ms + 1000 OR first_seen_ms > last_seen_ms"
    ).isEmpty()
    expected_counts = connect_duckdb(awkward_dir).sql(COUNTS_SQL)
    assert_rows(alerts_df.groupBy("id").sum("n"), expected_counts.fetchall())


def test_text_lines_are_numbered_in_arrival_order_for_downstream_job(
    spark, rig, tmp_path
):
    batches = [
        {"c.txt": "a,3,31\n", "b.txt": "a,1,10\nbad\na,2,30\n"},
        {"a.txt": "a,4,5"},
    ]
    rig.inbox.mkdir()
    for files in batches:
        for name, text in files.items():
            (rig.inbox / name).write_text(text)
        parsed_df = rig.run(connectors.ingest_lines, input_format="text")
        alerts_df = streams.follow_jumps(
            spark, str(rig.output / "table"), str(tmp_path / "jumps")
        )
    assert_rows(parsed_df.select("seq", "ts"), [(1, 1), (3, 2), (4, 3), (5, 4)])
    assert_rows(alerts_df, [(3, "a", 30.0, 10.0), (5, "a", 5.0, 31.0)])


@pytest.mark.parametrize(
    "job",
    [
        streams.follow_word_counts,
        connectors.publish_readings,
        connectors.index_readings,
        connectors.keep_latest_in_table,
    ],
)
def test_text_input_matches_sequenced_input(spark, tmp_path, job):
    text_harness = StreamingJobHarness(spark, tmp_path / "plain")
    sequenced_harness = StreamingJobHarness(spark, tmp_path)
    lines = ["a,9,1", "b b,1,2", "", "a,3,3", "b b,0,4", "a,9,1"]
    text_harness.inbox.mkdir(parents=True)
    for starts in ([0], [2, 4]):
        for start in starts:
            (text_harness.inbox / f"{start}.txt").write_text(
                "\n".join(lines[start : start + 2])
            )
        result_df = text_harness.run(job, input_format="text")
    expected_df = sequenced_harness.run(job, list(enumerate(lines, 1)), schemas.LINES)
    assert_same_table(result_df.toArrow(), expected_df.toArrow())


def test_stateless_operators_support_streaming_dataframes(spark, rig):
    write_stream_input(
        rig.inbox, [(1, "a,1,30.5"), (2, "a,2,30"), (3, "bad")], schemas.LINES
    )
    readings_df = parse_lines(stream_table(spark, str(rig.inbox), schemas.LINES))
    routed_df = assign_route(
        build_status_feed(split_high_low(readings_df)), {"cool": ~is_high()}
    )
    expected = [
        (1, "a", 30.5, "warning message!", "main"),
        (2, "a", 30.0, "normal", "cool"),
    ]
    assert_rows(append_to_table(routed_df, str(rig.output)), expected)


def test_window_rule_receives_rows_buffered_across_batches(spark, rig):
    def collect_sequence_numbers(window, chunks):
        yield ([seq for chunk in chunks for seq in chunk["seq"]],)

    def process_batch(batch):
        closed_df = emit_closed_window_rows(
            advance_watermark(batch, "ts", "seq", delay=1), 15
        )
        rule = WindowRule(["seq"], "arrivals array<bigint>", collect_sequence_numbers)
        batch.emit("table", process_windows(closed_df, BY_ARRIVAL, "ts", 15, rule))

    for rows in (
        [(1, "a", 5, 0.0)],
        [(2, "a", 3, 0.0), (3, "a", 16, 0.0), (4, "a", 9, 0.0)],
    ):
        write_stream_input(rig.inbox, rows, schemas.READINGS)
        stream_df = stream_table(spark, str(rig.inbox), schemas.READINGS)
        run_micro_batches(stream_df, str(rig.output), process_batch)
    assert_rows(rig.read("table"), [("a", 15, [1, 2])])


def test_job_preserves_spark_session_config(spark, rig):
    original_conf = spark.conf.getAll
    rig.run(streams.follow_silences, [(1, "a", 0, 1.0)], end_of_input=True)
    assert spark.conf.getAll == original_conf


@contextmanager
def running(rig, job, **options):
    """Run a job in a background thread and yield a function that polls until a condition holds."""
    rig.inbox.mkdir()
    thread = threading.Thread(target=lambda: rig.run(job, every="0 seconds", **options))

    def wait_until(condition):
        deadline = time.time() + 120
        while not condition():
            assert thread.is_alive() and time.time() < deadline
            time.sleep(0.1)

    thread.start()
    try:
        yield wait_until
    finally:
        for query in rig.spark.streams.active:
            query.stop()
        thread.join()


def test_running_job_processes_new_files_and_prunes_snapshots(spark, rig):
    with running(rig, streams.follow_maxima) as wait_until:
        for batch_id, temperature in enumerate([2.0, 1.0, 3.0, 3.0, 0.0, 0.0, 0.0]):
            write_stream_input(
                rig.inbox,
                [(batch_id, "a", 10 + batch_id, temperature)],
                schemas.READINGS,
            )
            wait_until((rig.output / f"checkpoint/commits/{batch_id}").exists)
    maxima_df = rig.read("table").select("seq", "highest", "highest_ts", "first_ts")
    assert_rows(
        maxima_df,
        [(0, 2.0, 10, 10), (1, 2.0, 10, 10), *[(n, 3.0, 12, 10) for n in range(2, 7)]],
    )
    snapshot_ids = BatchLog(spark, str(rig.output / "state/keys/snapshots")).numbers()
    assert len(snapshot_ids) == 2 and 0 not in snapshot_ids


def test_active_sensor_extends_a_single_session(rig):
    with running(rig, streams.follow_wall_clock, gap=60) as wait_until:
        for batch_id, sensors in enumerate(
            [["steady", "brief"], ["steady"], ["steady"]]
        ):
            write_stream_input(
                rig.inbox,
                [(batch_id, sensor_id, 0, 1.0) for sensor_id in sensors],
                schemas.READINGS,
            )
            wait_until((rig.output / f"checkpoint/commits/{batch_id}").exists)
    sessions_df = rig.run(streams.follow_wall_clock, gap=60).filter("kind = 'session'")
    result_df = sessions_df.selectExpr("id", "n", "end_ms - start_ms > 60000")
    assert_rows(result_df, [("steady", 3, True), ("brief", 1, False)])


def test_only_inactive_sensor_triggers_offline_alert(rig):
    def send_reading_and_check_for_alert():
        write_stream_input(rig.inbox, [(0, "steady", 0, 1.0)], schemas.READINGS)
        time.sleep(0.5)
        return (rig.output / "checkpoint/commits/0").exists() and not rig.read(
            "table"
        ).isEmpty()

    with running(rig, streams.follow_offline_sensors, timeout=12) as wait_until:
        write_stream_input(
            rig.inbox, [(0, "steady", 0, 1.0), (0, "stops", 0, 1.0)], schemas.READINGS
        )
        wait_until(send_reading_and_check_for_alert)
    assert_rows(rig.read("table").select("id", "n"), [("stops", 1)])
