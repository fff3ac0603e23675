"""Test batch job output on a dataset small enough to verify by hand."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from emberline import cli, schemas
from emberline.jobs import batch, maintenance
from emberline.operators.partitioning import key_by, with_shard
from emberline.operators.routing import filter_by_tags
from emberline.plans import custom, routing
from emberline.plans.inputs import parsed_sql, readings_sql
from emberline.sensors import split_high_low
from emberline.sources.literals import from_records
from emberline.sources.tables import table_path
from tests.helpers import (
    NAN,
    assert_rows,
    assert_same_rows,
    assert_same_table,
    connect_duckdb,
    text_lines,
)

SAMPLE_READINGS = [
    ("sensor_1", 12345678, 11.1),
    ("sensor_2", 23456789, 22.2),
    ("sensor_6", 1234567890, 66.6),
    ("sensor_1", 1234567801, 11.2),
    ("sensor_2", 2345678901, 22.3),
    ("sensor_6", 123456789001, 66.4),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a text file, containing SAMPLE_READINGS by default."""

    def run_job(job, text=None, **options):
        source = tmp_path / "input.txt"
        source.write_text(
            text or "\n".join(",".join(map(str, row)) for row in SAMPLE_READINGS)
        )
        return job(
            spark, str(source), str(tmp_path / "out"), input_format="text", **options
        )

    return run_job


def format_expected_lines(readings):
    return sorted(
        "SensorReading{id='%s', timestamp=%d, temperature=%s}" % row for row in readings
    )


def test_word_count_runs_from_cli(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    (tmp_path / "in.txt").write_text("hello world\nhello spark\nhello scala\n")
    paths = [str(tmp_path / name) for name in ("in.txt", "out")]
    cli.main(["word-count", *paths, "--input-format", "text", "--show", "9"])
    expected = ["(hello,3)", "(scala,1)", "(spark,1)", "(world,1)"]
    assert text_lines(tmp_path / "out/lines") == expected
    assert "hello" in capsys.readouterr().out


def test_cli_flags_use_job_parameter_types():
    command = ["follow-rises", "in", "out", "--interval", "5", "--end-of-input"]
    args = cli.build_parser().parse_args(command)
    assert (args.source, args.interval, args.every) == ("in", 5, None)
    assert args.end_of_input


def test_job_does_not_overwrite_existing_output(run, tmp_path):
    run(batch.word_count, "first")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(batch.word_count, "second")
    assert text_lines(tmp_path / "out/lines") == ["(first,1)"]


def test_hottest_so_far_emits_full_record_of_running_max(run, tmp_path):
    run(batch.hottest_so_far)
    assert text_lines(tmp_path / "out/lines") == format_expected_lines(
        [*SAMPLE_READINGS[:5], SAMPLE_READINGS[2]]
    )


def test_maximum_so_far_keeps_current_row_timestamp(run, tmp_path):
    run(batch.maximum_so_far)
    expected = [*SAMPLE_READINGS[:5], ("sensor_6", 123456789001, 66.6)]
    assert text_lines(tmp_path / "out/lines") == format_expected_lines(expected)


def test_printed_readings_include_label_and_task(run):
    lines_df = run(batch.print_readings, "a,1,2", label="input", with_task=True)
    assert_rows(
        lines_df, [("input:1> SensorReading{id='a', timestamp=1, temperature=2.0}",)]
    )


def test_numbered_lines_include_source_file(spark, tmp_path):
    (tmp_path / "in.txt").write_text("b\n\na\n")
    numbered_df = batch.number_lines(
        spark, str(tmp_path / "in.txt"), str(tmp_path / "out")
    )
    assert_rows(
        numbered_df, [("in.txt", 1, "b"), ("in.txt", 2, ""), ("in.txt", 3, "a")]
    )


def test_fan_out_partitions_output_by_label(run, tmp_path):
    run(batch.fan_out)
    labels = ("map", "filter", "flatMap")
    lines = {
        label: text_lines(tmp_path / f"out/lines/label={label}") for label in labels
    }
    assert lines["map"] == [f"map> {length}" for length in (22, 22, 24, 24, 24, 26)]
    assert lines["filter"] == [
        "filter> sensor_1,12345678,11.1",
        "filter> sensor_1,1234567801,11.2",
    ]
    assert len(lines["flatMap"]) == 18


def test_status_feed_warns_of_high_readings(run, tmp_path):
    run(batch.status_feed)
    assert text_lines(tmp_path / "out/lines") == sorted(
        f"({sensor},{value},{'warning message!' if value > 30 else 'normal'})"
        for sensor, _, value in SAMPLE_READINGS
    )


def test_status_feed_can_be_filtered_to_high_readings(run):
    assert_rows(run(batch.status_feed, sides="high").select("seq"), [(3,), (6,)])


def test_filter_by_tags_selects_high_low_or_both(spark):
    tagged_df = split_high_low(
        from_records(spark, [(30.0,), (NAN,), (30.1,)], "temperature double")
    )
    for tags, expected_seqs in [
        (["high"], [2]),
        (["low"], [0, 1]),
        (["low", "high"], [0, 1, 2]),
    ]:
        assert (
            sorted(row.seq for row in filter_by_tags(tagged_df, *tags).collect())
            == expected_seqs
        )


def test_key_by_accepts_position_and_expression(spark):
    df = from_records(spark, [("a", 1), ("a", 3), ("a", 4)], "id string, ts bigint")
    assert_rows(
        key_by(df, 1, (df.ts % 2).alias("odd")).count(), [("a", 1, 2), ("a", 0, 1)]
    )


def test_routed_output_is_partitioned_by_route(spark, run, tmp_path):
    run(batch.route_low_readings)
    for route, sensors in [
        ("main", {"sensor_6"}),
        ("lowTemp", {"sensor_1", "sensor_2"}),
    ]:
        rows = spark.read.parquet(str(tmp_path / f"out/table/route={route}")).collect()
        assert {row.id for row in rows} == sensors


def test_rejected_lines_are_quarantined_with_raw_text(spark, run, tmp_path):
    run(batch.validate, "a,1,2\na,1\na,x,2\n")
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_rows(quarantine_df, [(2, "a,1", "short"), (3, "a,x,2", "bad_ts")])


def test_window_counts_are_written_as_text(run, tmp_path):
    run(batch.count_per_window, "a,7,1\na,7,2\na,8,1\na,-1,1")
    assert text_lines(tmp_path / "out/lines") == ["(a,8000,2)", "(a,9000,1)"]


def test_rising_alert_messages_include_interval(run, tmp_path):
    assert_rows(
        run(batch.alert_on_rises, "_9,0,1", interval=5).drop("message"), [("_9", 5)]
    )
    assert text_lines(tmp_path / "out/lines") == ["sensor_9 temperature 5 increase."]


def test_late_readings_are_written_unchanged_to_side_output(spark, run, tmp_path):
    sums_df = run(batch.sum_with_lateness, "a,5,1\na,16,2\na,6,4\na,76,8\na,7,16")
    assert_rows(
        sums_df.filter("window_end = 15"),
        [("a", 15, 0, 1, 1.0, 5), ("a", 15, 1, 2, 5.0, 5)],
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out/late")), [(5, "a", 7, 16.0)])


def test_backfill_upserts_and_is_idempotent(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    readings = [(0, "a", 5, 1.0), (1, "a", 76, 2.0), (2, "a", 7, 4.0), (3, "b", 7, 8.0)]
    spark.createDataFrame(readings, schemas.READINGS).write.parquet(source)
    maintenance.divert_late_readings(spark, source, output, with_sums=True)
    first_run_df = maintenance.backfill_sums(spark, output)
    expected = [("a", 15, 2, 1, 5.0), ("a", 90, 1, 0, 2.0), ("b", 15, 1, 1, 8.0)]
    assert_rows(first_run_df.drop("accepted_total"), expected)
    assert_same_rows(maintenance.backfill_sums(spark, output), first_run_df)


def test_tasks_run_setup_and_teardown_hooks(spark, sample_dir, tmp_path):
    def set_up(context):
        marker_file = tmp_path / f"task-{context.partitionId()}"
        marker_file.write_text("up")
        return marker_file

    tagged_df = batch.tag_with_task(
        spark,
        table_path(sample_dir, "sensor_lines"),
        str(tmp_path / "out"),
        set_up=set_up,
        tear_down=lambda marker_file: marker_file.write_text(
            f"{marker_file.read_text()} down"
        ),
    )
    for (task_index,) in tagged_df.select("task_index").distinct().collect():
        assert (tmp_path / f"task-{task_index}").read_text() == "up down"


def test_task_tagging_preserves_all_readings(spark, data_dir):
    tagged = custom.task_tagged_readings(spark, data_dir).toArrow()
    expected = (
        connect_duckdb(data_dir)
        .sql(f"SELECT seq, id FROM {parsed_sql()}")
        .to_arrow_table()
    )
    assert_same_table(tagged.drop_columns("task_index"), expected)
    assert min(tagged["task_index"].to_pylist()) >= 0


def test_repartition_even_preserves_rows_and_balances_large_inputs(spark, data_dir):
    sharded = routing.repartition_even(spark, data_dir).toArrow()
    expected = (
        connect_duckdb(data_dir)
        .sql("SELECT seq, line FROM sensor_lines")
        .to_arrow_table()
    )
    assert_same_table(sharded.drop_columns("shard"), expected)
    shard_sizes = Counter(sharded["shard"].to_pylist())
    assert shard_sizes.keys() == {0, 1, 2, 3}
    assert len(sharded) < 2_000 or all(
        0.2 < n / len(sharded) < 0.3 for n in shard_sizes.values()
    )


def test_shards_are_balanced_when_sequence_numbers_share_a_remainder(spark):
    shard_sizes_df = (
        with_shard(spark.range(0, 2_000 * 2**32, 2**32), 4, "id")
        .groupBy("shard")
        .count()
    )
    assert all(400 < n < 600 for _, n in shard_sizes_df.collect())


def test_repartition_by_key_assigns_each_sensor_to_one_shard(spark, data_dir):
    sharded = routing.repartition_by_key(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(
        f"SELECT seq, id, ts, temperature FROM {readings_sql()}"
    )
    assert_same_table(sharded.drop_columns("shard"), expected.to_arrow_table())
    assignments = set(zip(sharded["id"].to_pylist(), sharded["shard"].to_pylist()))
    assert len(assignments) == len(dict(assignments))
    assert len(assignments) < 100 or {shard for _, shard in assignments} == {0, 1, 2, 3}
