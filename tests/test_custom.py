import random
from dataclasses import replace
from functools import reduce
from itertools import accumulate
from statistics import mean, pvariance

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from emberline.functions.measures import count
from emberline.operators import custom
from emberline.operators.folds import exponential_smoothing, mean_and_variance
from emberline.operators.keyed_process import KeyedProcess, process_keys
from emberline.operators.ordering import Ordering
from emberline.operators.overheating import overheating_alarm
from emberline.sensors import BY_EVENT_TIME
from emberline.sources.literals import from_records, from_values
from tests.helpers import assert_rows, group_by_key

EVENT_SCHEMA = "key string, time bigint, value double"
BY_KEY = Ordering(["key"], ["seq"])


def events():
    rng = random.Random(4)
    records = [
        (rng.choice(["a", "a", None]), rng.randrange(40), rng.random())
        for _ in range(90)
    ]
    return records + [("stuck", 1, 0.1)] * 37 + [("lone", 2, -3.0)]


def test_custom_filter_expand_and_map(spark):
    df = from_values(spark, ["ab", "", "xyz", "c"], "string")
    filtered_df = custom.filter_with(df, lambda values: values != "xyz", "value")
    letters_df = custom.expand_with(
        filtered_df, lambda values: values.map(list), "value", result="c string"
    )
    encoded_df = custom.map_with(
        letters_df, lambda c, pos: c.map(ord) + pos, "c", "pos", result="code int"
    )
    assert_rows(
        encoded_df.drop("value"), [(0, 0, "a", 97), (0, 1, "b", 99), (3, 0, "c", 99)]
    )


def test_aggregate_is_independent_of_partitioning(spark, small_arrow_batches):
    df = from_records(spark, events(), EVENT_SCHEMA).repartition(5)
    result_df = custom.aggregate_with(df, ["key"], mean_and_variance("value"))
    values = {
        key: [row[2] for row in group] for key, group in group_by_key(events()).items()
    }
    assert_rows(
        result_df, [(key, len(v), mean(v), pvariance(v)) for key, v in values.items()]
    )
    assert tuple(result_df.filter("key = 'stuck'").first()) == ("stuck", 37, 0.1, 0.0)


def test_segmented_smoothing_matches_left_fold(spark, either_plan, small_arrow_batches):
    df = from_records(spark, events(), EVENT_SCHEMA).repartition(5)
    result_df = custom.fold_in_order(
        df, BY_KEY, exponential_smoothing("value", "time", 0.1)
    )
    expected = []
    for key, group in group_by_key(events()).items():
        _, times, values = zip(*group)
        expected.append(
            (
                key,
                len(group),
                times[-1],
                reduce(lambda acc, x: 0.9 * acc + x / 10, values),
            )
        )
    assert_rows(result_df, expected)


def test_fold_without_merge_processes_all_rows_per_key_in_order(spark, tiny_segments):
    concat_fold = custom.Fold(
        inputs=["time"],
        state="text string",
        result="text string",
        start=lambda: ("",),
        add=lambda state, chunk: (
            state[0] + "".join(f"{time}," for time in chunk["time"]),
        ),
        finish=tuple,
    )
    df = from_records(spark, events(), EVENT_SCHEMA).repartition(5)
    groups = group_by_key(events())
    expected = [
        (key, "".join(f"{time}," for _, time, _ in groups[key])) for key in groups
    ]
    assert_rows(custom.fold_in_order(df, BY_KEY, concat_fold), expected)
    with pytest.raises(ValueError, match="merge"):
        custom.aggregate_with(df, ["key"], concat_fold)


def test_window_rule_without_summary_receives_complete_windows(spark, tiny_segments):
    def describe_window(window, chunks):
        arrivals = [seq for chunk in chunks for seq in chunk["seq"]]
        yield str(window.key), window.start, arrivals

    rule = custom.WindowRule(
        ["seq"], "seen string, start bigint, arrivals array<bigint>", describe_window
    )
    result_df = custom.process_windows(
        from_records(spark, events(), EVENT_SCHEMA), BY_KEY, "time", 15, rule
    )
    windows = group_by_key(
        [((key, time // 15 * 15), seq) for seq, (key, time, _) in enumerate(events())]
    )
    expected = [
        (key, start + 15, str((key,)), start, [seq for _, seq in rows])
        for (key, start), rows in windows.items()
    ]
    assert_rows(result_df, expected)


def test_hot_window_segments_share_window_summary(spark, tiny_segments):
    def count_segment_rows(window, chunks):
        yield window.summary["n"], sum(len(chunk["value"]) for chunk in chunks)

    rule = custom.WindowRule(
        ["value"],
        "n bigint, part bigint",
        count_segment_rows,
        {"n": count()},
        col("n") == 37,
    )
    result_df = custom.process_windows(
        from_records(spark, events(), EVENT_SCHEMA), BY_KEY, "time", 15, rule
    )
    segments = result_df.collect()
    assert {(row.key, row.n) for row in segments} == {("stuck", 37)}
    assert sum(row.part for row in segments) == 37


@pytest.mark.parametrize("fails", [False, True])
def test_each_task_sets_up_and_tears_down_once(
    spark, tmp_path, small_arrow_batches, fails
):
    def set_up(context):
        log = open(tmp_path / f"task-{context.partitionId()}", "a")
        log.write("up ")
        return log

    def process_batch(log, batch):
        log.write("rows ")
        if fails:
            raise ValueError("the rule broke")
        return batch

    def tear_down(log):
        log.write("down")
        log.close()

    num_tasks = 1 if fails else 3
    df = custom.map_partitions_with_resource(
        spark.range(0, 12, 1, num_tasks), "id bigint", set_up, process_batch, tear_down
    )
    if fails:
        with pytest.raises(PythonException, match="the rule broke"):
            df.collect()
    else:
        assert len(df.collect()) == 12
    expected = "up rows down" if fails else "up rows rows down"
    assert [log.read_text() for log in tmp_path.iterdir()] == [expected] * num_tasks


def test_null_in_one_group_preserves_integer_precision_in_others(spark):
    large_int = 2**53 + 1
    df = from_records(
        spark, [("a", large_int), ("b", None), ("b", large_int)], "key string, n bigint"
    )
    sum_fold = custom.Fold(
        inputs=["n"],
        state="n bigint",
        result="n bigint",
        start=lambda: (0,),
        add=lambda state, chunk: (state[0] + int(chunk["n"].sum()),),
        merge=lambda left, right: (left[0] + right[0],),
        finish=tuple,
    )
    result_df = custom.aggregate_with(df.coalesce(1), ["key"], sum_fold)
    assert_rows(result_df, [("a", large_int), ("b", large_int)])


@pytest.mark.parametrize("has_step", [True, False])
def test_rolling_fold_emits_every_intermediate_result(
    spark, either_plan, small_arrow_batches, has_step
):
    fold = exponential_smoothing("value", "time", 0.1)
    df = from_records(spark, events(), EVENT_SCHEMA)
    result_df = custom.rolling_fold(
        df, BY_KEY, fold if has_step else replace(fold, step=None), "now"
    )
    expected = []
    for group in group_by_key(
        [(key, seq, value) for seq, (key, _, value) in enumerate(events())]
    ).values():
        _, seq_numbers, values = zip(*group)
        expected += zip(
            seq_numbers, accumulate(values, lambda acc, x: 0.9 * acc + x / 10)
        )
    assert_rows(result_df.select("seq", "now.value"), expected)


def test_fold_supports_count_and_time_windows(spark, small_arrow_batches):
    values = [1.0, 3.0, 5.0, 7.0, 7.0, 7.0, 99.0]
    df = from_records(
        spark, [("a", 5 * n, value) for n, value in enumerate(values)], EVENT_SCHEMA
    )
    fold = mean_and_variance("value")
    expected_by_count = [
        ("a", 2, 2, 2.0, 1.0),
        ("a", 4, 3, 5.0, 8 / 3),
        ("a", 6, 3, 7.0, 0.0),
    ]
    assert_rows(custom.fold_count_windows(df, BY_KEY, 3, 2, fold), expected_by_count)
    expected_by_time = [
        ("a", 15, 3, 3.0, 8 / 3),
        ("a", 30, 3, 7.0, 0.0),
        ("a", 45, 1, 99.0, 0.0),
    ]
    assert_rows(
        custom.fold_time_windows(df, ["key"], "time", 15, fold), expected_by_time
    )


def test_alarm_requires_timer_to_fire_strictly_before_cool_reading(spark):
    readings = [
        (0, 31.0),
        (10, 30.0),
        (20, 31.0),
        (25, 40.0),
        (31, 35.0),
        (50, 1.0),
        (60, 31.0),
    ]
    df = from_records(
        spark,
        [("a", *row) for row in readings],
        "id string, ts long, temperature double",
    )
    result_df = process_keys(df, BY_EVENT_TIME, overheating_alarm(30, 10))
    assert_rows(
        result_df,
        [("a", "raised", 2, 30), ("a", "cleared", 5, 50), ("a", "raised", 6, 70)],
    )


def test_hot_key_is_split_across_tasks_at_state_resets(spark, tiny_segments):
    def count_until_reset(context, row):
        context.state["n"] = context.state.get("n", 0) + 1
        if row.seq % 10 == 9:
            yield context.state.pop("n"), TaskContext.get().partitionId()

    process = KeyedProcess(
        ["seq"], "n int, task int", count_until_reset, None, expr("seq % 10 = 9")
    )
    df = from_records(spark, [("hot", 0, 0.0)] * 300, EVENT_SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = process_keys(df, BY_KEY, process).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row.n for row in actual] == [10] * 30 and len(
        {row.task for row in actual}
    ) > 3
    with pytest.raises(PythonException, match="after a reset"):
        process_keys(df, BY_KEY, replace(process, resets=lit(True))).collect()
