import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id

from emberline.functions.measures import count, max_measure, sum_measure
from emberline.operators.count_windows import count_windows, moving_aggregates
from emberline.operators.ordering import Ordering
from emberline.operators.sessions import find_episodes, merge_sessions, sessionize
from emberline.operators.time_windows import (
    fill_gaps,
    first_per_window,
    aggregate_sliding_windows,
)
from emberline.operators.timeline import SLAB_STEPS
from emberline.sources.literals import from_records
from tests.helpers import NAN, assert_rows, group_by_key

EVENTS_SCHEMA = "key string, time bigint, value double"
BY_KEY = Ordering(["key"], ["seq"])


def generate_boundary_events(step: int, size: int = 120) -> list[tuple]:
    """Generate events clustered around time bucket boundaries, before and after the epoch."""
    rng = random.Random(step)
    boundaries = [bucket * step * SLAB_STEPS for bucket in (-1, 0, 1, 50)]
    event_times = [
        rng.choice(boundaries) + rng.randint(-9 * step, 9 * step) for _ in range(size)
    ]
    return [
        (rng.choice(["a", "a", None]), time, float(n))
        for n, time in enumerate(event_times)
    ]


@pytest.mark.parametrize(
    ("size", "slide", "pane"), [(15, 1, 1), (10, 4, 2), (6, 6, 6), (3, 5, 1)]
)
def test_sliding_windows_match_brute_force(spark, size, slide, pane):
    events = generate_boundary_events(pane)
    windows = defaultdict(list)
    for key, time, value in events:
        for start in range(time - size + 1, time + 1):
            if start % slide == 0:
                windows[key, start + size].append(value)
    measures = {
        "n": count(),
        "total": sum_measure("value"),
        "top": max_measure("value"),
    }
    result_df = aggregate_sliding_windows(
        from_records(spark, events, EVENTS_SCHEMA),
        ["key"],
        "time",
        size,
        slide,
        **measures,
    )
    assert_rows(
        result_df, [(*window, len(v), sum(v), max(v)) for window, v in windows.items()]
    )


def reference_sessionize(events, gap):
    result = []
    for key, rows in group_by_key(events).items():
        sessions = []
        for time in sorted(row[1] for row in rows):
            if sessions and time <= sessions[-1][1]:
                sessions[-1] = (sessions[-1][0], time + gap, sessions[-1][2] + 1)
            else:
                sessions.append((time, time + gap, 1))
        result += [(key, *session) for session in sessions]
    return result


def test_sessions_match_brute_force(spark, either_plan):
    events = generate_boundary_events(1_000) + [
        ("b", time, 0.0) for time in (0, 1_000, 2_001)
    ]
    sessions_df = sessionize(
        from_records(spark, events, EVENTS_SCHEMA), ["key"], "time", 1_000, n=count()
    )
    assert_rows(sessions_df, reference_sessionize(events, 1_000))


def test_merges_overlapping_sessions_across_time_buckets(spark, either_plan):
    short_sessions = [
        ("a", start, start + 1, 1) for start in range(0, 5 * SLAB_STEPS, 256)
    ]
    long_session = ("a", 257, 4 * SLAB_STEPS, 100)
    schema = "key string, session_start bigint, session_end bigint, n bigint"
    merged_df = merge_sessions(
        from_records(spark, [*short_sessions, long_session], schema),
        ["key"],
        1,
        n=count(),
    )
    disjoint = [
        session for session in short_sessions if not 256 <= session[1] <= 4 * SLAB_STEPS
    ]
    assert_rows(
        merged_df,
        [
            *disjoint,
            ("a", 256, 4 * SLAB_STEPS + 1, 100 + len(short_sessions) - len(disjoint)),
        ],
    )


def test_episode_ends_on_non_matching_row_or_inactivity_gap(spark):
    times_and_values = [
        (0, 1.0),
        (10, 1.0),
        (10, None),
        (10, 1.0),
        (21, 1.0),
        (22, 0.0),
    ]
    events_df = from_records(
        spark, [("a", *event) for event in times_and_values], EVENTS_SCHEMA
    )
    episodes_df = find_episodes(
        events_df, Ordering(["key"], ["time", "seq"]), col("value") > 0, 10, n=count()
    )
    assert_rows(episodes_df, [("a", 0, 20, 2), ("a", 10, 20, 1), ("a", 21, 31, 1)])


def test_gap_fill_matches_brute_force(spark):
    events = generate_boundary_events(15, size=30)
    windows = {}
    for key, time, value in sorted(events, key=lambda event: event[1:]):
        for offset in range(3):
            windows[key, time // 15 * 15 + 15 * (offset + 1)] = (value, offset > 0)
    filled_df = fill_gaps(
        from_records(spark, events, EVENTS_SCHEMA), ["key"], "time", 15, 2, "seq"
    )
    expected = [(*window, *values) for window, values in windows.items()]
    assert_rows(filled_df.select("key", "window_end", "value", "carried"), expected)


def test_first_per_window_breaks_ties_by_arrival_order(spark):
    events = [("a", 3, NAN), ("a", 2, 5.0), ("a", 1, 5.0), ("a", 15, NAN)]
    events_df = from_records(spark, events, EVENTS_SCHEMA)
    coldest_df = first_per_window(events_df, ["key"], "time", 15, ["value", "seq"])
    assert_rows(coldest_df, [(1, "a", 2, 5.0, 15), (3, "a", 15, NAN, 30)])


def test_initial_partial_count_windows_are_not_padded(spark):
    events_df = from_records(
        spark, [("a", 0, float(n)) for n in range(1, 13)], EVENTS_SCHEMA
    )
    means_df = moving_aggregates(events_df, BY_KEY, 10, 2, mean=avg("value"))
    assert [row.mean for row in means_df.orderBy("nth").collect()] == [
        1.5,
        2.5,
        3.5,
        4.5,
        5.5,
        7.5,
    ]


@pytest.mark.parametrize(("size", "slide"), [(10, 10), (7, 3), (2, 5)])
def test_count_windows_and_moving_aggregates_match_brute_force(
    spark, tiny_segments, size, slide
):
    events = generate_boundary_events(1, size=65)
    expected = [
        (
            key,
            nth,
            min(nth, size),
            sum(row[2] for row in rows[max(0, nth - size) : nth]),
        )
        for key, rows in group_by_key(events).items()
        for nth in range(slide, len(rows) + 1, slide)
    ]
    events_df = from_records(spark, events, EVENTS_SCHEMA)
    for window_fn in (count_windows, moving_aggregates):
        windows_df = window_fn(events_df, BY_KEY, size, slide, total=F.sum("value"))
        assert_rows(windows_df.select("key", "nth", "n", "total"), expected)


@pytest.mark.parametrize("hot_rows", [0, 6_000])
def test_sessionize_has_bounded_partition_sizes(spark, small_tasks, hot_rows):
    events_df = spark.range(60_000).selectExpr(
        f"if(id < {hot_rows}, -1, id % 3000) AS key", "id AS at"
    )
    sessions_df = sessionize(events_df, ["key"], "at", 10, n=count())
    partition_counts = (
        sessions_df.filter("key >= 0").groupBy(spark_partition_id()).sum("n").collect()
    )
    assert sum(n for _, n in partition_counts) == 60_000 - hot_rows
    assert max(n for _, n in partition_counts) < 3_000
