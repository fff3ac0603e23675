import random
from itertools import pairwise

import pytest

from emberline.operators.alerts import detect_jumps, detect_timeouts
from emberline.operators.rising import rising_alerts
from emberline.operators.timeline import SLAB_STEPS
from emberline.sensors import BY_ARRIVAL, BY_EVENT_TIME
from emberline.sources.literals import from_records
from tests.helpers import INF, NAN, assert_rows, group_by_key

READING_SCHEMA = "id string, ts bigint, temperature double"


def test_jumps_include_decreases_and_exclude_nan_differences(spark):
    values = [20.0, 30.0, 39.5, 20.0, NAN, 50.0, INF, INF]
    readings_df = from_records(
        spark, [("a", 0, value) for value in values], READING_SCHEMA
    )
    jumps_df = detect_jumps(readings_df, BY_ARRIVAL, "temperature", 10.0)
    assert_rows(jumps_df.select("seq", "previous"), [(1, 20.0), (3, 39.5), (6, 50.0)])


def test_timeouts_report_next_timestamp_across_time_buckets(spark):
    bucket_width = 10 * SLAB_STEPS
    timestamps = [
        0,
        10,
        21,
        bucket_width - 3,
        bucket_width + 7,
        2 * bucket_width - 1,
        9 * bucket_width,
        9 * bucket_width + 11,
    ]
    readings_df = from_records(
        spark, [("a", ts, 0.0) for ts in timestamps * 2], READING_SCHEMA
    )
    expected = [
        ("a", ts + 10, next_ts)
        for ts, next_ts in pairwise([*timestamps, None])
        if next_ts is None or next_ts > ts + 10
    ]
    assert_rows(detect_timeouts(readings_df, ["id"], "ts", 10), expected)


def test_rising_alert_examples(spark):
    series = {
        "steady then falling": [(0, 10.0), (4, 10.0), (8, 11.0), (12, 5.0), (13, 4.0)],
        "falls at the deadline": [(0, 10.0), (10, 9.0)],
        "lone": [(0, -5.0)],
        "never above the lowest": [(0, -INF), (20, NAN), (21, 5.0)],
    }
    readings_df = from_records(
        spark, [(key, *row) for key in series for row in series[key]], READING_SCHEMA
    )
    alerts_df = rising_alerts(readings_df, BY_EVENT_TIME, "temperature", 10)
    assert_rows(alerts_df, [("steady then falling", 10), ("lone", 10)])


def reference_rising_alerts(readings, interval):
    """Yield (key, deadline) when an increase is not followed by a decrease within the interval."""
    for key, rows in group_by_key(readings).items():
        rows = sorted(rows, key=lambda row: row[1])
        index, previous_value = 0, -INF
        while index < len(rows):
            _, ts, value = rows[index]
            if not value > previous_value:
                index, previous_value = index + 1, value
                continue
            window_indices = [
                n for n in range(index + 1, len(rows)) if rows[n][1] <= ts + interval
            ]
            decrease_indices = [
                n for n in window_indices if rows[n][2] < rows[n - 1][2]
            ]
            if decrease_indices:
                index, previous_value = (
                    decrease_indices[0] + 1,
                    rows[decrease_indices[0]][2],
                )
            else:
                yield key, ts + interval
                index, previous_value = index + len(window_indices) + 1, -INF


@pytest.mark.parametrize("interval", [1, 10, 3_600])
def test_rising_alerts_match_reference(
    spark, either_plan, small_arrow_batches, interval
):
    rng = random.Random(interval)
    readings = [("stuck", 3 * n, 5.0) for n in range(80)]
    readings += [("stuck for hours", 700 * n, 5.0) for n in range(40)]
    readings += [("climbing", n // 2, float(n)) for n in range(80)]
    readings += [("one second", 7, rng.random()) for _ in range(40)] + [
        ("one second", 7, 2.0)
    ]
    readings += [
        (
            rng.choice(["a", None]),
            rng.randrange(600),
            rng.choice([1.0] * 5 + [2.0, NAN, INF, -INF]),
        )
        for _ in range(300)
    ]
    readings_df = from_records(spark, readings, READING_SCHEMA)
    alerts_df = rising_alerts(readings_df, BY_EVENT_TIME, "temperature", interval)
    assert_rows(alerts_df, list(reference_rising_alerts(readings, interval)))
