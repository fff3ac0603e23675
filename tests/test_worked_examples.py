"""Test named queries against hand-calculated results on small synthetic datasets."""

from datetime import UTC, datetime

import pytest

from emberline.plans.catalog import named_queries
from emberline.schemas import TABLES
from tests.helpers import NAN, assert_rows, write_stream_input


def utc_timestamp(epoch_seconds: int) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


TABLE_ROWS = {
    "sensor_readings": [
        (1, "a", 10, 20.0, utc_timestamp(1)),
        (2, "b", 16, 31.0, utc_timestamp(2)),
        (3, "a", 14, 35.0, utc_timestamp(3)),
        (4, "b", 80, 25.0, utc_timestamp(4)),
        (5, "a", 14, 35.0, utc_timestamp(5)),
        (6, "a", -1, NAN, utc_timestamp(6)),
        (7, "b", None, 1.0, utc_timestamp(7)),
        (8, None, 20, 1.0, utc_timestamp(8)),
    ],
    "sensor_lines": [
        (1, "f", "a,1,21.50"),
        (2, "f", "bad"),
        (5, "f", "a,1,2.15e1"),
        (6, "f", "b,2,3"),
    ],
    "sensor_messages": [
        (3, "sensor", 0, utc_timestamp(9), None, "a,1,21.5"),
        (3, "sensor", 0, utc_timestamp(9), None, "a,1,21.5"),
        (7, "sensor", 0, utc_timestamp(8), None, "c,1,40"),
        (1, "sensor", 0, utc_timestamp(1), None, None),
        (1, "other", 0, utc_timestamp(1), None, "d,1,1"),
    ],
    "group_offsets": [
        ("g", "sensor", 0, 2),
        ("g", "sensor", 1, 0),
        ("g", "other", 0, 2),
    ],
    "text_lines": [
        (1, "f e  d c b a f", utc_timestamp(0)),
        (2, None, utc_timestamp(1)),
        (3, "e f", utc_timestamp(59)),
        (4, "z", utc_timestamp(60)),
    ],
    "sensor_temp": [("a", 5.0), ("a", 7.0), ("a", None)],
}
SHARD_COUNTS = [(1, 1, 1), (5, 1, 2), (6, 2, 1)]
EXPECTED_RESULTS = {
    "sensor_health_report": [("a", 4, 0, 1, 1, 1, 0), ("b", 3, 1, 0, 0, 0, 0)],
    "topic_consumer_lag": [
        ("g", "sensor", 0, 8, 2, 8_000_000),
        ("g", "sensor", 1, None, 0, None),
        ("g", "other", 0, 2, 0, None),
    ],
    "upsert_change_log": [
        (1, "a", 20.0, "update", 7.0, 3),
        (2, "b", 31.0, "insert", None, 4),
        (3, "a", 35.0, "update", 20.0, 5),
        (4, "b", 25.0, "update", 31.0, None),
        (5, "a", 35.0, "update", 35.0, 6),
        (6, "a", NAN, "update", 35.0, None),
    ],
    "merged_feeds_dedup": [
        ("a", 1, 21.5, 2, 1),
        ("b", 2, 3.0, 1, 0),
        ("c", 1, 40.0, 0, 1),
    ],
    "alert_feed": [
        ("high", 2, "b", 16),
        ("high", 3, "a", 14),
        ("jump", 3, "a", 14),
        ("silent", 2, "b", 26),
        ("silent", 4, "b", 90),
        ("silent", 5, "a", 24),
    ],
    "watermark_delay_tuning": [
        (0, 3, 1, 1),
        (1, 3, 1, 1),
        (2, 4, 0, 1),
        (5, 4, 0, 1),
        (15, 4, 1, 0),
        (60, 4, 1, 0),
        (300, 5, 0, 0),
    ],
    "watermark_ascending": [(3, "a", 14, 15_999, 2), (5, "a", 14, 79_999, 66)],
    "window_rollup_levels": [
        *[(size, "a", size, 3, 20.0, 35.0, 30.0) for size in (15, 60, 3600)],
        (15, "b", 30, 1, 31.0, 31.0, 31.0),
        (15, "b", 90, 1, 25.0, 25.0, 25.0),
        (60, "b", 60, 1, 31.0, 31.0, 31.0),
        (60, "b", 120, 1, 25.0, 25.0, 25.0),
        (3600, "b", 3600, 2, 25.0, 31.0, 28.0),
    ],
    "window_all": [
        (15, 3, 1, 20.0, 35.0, 30.0),
        (30, 1, 1, *[31.0] * 3),
        (90, 1, 1, *[25.0] * 3),
    ],
    "hottest_sensors_per_window": [
        (15, 1, "a", 35.0),
        (30, 1, "b", 31.0),
        (90, 1, "b", 25.0),
    ],
    "top_words_per_window": [
        (60, 1, "f", 3),
        (60, 2, "e", 2),
        (60, 3, "a", 1),
        (60, 4, "b", 1),
        (60, 5, "c", 1),
        (120, 1, "z", 1),
    ],
    "single_file_summary": [("a", 2, 1), ("b", 1, 1)],
    "keyed_map": [
        ("a", "high", 5, 35.0),
        ("a", "low", 6, NAN),
        ("b", "high", 2, 31.0),
        ("b", "low", 4, 25.0),
    ],
    "union_streams": [
        *[(*reading[:4], "typed") for reading in TABLE_ROWS["sensor_readings"][:6]],
        (1, "a", 1, 21.5, "file"),
        (5, "a", 1, 21.5, "file"),
        (6, "b", 2, 3.0, "file"),
    ],
    "connect_co_map": [
        ("typed", "a", "low", 1_000_000),
        ("typed", "b", "high", 2_000_000),
        ("typed", "a", "high", 3_000_000),
        ("typed", "b", "low", 4_000_000),
        ("typed", "a", "high", 5_000_000),
        ("typed", "a", "low", 6_000_000),
        ("topic", "a", "low", 9_000_000),
        ("topic", "c", "high", 8_000_000),
    ],
    "shard_running_count": SHARD_COUNTS,
    "stream_shard_running_count": SHARD_COUNTS,
}


def run(spark, data_dir, name, **table_overrides):
    for table, rows in (TABLE_ROWS | table_overrides).items():
        write_stream_input(data_dir / f"{table}.parquet", rows, TABLES[table])
    return named_queries()[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, tmp_path, name):
    assert_rows(run(spark, tmp_path, name), EXPECTED_RESULTS[name])


def test_ranks_top_three_sensors_and_breaks_ties_by_id(spark, tmp_path):
    peaks = [("d", 5.0), ("c", 5.0), ("b", 5.0), ("e", 1.0), ("e", 9.0)]
    readings = [
        (seq, sensor_id, 0, value, utc_timestamp(0))
        for seq, (sensor_id, value) in enumerate(peaks)
    ]
    result_df = run(
        spark, tmp_path, "hottest_sensors_per_window", sensor_readings=readings
    )
    assert_rows(result_df, [(15, 1, "e", 9.0), (15, 2, "b", 5.0), (15, 3, "c", 5.0)])


def test_flags_only_deltas_above_learned_threshold(spark, tmp_path):
    # Train on nineteen deltas of 1 and one of 2, then evaluate the remaining five.
    values = [*range(20), 21, 22, 24, 27, 27, 17]
    readings = [
        (seq, "a", 0, float(value), utc_timestamp(0))
        for seq, value in enumerate(values)
    ]
    result_df = run(spark, tmp_path, "learned_jump_limits", sensor_readings=readings)
    deltas = enumerate([1.0, 2.0, 3.0, 0.0, 10.0], start=21)
    assert_rows(result_df, [(seq, "a", delta, 2.0, delta > 2) for seq, delta in deltas])
