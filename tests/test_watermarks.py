import random
import re
from itertools import accumulate

import pytest

from emberline.functions.measures import count
from emberline.operators import lateness
from emberline.operators.watermarks import compute_watermark_progress, with_watermark
from emberline.sources.literals import from_values, create_empty_df
from tests.helpers import assert_rows, get_plan_text

ARRIVAL_SEQUENCES = {
    "dense": list(range(600)),
    "whole range": [-(2**63) + n * (2**64 // 600) for n in range(599)] + [2**63 - 1],
    "crowded": [*range(599), 2**62],
}


def create_events(spark, sequence_numbers):
    rng = random.Random(3)
    event_times = [
        n - rng.choice([0, 0, 0, 1, 30]) for n in range(len(sequence_numbers))
    ]
    return event_times, spark.createDataFrame(
        list(zip(sequence_numbers, event_times)), "seq bigint, time bigint"
    )


@pytest.mark.parametrize("name", ARRIVAL_SEQUENCES)
def test_watermark_is_max_prior_event_time_minus_delay(spark, name):
    event_times, events_df = create_events(spark, ARRIVAL_SEQUENCES[name])
    watermarks = [None, *(max_time - 2 for max_time in accumulate(event_times, max))]
    watermarked_df = with_watermark(events_df, "time", "seq", 2)
    assert_rows(
        watermarked_df, list(zip(ARRIVAL_SEQUENCES[name], event_times, watermarks))
    )
    assert ("Window" in get_plan_text(watermarked_df)) == (name == "crowded")


@pytest.mark.parametrize("limit", [10, 420, 10_000])
def test_watermark_progress_is_independent_of_broadcast_limit(
    spark, tiny_segments, limit
):
    event_times, events_df = create_events(spark, ARRIVAL_SEQUENCES["dense"])
    progress = compute_watermark_progress(
        events_df, "time", "seq", 0, latest=100, max_broadcast_steps=limit
    )
    assert_rows(
        progress.rows,
        list(zip(range(600), event_times, accumulate([100, *event_times], max))),
    )
    assert progress.latest == max(event_times)
    # A limit of 420 is below the distinct event time count but covers all watermark advances.
    assert len(set(event_times)) > 420 >= len(set(accumulate(event_times, max)))
    broadcast_hint = re.search(
        "Join .*_bucket.*strategy=broadcast", get_plan_text(progress.rows, "cost")
    )
    assert bool(broadcast_hint) == (limit != 10)


def test_empty_input_does_not_advance_watermark(spark):
    empty_df = create_empty_df(spark, "seq bigint, time bigint")
    progress = compute_watermark_progress(empty_df, "time", "seq", 1, latest=5)
    assert progress.rows.isEmpty() and progress.latest == 5


def classified_df(spark):
    watermarked_df = with_watermark(
        from_values(spark, [5, 16, 6, 76, 7], "bigint"), "value", "seq", 1
    )
    return lateness.classify_arrivals(watermarked_df, "value", 15, 60)


def test_classifies_rows_as_on_time_late_or_too_late(spark):
    statuses = [row.arrival for row in classified_df(spark).orderBy("seq").collect()]
    assert statuses == ["on_time", "on_time", "late", "on_time", "too_late"]


def test_window_fires_on_close_and_for_each_late_row(spark):
    firings_df = lateness.window_firings(classified_df(spark), [], "seq", n=count())
    assert_rows(firings_df, [(15, 0, 1), (15, 1, 2), (30, 0, 1), (90, 0, 1)])
