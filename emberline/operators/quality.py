"""Data quality checks and deduplication for sensor readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, unix_micros, when

from emberline.functions.measures import (
    count,
    build_merge_exprs,
    build_agg_exprs,
    max_measure,
)
from emberline.functions.numbers import is_finite
from emberline.functions.times import MICROS, is_epoch_seconds
from emberline.operators.ordering import Ordering, cumulative_exclusive, lag_field
from emberline.operators.routing import union_all

# The deduplication key. Grouping treats NaN as equal to NaN, and -0.0 as equal to 0.0.
READING_COLUMNS = ("id", "ts", "temperature")


def build_health_report(readings: DataFrame) -> DataFrame:
    """Return each sensor's row count `n` and failure count per check. A row may fail several.

    `repeats` counts complete rows that duplicate an earlier one, and `out_of_order` counts rows
    with a valid timestamp below that of an earlier arrival from the same sensor.
    """
    ts = col("ts")
    temperature = col("temperature")
    valid_ts = when(is_epoch_seconds(ts), ts)
    is_complete = ts.isNotNull() & temperature.isNotNull()
    counts = {
        "n": count(),
        "incomplete": count(~is_complete),
        "non_finite": count(~is_finite(temperature)),
        "bad_ts": count(~is_epoch_seconds(ts)),
        "repeats": count(is_complete),
        "out_of_order": count(valid_ts < col("_latest")),
    }
    with_id_df = readings.filter(col("id").isNotNull())
    return (
        Ordering(["id"], ["seq"])
        .scan(with_id_df, _latest=cumulative_exclusive(max_measure(valid_ts)))
        .groupBy(*READING_COLUMNS)
        .agg(*build_agg_exprs(counts))
        .withColumn("repeats", greatest(col("repeats") - 1, lit(0)))
        .groupBy("id")
        .agg(*build_merge_exprs(counts))
    )


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union and deduplicate feeds, adding each reading's count per feed as `n_<name>`."""
    tagged_feeds = [
        feed.select(*READING_COLUMNS, lit(index).alias("_feed"))
        for index, feed in enumerate(feeds.values())
    ]
    counts = {
        f"n_{name}": count(col("_feed") == index) for index, name in enumerate(feeds)
    }
    return (
        union_all(*tagged_feeds).groupBy(*READING_COLUMNS).agg(*build_agg_exprs(counts))
    )


def drop_resends(readings: DataFrame, within_seconds: int) -> DataFrame:
    """Drop duplicate readings that arrive at most `within_seconds` after the previous occurrence.

    A dropped reading still counts as the previous occurrence, so duplicates from a stuck sensor
    stay suppressed.
    """
    ingest_ts = unix_micros("ingest_time")
    lagged_df = Ordering(READING_COLUMNS, ["seq"], sample_by=["seq"]).scan(
        readings, _seen=lag_field(ingest_ts)
    )
    last_seen = col("_seen")
    return lagged_df.filter(
        last_seen.isNull() | (ingest_ts - last_seen > within_seconds * MICROS)
    ).drop("_seen")
