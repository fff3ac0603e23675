"""Shared sensor definitions: orderings, thresholds, window durations and output messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, format_string, lit, struct, when

from emberline.functions.measures import Measure, count, min_measure, sum_measure
from emberline.functions.numbers import exceeds
from emberline.operators.ordering import Ordering
from emberline.operators.routing import add_tags

BY_ARRIVAL = Ordering(keys=["id"], order=["seq"])
BY_EVENT_TIME = Ordering(keys=["id"], order=["ts", "seq"], sample_by=["seq"])
BY_SHARD = Ordering(keys=["shard"], order=["seq"])

# Temperature thresholds, in degrees.
HIGH_TEMPERATURE = 30.0
JUMP_THRESHOLD = 10.0

# Durations, in seconds.
WINDOW_SECONDS = 15
WATERMARK_DELAY = 1
ALLOWED_LATENESS = 60
SESSION_GAP = 1
ALERT_INTERVAL = 10

# Downstream consumers depend on these strings.
WATCHED_PREFIX = "sensor_1"
HIGH_STATUS = "warning message!"
LOW_STATUS = "normal"
LOW_ROUTE = "lowTemp"
RISING_MESSAGE = "sensor%s temperature %d increase."


def is_high(threshold: float = HIGH_TEMPERATURE) -> Column:
    """Check whether the temperature is strictly above the threshold. NaN counts as low."""
    return exceeds("temperature", threshold)


def temperature_band(threshold: float = HIGH_TEMPERATURE) -> Column:
    return when(is_high(threshold), "high").otherwise("low")


def split_high_low(
    readings_df: DataFrame, threshold: float = HIGH_TEMPERATURE, **extra_tags: Column
) -> DataFrame:
    """Tag each reading `high` or `low`. Use `filter_by_tags` to select either or both."""
    return add_tags(
        readings_df,
        {"high": is_high(threshold), "low": ~is_high(threshold), **extra_tags},
    )


def build_status_feed(tagged_df: DataFrame) -> DataFrame:
    """Assign a warning status to high readings and normal to the rest, dropping timestamps."""
    status = when(array_contains("tags", "high"), HIGH_STATUS).otherwise(LOW_STATUS)
    return tagged_df.select("seq", "id", "temperature", status.alias("status"))


def with_rising_message(alerts_df: DataFrame, interval: int) -> DataFrame:
    return alerts_df.withColumn(
        "message", format_string(RISING_MESSAGE, "id", lit(interval))
    )


def temperature_sum_measures() -> dict[str, Measure]:
    """Return measures for the row count, temperature sum and first arrival's `seq` and `ts`."""
    return {
        "n": count(),
        "total": sum_measure("temperature"),
        "first": min_measure(struct("seq", "ts")),
    }


def with_first_ts(sums_df: DataFrame) -> DataFrame:
    """Replace the `first` struct from `temperature_sum_measures` with its timestamp, `first_ts`."""
    return sums_df.withColumn("first_ts", col("first.ts")).drop("first")
