"""Epoch arithmetic. Timestamps are integers in a consistent unit, independent of time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, timestamp_millis, timestamp_seconds, when

from emberline.functions.columns import ColumnOrName, as_column

# Values of up to 10 digits are treated as epoch seconds, and 11 to 13 digits as milliseconds.
MAX_EPOCH_SECONDS = 9_999_999_999
MAX_EPOCH_MILLIS = 9_999_999_999_999
MILLIS = 1_000
MICROS = 1_000_000
# Sentinels outside any real timestamp range, with headroom to avoid overflow in additions.
BEFORE_ALL_TIME, AFTER_ALL_TIME = -(2**62), 2**62


def is_epoch_seconds(ts: ColumnOrName) -> Column:
    return as_column(ts).between(0, MAX_EPOCH_SECONDS)


def is_epoch_millis(ts: ColumnOrName) -> Column:
    return as_column(ts).between(MAX_EPOCH_SECONDS + 1, MAX_EPOCH_MILLIS)


def epoch_unit(ts: ColumnOrName) -> Column:
    """Infer a timestamp's unit from its magnitude: `s`, `ms` or `invalid`."""
    return (
        when(is_epoch_seconds(ts), "s")
        .when(is_epoch_millis(ts), "ms")
        .otherwise("invalid")
    )


def event_time(ts: ColumnOrName) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp, or null if invalid."""
    return when(is_epoch_seconds(ts), timestamp_seconds(ts)).when(
        is_epoch_millis(ts), timestamp_millis(ts)
    )


def window_start(ts: ColumnOrName, size: int) -> Column:
    """Round `ts` down to a multiple of `size`."""
    if size < 1:
        raise ValueError("a window size must be at least 1")
    ts = as_column(ts).cast("bigint")
    return ts - pmod(ts, lit(size))


def window_end(ts: ColumnOrName, size: int) -> Column:
    """Return the exclusive end of the epoch-aligned window containing `ts`."""
    return window_start(ts, size) + size
