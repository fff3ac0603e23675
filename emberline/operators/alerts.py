"""Alerts that compare consecutive rows. See `rising` for the rising-value alert."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct

from emberline.functions.measures import Measure, build_agg_exprs, max_measure
from emberline.functions.numbers import differs_by, exceeds
from emberline.functions.times import window_start
from emberline.operators.ordering import Ordering, lag_field
from emberline.operators.routing import add_tags
from emberline.operators.timeline import with_next_time

ALERT_TS = "alert_ts"


def detect_jumps(
    df: DataFrame, ordering: Ordering, value_col: str, threshold: float
) -> DataFrame:
    """Return rows whose value differs from the key's `previous` value by at least `threshold`."""
    with_previous = ordering.scan(df, previous=lag_field(value_col))
    return with_previous.filter(differs_by(value_col, "previous", threshold))


def detect_timeouts(
    df: DataFrame, keys: Sequence[str], time_col: str, timeout: int, **measures: Measure
) -> DataFrame:
    """Return one row for each gap in which a key has no events for more than `timeout`.

    The output has the keys, the missed deadline as `alert_ts`, and `next_ts`, the key's next event
    time (null after its last event). Only the latest event in a tumbling window of length `timeout`
    can start a gap, so rows are pre-aggregated by window before the shuffle. The measures are
    computed over the window in which the gap starts.
    """
    windows = df.groupBy(*keys, window_start(time_col, timeout).alias("_step")).agg(
        F.min(time_col).alias("_first"),
        (F.max(time_col) + timeout).alias(ALERT_TS),
        *build_agg_exprs(measures)
    )
    next_ts = col("next_ts")
    return (
        with_next_time(windows, keys, "_first", step=timeout, name="next_ts")
        .filter(next_ts.isNull() | (next_ts > col(ALERT_TS)))
        .select(*keys, ALERT_TS, next_ts, *measures)
    )


def combined_alerts(
    readings: DataFrame, high_threshold: float, jump_threshold: float, timeout: int
) -> DataFrame:
    """Return all alerts for the readings, with columns `kind`, `seq`, `id` and `alert_ts`.

    `high` marks a reading that crosses above `high_threshold`, `jump` a change of at least
    `jump_threshold` degrees, and `silent` the last reading before a gap of over `timeout` seconds.
    """
    with_previous = Ordering(["id"], ["seq"]).scan(
        readings, previous=lag_field("temperature")
    )
    was_high = coalesce(exceeds("previous", high_threshold), lit(False))
    conditions = {
        "high": exceeds("temperature", high_threshold) & ~was_high,
        "jump": differs_by("temperature", "previous", jump_threshold),
    }
    value_alerts = add_tags(with_previous, conditions).select(
        explode("tags").alias("kind"), "seq", "id", col("ts").alias(ALERT_TS)
    )
    timeouts = detect_timeouts(
        readings, ["id"], "ts", timeout, last=max_measure(struct("ts", "seq"))
    )
    timeout_alerts = timeouts.select(
        lit("silent").alias("kind"), "last.seq", "id", ALERT_TS
    )
    return value_alerts.unionByName(timeout_alerts)
