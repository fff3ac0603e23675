"""Event-time windows and timers on a stream, driven by a per-row watermark.

Micro-batches must be in arrival order, or the job fails. Each function processes one micro-batch
and returns the results finalized in it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from emberline.functions.measures import Measure, build_merge_exprs, build_agg_exprs
from emberline.functions.times import AFTER_ALL_TIME, BEFORE_ALL_TIME
from emberline.operators.alerts import ALERT_TS, detect_timeouts
from emberline.operators.keyed_process import (
    KEY_STATE_SCHEMA,
    KeyedProcess,
    select_emitted,
    trace_process,
)
from emberline.operators.lateness import (
    filter_accepted,
    accumulate_firings,
    classify_arrivals,
    compute_firing_deltas,
)
from emberline.operators.ordering import Ordering
from emberline.operators.rising import RISE_STATE_SCHEMA, trace_rises
from emberline.operators.rolling import last_per_key
from emberline.operators.time_windows import WINDOW_END
from emberline.operators.watermarks import WATERMARK, compute_watermark_progress
from emberline.streaming.agenda import PendingRowBuffer
from emberline.streaming.keyed_state import KeyedState
from emberline.streaming.micro_batches import MicroBatch


@dataclass(frozen=True, eq=False)
class WatermarkedBatch:
    """A micro-batch with per-row watermarks in `rows`, and the `watermark` after its last row."""

    batch: MicroBatch
    rows: DataFrame
    time: str
    order: str
    watermark: int

    def punctual_rows(self) -> DataFrame:
        """Return the on-time rows: those not behind the watermark on arrival."""
        return self.rows.filter(
            col(WATERMARK).isNull() | (col(self.time) >= col(WATERMARK))
        )


def advance_watermark(
    batch: MicroBatch, time_col: str, order_col: str, delay: int
) -> WatermarkedBatch:
    batch.check_order(order_col)
    progress = compute_watermark_progress(
        batch.rows, time_col, order_col, delay, batch.recalled("latest_time")
    )
    watermark = BEFORE_ALL_TIME
    if batch.is_closing:
        watermark = AFTER_ALL_TIME
    elif progress.latest is not None:
        watermark = progress.latest - delay
        batch.remember("latest_time", progress.latest)
    return WatermarkedBatch(batch, progress.rows, time_col, order_col, watermark)


def emit_inactivity_alerts(
    timed: WatermarkedBatch, keys: Sequence[str], timeout: int
) -> DataFrame:
    """Return the keys and `alert_ts` of inactivity timeouts that the watermark has now passed.

    State holds only timestamps within the last `timeout`, so keys that stay idle are evicted.
    """
    batch = timed.batch
    times_df = batch.with_carried(
        "recent_times", timed.punctual_rows().select(*keys, timed.time)
    )
    is_pending = col(timed.time) >= timed.watermark - timeout
    batch.carry("recent_times", times_df.filter(is_pending).distinct())
    alerts_df = detect_timeouts(times_df, keys, timed.time, timeout)
    return alerts_df.filter(col(ALERT_TS) < timed.watermark).select(*keys, ALERT_TS)


def emit_rising_alerts(
    timed: WatermarkedBatch, keys: Sequence[str], value_col: str, interval: int
) -> DataFrame:
    """Return the keys and `alert_ts` of rising alerts whose timer the watermark has now passed."""
    is_due = coalesce(col(ALERT_TS) < timed.watermark, lit(False))

    def update_state(
        df: DataFrame, ordering: Ordering, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        trace_df = timed.batch.keep(
            trace_rises(df, ordering, value_col, interval, state_df)
        )
        return trace_df.filter(is_due).select(*keys, ALERT_TS), trace_df.filter(~is_due)

    return _process_with_timers(timed, keys, RISE_STATE_SCHEMA, ALERT_TS, update_state)


def emit_process_results(
    timed: WatermarkedBatch, keys: Sequence[str], process: KeyedProcess
) -> DataFrame:
    """Return the keys and output of a user-defined process for the rows and timers now due."""

    def update_state(
        df: DataFrame, ordering: Ordering, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        trace_df = timed.batch.keep(
            trace_process(df, ordering, process, state_df, timed.watermark)
        )
        return select_emitted(trace_df, keys), trace_df.filter("saved IS NOT NULL")

    return _process_with_timers(
        timed, keys, KEY_STATE_SCHEMA, "next_timer", update_state
    )


def _process_with_timers(
    timed: WatermarkedBatch,
    keys: Sequence[str],
    state_ddl: str,
    timer_col: str,
    update_fn: Callable[[DataFrame, Ordering, DataFrame], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Apply `update_fn` to ready rows and their keys' state, save the state and return results.

    Rows ahead of the watermark are buffered, since an earlier event may still arrive. A key is
    processed only if it has a ready row or the watermark has passed `timer_col` in its state.
    """
    batch = timed.batch
    on_time_df = timed.punctual_rows().drop(WATERMARK)
    row_buffer = PendingRowBuffer(
        batch, "waiting", on_time_df.schema, timed.time, timed.watermark
    )
    ready_df = on_time_df.filter(col(timed.time) <= timed.watermark).unionByName(
        row_buffer.due()
    )
    row_buffer.defer(on_time_df)

    key_fields = on_time_df.select(*keys).schema
    state_fields = StructType.fromDDL(state_ddl)
    timer_schema = StructType([*key_fields, state_fields[timer_col]])
    timers = PendingRowBuffer(
        batch, "timers", timer_schema, timer_col, timed.watermark - 1
    )
    state = KeyedState(batch, "keys", keys, StructType([*key_fields, *state_fields]))
    old_state_df = batch.keep(
        state.of(ready_df.select(*keys).unionByName(timers.due().drop(timer_col)))
    )

    ordering = Ordering(keys, [timed.time, timed.order], sample_by=[timed.order])
    results_df, new_state_df = update_fn(ready_df, ordering, old_state_df)
    if not batch.is_closing:
        state.update(new_state_df, replacing=old_state_df)
        timers.defer(new_state_df.select(*keys, timer_col))
    return results_df


def emit_window_aggregates(
    timed: WatermarkedBatch, keys: Sequence[str], window_size: int, **measures: Measure
) -> DataFrame:
    """Return the keys, `window_end` and measures over on-time rows for each window closing now.

    State holds one row per open window. Closed windows are evicted.
    """
    batch = timed.batch
    window_keys = [*keys, WINDOW_END]
    on_time_df = filter_accepted(classify_arrivals(timed.rows, timed.time, window_size))
    partials_df = batch.with_carried(
        "open_windows", on_time_df.groupBy(*window_keys).agg(*build_agg_exprs(measures))
    )
    windows_df = batch.keep(
        partials_df.groupBy(*window_keys).agg(*build_merge_exprs(measures))
    )
    is_closed = col(WINDOW_END) <= timed.watermark
    batch.carry("open_windows", windows_df.filter(~is_closed))
    return windows_df.filter(is_closed)


def emit_closed_window_rows(timed: WatermarkedBatch, window_size: int) -> DataFrame:
    """Return all on-time rows, with `window_end`, of the windows that close in this micro-batch.

    Any batch operator can then be applied to complete windows. Rows stay in state until their
    window closes, so prefer `emit_window_aggregates` for mergeable aggregates.
    """
    batch = timed.batch
    on_time_df = filter_accepted(classify_arrivals(timed.rows, timed.time, window_size))
    buffered_df = batch.with_carried(
        "open_windows", on_time_df.select(*batch.rows.columns, WINDOW_END)
    )
    is_closed = col(WINDOW_END) <= timed.watermark
    batch.carry("open_windows", buffered_df.filter(~is_closed))
    return buffered_df.filter(is_closed)


def emit_window_firings(
    timed: WatermarkedBatch,
    classified_df: DataFrame,
    keys: Sequence[str],
    lateness: int,
    **measures: Measure,
) -> DataFrame:
    """Return the window firings triggered in this micro-batch, given its classified rows.

    Each window's latest result stays in state until the window expires. The next batch uses it as
    the initial partial aggregate, which is emitted only by the batch in which the window closes.
    """
    batch = timed.batch
    window_end = col(WINDOW_END)
    late_order_col = f"late_{timed.order}"
    window_keys = [*keys, WINDOW_END]
    partials_df = compute_firing_deltas(classified_df, keys, timed.order, **measures)
    if (state_df := batch.carried("windows", partials_df.schema)) is not None:
        grouped = partials_df.unionByName(state_df).groupBy(
            *window_keys, late_order_col
        )
        partials_df = grouped.agg(
            F.sum("firing").alias("firing"), *build_merge_exprs(measures)
        )
    results_df = batch.keep(
        accumulate_firings(batch.keep(partials_df), keys, timed.order, **measures)
    )

    unexpired_df = results_df.filter(window_end > timed.watermark - lateness)
    latest_df = last_per_key(unexpired_df, window_keys, ["firing"])
    batch.carry(
        "windows", latest_df.withColumn(late_order_col, lit(None).cast("bigint"))
    )

    previous_watermark = batch.recalled("closed_through")
    batch.remember("closed_through", timed.watermark)
    closes_now = window_end <= timed.watermark
    if previous_watermark is not None:
        closes_now &= window_end > previous_watermark
    return results_df.filter(closes_now | col(late_order_col).isNotNull()).drop(
        late_order_col
    )
