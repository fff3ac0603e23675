"""Tumbling and sliding windows over an integer time column.

Windows are epoch-aligned and identified by `window_end`, their exclusive upper bound. Empty windows
are not emitted. Pass the sensor timestamp for event time, or the collector's for ingestion time.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from emberline.functions.columns import ColumnOrName
from emberline.functions.measures import Measure, build_merge_exprs, build_agg_exprs
from emberline.functions.times import window_end, window_start
from emberline.operators.rolling import first_per_key, last_per_key
from emberline.operators.timeline import SLAB, SLAB_STEPS, with_next_time

WINDOW_END = "window_end"


def with_window(df: DataFrame, time: ColumnOrName, size: int) -> DataFrame:
    return df.withColumn(WINDOW_END, window_end(time, size))


def group_by_tumbling_window(
    df: DataFrame, keys: Sequence[str], time: ColumnOrName, size: int
) -> GroupedData:
    """Group rows by key and tumbling window, or by window only if `keys` is empty."""
    return with_window(df, time, size).groupBy(*keys, WINDOW_END)


def first_per_window(
    df: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    size: int,
    order: Sequence[str],
) -> DataFrame:
    """Return the first row by `order` for each key and window, keeping all columns."""
    return first_per_key(with_window(df, time, size), [*keys, WINDOW_END], order)


def roll_up_windows(
    windows: DataFrame, keys: Sequence[str], size: int, **measures: Measure
) -> DataFrame:
    """Merge tumbling window aggregates into windows of `size`, a multiple of the input size."""
    return group_by_tumbling_window(windows, keys, col(WINDOW_END) - 1, size).agg(
        *build_merge_exprs(measures)
    )


def top_n_per_window(windows: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top `n` rows of each window, with their 1-based rank in `place`.

    Spark applies the limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(WINDOW_END).orderBy(*order_by))
    return windows.withColumn("place", rank).filter(col("place") <= n)


def aggregate_sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    time: ColumnOrName,
    size: int,
    slide: int,
    **measures: Measure,
) -> DataFrame:
    """Aggregate measures per key over windows of `size` that start at every multiple of `slide`.

    Rows are pre-aggregated into non-overlapping panes to avoid replicating them per window. An
    aggregate changes only when a pane enters or leaves the window, so it is computed at those
    change points and expanded to the windows in between after the last shuffle.
    """
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be at least 1")
    pane_size = math.gcd(size, slide)
    slab_size = max(pane_size * SLAB_STEPS, size)
    panes = group_by_tumbling_window(df, keys, time, pane_size).agg(
        *build_agg_exprs(measures)
    )

    change_time = col("_at")
    slab_window = Window.partitionBy(*keys, SLAB).orderBy(change_time)
    sliding_frame = slab_window.rangeBetween(1 - size, 0)
    first_end = window_end(greatest(change_time, SLAB) - size - 1, slide) + size
    last_end = coalesce(lead(change_time).over(slab_window), col(SLAB) + slab_size) - 1
    intervals = _build_pane_deltas(panes, keys, size, slab_size, list(measures)).select(
        *keys,
        first_end.alias("_first"),
        last_end.alias("_last"),
        F.max("_enters").over(sliding_frame).alias("_is_filled"),
        *[
            measure.reduce(name).over(sliding_frame).alias(name)
            for name, measure in measures.items()
        ],
    )
    window_ends = sequence("_first", "_last", lit(slide))
    return intervals.filter(col("_is_filled") & (col("_first") <= col("_last"))).select(
        *keys, explode(window_ends).alias(WINDOW_END), *measures
    )


def _build_pane_deltas(
    panes: DataFrame,
    keys: Sequence[str],
    size: int,
    slab_size: int,
    value_cols: list[str],
) -> DataFrame:
    """Emit entry and exit rows per pane, with the window end of each change in `_at`.

    A pane whose windows span two slabs (time buckets) appears in both. Only entry rows
    (`_enters`) have the value columns populated.
    """
    entry_time = col(WINDOW_END)
    exit_time = col(WINDOW_END) + size
    slab_starts = sequence(
        window_start(entry_time, slab_size),
        window_start(exit_time - 1, slab_size),
        lit(slab_size),
    )
    partitioned = panes.withColumn(SLAB, explode(slab_starts)).repartition(*keys, SLAB)
    change_points = partitioned.withColumn("_at", explode(array(entry_time, exit_time)))
    is_entry = col("_at") == entry_time
    return change_points.filter(col("_at") < col(SLAB) + slab_size).select(
        *keys,
        SLAB,
        "_at",
        is_entry.alias("_enters"),
        *[when(is_entry, col(name)).alias(name) for name in value_cols],
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], time: str, size: int, carry: int, tie_break: str
) -> DataFrame:
    """Resample to the latest row per key and window, forward-filling empty windows.

    Each row fills at most `carry` subsequent windows. Filled rows are marked `carried`.
    """
    latest = last_per_key(
        with_window(df, time, size), [*keys, WINDOW_END], [time, tie_break]
    )
    current_end = col(WINDOW_END)
    last_end = least(current_end + carry * size, col("_next_end") - size)
    return (
        with_next_time(latest, keys, WINDOW_END, step=size, name="_next_end")
        .select(
            *df.columns,
            posexplode(sequence(current_end, last_end, lit(size))).alias(
                "_age", WINDOW_END
            ),
        )
        .select(*df.columns, WINDOW_END, (col("_age") > 0).alias("carried"))
    )
