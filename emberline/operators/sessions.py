"""Sessionization: group each key's rows into runs where consecutive rows are at most a gap apart.

A session spans from `session_start`, its first timestamp, to `session_end`, its last timestamp plus
the gap. Sessions that overlap or touch are merged. Spark's built-in `session_window` sends all rows
of a key to one task; this module does so only for keys that sampling shows are not hot.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, sequence, when

from emberline.functions.columns import ColumnOrName, as_column
from emberline.functions.measures import Measure, count, build_merge_exprs
from emberline.functions.times import window_start
from emberline.operators.ordering import Ordering, cumulative
from emberline.operators.segments import LoadEstimate, estimate_load
from emberline.operators.timeline import SLAB, SLAB_STEPS

START, END = "session_start", "session_end"

Measures = Mapping[str, Measure]


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    gap: int,
    **measures: Measure
) -> DataFrame:
    """Return one row per session with its keys, bounds and measures."""
    return merge_sessions(
        _to_single_row_sessions(df, keys, time_col, gap, measures),
        keys,
        gap,
        **measures
    )


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap: int, **measures: Measure
) -> DataFrame:
    """Merge partial sessions from different parts of the input, such as old and new rows."""
    return _merge_sessions_per_key(
        sessions_df, keys, gap, measures, estimate_load(sessions_df, keys)
    )


def find_episodes(
    df: DataFrame, ordering: Ordering, condition: Column, gap: int, **measures: Measure
) -> DataFrame:
    """Sessionize consecutive rows that meet `condition`; any other row ends the episode.

    The first order column of `ordering` is the timestamp.
    """
    is_match = coalesce(condition, lit(False))
    load = ordering.load(df)
    # Gaps and islands: matching rows with the same running count of non-matches are consecutive.
    labeled_df = ordering.scan_load(
        df, load, _interruptions=cumulative(count(~is_match))
    )
    run_keys = [*ordering.keys, "_interruptions"]
    sessions_df = _to_single_row_sessions(
        labeled_df.filter(is_match), run_keys, ordering.order[0], gap, measures
    )
    return _merge_sessions_per_key(sessions_df, run_keys, gap, measures, load).drop(
        "_interruptions"
    )


def _to_single_row_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: ColumnOrName,
    gap: int,
    measures: Measures,
) -> DataFrame:
    """Convert each row with a non-null timestamp into its own session."""
    if gap < 1:
        raise ValueError("the gap must be at least 1")
    time_col = as_column(time_col).cast("bigint")
    measure_cols = [measure.value.alias(name) for name, measure in measures.items()]
    valid_df = df.filter(time_col.isNotNull())
    return valid_df.select(
        *keys, time_col.alias(START), (time_col + gap).alias(END), *measure_cols
    )


def _merge_sessions_per_key(
    sessions_df: DataFrame,
    keys: Sequence[str],
    gap: int,
    measures: Measures,
    load: LoadEstimate,
) -> DataFrame:
    if load.is_hot is None:
        return _merge_overlapping_sessions(
            load.spread(sessions_df, keys), keys, measures
        )
    merged_hot_df = _merge_sessions_in_stages(
        sessions_df.filter(load.is_hot), keys, gap, measures
    )
    non_hot_df = load.spread(sessions_df.filter(~load.is_hot), keys)
    return _merge_overlapping_sessions(non_hot_df, keys, measures).unionByName(
        merged_hot_df
    )


def _merge_sessions_in_stages(
    sessions_df: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Merge within gap-sized buckets, then within slabs (ranges of buckets), then across slabs.

    Sessions that start in the same bucket always overlap, so that stage is a plain aggregation.
    """
    bucketed_df = sessions_df.groupBy(
        *keys, window_start(START, gap).alias("_step")
    ).agg(
        F.min(START).alias(START), F.max(END).alias(END), *build_merge_exprs(measures)
    )
    slab_size = gap * SLAB_STEPS
    first_slab = window_start(START, slab_size)
    last_slab = window_start(END, slab_size)
    spanned_slabs = posexplode(sequence(first_slab, last_slab, lit(slab_size)))
    # Replicate each session into every slab it spans, but count its measures only in the first.
    exploded_df = bucketed_df.select(
        "*", spanned_slabs.alias("_piece", SLAB)
    ).withColumns({name: when(col("_piece") == 0, col(name)) for name in measures})
    per_slab_df = _merge_overlapping_sessions(exploded_df, [*keys, SLAB], measures)
    # Sessions that cross a slab boundary, at most two per slab, are grouped under a null slab.
    regrouped_df = per_slab_df.withColumn(
        SLAB, when(first_slab == last_slab, col(SLAB))
    )
    return _merge_overlapping_sessions(regrouped_df, [*keys, SLAB], measures).drop(SLAB)


def _merge_overlapping_sessions(
    sessions_df: DataFrame, group: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge sessions within `group`; a new one begins when its start is after all earlier ends."""
    window = Window.partitionBy(*group).orderBy(START)
    prev_max_end = F.max(END).over(window.rangeBetween(Window.unboundedPreceding, -1))
    is_new_session = coalesce(col(START) > prev_max_end, lit(True))
    return (
        sessions_df.withColumn("_opening", when(is_new_session, col(START)))
        .withColumn(START, F.max("_opening").over(window))
        .groupBy(*group, START)
        .agg(F.max(END).alias(END), *build_merge_exprs(measures))
    )
