"""Exact per-key order statistics for groups of any size.

Values are ranked by a scan, so a hot key is sorted in segments and never held in memory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, when

from emberline.functions.measures import count, max_measure, sum_measure
from emberline.operators.lookup import join_lookup
from emberline.operators.ordering import (
    Ordering,
    cumulative_exclusive,
    reverse_cumulative,
    overall,
    lag_field,
    cumulative,
)
from emberline.operators.rolling import last_per_key


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Return the count `n` and `median` per key, averaging the two middle values for even `n`."""
    middle_rows = _filter_by_rank(
        df, keys, value_col, tie_break, lambda rank, n: (2 * rank - n).between(0, 2)
    )
    lower, upper = F.min(value_col), F.max(value_col)
    median = when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
    return middle_rows.groupBy(*keys).agg(F.max("n").alias("n"), median.alias("median"))


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_break: str, percentile: int
) -> DataFrame:
    """Return the exact `percentile` (1 to 100) per key, using the nearest-rank method."""
    if not 1 <= percentile <= 100:
        raise ValueError("the percentile must be from 1 to 100")

    def is_nearest_rank(rank: Column, n: Column) -> Column:
        return (100 * rank - percentile * n).between(0, 99)

    return _filter_by_rank(df, keys, value_col, tie_break, is_nearest_rank).select(
        *keys, value_col
    )


def _filter_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    tie_break: str,
    predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    by_value = Ordering(keys, [value_col, tie_break], sample_by=[tie_break])
    ranked = by_value.scan(
        df.select(*keys, value_col, tie_break),
        _rank=cumulative(count()),
        n=overall(count()),
    )
    return ranked.filter(predicate(col("_rank"), col("n")))


def compute_stable_thresholds(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_break: str
) -> DataFrame:
    """Compute a `threshold` per key that is the midpoint of the low and high class means.

    Iteratively moving the threshold to that midpoint would converge, but costs one pass per
    iteration. Cumulative sums give both means for every candidate split in a single pass. Among
    the stable splits, the one with the best separation (Otsu's criterion) is chosen. Keys with
    only one distinct value are omitted.
    """
    cumulative_stats = Ordering(
        keys, [value_col, tie_break], sample_by=[tie_break]
    ).scan(
        df.select(*keys, value_col, tie_break),
        _below=cumulative_exclusive(max_measure(value_col)),
        _n_low=cumulative_exclusive(count()),
        _low_sum=cumulative_exclusive(sum_measure(value_col)),
        n_high=reverse_cumulative(count()),
        _high_sum=reverse_cumulative(sum_measure(value_col)),
    )
    low_max = col("_below")
    n_low = col("_n_low")
    n_high = col("n_high")
    low_mean = col("_low_sum") / n_low
    high_mean = col("_high_sum") / n_high
    midpoint = low_mean / 2 + high_mean / 2
    is_stable = (low_max <= midpoint) & (midpoint < col(value_col))
    splits = cumulative_stats.filter(low_max < col(value_col)).select(
        *keys,
        (n_low + n_high).alias("n"),
        # Floating-point rounding can push the midpoint out of range for nearly equal values.
        when(is_stable, midpoint).otherwise(low_max).alias("threshold"),
        n_high,
        low_mean.alias("low_mean"),
        high_mean.alias("high_mean"),
        is_stable.alias("_is_stable"),
        (sqrt(n_low) * sqrt(n_high) * (high_mean - low_mean)).alias("_separation"),
    )
    ranking_cols = ["_is_stable", "_separation"]
    return last_per_key(splits, keys, [*ranking_cols, "threshold"]).drop(*ranking_cols)


def split_train_test_deltas(
    df: DataFrame,
    ordering: Ordering,
    value_col: str,
    training_percent: int,
    min_training_rows: int,
) -> DataFrame:
    """Compute absolute deltas between consecutive values (`step`) and split them for training.

    Each key's first `training_percent` percent of deltas are marked `is_training`. Keys with fewer
    than `min_training_rows` training deltas are dropped.
    """
    numbered = ordering.scan(
        df, _before=lag_field(value_col), _nth=cumulative(count()), _n=overall(count())
    )
    scaled_cutoff = (col("_n") - 1) * training_percent
    return numbered.filter(
        (col("_nth") > 1) & (scaled_cutoff >= 100 * min_training_rows)
    ).select(
        *ordering.order,
        *ordering.keys,
        F.abs(col(value_col) - col("_before")).alias("step"),
        (100 * (col("_nth") - 1) <= scaled_cutoff).alias("is_training"),
    )


def fit_jump_limits(
    deltas: DataFrame, ordering: Ordering, percentile: int
) -> DataFrame:
    """Fit each key's `jump_limit` as a percentile of its training deltas."""
    limits = compute_percentiles(
        deltas.filter("is_training"),
        ordering.keys,
        "step",
        ordering.order[-1],
        percentile,
    )
    return limits.withColumnRenamed("step", "jump_limit")


def flag_jumps(deltas: DataFrame, limits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the test deltas, with `flagged` set where they exceed their key's limit."""
    test_deltas = deltas.filter(~col("is_training")).drop("is_training")
    flagged = (col("step") > col("jump_limit")).alias("flagged")
    return join_lookup(test_deltas, limits, keys).select(
        *test_deltas.columns, "jump_limit", flagged
    )
