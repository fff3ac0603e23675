"""Backfill stored window sums with rows that arrived after their window expired."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from emberline.operators.time_windows import WINDOW_END


def accepted_sums(
    accepted_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the initial `n`, `total` and `backfilled` values per key and window.

    `accepted_total` preserves the original sum as the baseline for every subsequent backfill.
    """
    return accepted_df.groupBy(*keys, WINDOW_END).agg(
        count("*").alias("n"),
        lit(0).cast("bigint").alias("backfilled"),
        F.sum(value_col).alias("total"),
        F.sum(value_col).alias("accepted_total"),
    )


def backfill(
    target_df: DataFrame, too_late_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Upsert the late-data side output into the window sums in `target_df`.

    `too_late_df` must be the complete side output. It replaces the contributions of earlier
    backfills, which makes the operation idempotent.
    """
    window_keys = [*keys, WINDOW_END]
    baseline_df = target_df.select(
        *window_keys,
        (col("n") - col("backfilled")).alias("n"),
        lit(0).alias("backfilled"),
        col("accepted_total").alias("total"),
        "accepted_total",
    )
    updates_df = too_late_df.select(
        *window_keys,
        lit(1).alias("n"),
        lit(1).alias("backfilled"),
        col(value_col).alias("total"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in baseline_df.columns
        if name not in window_keys
    ]
    return (
        baseline_df.unionByName(updates_df, allowMissingColumns=True)
        .groupBy(*window_keys)
        .agg(*sum_exprs)
    )
