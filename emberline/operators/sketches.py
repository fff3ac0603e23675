"""Approximate aggregations using mergeable sketches. Only fixed-size sketches are shuffled."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from emberline.functions.columns import ColumnOrName
from emberline.functions.times import window_end
from emberline.operators.time_windows import WINDOW_END, group_by_tumbling_window
from emberline.storage import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_distinct_per_window(
    df: DataFrame, item_col: str, time_col: str, sizes: Sequence[int]
) -> DataFrame:
    """Return the exact row count `n` and approximate `distinct` count per `size` and `window_end`.

    Sketches are built once at the finest granularity, then merged into the coarser windows.
    """
    # Hash the items first, because the sketch ignores empty strings.
    base_sketches = group_by_tumbling_window(df, [], time_col, math.gcd(*sizes)).agg(
        count("*").alias("n"),
        hll_sketch_agg(xxhash64(item_col), HLL_BITS).alias("sketch"),
    )
    inclusive_end = col(WINDOW_END) - 1
    target_windows = [
        struct(
            lit(size).alias("size"), window_end(inclusive_end, size).alias(WINDOW_END)
        )
        for size in sizes
    ]
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        base_sketches.select(inline(array(*target_windows)), "n", "sketch")
        .groupBy("size", WINDOW_END)
        .agg(F.sum("n").alias("n"), estimate.alias("distinct"))
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: ColumnOrName,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact row count `n` and one column per approximate quantile for each key."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    grouped = df.groupBy(*keys).agg(
        count("*").alias("n"), estimates.alias("_estimates")
    )
    return grouped.select(
        *keys,
        "n",
        *[col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)],
    )


def find_frequent_items(
    df: DataFrame, item_col: str, one_in: int, error_one_in: int
) -> DataFrame:
    """Find strings with frequency of at least 1 / `one_in`, with a count `estimate` and `total`.

    Each task reduces its rows to a Misra-Gries summary, which avoids shuffling the long tail.
    Estimates never overcount, and undercount by at most `total / error_one_in`. There are no false
    negatives, but items within that error bound of the threshold may be false positives.
    """
    if not 0 < one_in < error_one_in:
        raise ValueError("the error must be a smaller share than the one asked for")

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"item": pa.string(), "n": pa.int64()})
        counters, row_count = schema.empty_table(), 0
        for batch in batches:
            batch_counts = pa.table(
                batch.column(0).value_counts().flatten(), schema=schema
            )
            counters = pa.concat_tables([counters, batch_counts])
            row_count = row_count + len(batch)
            if len(counters) > 16 * error_one_in:
                counters = _prune_counters(counters, error_one_in)
        yield from _prune_counters(counters, error_one_in).to_batches()
        yield pa.record_batch([[None], [row_count]], schema=schema)

    summaries = (
        df.select(item_col)
        .dropna()
        .mapInArrow(summarize_partition, "item string, n bigint")
    )
    merged = materialize(summaries.groupBy("item").agg(F.sum("n").alias("estimate")))
    total = merged.filter(col("item").isNull()).agg(F.sum("estimate")).first()[0] or 0
    min_estimate = total / one_in - total / error_one_in
    return merged.filter(
        col("item").isNotNull() & (col("estimate") >= min_estimate)
    ).select(
        col("item").alias(item_col),
        "estimate",
        lit(total).cast("bigint").alias("total"),
    )


def _prune_counters(counters: pa.Table, capacity: int) -> pa.Table:
    """Sum counts by item, then decrement them uniformly until at most `capacity` are positive."""
    merged = counters.group_by("item", use_threads=False).aggregate([("n", "sum")])
    counts = merged["n_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table([merged["item"], counts], schema=counters.schema).filter(counts > 0)
