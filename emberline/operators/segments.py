"""Split hot keys into ordered segments, so that no task has to sort a large share of skewed input.

A small sample identifies the keys that would overload a task, along with their split points. The
split points then become a constant in the query plan. They affect only load balancing: any split
points give the same results, and a retried task assigns the same segments.

The same sample estimates how many tasks are needed to keep the rows per task roughly constant.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

SEGMENT = "_segment"

MIN_ROWS_SETTING = "spark.emberline.minSegmentRows"
DEFAULT_MIN_ROWS = 20_000
TASK_ROWS_SETTING = "spark.emberline.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Caps the task count, unless the session has more shuffle partitions than this.
MAX_TASKS = 32_768

# Segments are much smaller than a task's input, so that hash partitioning distributes them evenly.
SEGMENTS_PER_TASK = 16
# Bounds the sample size, and therefore the split points and all per-segment broadcast data.
MAX_SEGMENTS = 131_072
POINTS_PER_SEGMENT = 32
# A key that would produce fewer segments than this is cheaper to leave unsplit.
MIN_SEGMENTS_OF_HOT_KEY = 4

_KEY = "_key_hash"


@dataclass(frozen=True, eq=False)
class Segments:
    """Sorted split points (`cuts`) per hot key hash. A hash collision only splits an extra key."""

    key_hash: Column
    order: Sequence[str]
    is_hot: Column
    cuts: DataFrame
    most_cuts: int

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the segment index: the number of its key's split points at or before each row.

        Keys that are not hot get 0. The binary search is unrolled into one projection per step,
        which, unlike a loop over the array, stays within whole-stage codegen.
        """
        search_df = df.join(broadcast(self.cuts), self.key_hash == col(_KEY), "left")
        search_df = search_df.withColumns(
            {"_point": struct(*self.order), SEGMENT: lit(0)}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = f"{SEGMENT} + {1 << bit}"
            step_expr = (
                f"if(get(_cuts, {candidate} - 1) <= _point, {candidate}, {SEGMENT})"
            )
            search_df = search_df.withColumn(SEGMENT, expr(step_expr))
        return search_df.select(*df.columns, SEGMENT)


@dataclass(frozen=True, eq=False)
class LoadEstimate:
    """The estimated number of `tasks` a DataFrame needs, and its hot keys, if any."""

    tasks: int = 1
    is_hot: Column | None = None
    segments: Segments | None = None

    def spread(self, df: DataFrame, group: Sequence[str]) -> DataFrame:
        """Repartition by `group`, unless Spark is already guaranteed to use enough tasks."""
        spark = df.sparkSession
        parallelism = min(
            spark.sparkContext.defaultParallelism, _get_shuffle_partitions(df)
        )
        if self.tasks <= parallelism or not group:
            return df
        return df.repartition(parallelism * math.ceil(self.tasks / parallelism), *group)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Sample `df` and return a predicate matching its hot keys, or None if there are none."""
    return estimate_load(df, keys).is_hot


def estimate_load(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    sample_by: Sequence[str] = (),
) -> LoadEstimate:
    """Sample `df` to estimate its task count and hot keys. With `order`, also pick split points."""
    key_hash = _hash_keys(df, keys)
    sample, num_tasks = _sample_points(df, [key_hash.alias(_KEY), *order], sample_by)
    hashes, starts, sizes = _find_hot_key_ranges(sample)
    if not len(hashes):
        return LoadEstimate(num_tasks)
    is_hot = key_hash.isin(hashes.tolist())
    if not order:
        return LoadEstimate(num_tasks, is_hot)
    split_indices = [
        np.arange(start + POINTS_PER_SEGMENT, start + size, POINTS_PER_SEGMENT)
        for start, size in zip(starts, sizes)
    ]
    split_points = (
        sample.select(order)
        .take(np.concatenate(split_indices))
        .to_struct_array()
        .combine_chunks()
    )
    splits_per_key = pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, split_indices)]), split_points
    )
    splits_df = df.sparkSession.createDataFrame(
        pa.table({_KEY: hashes, "_cuts": splits_per_key})
    )
    segments = Segments(
        key_hash,
        order,
        is_hot,
        # Sort again, because Arrow and Spark order nulls differently.
        cuts=splits_df.withColumn("_cuts", sort_array("_cuts")),
        most_cuts=max(map(len, split_indices)),
    )
    return LoadEstimate(num_tasks, is_hot, segments)


def with_segment(df: DataFrame, segments: Segments | None) -> DataFrame:
    return segments.assign(df) if segments else df.withColumn(SEGMENT, lit(0))


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    # With no keys the hash is zero, but derived from a column so Spark still plans a hash join.
    return xxhash64(*keys) if keys else xxhash64(df.columns[0]).bitwiseAND(0)


def _find_hot_key_ranges(sample: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each hot key's hash, start offset and row count in the sorted sample."""
    hashes, starts, sizes = np.unique(
        sample[_KEY], return_index=True, return_counts=True
    )
    is_hot = sizes >= MIN_SEGMENTS_OF_HOT_KEY * POINTS_PER_SEGMENT
    return hashes[is_hot], starts[is_hot], sizes[is_hot]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sample_points(
    df: DataFrame, columns: list, sample_by: Sequence[str]
) -> tuple[pa.Table, int]:
    """Sample about POINTS_PER_SEGMENT rows per segment in a single scan.

    Returns the sorted sample and the estimated number of tasks needed for `df`.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    rows_per_point = max(1, min_rows // POINTS_PER_SEGMENT)
    rows_per_task = int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = _get_shuffle_partitions(df)

    def estimate_tasks(num_points: int) -> int:
        return min(
            math.ceil(num_points * rows_per_point / rows_per_task),
            max(num_partitions, MAX_TASKS),
        )

    def get_sample_size(num_tasks: int) -> int:
        return POINTS_PER_SEGMENT * min(
            SEGMENTS_PER_TASK * num_tasks, MAX_SEGMENTS // 2
        )

    if sample_by:
        # Unlike `sample`, a filter is pushed down below parsing, so only sampled rows are parsed.
        sampled_df = df.filter(pmod(xxhash64(*sample_by), lit(rows_per_point)) == 0)
    else:
        sampled_df = df.sample(1 / rows_per_point, seed=0)
    sampled_df = sampled_df.select(*columns).persist()
    try:
        target_size = get_sample_size(num_partitions)
        sample = sampled_df.limit(2 * target_size).toArrow()
        num_sampled = len(sample)
        if num_sampled == 2 * target_size:
            num_sampled = sampled_df.count()
            target_size = get_sample_size(
                max(num_partitions, estimate_tasks(num_sampled))
            )
            sample = (
                sampled_df.sample(min(target_size / num_sampled, 1.0), seed=1)
                .limit(2 * target_size)
                .toArrow()
            )
    finally:
        sampled_df.unpersist()
    return sample.sort_by(
        [(name, "ascending") for name in sample.column_names]
    ), estimate_tasks(num_sampled)
