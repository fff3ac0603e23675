"""Run user-defined Python functions for logic that column expressions cannot express.

Functions are vectorized: they receive batches of pandas or NumPy columns via Arrow. An unbounded
group is never loaded all at once.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    pandas_udf,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.measures import Measure
from emberline.operators.arrow_groups import (
    Chunk,
    iter_chunk_rows,
    group_chunks,
    map_sorted_groups,
)
from emberline.operators.count_windows import moving_aggregates
from emberline.operators.ordering import Ordering, overall
from emberline.operators.segments import SEGMENT, Segments, with_segment
from emberline.operators.time_windows import WINDOW_END, with_window

SeriesRule = Callable[..., pd.Series]


def filter_with(df: DataFrame, predicate: SeriesRule, *input_cols: str) -> DataFrame:
    """Filter rows using `predicate`, which receives one Series per input column."""
    return df.where(_to_pandas_udf(predicate, "boolean")(*input_cols))


def map_with(
    df: DataFrame, func: SeriesRule, *input_cols: str, result: str
) -> DataFrame:
    """Add a column computed by `func`. `result` is its DDL definition, such as `"units int"`."""
    (field,) = StructType.fromDDL(result)
    return df.withColumn(
        field.name, _to_pandas_udf(func, field.dataType.simpleString())(*input_cols)
    )


def expand_with(
    df: DataFrame, func: SeriesRule, *input_cols: str, result: str
) -> DataFrame:
    """Like `map_with`, but explode the list `func` returns per row, adding the index as `pos`."""
    (field,) = StructType.fromDDL(result)
    items = _to_pandas_udf(func, f"array<{field.dataType.simpleString()}>")(*input_cols)
    return df.select("*", posexplode(items).alias("pos", field.name))


def _to_pandas_udf(func: SeriesRule, return_type: str) -> Callable[..., Column]:
    def wrapper(*columns: pd.Series) -> pd.Series:
        return func(*columns)

    return pandas_udf(wrapper, return_type)


def map_partitions_with_resource(
    df: DataFrame,
    schema: str,
    set_up: Callable[[TaskContext], Any],
    apply: Callable[[Any, pa.RecordBatch], pa.RecordBatch],
    tear_down: Callable[[Any], None],
) -> DataFrame:
    """Transform batches using a resource, such as a connection, opened once per task.

    `set_up` creates the resource before the task's first row. `tear_down` releases it when
    processing ends, even if `apply` raises.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resource = set_up(TaskContext.get())
        try:
            for batch in batches:
                yield apply(resource, batch)
        finally:
            tear_down(resource)

    return df.mapInArrow(process_partition, schema)


@dataclass(frozen=True)
class Fold:
    """A user-defined aggregate over the `inputs` columns.

    The accumulator is a tuple matching the `state` schema. `start` creates an empty state, `add`
    updates it with a chunk of rows, and `finish` returns a tuple matching the `result` schema.
    `merge` combines two partial states, taking the earlier one first. `step` is an optional fast
    path for adding a single row, passed as one scalar per input column.
    """

    inputs: Sequence[str]
    state: str
    result: str
    start: Callable[[], tuple]
    add: Callable[[tuple, Chunk], tuple]
    finish: Callable[[tuple], tuple]
    merge: Callable[[tuple, tuple], tuple] | None = None
    step: Callable[..., tuple] | None = None

    def add_row(self, state: tuple, *values: Any) -> tuple:
        return self.add(
            state, {name: np.array([v]) for name, v in zip(self.inputs, values)}
        )


def aggregate_with(df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Aggregate by key using an order-independent fold.

    Map-side partial aggregation means that only one state per task and key is shuffled.
    """
    return finish_states(partial_states(df, keys, fold), keys, fold)


def fold_in_order(df: DataFrame, by: Ordering, fold: Fold) -> DataFrame:
    """Aggregate by key, processing each key's rows in order.

    If the fold defines `merge`, hot keys are aggregated in segments. Otherwise the fold is
    inherently sequential, and each key is streamed through a single task in constant memory.
    """
    return finish_states(ordered_states(df, by, fold), by.keys, fold)


def rolling_fold(df: DataFrame, by: Ordering, fold: Fold, output_col: str) -> DataFrame:
    """Add the struct `output_col` with the running aggregate per key, including the current row.

    If the fold defines `merge`, the segments of a hot key are first aggregated independently.
    Each segment is then initialized with the merged state of all preceding segments.
    """
    segments = by.segments(df) if fold.merge else None
    group_keys = [*by.keys, SEGMENT]
    partitioned_df = with_segment(df, segments).repartition(*group_keys)
    if segments:
        # Safe to broadcast: one row per hot segment, and the sample size bounds the segment count.
        initial_states_df = broadcast(
            _initial_segment_states(df.where(segments.is_hot), by, segments, fold)
        )
        partitioned_df = partitioned_df.join(
            initial_states_df, struct(*group_keys) == col("_group"), "left"
        ).drop("_group")
    else:
        partitioned_df = partitioned_df.withColumn("_opening", lit(None).cast("binary"))
    result_type = StructType.fromDDL(fold.result)
    arrow_type = pa.struct(to_arrow_schema(result_type))
    columns = df.columns
    step = fold.step or fold.add_row

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            results = []
            for key, chunk in group_chunks(
                [batch.select([*group_keys, "_opening", *fold.inputs])], group_keys
            ):
                if key != current_key:
                    pickled_state = chunk["_opening"][0]
                    current_key = key
                    state = (
                        pickle.loads(pickled_state) if pickled_state else fold.start()
                    )
                for values in iter_chunk_rows(chunk, *fold.inputs):
                    state = step(state, *values)
                    results.append(fold.finish(state))
            yield batch.select(columns).append_column(
                output_col, pa.array(results, arrow_type)
            )

    sorted_df = partitioned_df.sortWithinPartitions(*group_keys, *by.order)
    return sorted_df.mapInArrow(
        process_partition, StructType([*df.schema]).add(output_col, result_type)
    )


def fold_count_windows(
    df: DataFrame, by: Ordering, size: int, slide: int, fold: Fold
) -> DataFrame:
    """Aggregate each key's last `size` rows at every `slide`-th row.

    Returns the keys, `window_end` (the row number) and the fold result. Initial windows are
    partial. Like `moving_aggregates`, this supports streaming.
    """
    window_keys = [*by.keys, WINDOW_END]
    collected_df = moving_aggregates(
        df, by, size, slide, _rows=collect_list(struct(*fold.inputs))
    )
    exploded_df = collected_df.select(
        *by.keys, col("nth").alias(WINDOW_END), inline("_rows")
    )

    def aggregate_window(_: tuple, chunks: Iterator[Chunk]) -> Iterator[tuple]:
        yield fold.finish(reduce(fold.add, chunks, fold.start()))

    return map_sorted_groups(exploded_df, window_keys, aggregate_window, fold.result)


def fold_time_windows(
    df: DataFrame, keys: Sequence[str], time_col: str, size: int, fold: Fold
) -> DataFrame:
    """Apply `aggregate_with` per tumbling window, returning keys, `window_end` and the result."""
    return aggregate_with(with_window(df, time_col, size), [*keys, WINDOW_END], fold)


def partial_states(df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Compute unordered partial states, one per key and partition."""
    if fold.merge is None:
        raise ValueError("a fold needs a merge rule to be computed in parts")
    sorted_df = df.select(*keys, *fold.inputs).sortWithinPartitions(*keys)
    return _fold_groups(sorted_df, keys, fold).withColumn(SEGMENT, lit(0))


def ordered_states(df: DataFrame, by: Ordering, fold: Fold) -> DataFrame:
    """Compute partial states for each key's consecutive segments, numbered in order."""
    return _segment_states(df, by, by.segments(df) if fold.merge else None, fold)


def _segment_states(
    df: DataFrame, by: Ordering, segments: Segments | None, fold: Fold
) -> DataFrame:
    group_keys = [*by.keys, SEGMENT]
    sorted_df = (
        with_segment(df, segments)
        .repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *by.order)
        .select(*group_keys, *fold.inputs)
    )
    return _fold_groups(sorted_df, group_keys, fold)


def _initial_segment_states(
    df: DataFrame, by: Ordering, segments: Segments, fold: Fold
) -> DataFrame:
    """Return the pickled initial state for each `_group` (keys and segment)."""
    state_cols = StructType.fromDDL(fold.state).names

    def accumulate(_: tuple, chunks: Iterator[Chunk]) -> Iterator[tuple]:
        prefix_state = fold.start()
        for chunk in chunks:
            for segment, *partial_state in iter_chunk_rows(chunk, SEGMENT, *state_cols):
                yield segment, pickle.dumps(prefix_state)
                prefix_state = fold.merge(prefix_state, tuple(partial_state))

    states_df = _segment_states(df, by, segments, fold)
    sorted_df = states_df.repartition(*by.keys).sortWithinPartitions(*by.keys, SEGMENT)
    initial_states_df = map_sorted_groups(
        sorted_df, by.keys, accumulate, f"{SEGMENT} int, _opening binary"
    )
    return initial_states_df.select(
        struct(*by.keys, SEGMENT).alias("_group"), "_opening"
    )


def merge_states(states_df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Merge partial states per key into segment -1, which sorts before any states added later."""
    return _merge(states_df, keys, fold, tuple, fold.state).withColumn(SEGMENT, lit(-1))


def finish_states(states_df: DataFrame, keys: Sequence[str], fold: Fold) -> DataFrame:
    """Merge partial states and return the final result for each key."""
    return _merge(states_df, keys, fold, fold.finish, fold.result)


def _fold_groups(df: DataFrame, group_keys: Sequence[str], fold: Fold) -> DataFrame:
    def aggregate_group(_: tuple, chunks: Iterator[Chunk]) -> Iterator[tuple]:
        yield reduce(fold.add, chunks, fold.start())

    return map_sorted_groups(df, group_keys, aggregate_group, fold.state)


def _merge(
    states_df: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    finalize: Callable,
    schema: str,
) -> DataFrame:
    state_cols = StructType.fromDDL(fold.state).names

    def merge_group(_: tuple, chunks: Iterator[Chunk]) -> Iterator[tuple]:
        states = (
            state for chunk in chunks for state in iter_chunk_rows(chunk, *state_cols)
        )
        yield finalize(reduce(fold.merge, states))

    sorted_df = states_df.repartition(*keys).sortWithinPartitions(*keys, SEGMENT)
    return map_sorted_groups(sorted_df, keys, merge_group, schema)


class WindowInfo(NamedTuple):
    """Window metadata passed to a `WindowRule`. `summary` always covers the entire window."""

    key: tuple
    start: int
    end: int
    summary: dict[str, Any]


@dataclass(frozen=True, eq=False)
class WindowRule:
    """A user-defined function that maps a window to zero or more rows matching `result`.

    If `summary` is set, its measures are precomputed, and `emit` must support a very large window
    being split across multiple calls. `only_if` is a predicate on the summary that skips windows
    that would produce no output. Without a summary, a single call iterates over the entire
    window in order.
    """

    inputs: Sequence[str]
    result: str
    emit: Callable[[WindowInfo, Iterator[Chunk]], Iterable[tuple]]
    summary: Mapping[str, Measure] | None = None
    only_if: Column | None = None


def process_windows(
    df: DataFrame, by: Ordering, time_col: str, size: int, rule: WindowRule
) -> DataFrame:
    """Apply `rule` per key and tumbling window, returning the keys, `window_end` and its output."""
    window_keys = [*by.keys, WINDOW_END]
    windowed_df = with_window(df, time_col, size)
    summary = rule.summary or {}
    if summary:
        summary_fields = {name: overall(measure) for name, measure in summary.items()}
        partitioned_df = Ordering(window_keys, by.order, by.sample_by).scan(
            windowed_df, **summary_fields
        )
    else:
        partitioned_df = windowed_df.repartition(*window_keys)
    if rule.only_if is not None:
        partitioned_df = partitioned_df.where(rule.only_if)

    emit = rule.emit
    key_count = len(by.keys)
    summary_cols = list(summary)

    def apply_rule(group_values: tuple, chunks: Iterator[Chunk]) -> Iterable[tuple]:
        key, (end, *values) = group_values[:key_count], group_values[key_count:]
        return emit(
            WindowInfo(key, end - size, end, dict(zip(summary_cols, values))), chunks
        )

    summary_aliases = {name: f"_summary_{name}" for name in summary_cols}
    sorted_df = (
        partitioned_df.sortWithinPartitions(*window_keys, *by.order)
        .select(*window_keys, *summary_cols, *rule.inputs)
        .withColumnsRenamed(summary_aliases)
    )
    group_keys = [*window_keys, *summary_aliases.values()]
    return map_sorted_groups(sorted_df, group_keys, apply_rule, rule.result).drop(
        *summary_aliases.values()
    )
