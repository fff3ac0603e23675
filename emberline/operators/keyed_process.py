"""User-defined stateful processing per key, with event-time timers."""

import json
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from emberline.functions.measures import max_measure
from emberline.functions.times import AFTER_ALL_TIME
from emberline.operators.arrow_groups import Chunk, iter_chunk_rows, map_sorted_groups
from emberline.operators.ordering import Ordering, cumulative_exclusive
from emberline.operators.segments import SEGMENT

KEY_STATE_SCHEMA = "saved string, next_timer bigint"


@dataclass
class KeyContext:
    """Per-key `state` and pending timer timestamps. State values must round-trip through JSON."""

    key: tuple
    state: dict[str, Any] = field(default_factory=dict)
    timers: set[int] = field(default_factory=set)

    def set_timer(self, timestamp: int) -> None:
        self.timers.add(timestamp)

    def delete_timer(self, timestamp: int) -> None:
        self.timers.discard(timestamp)


@dataclass(frozen=True, eq=False)
class KeyedProcess:
    """Row and timer callbacks that yield tuples matching the `result` schema.

    Each key's rows are passed in event-time order as named tuples of `inputs`. A timer fires
    before the first row with a later timestamp, so processing is inherently sequential. The
    optional `resets` predicate marks rows after which a key has no state or timers, allowing
    hot keys to be split at those rows and processed in parallel.
    """

    inputs: Sequence[str]
    result: str
    on_row: Callable[[KeyContext, Any], Iterable[tuple] | None]
    on_timer: Callable[[KeyContext, int], Iterable[tuple] | None]
    resets: Column | None = None


def process_keys(df: DataFrame, by: Ordering, process: KeyedProcess) -> DataFrame:
    """Return the keys and all rows emitted by `process`. Pending timers fire at the end of input.

    The first sort column of `by` is the event time and must not be null.
    """
    return select_emitted(trace_process(df, by, process), by.keys)


def select_emitted(trace_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return trace_df.filter("emitted IS NOT NULL").select(*keys, "emitted.*")


def trace_process(
    df: DataFrame,
    by: Ordering,
    process: KeyedProcess,
    states_df: DataFrame | None = None,
    until: int = AFTER_ALL_TIME,
) -> DataFrame:
    """Restore state from `states_df`, process `df`, then fire timers due before `until`.

    Each output row contains the keys and either an `emitted` struct or, for a key with remaining
    state or timers, the `KEY_STATE_SCHEMA` columns.
    """
    on_row = process.on_row
    on_timer = process.on_timer
    input_cols = process.inputs
    time_col = by.order[0]

    def fire_timers(context: KeyContext, cutoff: int) -> Iterator[tuple]:
        while context.timers and (timer := min(context.timers)) < cutoff:
            context.timers.remove(timer)
            yield from on_timer(context, timer) or ()

    def process_chunks(context: KeyContext, chunks: Iterator[Chunk]) -> Iterator[tuple]:
        for chunk in chunks:
            for state_json, event_time, is_reset, *values in iter_chunk_rows(
                chunk, "saved", time_col, "_resets", *input_cols
            ):
                if state_json:
                    context.state, timers = json.loads(state_json)
                    context.timers = set(timers)
                    continue
                yield from fire_timers(context, event_time)
                yield from on_row(context, row_type(*values)) or ()
                if is_reset and (context.state or context.timers):
                    raise ValueError(
                        f"key {context.key} kept state or timers after a reset"
                    )
        yield from fire_timers(context, until)

    def process_group(group_values: tuple, chunks: Iterator[Chunk]) -> Iterator[tuple]:
        context = KeyContext(group_values[:-1])
        yield from ((result, None, None) for result in process_chunks(context, chunks))
        if context.state or context.timers:
            timers = sorted(context.timers)
            yield None, json.dumps([context.state, timers]), min(timers, default=None)

    row_type = namedtuple("Row", input_cols)
    group_keys = [*by.keys, "_stretch"]
    input_df = _split_at_resets(df, by, process.resets).select(
        *group_keys,
        *dict.fromkeys([*by.order, *input_cols]),
        "_resets",
        lit("").alias("saved"),
    )
    if states_df is not None:
        input_df = input_df.unionByName(
            states_df.drop("next_timer"), allowMissingColumns=True
        )
    # Saved state has a null event time, so it sorts before the key's input rows.
    sorted_df = input_df.repartition(*group_keys).sortWithinPartitions(
        *group_keys, *by.order
    )
    schema = f"emitted struct<{process.result}>, {KEY_STATE_SCHEMA}"
    return map_sorted_groups(sorted_df, group_keys, process_group, schema).drop(
        "_stretch"
    )


def _split_at_resets(
    df: DataFrame, by: Ordering, reset_condition: Column | None
) -> DataFrame:
    """Split hot keys into independent groups after the first reset in each segment.

    `_stretch` identifies the group and is null for each key's first group.
    """
    df = df.withColumn(
        "_resets", lit(False) if reset_condition is None else reset_condition
    )
    unsplit_df = df.withColumn("_stretch", lit(None).cast("int"))
    if reset_condition is None or (segments := by.segments(df)) is None:
        return unsplit_df
    hot_df = segments.assign(df.filter(segments.is_hot)).withColumnRenamed(
        SEGMENT, "_own"
    )
    split_df = by.scan_segments(
        hot_df,
        segments,
        _stretch=cumulative_exclusive(max_measure(expr("if(_resets, _own, NULL)"))),
    )
    return unsplit_df.filter(~segments.is_hot).unionByName(split_df.drop("_own"))
