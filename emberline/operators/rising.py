"""Alert when a value has not fallen for an interval after a rise.

Per key, in time order: a rise sets a deadline if none is pending, and a fall clears it. An expired
deadline fires an alert and resets the key's previous value, so that its next row counts as a rise.
Equal values and NaN neither set nor clear a deadline.

Each alert depends on the previous one, which window functions cannot express. Instead, a vectorized
binary search finds the outcome of each row's candidate deadline, and pointer doubling finds the
chain of rows that actually set one. There is no loop over readings, and the interval has little
effect on the cost.

A hot key can be split into segments because a segment has few possible initial states: no deadline,
or one at most an interval after its first row. A first pass computes the final state for each of
them. Composing these transitions gives each segment's actual initial state.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from emberline.operators.alerts import ALERT_TS
from emberline.operators.arrow_groups import (
    Chunk,
    iter_chunk_rows,
    group_start_mask,
    map_sorted_groups,
)
from emberline.operators.ordering import Ordering
from emberline.operators.segments import SEGMENT, with_segment

RISE_STATE_SCHEMA = f"{ALERT_TS} bigint, previous double"

_NEVER = 2**63 - 1


def rising_alerts(
    df: DataFrame, ordering: Ordering, value_col: str, interval: int
) -> DataFrame:
    """Return the keys and `alert_ts` of every alert. Deadlines pending at end of input also fire.

    The first order column of `ordering` is the timestamp, and must not be null.
    """
    traced_df = trace_rises(df, ordering, value_col, interval)
    return traced_df.filter(col(ALERT_TS).isNotNull()).select(*ordering.keys, ALERT_TS)


def trace_rises(
    df: DataFrame,
    ordering: Ordering,
    value_col: str,
    interval: int,
    states: DataFrame | None = None,
) -> DataFrame:
    """Return the alerts that fired within `df`, and each key's final state.

    Both have the keys, `alert_ts` and `previous`. Alert rows have a null `previous`; state rows set
    it, with any pending deadline as `alert_ts`. Pass state rows as `states` to resume from them.
    """
    group, (time_col, *tiebreakers) = [*ordering.keys, SEGMENT], ordering.order
    segments = ordering.segments(df)
    readings = with_segment(df, segments).select(
        *group,
        lit(True).alias("_is_reading"),
        col(time_col).cast("bigint").alias("_time"),
        col(value_col).cast("double").alias("_value"),
        *tiebreakers,
    )
    initial_states = (
        readings.limit(0)
        if states is None
        else _to_initial_state_rows(states, ordering.keys)
    )
    initial_states = initial_states.drop(*tiebreakers).withColumn(
        "_has_next", lit(False)
    )
    if segments:
        is_hot = segments.is_hot
        hot_states = _initialize_segments(
            readings.filter(is_hot), initial_states.filter(is_hot), ordering, interval
        )
        initial_states = initial_states.filter(~is_hot).unionByName(hot_states)

    input_df = readings.withColumn("_has_next", lit(False))
    input_df = input_df.unionByName(initial_states, allowMissingColumns=True)
    sorted_df = _repartition_and_sort(
        input_df, group, "_is_reading", "_time", *tiebreakers
    )
    keys = list(ordering.keys)
    return sorted_df.select(
        *group, "_has_next", "_is_reading", "_time", "_value"
    ).mapInArrow(
        lambda batches: _trace_batches(batches, keys, interval),
        StructType(
            [*input_df.select(*keys).schema, *StructType.fromDDL(RISE_STATE_SCHEMA)]
        ),
    )


def _to_initial_state_rows(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert saved states to initial state rows, which sort before a segment's readings."""
    return states.select(
        *keys,
        lit(0).alias(SEGMENT),
        lit(False).alias("_is_reading"),
        coalesce(ALERT_TS, lit(_NEVER)).alias("_time"),
        col("previous").alias("_value"),
    )


def _initialize_segments(
    readings: DataFrame, initial_states: DataFrame, ordering: Ordering, interval: int
) -> DataFrame:
    """Derive each segment's initial state from the initial states of the hot keys."""
    group = [*ordering.keys, SEGMENT]
    tiebreakers = ordering.order[1:]
    transitions = map_sorted_groups(
        _repartition_and_sort(readings, group, "_time", *tiebreakers).select(
            *group, "_time", "_value"
        ),
        group,
        lambda _, chunks: _enumerate_segment_transitions(chunks, interval),
        "_time bigint, _value double, _deadlines array<bigint>, _last_value double",
    ).withColumn("_is_reading", lit(True))
    input_df = transitions.unionByName(initial_states, allowMissingColumns=True)
    return map_sorted_groups(
        _repartition_and_sort(input_df, ordering.keys, "_is_reading", SEGMENT),
        ordering.keys,
        lambda _, chunks: _propagate_segment_states(chunks, interval),
        f"{SEGMENT} int, _time bigint, _value double, _has_next boolean",
    ).withColumn("_is_reading", lit(False))


def _repartition_and_sort(
    df: DataFrame, group: Sequence[str], *order: str
) -> DataFrame:
    return df.repartition(*group).sortWithinPartitions(*group, *order)


class _DeadlineOutcomes:
    """The outcome of each row's candidate deadline, for a batch of sorted groups.

    The deadline `fires`, is still `pending` when its group ends, or is cleared. `successor` is the
    index of the row that sets the next one, possibly in a later group; one past the end means none.
    """

    def __init__(
        self,
        is_group_start: np.ndarray,
        is_reading: np.ndarray,
        times: np.ndarray,
        values: np.ndarray,
        interval: int,
    ):
        prev_values = np.where(is_group_start, -math.inf, np.roll(values, 1))
        self.next_rise = _next_true_index(
            np.where(is_reading, values > prev_values, times != _NEVER)
        )
        next_fall = _next_true_index(is_reading & (values < prev_values))[1:]
        self.deadlines = times + interval * is_reading

        # Replace timestamps with ranks offset by group, so one binary search covers all groups.
        sorted_times = np.sort(times)
        self.groups = np.cumsum(is_group_start) - 1
        group_offsets = self.groups * (len(times) + 1)
        row_ranks = group_offsets + is_reading * np.searchsorted(
            sorted_times, times, side="right"
        )
        deadline_ranks = group_offsets + np.searchsorted(
            sorted_times, self.deadlines, side="right"
        )
        expiry_idx = np.searchsorted(row_ranks, deadline_ranks, side="right")

        not_cleared = next_fall >= expiry_idx
        at_group_end = np.append(is_group_start, True)[expiry_idx]
        self.fires = not_cleared & ~at_group_end
        self.pending = not_cleared & at_group_end
        rearms = self.fires & (np.append(values, math.nan)[expiry_idx] > -math.inf)
        successor = np.where(
            rearms, expiry_idx, self.next_rise[np.minimum(next_fall, expiry_idx)]
        )
        self.successor = np.append(successor, len(times))

    def setters(self) -> np.ndarray:
        """Return a boolean mask of the rows that actually set a deadline."""
        visited = np.zeros(len(self.successor), bool)
        jump = self.successor
        visited[self.next_rise[0]] = True
        while not visited[-1]:
            visited[jump[visited]] = True
            jump = jump[jump]
        return visited[:-1]


def _next_true_index(mask: np.ndarray) -> np.ndarray:
    """Return the first true index at or after each of 0..len(mask), or len(mask) if none."""
    indices = np.append(np.where(mask, np.arange(len(mask)), len(mask)), len(mask))
    return np.minimum.accumulate(indices[::-1])[::-1]


def _trace_batches(
    batches: Iterator[pa.RecordBatch], keys: list[str], interval: int
) -> Iterator[pa.RecordBatch]:
    """Yield alerts and final states, carrying the last group's state over to the next batch."""

    def build_output(
        rows: pa.RecordBatch, deadlines: np.ndarray, prev_values: pa.Array
    ) -> pa.RecordBatch:
        columns = [
            *rows.select(keys).columns,
            pa.array(deadlines, mask=deadlines == _NEVER),
            prev_values,
        ]
        return pa.record_batch(columns, names=[*keys, ALERT_TS, "previous"])

    def get_final_states(states: pa.RecordBatch) -> pa.RecordBatch:
        final_states = states.filter(~np.asarray(states["_has_next"]))
        return build_output(
            final_states, final_states["_time"].to_numpy(), final_states["_value"]
        )

    carryover = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover, input_batch])
        is_group_start = group_start_mask(batch, [*keys, SEGMENT])
        is_reading, times, values = map(np.asarray, batch.columns[-3:])
        outcomes = _DeadlineOutcomes(
            is_group_start, is_reading, times, values, interval
        )
        sets_deadline = outcomes.setters()
        fired = sets_deadline & outcomes.fires
        pending = sets_deadline & outcomes.pending
        yield build_output(
            batch.filter(fired),
            outcomes.deadlines[fired],
            pa.nulls(fired.sum(), "double"),
        )

        deadlines = np.full(is_group_start.sum(), _NEVER)
        deadlines[outcomes.groups[pending]] = outcomes.deadlines[pending]
        state_cols = [
            np.zeros(len(deadlines), bool),
            deadlines,
            values[np.roll(is_group_start, -1)],
        ]
        states = pa.record_batch(
            [*batch.filter(is_group_start).columns[:-3], *state_cols],
            schema=batch.schema,
        )
        yield get_final_states(states[:-1])
        carryover = [states[-1:]]
    yield from map(get_final_states, carryover)


def _advance_deadlines(
    deadlines: np.ndarray,
    prev_value: float,
    times: np.ndarray,
    values: np.ndarray,
    interval: int,
) -> np.ndarray:
    """For each initial deadline, return the deadline pending after the given readings of a key."""
    num_states = len(deadlines)
    indices = np.arange(len(deadlines) + len(times))
    values = np.append(np.full(num_states, prev_value), values)
    outcomes = _DeadlineOutcomes(
        indices == 0,
        indices >= num_states,
        np.append(deadlines, times),
        values,
        interval,
    )
    jump = outcomes.successor
    jump[indices[outcomes.pending]] = indices[outcomes.pending]
    for _ in range(len(indices).bit_length()):
        jump = jump[jump]
    start_idx = np.where(
        deadlines == _NEVER, outcomes.next_rise[num_states], indices[:num_states]
    )
    return np.append(outcomes.deadlines, _NEVER)[jump[start_idx]]


def _enumerate_segment_transitions(
    chunks: Iterator[Chunk], interval: int
) -> Iterator[tuple]:
    """Yield a segment's first reading, and the final state for each state possible after it."""
    first_chunk = next(chunks)
    time = first_chunk["_time"][0]
    value = first_chunk["_value"][0]
    deadlines = np.append(np.arange(time, time + interval + 1), _NEVER)
    prev_value = value
    for chunk in chain(
        [{name: column[1:] for name, column in first_chunk.items()}], chunks
    ):
        deadlines = _advance_deadlines(
            deadlines, prev_value, chunk["_time"], chunk["_value"], interval
        )
        prev_value = np.append(prev_value, chunk["_value"][-1:])[-1]
    yield time, value, deadlines, prev_value


def _propagate_segment_states(
    chunks: Iterator[Chunk], interval: int
) -> Iterator[tuple]:
    """Apply one key's transitions, one row per segment, and yield each segment's initial state."""
    columns = (SEGMENT, "_time", "_value", "_deadlines", "_last_value")
    transitions = (row for chunk in chunks for row in iter_chunk_rows(chunk, *columns))
    deadline, prev_value = _NEVER, -math.inf
    for (segment, time, value, final_deadlines, last_value), next_row in pairwise(
        chain(transitions, [None])
    ):
        if final_deadlines is None:
            deadline, prev_value = time, value
            continue
        yield segment, deadline, prev_value, next_row is not None
        (deadline,) = _advance_deadlines(
            np.array([deadline]), prev_value, [time], [value], interval
        )
        deadline = int(final_deadlines[-1 if deadline == _NEVER else deadline - time])
        prev_value = last_value
