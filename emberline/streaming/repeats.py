"""Deduplicate input across micro-batches without keeping the full history in state.

Input is logged per micro-batch. Each batch reads only the log entries that could hold duplicates:
usually the last one or two, but more if its rows overlap with older batches.
"""

import json
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, unix_micros

from emberline.functions.times import BEFORE_ALL_TIME, MICROS
from emberline.operators.lookup import MAX_BROADCAST_ROWS, join_lookup
from emberline.operators.offsets import (
    MESSAGE_KEY_COLUMNS,
    PARTITION_KEY_COLUMNS,
    dedup_messages,
)
from emberline.operators.quality import READING_COLUMNS, drop_resends
from emberline.sinks.batch_log import BatchLog
from emberline.streaming.micro_batches import MicroBatch

_OFFSETS = "topic string, partition_no bigint, next_offset bigint"


class _BatchArrivalInfo(NamedTuple):
    """A batch's `latest` arrival time, and the ID of the last prior batch to exceed it (or -1)."""

    latest: int
    outdone_by: int


def deduplicate_resends(batch: MicroBatch, within_seconds: int) -> DataFrame:
    """Apply `drop_resends` across micro-batches, which must be in arrival order.

    Within the history retained in the `sightings` log, the result is exact even if the collector's
    clock moves backward. Older log entries may be expired at any time.
    """
    batch.check_order("seq")
    reading_log = batch.log("state/sightings")
    arrival_log = batch.log("state/clocks")
    reading_log.append(batch.number, batch.rows)
    df = reading_log.read([batch.number], batch.rows.schema)
    arrival_time = unix_micros("ingest_time")
    row_count, min_arrival, max_arrival, *ts_range = df.agg(
        count("*"), F.min(arrival_time), F.max(arrival_time), F.min("ts"), F.max("ts")
    ).first()
    max_arrival = max_arrival if row_count else BEFORE_ALL_TIME
    skip_to_id = next(
        _find_batches_since(arrival_log, batch.number, max_arrival + 1), -1
    )
    arrival_log.append_note(
        batch.number, json.dumps(_BatchArrivalInfo(max_arrival, skip_to_id))
    )
    if not row_count:
        return df

    def find_matching_readings(batch_ids: list[int]) -> DataFrame:
        keys_df = df.select(*READING_COLUMNS)
        keys_df = (
            broadcast(keys_df)
            if row_count <= MAX_BROADCAST_ROWS
            else keys_df.distinct()
        )
        seen_df = reading_log.read(batch_ids, df.schema).filter(
            col("ts").between(*ts_range)
        )
        return reading_log.with_numbers(seen_df).join(
            keys_df, list(READING_COLUMNS), "left_semi"
        )

    cutoff = min_arrival - within_seconds * MICROS
    history_df = df.withColumn("_is_new", lit(True))
    if recent_ids := list(
        takewhile(
            reading_log.has, _find_batches_since(arrival_log, batch.number, cutoff)
        )
    ):
        (first_id,) = (
            find_matching_readings(recent_ids)
            .filter(arrival_time >= cutoff)
            .agg(F.min("batch"))
            .first()
        )
        if first_id is not None:
            # From that batch on, include arrivals before the cutoff so no predecessor is skipped.
            matches_df = find_matching_readings(
                list(range(first_id, batch.number))
            ).drop("batch")
            history_df = history_df.unionByName(matches_df, allowMissingColumns=True)
    return drop_resends(history_df, within_seconds).filter("_is_new").drop("_is_new")


def _find_batches_since(arrival_log: BatchLog, before: int, time: int) -> Iterator[int]:
    """Yield the IDs of earlier batches with an arrival at or after `time`, newest first."""
    batch_id = before - 1
    while batch_id >= 0:
        arrival_info = _BatchArrivalInfo(*json.loads(arrival_log.read_note(batch_id)))
        if arrival_info.latest >= time:
            yield batch_id
        batch_id = (
            batch_id - 1 if arrival_info.latest >= time else arrival_info.outdone_by
        )


def deduplicate_messages(batch: MicroBatch, messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages within and across micro-batches. Only offsets are logged."""
    delivery_log = batch.log("state/delivered")
    progress_log = batch.log("state/progress")
    messages_df = batch.keep(dedup_messages(messages_df))
    offsets_df = messages_df.select(*MESSAGE_KEY_COLUMNS)
    offset_ranges_df = batch.keep(
        offsets_df.groupBy(*PARTITION_KEY_COLUMNS).agg(
            F.min("msg_offset").alias("first"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
    )

    def has_offset_overlap(batch_id: int) -> bool:
        progress_df = join_lookup(
            offset_ranges_df.drop("next_offset"),
            progress_log.read([batch_id], _OFFSETS),
            PARTITION_KEY_COLUMNS,
        )
        return not progress_df.filter("first < next_offset").isEmpty()

    if overlapping_ids := list(
        takewhile(has_offset_overlap, progress_log.back_from(batch.number))
    ):
        seen_df = delivery_log.read(overlapping_ids, offsets_df.schema)
        messages_df = batch.keep(
            messages_df.join(seen_df, list(MESSAGE_KEY_COLUMNS), "left_anti")
        )
    delivery_log.append(batch.number, messages_df.select(*MESSAGE_KEY_COLUMNS))

    end_offsets_df = offset_ranges_df.drop("first")
    if batch.number:
        end_offsets_df = end_offsets_df.unionByName(
            progress_log.read([batch.number - 1], _OFFSETS)
        )
    max_next_offset = F.max("next_offset").alias("next_offset")
    progress_log.append(
        batch.number,
        end_offsets_df.groupBy(*PARTITION_KEY_COLUMNS).agg(max_next_offset),
    )
    return messages_df


def get_next_offsets(batch: MicroBatch, committed_df: DataFrame) -> DataFrame:
    """Return each partition's `next_offset`: the greater of its logged and committed offsets.

    Call this after `deduplicate_messages` has run for the batch.
    """
    progress_df = batch.log("state/progress").read([batch.number], _OFFSETS)
    combined_df = progress_df.unionByName(committed_df.select(progress_df.columns))
    return combined_df.groupBy(*PARTITION_KEY_COLUMNS).agg(
        F.max("next_offset").alias("next_offset")
    )
