"""Reconstruct the event-time watermark in effect when each row arrived.

A row's watermark is the maximum event time of all earlier arrivals, across keys, minus a delay. It
advances per row, so results do not depend on file or micro-batch boundaries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from emberline.functions.measures import max_measure
from emberline.operators.ordering import Ordering, cumulative_exclusive, lead_field
from emberline.storage import materialize

WATERMARK = "watermark"

# Limits on the number of watermark steps to broadcast and the number per join bucket.
MAX_BROADCAST_STEPS = 500_000
MAX_BUCKET_LOAD = 256

_LATEST = "_latest"
_MAX_ARRIVAL_ORDER = 2**63 - 1


@dataclass(frozen=True, eq=False)
class WatermarkProgress:
    """The input `rows` with a `watermark` column, and `latest`, the maximum event time seen."""

    rows: DataFrame
    latest: int | None


def with_watermark(
    df: DataFrame, time_col: str, order_col: str, delay: int
) -> DataFrame:
    """Add `watermark`, null for the first row. `time_col` and `order_col` must hold integers."""
    return compute_watermark_progress(df, time_col, order_col, delay).rows


def compute_watermark_progress(
    df: DataFrame,
    time_col: str,
    order_col: str,
    delay: int,
    latest: int | None = None,
    max_broadcast_steps: int = MAX_BROADCAST_STEPS,
) -> WatermarkProgress:
    """Like `with_watermark`, but resume from `latest`, the maximum event time of earlier input.

    The running maximum can only advance on a timestamp's first arrival, so it is a step function
    with at most one step per distinct timestamp. Rows are range-joined to the steps, which are
    broadcast to avoid a shuffle if they pass a size check. Falls back to an ordered scan only if
    the steps are skewed across join buckets.
    """
    first_arrivals = df.filter(col(time_col).isNotNull()).groupBy(
        col(time_col).cast("bigint").alias(_LATEST)
    )
    first_arrivals = first_arrivals.agg(
        F.min(order_col).cast("bigint").alias("_after")
    ).persist()
    try:
        collected = first_arrivals.limit(max_broadcast_steps + 1).toArrow()
        if len(collected) > max_broadcast_steps:
            step_index = _Staircase.from_table(first_arrivals, max_broadcast_steps)
        else:
            step_index = (
                _Staircase.from_list(df.sparkSession, collected)
                if len(collected)
                else None
            )
    finally:
        first_arrivals.unpersist()

    if step_index is None:
        with_max_time = df.withColumn(_LATEST, lit(None).cast("bigint"))
    elif step_index.bucket_load <= MAX_BUCKET_LOAD:
        with_max_time = step_index.look_up(df, order_col)
    else:
        with_max_time = Ordering([], [order_col]).scan(
            df, **{_LATEST: cumulative_exclusive(max_measure(time_col))}
        )
    watermark = greatest(_LATEST, lit(latest).cast("bigint")) - delay
    if step_index:
        latest = step_index.top if latest is None else max(latest, step_index.top)
    return WatermarkProgress(
        with_max_time.select(*df.columns, watermark.alias(WATERMARK)), latest
    )


@dataclass(frozen=True, eq=False)
class _Staircase:
    """The running maximum event time, as a step function of arrival order.

    Each row of `steps` holds the maximum for arrivals in the range (`_after`, `_until`]. Arrivals
    are bucketed by a right shift of `bucket_bits`; at most `bucket_load` steps start in a bucket.
    The final step starts after `last_advance` and holds the overall maximum, `top`.
    """

    steps: DataFrame
    is_small: bool
    bucket_bits: int
    bucket_load: int
    last_advance: int
    top: int

    @classmethod
    def from_list(cls, spark: SparkSession, first_arrivals: pa.Table) -> "_Staircase":
        """Build the steps on the driver from a small table of each timestamp's first arrival."""
        times, arrivals = (
            column.to_numpy() for column in first_arrivals.sort_by("_after").columns
        )
        is_new_max = times == np.maximum.accumulate(times)
        times = times[is_new_max]
        arrivals = arrivals[is_new_max]
        bucket_bits = _compute_bucket_bits(
            int(arrivals[0]), int(arrivals[-1]), len(arrivals)
        )
        bucket_load = np.unique(arrivals >> bucket_bits, return_counts=True)[1].max()
        upper_bounds = np.append(arrivals[1:], _MAX_ARRIVAL_ORDER)
        steps = pa.record_batch(
            {"_after": arrivals, "_until": upper_bounds, _LATEST: times}
        )
        # Pack into one row, because the optimizer repeatedly traverses a local relation's rows.
        packed = pa.ListArray.from_arrays([0, len(steps)], steps.to_struct_array())
        steps_df = spark.createDataFrame(pa.table({"steps": packed})).select(
            inline("steps")
        )
        return cls(
            steps_df, True, bucket_bits, bucket_load, int(arrivals[-1]), int(times[-1])
        )

    @classmethod
    def from_table(
        cls, first_arrivals: DataFrame, max_broadcast_steps: int
    ) -> "_Staircase":
        """Build the steps in Spark from any number of first arrivals, without the full input."""
        by_arrival = Ordering([], ["_after"])
        scanned = by_arrival.scan(
            first_arrivals, _before=cumulative_exclusive(max_measure(_LATEST))
        )
        advances = materialize(
            scanned.filter(f"_before IS NULL OR _before < {_LATEST}").drop("_before")
        )
        steps = by_arrival.scan(advances, _until=lead_field("_after")).withColumn(
            "_until", coalesce("_until", lit(_MAX_ARRIVAL_ORDER))
        )
        first_advance, last_advance, num_steps, max_time = advances.agg(
            F.min("_after"), F.max("_after"), count("*"), F.max(_LATEST)
        ).first()
        bucket_bits = _compute_bucket_bits(first_advance, last_advance, num_steps)
        (bucket_load,) = (
            advances.groupBy(shiftright("_after", bucket_bits))
            .count()
            .agg(F.max("count"))
            .first()
        )
        return cls(
            steps,
            num_steps <= max_broadcast_steps,
            bucket_bits,
            bucket_load,
            last_advance,
            max_time,
        )

    def look_up(self, df: DataFrame, order_col: str) -> DataFrame:
        """Range-join rows to their step by arrival order, using a hash join on the bucket."""
        last_advance = lit(self.last_advance).cast("bigint")

        def to_bucket(arrival: Column) -> Column:
            return shiftright(arrival, self.bucket_bits)

        bucket_range = sequence(
            to_bucket(col("_after")), to_bucket(least("_until", last_advance))
        )
        bucketed = self.steps.withColumn("_bucket", explode(bucket_range))
        in_range = (col(order_col) > col("_after")) & (col(order_col) <= col("_until"))
        join_condition = (
            to_bucket(col(order_col).cast("bigint")) == col("_bucket")
        ) & in_range
        joined = df.join(
            broadcast(bucketed) if self.is_small else bucketed, join_condition, "left"
        )
        # The final step may cover most rows, so fill it in after the join to avoid a skewed bucket.
        in_final_step = col(order_col) > last_advance
        return joined.withColumn(
            _LATEST, when(in_final_step, self.top).otherwise(col(_LATEST))
        )


def _compute_bucket_bits(first_advance: int, last_advance: int, num_steps: int) -> int:
    """Return the bit shift that gives roughly one bucket per step."""
    return min(((last_advance - first_advance) // (2 * num_steps)).bit_length(), 62)
