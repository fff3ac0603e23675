"""Windows that fire at the watermark, accept updates during the allowed lateness, then expire."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from emberline.functions.measures import Measure, count, build_agg_exprs
from emberline.operators.ordering import Ordering, cumulative
from emberline.operators.time_windows import WINDOW_END, with_window
from emberline.operators.watermarks import WATERMARK
from emberline.storage import materialize

ARRIVAL = "arrival"
ON_TIME = "on_time"
LATE = "late"
TOO_LATE = "too_late"


def arrival_class(
    watermark: Column, window_end: Column, allowed_lateness: int
) -> Column:
    """Classify a row by the watermark at its arrival.

    Rows are `on_time` until the watermark reaches `window_end`, `late` until it reaches
    `window_end + allowed_lateness`, and `too_late` from then on.
    """
    return (
        when(watermark >= window_end + allowed_lateness, TOO_LATE)
        .when(watermark >= window_end, LATE)
        .otherwise(ON_TIME)
    )


def classify_arrivals(
    watermarked_df: DataFrame, time_col: str, size: int, allowed_lateness: int = 0
) -> DataFrame:
    """Add `window_end` and the `arrival` class to watermarked rows."""
    arrival = arrival_class(col(WATERMARK), col(WINDOW_END), allowed_lateness)
    return with_window(watermarked_df, time_col, size).withColumn(ARRIVAL, arrival)


def store_by_arrival_class(classified_df: DataFrame) -> DataFrame:
    """Materialize rows partitioned by arrival class, for reuse and partition pruning downstream."""
    return materialize(classified_df, partition_by=ARRIVAL)


def filter_accepted(classified_df: DataFrame) -> DataFrame:
    """Return rows that arrived on time or within the allowed lateness."""
    return classified_df.filter(col(ARRIVAL) != TOO_LATE)


def filter_too_late(classified_df: DataFrame) -> DataFrame:
    """Return rows that arrived after their window expired."""
    return classified_df.filter(col(ARRIVAL) == TOO_LATE)


def compute_firing_deltas(
    classified_df: DataFrame, keys: Sequence[str], order: str, **measures: Measure
) -> DataFrame:
    """Compute each window's firing deltas: one for all on-time rows, then one per late row.

    `late_<order>` is null for the on-time delta, and `firing` counts the late rows in each delta.
    """
    is_late = col(ARRIVAL) == LATE
    return (
        filter_accepted(classified_df)
        .groupBy(*keys, WINDOW_END, when(is_late, col(order)).alias(f"late_{order}"))
        .agg(*build_agg_exprs({"firing": count(is_late), **measures}))
    )


def accumulate_firings(
    deltas_df: DataFrame, keys: Sequence[str], order: str, **measures: Measure
) -> DataFrame:
    """Convert `compute_firing_deltas` output into cumulative `firing` and measure values."""
    measures = {"firing": count(), **measures}
    renamed_df = deltas_df.withColumnsRenamed(
        {name: f"_own_{name}" for name in measures}
    )
    fields = {
        name: cumulative(measure.of(f"_own_{name}"))
        for name, measure in measures.items()
    }
    by_firing = Ordering([*keys, WINDOW_END], [f"late_{order}"])
    return by_firing.scan(renamed_df, **fields).select(deltas_df.columns)


def window_firings(
    classified_df: DataFrame, keys: Sequence[str], order: str, **measures: Measure
) -> DataFrame:
    """Return the keys, `window_end`, `firing` and the measures for every window firing.

    Firing 0 covers the on-time rows, if any. Each late row triggers another firing, numbered
    from 1.
    """
    deltas_df = materialize(
        compute_firing_deltas(classified_df, keys, order, **measures)
    )
    return accumulate_firings(deltas_df, keys, order, **measures).drop(f"late_{order}")


def summarize_window_outcomes(
    firings_df: DataFrame,
    too_late_df: DataFrame,
    keys: Sequence[str],
    *result_cols: str,
) -> DataFrame:
    """Return each window's `on_time`, `late` and `diverted` row counts and final results.

    `firings_df` must include a row count named `n`. `result_cols` are taken from the last firing
    and are null if every row in the window arrived too late.
    """
    window_keys = [*keys, WINDOW_END]
    late_count = coalesce(F.max("firing"), lit(0))
    return (
        firings_df.unionByName(
            too_late_df.select(*window_keys), allowMissingColumns=True
        )
        .groupBy(*window_keys)
        .agg(
            (coalesce(F.max("n"), lit(0)) - late_count).alias(ON_TIME),
            late_count.alias(LATE),
            count_if(col("firing").isNull()).alias("diverted"),
            *[max_by(name, "firing").alias(name) for name in result_cols],
        )
    )


def compare_delays(
    watermarked_df: DataFrame,
    time_col: str,
    size: int,
    allowed_lateness: int,
    delays: Sequence[int],
) -> DataFrame:
    """Count rows per arrival class for each watermark `delay` in a single pass.

    The watermark in `watermarked_df` must have been computed with zero delay.
    """

    def count_by_class(delay: int) -> Column:
        arrival = arrival_class(
            col(WATERMARK) - delay, col(WINDOW_END), allowed_lateness
        )
        counts = [
            count_if(arrival == name).alias(name) for name in (ON_TIME, LATE, TOO_LATE)
        ]
        return struct(lit(delay).alias("delay"), *counts)

    totals_df = with_window(watermarked_df, time_col, size).agg(
        array(*map(count_by_class, delays)).alias("delays")
    )
    return totals_df.select(inline("delays"))
