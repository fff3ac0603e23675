"""Count-based tumbling and sliding windows per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from emberline.functions.measures import count
from emberline.functions.times import window_end
from emberline.operators.ordering import Ordering, cumulative, trailing


def moving_aggregates(
    rows: DataFrame, by: Ordering, size: int, slide: int, **aggregates: Column
) -> DataFrame:
    """Return every `slide`-th row per key, with aggregates over the key's last `size` rows.

    Adds `nth` (row number) and `n` (rows in the window). Initial windows are partial, not padded.
    Requires one shuffle and supports streaming. The cost is O(`size`) per row, so prefer
    `count_windows` for batch tables with large slides.
    """
    _validate_window(size, slide)
    trailing_fields = {
        name: trailing(aggregate, size) for name, aggregate in aggregates.items()
    }
    row_number = col("nth")
    return (
        by.scan(rows, nth=cumulative(count()), **trailing_fields)
        .filter(row_number % slide == 0)
        .select(
            *rows.columns,
            row_number,
            least(row_number, lit(size)).alias("n"),
            *aggregates,
        )
    )


def count_windows(
    rows: DataFrame,
    by: Ordering,
    size: int,
    slide: int | None = None,
    **aggregates: Column
) -> DataFrame:
    """Return the keys, `nth`, `n` and the aggregates for each window of `size` rows.

    Each window ends at the key's `nth` row, a multiple of `slide`. Windows are tumbling if `slide`
    is omitted. Rows after the last window end are dropped. The cost is O(`size / slide`) per row.
    """
    slide = size if slide is None else slide
    _validate_window(size, slide)
    row_number = col("_number")
    first_end = window_end(row_number - 1, slide)
    last_end = row_number + size - 1
    window_ends = when(first_end <= last_end, sequence(first_end, last_end, lit(slide)))
    return (
        by.scan(rows, _number=cumulative(count()))
        .withColumn("nth", first_end if slide == size else explode(window_ends))
        .groupBy(*by.keys, "nth")
        .agg(
            F.max(row_number).alias("_reached"),
            F.count("*").alias("n"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .filter(col("_reached") == col("nth"))
        .drop("_reached")
    )


def _validate_window(size: int, slide: int) -> None:
    if size < 1 or slide < 1:
        raise ValueError("size and slide must be at least one row")
