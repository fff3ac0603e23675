"""Running per-key computations: maxima, counts, histories and latest values.

The operators that take an `Ordering` also support streaming, when given the ordering returned by
`streaming.ordering.stateful_ordering`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from emberline.functions.columns import ColumnOrName
from emberline.functions.measures import count, max_measure, min_measure
from emberline.operators.ordering import (
    Ordering,
    lead_field,
    lag_field,
    cumulative,
    trailing,
)


def running_count(
    df: DataFrame, ordering: Ordering, output_col: str = "n"
) -> DataFrame:
    """Number each key's rows from 1."""
    return ordering.scan(df, **{output_col: cumulative(count())})


def running_maxima(
    df: DataFrame, ordering: Ordering, value_col: str, time_col: str
) -> DataFrame:
    """Add each key's running maximum and the associated timestamps.

    `highest` is the maximum, `highest_<time_col>` the time of the earliest row that reached it, and
    `first_<time_col>` the time of the key's first row. NaN sorts above every number. The order
    columns must be integers. Columns that the caller does not select are not computed.
    """
    reverse_order = [bitwise_not(name) for name in ordering.order]
    timestamp = col(time_col).alias("_time")
    windowed_df = ordering.scan(
        df,
        highest=cumulative(max_measure(value_col)),
        _peak=cumulative(max_measure(struct(value_col, *reverse_order, timestamp))),
        _first=cumulative(min_measure(struct(*ordering.order, timestamp))),
    )
    return windowed_df.select(
        *df.columns,
        "highest",
        col("_peak._time").alias(f"highest_{time_col}"),
        col("_first._time").alias(f"first_{time_col}"),
    )


def with_history(
    df: DataFrame, ordering: Ordering, value_col: str, length: int
) -> DataFrame:
    """Add `history`: the values of the key's previous `length` rows, oldest first."""
    return ordering.scan(
        df, history=trailing(collect_list(value_col), length, include_current=False)
    )


def with_key_state(
    df: DataFrame,
    ordering: Ordering,
    value_col: str,
    length: int,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Add per-key state: a running count, a history and the latest value per condition.

    `n` counts the key's rows, and `history` is as in `with_history`. Each entry in `conditions`
    becomes a column with the value of the latest matching row, including the current row.
    """
    versioned_value = struct(*ordering.order, col(value_col).alias("_value"))
    windowed_df = ordering.scan(
        df,
        n=cumulative(count()),
        history=trailing(collect_list(value_col), length, include_current=False),
        **{
            name: cumulative(max_measure(when(cond, versioned_value)))
            for name, cond in conditions.items()
        },
    )
    return windowed_df.withColumns({name: col(name)["_value"] for name in conditions})


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each key's last row by `order`, which must not be null. Uses map-side aggregation."""
    return _pick_per_key(df, keys, order, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return each key's first row by `order`, which must not be null. Uses map-side aggregation."""
    return _pick_per_key(df, keys, order, min_by)


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    if len(order) == 1:
        # Without a struct, Spark can use hash aggregation instead of sorting for numeric columns.
        deduped_df = df.groupBy(*keys).agg(
            *[agg_fn(name, *order).alias(name) for name in value_cols]
        )
    else:
        row = agg_fn(struct(*value_cols), struct(*order))
        deduped_df = df.groupBy(*keys).agg(row.alias("_row")).select(*keys, "_row.*")
    return deduped_df.select(df.columns)


def build_change_log(
    df: DataFrame, snapshot_df: DataFrame, key_col: str, order_col: str, value_col: str
) -> DataFrame:
    """Build the change log for upserting each row of `df` into the table `snapshot_df`.

    Adds `change` (`insert` or `update`), `old_<value_col>` and `next_<order_col>`, the point at
    which the row's value is superseded. Duplicate snapshot keys resolve to their maximum value.
    """
    # Snapshot values are unioned in with a null order, which sorts first, so no join is needed.
    initial_df = snapshot_df.groupBy(key_col).agg(F.max(value_col).alias(value_col))
    upserts_df = df.select(order_col, key_col, value_col).unionByName(
        initial_df, allowMissingColumns=True
    )
    old_value_col = f"old_{value_col}"
    next_order_col = f"next_{order_col}"
    fields = {
        "_is_known": lag_field(lit(True)),
        old_value_col: lag_field(value_col),
        next_order_col: lead_field(order_col),
    }
    change_type = when(col("_is_known"), "update").otherwise("insert")
    return (
        Ordering([key_col], [order_col])
        .scan(upserts_df, **fields)
        .filter(col(order_col).isNotNull())
        .select(
            order_col,
            key_col,
            value_col,
            change_type.alias("change"),
            old_value_col,
            next_order_col,
        )
    )
