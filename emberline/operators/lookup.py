"""Join records to a lookup table with one or a few rows per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is within `max_broadcast_rows`, else a shuffle join.

    `lookup_df` is read twice, so it should be materialized or cached. For shuffle joins, adaptive
    query execution (AQE) splits partitions skewed by hot keys.
    """
    can_broadcast = (
        lookup_df.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    )
    return df.join(
        broadcast(lookup_df) if can_broadcast else lookup_df, list(join_keys), how
    )
