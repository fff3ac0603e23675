"""Consumer group offsets and lag for partitioned topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, unix_micros, when

from emberline.operators.lookup import join_lookup

PARTITION_KEY_COLUMNS = ("topic", "partition_no")
MESSAGE_KEY_COLUMNS = (*PARTITION_KEY_COLUMNS, "msg_offset")


def dedup_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages. Redeliveries are identical in every column."""
    return messages_df.distinct()


def filter_unconsumed(
    messages_df: DataFrame, offsets_df: DataFrame, keep_unlisted: bool = False
) -> DataFrame:
    """Return messages at or after their partition's `next_offset`, given a single group's offsets.

    A partition with no committed offset starts at its end offset, so it yields no rows from a
    snapshot. Set `keep_unlisted` for live sources, which only deliver messages from that point on.
    """
    joined_df = join_lookup(
        messages_df,
        offsets_df.select(*PARTITION_KEY_COLUMNS, "next_offset"),
        PARTITION_KEY_COLUMNS,
        "left",
    )
    is_unconsumed = coalesce(
        col("msg_offset") >= col("next_offset"), lit(keep_unlisted)
    )
    return joined_df.filter(is_unconsumed).select(messages_df.columns)


def consumer_lag(messages_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the partition's `end_offset` and `pending` message count for each committed offset.

    Offsets can have gaps, so lag is computed by counting messages rather than subtracting offsets.
    `oldest_pending_us` is the earliest send time among pending messages. Consumed messages are
    aggregated before the shuffle.
    """
    group_keys = ["group_id", *PARTITION_KEY_COLUMNS]
    joined_df = join_lookup(
        messages_df.select(*MESSAGE_KEY_COLUMNS, "msg_time"),
        offsets_df,
        PARTITION_KEY_COLUMNS,
    )
    is_pending = col("msg_offset") >= col("next_offset")
    return (
        joined_df.unionByName(offsets_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_distinct(when(is_pending, col("msg_offset"))).alias("pending"),
            F.min(when(is_pending, unix_micros("msg_time"))).alias("oldest_pending_us"),
        )
    )
