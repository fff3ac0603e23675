"""Replay historical data through a streaming job, to backfill it or test a change."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx, when

from emberline.operators.partitioning import repartition_small_scan
from emberline.session import unsorted_writes
from emberline.storage import Folder

# Delivery sizes only need to be equal within a relative error of 1 / this factor.
_QUANTILE_ACCURACY_FACTOR = 20
_DELIVERY = "delivery"


def replay(
    df: DataFrame, order_col: str, landing_path: str, deliveries: int
) -> Iterator[bool]:
    """Copy `df` to a new directory in up to `deliveries` batches, range-partitioned by `order_col`.

    Yields after each delivery so the caller can run a job on `landing_path`; the value is True for
    the last one. Every row is delivered exactly once, unchanged. All deliveries are staged in one
    pass in a hidden directory, then each is published atomically to form one micro-batch.
    """
    if deliveries < 1:
        raise ValueError("there must be at least one delivery")
    landing_dir = Folder(df.sparkSession, landing_path)
    staging_dir = Folder(df.sparkSession, landing_dir.child("_waiting"))
    deliveries_df = repartition_small_scan(df, order_col).withColumn(
        _DELIVERY, _delivery_number(df, order_col, deliveries)
    )
    with unsorted_writes(df.sparkSession):
        deliveries_df.write.parquet(staging_dir.path, partitionBy=_DELIVERY)
    partition_names = sorted(
        staging_dir.names(), key=lambda name: int(name.removeprefix(f"{_DELIVERY}="))
    )
    for name in partition_names:
        landing_dir.move_in(staging_dir.child(name), name)
        yield name == partition_names[-1]
    if not partition_names:
        yield True


def _delivery_number(df: DataFrame, order_col: str, deliveries: int) -> Column:
    percentiles = [i / deliveries for i in range(1, deliveries + 1)]
    upper_bounds = (
        df.agg(
            percentile_approx(
                order_col, percentiles, _QUANTILE_ACCURACY_FACTOR * deliveries
            )
        ).first()[0]
        or []
    )
    delivery_id = when(col(order_col).isNull(), 0)
    for index, upper_bound in enumerate(upper_bounds[:-1]):
        delivery_id = delivery_id.when(col(order_col) <= upper_bound, index)
    return delivery_id.otherwise(deliveries - 1)
