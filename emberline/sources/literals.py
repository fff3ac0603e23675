"""Create DataFrames from literals, for trying out operators and for small lookup tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from records, storing their input order in `seq`."""
    indexed_records = [(seq, *record) for seq, record in enumerate(records)]
    return spark.createDataFrame(indexed_records, f"seq bigint, {schema}")


def from_values(spark: SparkSession, values: Iterable, data_type: str) -> DataFrame:
    """Create a DataFrame with a `value` column, storing the input order in `seq`."""
    return from_records(spark, ((value,) for value in values), f"value {data_type}")


def from_sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Generate the integers from `first` to `last` inclusive, in parallel."""
    return spark.range(first, last + 1).toDF("value")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
