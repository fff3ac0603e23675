"""Read Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from emberline.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table defined in `schemas.TABLES` from `data_dir`."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def file_stream(spark: SparkSession, per_trigger: int = 0) -> DataStreamReader:
    """Return a stream reader limited to `per_trigger` files per micro-batch (0 for no limit).

    Files are processed oldest first; the rest are deferred to later micro-batches.
    """
    return spark.readStream.options(
        **{"maxFilesPerTrigger": per_trigger} if per_trigger else {}
    )


def stream_table(
    spark: SparkSession, input_dir: str, schema: str, per_trigger: int = 0
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, such as another job's output."""
    reader = file_stream(spark, per_trigger).schema(schema)
    return reader.option("recursiveFileLookup", True).parquet(input_dir)
