"""Write results as text lines or as a single file."""

from pyspark.sql import Column, DataFrame

from emberline.session import unsorted_writes
from emberline.storage import store


def write_lines(
    df: DataFrame, path: str, line: Column, partition_by: str | None = None
) -> None:
    """Write one text line per row in parallel, optionally partitioned by `partition_by`."""
    partition_cols = [partition_by] if partition_by else []
    with unsorted_writes(df.sparkSession):
        df.select(line.alias("value"), *partition_cols).write.partitionBy(
            *partition_cols
        ).text(path)


def write_table_and_lines(
    df: DataFrame, output_dir: str, line: Column, partition_lines_by: str | None = None
) -> DataFrame:
    """Write machine-readable `table` and human-readable `lines` outputs, computing `df` once."""
    stored_df = store(df, f"{output_dir}/table")
    write_lines(stored_df, f"{output_dir}/lines", line, partition_lines_by)
    return stored_df


def write_single_file(summary_df: DataFrame, path: str) -> DataFrame:
    """Write an already aggregated result as exactly one Parquet file.

    `repartition` keeps upstream work parallel, whereas `coalesce` would run it in a single task.
    """
    summary_df.repartition(1).write.option("maxRecordsPerFile", 0).parquet(path)
    return summary_df.sparkSession.read.schema(summary_df.schema).parquet(path)
