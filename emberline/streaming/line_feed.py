"""Stream lines from Parquet files with a `seq` column or from plain text files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from emberline.schemas import LINES
from emberline.sources import text_files
from emberline.sources.tables import file_stream, stream_table
from emberline.streaming.micro_batches import MicroBatch, run_micro_batches


def run_on_lines(
    spark: SparkSession,
    source: str,
    input_format: str,
    job_dir: str,
    batch_fn: Callable[[MicroBatch, DataFrame], None],
    trigger_interval: str | None = None,
    files_per_trigger: int = 0,
) -> None:
    """Call `batch_fn` with each micro-batch and a DataFrame of its lines (`seq`, `line`)."""
    if text_files.is_text(input_format):
        stream_df = text_files.with_file_metadata(
            file_stream(spark, files_per_trigger).text(source)
        )
        run_micro_batches(
            stream_df,
            job_dir,
            lambda batch: batch_fn(batch, _number_lines(batch)),
            trigger_interval,
        )
    else:
        stream_df = stream_table(spark, source, LINES, files_per_trigger)
        run_micro_batches(
            stream_df,
            job_dir,
            lambda batch: batch_fn(batch, batch.rows),
            trigger_interval,
        )


def _number_lines(batch: MicroBatch) -> DataFrame:
    """Number lines, continuing from earlier micro-batches. A batch's files are ordered by path."""
    scanned_df = text_files.with_scan_order(batch.rows)
    block_counts_df = batch.keep(text_files.count_lines_per_block(scanned_df))
    offset = batch.recalled("lines_read") or 0
    batch.remember(
        "lines_read", offset + (block_counts_df.agg(F.sum("lines")).first()[0] or 0)
    )
    return text_files.number_lines_across_files(scanned_df, block_counts_df).withColumn(
        "seq", col("seq") + offset
    )
