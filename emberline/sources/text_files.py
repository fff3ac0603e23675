"""Read plain text files and recover their line order.

A large file is split into blocks that are read in parallel, and each task only knows the order
within its block. Per-block line counts give each block's offset, so the lines can be numbered
without sorting or shuffling them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    substring_index,
    url_decode,
    when,
)

from emberline.functions.measures import sum_measure
from emberline.operators.lookup import join_lookup
from emberline.operators.ordering import Ordering, cumulative
from emberline.operators.partitioning import repartition_small_scan
from emberline.schemas import LINES
from emberline.sources.tables import file_stream, read_table
from emberline.storage import materialize

_BLOCK_KEYS = ["_path", "_block"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
BLOCKS_CHANGED_ERROR = (
    "the text files, or the way they are split, changed after their lines were counted"
)
# Each block row holds a path and a few numbers: about 200 MB to broadcast for 128 TB of text.
_MAX_BROADCAST_BLOCKS = 1_000_000


def is_text(input_format: str) -> bool:
    if input_format not in ("parquet", "text"):
        raise ValueError(
            f"the input format must be parquet or text, not {input_format}"
        )
    return input_format == "text"


def read_lines(
    spark: SparkSession, path: str, input_format: str = "parquet"
) -> DataFrame:
    """Read `seq` and `line` from a Parquet table, or derive them from plain `text` files.

    For text files, path order is treated as arrival order.
    """
    if not is_text(input_format):
        return repartition_small_scan(read_table(spark, path, LINES), "seq")
    return number_lines_across_files(*_scan_with_block_counts(spark, path))


def read_unordered_lines(
    spark: SparkSession, path: str, input_format: str
) -> DataFrame:
    """Read only `line`, avoiding the cost of recovering line order for text files."""
    if is_text(input_format):
        return spark.read.text(path).select(col("value").alias("line"))
    return read_lines(spark, path).select("line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` with its `file_name` and 1-based `line_no` within that file."""
    lines_df, blocks_df = _scan_with_block_counts(spark, path)
    running_count = F.sum("lines").over(Window.partitionBy("_path").orderBy("_block"))
    blocks_df = blocks_df.withColumns(
        {"_through": running_count, "file_name": _file_name(col("_path"))}
    )
    return _number(lines_df, blocks_df, "line_no").select(
        "file_name", "line_no", "line"
    )


def stream_text(spark: SparkSession, input_dir: str, per_trigger: int = 0) -> DataFrame:
    """Stream `file_name` and `line` from text files as they arrive in a directory."""
    return (
        file_stream(spark, per_trigger)
        .text(input_dir)
        .select(
            _file_name(col("_metadata.file_name")).alias("file_name"),
            col("value").alias("line"),
        )
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its file path and block offset."""
    return text_df.select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block"),
        col("value").alias("line"),
    )


def with_scan_order(lines_df: DataFrame) -> DataFrame:
    """Add a `_row` ID that records the read order within each partition."""
    return lines_df.withColumn("_row", monotonically_increasing_id())


def count_lines_per_block(lines_df: DataFrame) -> DataFrame:
    """Return each block's line count and last row ID, given the output of `with_scan_order`."""
    return lines_df.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("lines"), F.max("_row").alias("_last")
    )


def number_lines_across_files(lines_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Assign each `line` a 1-based `seq` across all files, ordered by path."""
    offsets_df = Ordering([], _BLOCK_KEYS).scan(
        blocks_df, _through=cumulative(sum_measure("lines"))
    )
    return _number(lines_df, offsets_df, "seq").select("seq", "line")


def _scan_with_block_counts(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the text scan and its materialized per-block line counts. The text is not copied.

    Later scans must use the same file splits. Splits depend on the number of cores, which can
    change on a cluster, so the session's minimum partition count is pinned unless already set.
    """
    sc = spark.sparkContext
    if (
        not sc.master.startswith("local[")
        and spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(_MIN_PARTITIONS_SETTING, sc.defaultParallelism)
    lines_df = with_scan_order(with_file_metadata(spark.read.text(path)))
    return lines_df, materialize(count_lines_per_block(lines_df))


def _number(lines_df: DataFrame, blocks_df: DataFrame, output_col: str) -> DataFrame:
    """Number each line by its offset from `_through`, the last line number in its block."""
    offset_from_end = col("_last") - col("_row")
    joined_df = join_lookup(
        lines_df, blocks_df, _BLOCK_KEYS, "left", _MAX_BROADCAST_BLOCKS
    )
    line_number = when(
        (offset_from_end >= 0) & (offset_from_end < col("lines")),
        col("_through") - offset_from_end,
    )
    return joined_df.withColumn(
        output_col, line_number.otherwise(raise_error(BLOCKS_CHANGED_ERROR))
    )


def _file_name(uri: Column) -> Column:
    """Return the percent-decoded last segment of a URI, preserving literal plus signs."""
    name = substring_index(uri, "/", -1)
    decoded_name = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded_name).otherwise(name)
