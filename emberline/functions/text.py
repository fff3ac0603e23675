"""String tokenization, length and formatting expressions."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    encode,
    lit,
    octet_length,
    rtrim,
    shiftright,
    spark_partition_id,
    split,
    when,
)

from emberline.functions.columns import ColumnOrName, as_column
from emberline.functions.numbers import format_double


def split_line(line: ColumnOrName, separator: str) -> Column:
    """Split on a single-character separator, dropping only trailing empty tokens.

    An empty line yields one empty token. A null or separator-only line yields null, for which
    `explode` produces no rows.
    """
    if len(separator) != 1:
        raise ValueError("the separator must be a single character")
    line = as_column(line)
    trimmed = rtrim(line, lit(separator))
    return when((trimmed != "") | (line == ""), split(trimmed, re.escape(separator)))


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, as on the JVM. Characters above U+FFFF count as 2."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def format_reading(
    sensor_id: ColumnOrName = "id",
    ts: ColumnOrName = "ts",
    temperature: ColumnOrName = "temperature",
) -> Column:
    """Format a reading as the string that downstream consumers expect."""
    return concat(
        lit("SensorReading{id='"),
        as_column(sensor_id),
        lit("', timestamp="),
        as_column(ts).cast("string"),
        lit(", temperature="),
        format_double(temperature),
        lit("}"),
    )


def format_tuple(*fields: ColumnOrName) -> Column:
    """Format fields as `(a,b,c)`, without escaping."""
    string_cols = [
        coalesce(as_column(field).cast("string"), lit("null")) for field in fields
    ]
    return concat(lit("("), concat_ws(",", *string_cols), lit(")"))


def prefix_with_label(
    label: Column, value: ColumnOrName, with_task: bool = False
) -> Column:
    """Format a value as `label> value` to distinguish outputs in a shared log.

    If `with_task` is set, include the 1-based task index, as in `label:3> value`.
    """
    if with_task:
        label = concat_ws(":", label, (spark_partition_id() + 1).cast("string"))
    return concat(label, lit("> "), as_column(value).cast("string"))
