"""Turn raw `id,ts,temperature` lines into typed readings, and pick the usable typed ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from emberline.functions.numbers import is_finite
from emberline.functions.times import is_epoch_seconds

OK = "ok"

# The line format. Quoting is not supported, and fields after the third are ignored.
_ID = r"[^,]*"
_TS = r"[+-]?[0-9]+"
_NUMBER = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
_BLANKS = r"[\x00-\x20]*"
_LINE = rf"\A{_ID},{_TS},{_BLANKS}{_NUMBER}{_BLANKS}(?:,|\z)"


def validate_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add `status`, `id`, `ts` and `temperature` to every row.

    The status is `ok`, or the first of `null_line`, `short`, `bad_ts` and `bad_temperature` that
    applies. A valid line is replaced by its typed fields; a malformed one keeps its raw text.
    """
    is_valid = col("status") == OK
    masked_cols = {
        "id": when(is_valid, col("id")),
        line_col: when(~is_valid, col(line_col)),
    }
    validated_df = _with_parse_result(lines, line_col).withColumns(masked_cols)
    return validated_df.select(*lines.columns, "status", "id", "ts", "temperature")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Replace `line_col` with `id`, `ts` and `temperature`, dropping malformed lines."""
    other_cols = [name for name in lines.columns if name != line_col]
    readings = _with_parse_result(lines, line_col).filter(col("status") == OK)
    return readings.select(*other_cols, "id", "ts", "temperature")


def _with_parse_result(lines: DataFrame, line_col: str) -> DataFrame:
    """Add the status and typed fields, parsing each line exactly once.

    Catalyst copies a projected expression into every filter that uses it, but not a generator's
    output, hence the one-element `inline`. The id is extracted first, so that a filter on the id
    is pushed down and skips parsing other sensors' lines.
    """
    text = col(line_col)
    with_id_df = lines.withColumn("id", substring_index(text, ",", 1))
    split_df = with_id_df.withColumn("_fields", split(text, ",", 4))
    return split_df.select(
        "*", inline(array(_parse_result(text, col("_fields"))))
    ).drop("_fields")


def _parse_result(text: Column, fields: Column) -> Column:
    ts_text = get(fields, 1)
    ts = ts_text.try_cast("bigint")
    temperature = get(fields, 2).try_cast("double")
    error_status = (
        when(text.isNull(), "null_line")
        .when(size(fields) < 3, "short")
        .when(~ts_text.rlike(rf"\A{_TS}\z") | ts.isNull(), "bad_ts")
        .otherwise("bad_temperature")
    )

    def build_result(status: Column, ts: Column, temperature: Column) -> Column:
        return struct(
            status.alias("status"), ts.alias("ts"), temperature.alias("temperature")
        )

    accepted = build_result(lit(OK), ts, temperature)
    rejected = build_result(
        error_status, lit(None).cast("bigint"), lit(None).cast("double")
    )
    return when(text.rlike(_LINE) & ts.isNotNull(), accepted).otherwise(rejected)


def filter_valid_readings(
    readings: DataFrame, finite: bool = False, timed: bool = False
) -> DataFrame:
    """Return readings with non-null `id`, `ts` and `temperature`.

    `finite` also drops NaN and infinite temperatures, and `timed` drops timestamps that are not
    valid epoch seconds.
    """
    is_valid = (
        col("id").isNotNull() & col("ts").isNotNull() & col("temperature").isNotNull()
    )
    if finite:
        is_valid &= is_finite("temperature")
    if timed:
        is_valid &= is_epoch_seconds("ts")
    return readings.filter(is_valid)
