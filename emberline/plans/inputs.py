"""Shared query helpers: table loaders, job runners and reusable SQL fragments."""

from collections.abc import Callable
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.parsing import parse_lines, filter_valid_readings
from emberline.sources.replay import replay
from emberline.sources.tables import load_table, table_path
from emberline.storage import passing_folder, create_work_folder


def load_readings(spark: SparkSession, data_dir: str, **checks: bool) -> DataFrame:
    """Load valid rows from `sensor_readings`; see `filter_valid_readings` for the checks."""
    return filter_valid_readings(
        load_table(spark, data_dir, "sensor_readings"), **checks
    )


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load `seq` and `line` from `sensor_lines`, dropping null lines."""
    lines_df = load_table(spark, data_dir, "sensor_lines")
    return lines_df.select("seq", "line").filter("line IS NOT NULL")


def load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(load_raw_lines(spark, data_dir))


def run_job(
    spark: SparkSession, job: Callable, data_dir: str, *tables: str
) -> DataFrame:
    """Run a batch job on the named tables."""
    source_paths = [table_path(data_dir, table) for table in tables]
    return job(spark, *source_paths, create_work_folder(spark, job.__name__))


def replay_job(
    spark: SparkSession,
    job: Callable,
    source_df: DataFrame,
    order_col: str = "seq",
    deliveries: int = 2,
    **options,
) -> DataFrame:
    """Replay a DataFrame in batches through a streaming job, restarting the job for each batch."""
    output_dir = create_work_folder(spark, job.__name__)
    with passing_folder(spark, "inbox") as input_dir:
        for is_last in replay(source_df, order_col, input_dir, deliveries):
            if "end_of_input" in signature(job).parameters:
                options["end_of_input"] = is_last
            result_df = job(spark, source=input_dir, output=output_dir, **options)
    return result_df


def readings_sql(finite: bool = False, timed: bool = False) -> str:
    return f"""(
    SELECT * FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
      {"AND isfinite(temperature)" if finite else ""}
      {"AND ts BETWEEN 0 AND 9999999999" if timed else ""})"""


def validated_lines_sql(relation: str = "sensor_lines", line_col: str = "line") -> str:
    """Build a subquery that adds each line's validation `status` and any parseable fields."""
    return rf"""(
    SELECT *, f[1] AS id, TRY_CAST(f[2] AS BIGINT) AS ts, TRY_CAST(number AS DOUBLE) AS temperature,
           CASE WHEN {line_col} IS NULL THEN 'null_line'
                WHEN len(f) < 3 THEN 'short'
                WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR ts IS NULL THEN 'bad_ts'
                WHEN NOT regexp_full_match(
                    number, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                THEN 'bad_temperature'
                ELSE 'ok' END AS status
    FROM (SELECT *, string_split({line_col}, ',') AS f,
                 regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS number
          FROM {relation}))"""


def parsed_sql(
    relation: str = "sensor_lines", line_col: str = "line", timed: bool = False
) -> str:
    return f"""(
    SELECT * EXCLUDE (f, number, status) FROM {validated_lines_sql(relation, line_col)}
    WHERE status = 'ok' {"AND ts BETWEEN 0 AND 9999999999" if timed else ""})"""


def tokens_sql(relation: str, separator: str, token_col: str) -> str:
    return f"""(
    SELECT * EXCLUDE (pieces), unnest(pieces) AS {token_col},
           CAST(generate_subscripts(pieces, 1) - 1 AS INTEGER) AS pos
    FROM (SELECT *, string_split(rtrim(line, '{separator}'), '{separator}') AS pieces FROM {relation}
          WHERE line = '' OR rtrim(line, '{separator}') <> ''))"""


def with_watermark_sql(relation: str) -> str:
    """Build a subquery that adds `latest` (max prior `ts`), `watermark` and 15s `window_end`."""
    return f"""(
    SELECT *, latest - 1 AS watermark, ts // 15 * 15 + 15 AS window_end
    FROM (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS latest
          FROM {relation}))"""


def with_temperature_text_sql(relation: str) -> str:
    """Build a subquery that adds the formatted temperature as `temperature_text`."""
    return f"""(
    SELECT *, CASE
        WHEN isnan(temperature) THEN 'NaN'
        WHEN isinf(temperature) THEN minus || 'Infinity'
        WHEN temperature = 0 OR (abs(temperature) >= 0.001 AND abs(temperature) < 1e7)
        THEN minus || plain
        ELSE minus || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || exponent
        END AS temperature_text
    FROM (SELECT *, if(signbit(temperature), '-', '') AS minus,
                 CAST(abs(temperature) AS VARCHAR) AS plain,
                 split_part(plain, 'e', 1) AS mantissa,
                 replace(mantissa, '.', '') AS padded,
                 trim(padded, '0') AS digits,
                 coalesce(TRY_CAST(split_part(plain, 'e', 2) AS INTEGER), 0)
                     + strpos(mantissa || '.', '.') - 2
                     - (length(padded) - length(ltrim(padded, '0'))) AS exponent
          FROM {relation}))"""


def is_nan_sql(expr: str) -> str:
    """Check for NaN as text, as DuckDB may evaluate `isnan` from Parquet stats that omit NaN."""
    return f"(CAST({expr} AS VARCHAR) LIKE '%nan')"


IS_HIGH_SQL = f"(temperature > 30 AND NOT {is_nan_sql('temperature')})"
READING_TEXT_SQL = (
    "'SensorReading{id=''' || id || ''', timestamp=' || ts "
    "|| ', temperature=' || temperature_text || '}'"
)
