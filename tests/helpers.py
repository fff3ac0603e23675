"""Test helpers for writing job input and for reading and comparing results."""

import io
import math
import threading
import uuid
from collections import defaultdict
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.schemas import TABLES

NAN, INF = math.nan, math.inf

# All threads share stdout, so only one may redirect it at a time.
_STDOUT_LOCK = threading.Lock()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return connection


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows in any order, with float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert len(actual) == len(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    table = actual.toArrow()
    schema = pa.schema([field.with_nullable(True) for field in table.schema])
    expected_records = [dict(zip(schema.names, row, strict=True)) for row in expected]
    assert_same_table(table, pa.Table.from_pylist(expected_records, schema))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def get_plan_text(df: DataFrame, mode: str = "simple") -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def text_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all part files under a directory."""
    return sorted(
        line
        for path in directory.rglob("part-*")
        for line in path.read_text().splitlines()
    )


def group_by_key(rows: list[tuple], key_index: int = 0) -> dict[object, list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_index]].append(row)
    return groups


def write_stream_input(
    source_dir: Path, rows: list[tuple] | pa.Table, schema: str | None = None
) -> None:
    """Write one Parquet file to a streaming source directory."""
    if schema is not None:
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    source_dir.mkdir(exist_ok=True)
    temp_path = source_dir / "_draft"
    pq.write_table(rows, temp_path)
    temp_path.rename(source_dir / f"{uuid.uuid4().hex}.parquet")
