"""Upsert rows into a relational table over JDBC."""

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", re.ASCII)


def upsert_rows(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: Mapping[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Upsert `df` into `table`, updating all rows that match on `keys` and inserting new keys.

    `df` must have one row per key and use the target's column names. Executors load it into a new
    staging table over at most `max_connections` connections. The database then applies the changes
    in one transaction, and retries are idempotent. The target needs no unique constraint, but its
    keys need a binary collation if they may differ only in case or trailing spaces.
    """
    staging = f"stage_{uuid.uuid4().hex[:20]}"
    setup_statements, upsert_statements = build_upsert_statements(
        table, staging, df.columns, keys
    )
    properties = dict(properties or {})
    with closing(_connect(df, url, properties)) as connection:
        _execute_transaction(connection, setup_statements)
        try:
            writer = df.write.option("numPartitions", max_connections)
            writer.jdbc(url, staging, mode="append", properties=properties)
            _execute_transaction(connection, upsert_statements)
        finally:
            _execute_transaction(connection, [f"DROP TABLE {staging}"])


def build_upsert_statements(
    table: str, staging: str, columns: Sequence[str], keys: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Build standard SQL to create the staging table and to upsert its rows into `table`."""
    for name in (table, *columns, *keys):
        if not _IDENTIFIER_PATTERN.fullmatch(name):
            raise ValueError(f"not a plain SQL name: {name!r}")
    column_list = ", ".join(columns)
    join_condition = " AND ".join(f"{staging}.{key} = {table}.{key}" for key in keys)
    assignments = ", ".join(
        f"{name} = (SELECT {staging}.{name} FROM {staging} WHERE {join_condition})"
        for name in columns
        if name not in keys
    )
    setup_statements = [
        f"CREATE TABLE {staging} AS SELECT {column_list} FROM {table} WHERE 1 = 0",
        f"CREATE INDEX {staging}_keys ON {staging} ({', '.join(keys)})",
    ]
    upsert_statements = [
        f"UPDATE {table} SET {assignments} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})",
        f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {join_condition})",
    ]
    return setup_statements, upsert_statements


def _connect(df: DataFrame, url: str, properties: Mapping[str, str]):
    java = df.sparkSession._jvm.java
    java_properties = java.util.Properties()
    for name, value in properties.items():
        java_properties.setProperty(name, value)
    connection = java.sql.DriverManager.getConnection(url, java_properties)
    connection.setAutoCommit(False)
    return connection


def _execute_transaction(connection, statements: Sequence[str]) -> None:
    """Run the statements as one transaction."""
    is_derby = "Derby" in connection.getMetaData().getDatabaseProductName()
    try:
        with closing(connection.createStatement()) as statement:
            for sql in statements:
                # Derby requires WITH NO DATA on CREATE TABLE AS; MySQL does not support it.
                needs_clause = is_derby and sql.startswith("CREATE TABLE")
                statement.executeUpdate(f"{sql} WITH NO DATA" if needs_clause else sql)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
