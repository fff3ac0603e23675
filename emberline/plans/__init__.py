"""Named queries over a data directory containing the tables in `schemas.TABLES`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a full job give it a
new working directory on shared storage. A `<NAME>_SQL` constant next to a query holds the
equivalent DuckDB SQL, which the tests use as a reference.
"""
