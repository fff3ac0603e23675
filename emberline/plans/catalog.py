"""Discover the named queries and run them by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from emberline.plans import (
    alerts,
    connectors,
    custom,
    estimates,
    lateness,
    quality,
    rolling,
    routing,
    streams,
    text,
    windows,
)
from emberline.storage import store

_BATCH_MODULES = (
    text,
    routing,
    rolling,
    windows,
    lateness,
    alerts,
    quality,
    custom,
    estimates,
)
_STREAMING_MODULES = (streams, connectors)


def discover_spark_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules` that take `spark`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return discover_spark_functions(*_BATCH_MODULES, *_STREAMING_MODULES)


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query on the tables in `data_dir` and write the result as Parquet."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(f"there is no query {name}; choose from {', '.join(queries)}")
    return store(queries[name](spark, data_dir), output)
