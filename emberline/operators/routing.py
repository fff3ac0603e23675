"""Split a feed by tag or route, and union feeds. All operators also support streaming."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, concat, lit, when

from emberline.functions.columns import ColumnOrName, as_column

MAIN = "main"


def add_tags(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Add `tags`: the names, in alphabetical order, of all conditions that a row meets."""
    tag_arrays = [
        when(conditions[name], lit([name])).otherwise(array().cast("array<string>"))
        for name in sorted(conditions)
    ]
    return df.withColumn("tags", concat(*tag_arrays))


def filter_by_tags(df: DataFrame, *tags: str) -> DataFrame:
    """Return the rows that have any of `tags`. A row matching several is returned once."""
    conditions = [array_contains("tags", tag) for tag in tags]
    return df.filter(reduce(lambda a, b: a | b, conditions, lit(False)))


def assign_route(df: DataFrame, side_outputs: Mapping[str, Column]) -> DataFrame:
    """Add `route`: the first side output whose condition a row meets, defaulting to `main`.

    Writing the result partitioned by route produces every output in one pass.
    """
    route_exprs = [when(condition, name) for name, condition in side_outputs.items()]
    return df.withColumn("route", coalesce(*route_exprs, lit(MAIN)))


def union_all(*feeds: DataFrame) -> DataFrame:
    """Union feeds that have the same column names, keeping duplicates."""
    return reduce(lambda acc, feed: acc.unionByName(feed), feeds)


def co_map(*inputs: tuple[DataFrame, Mapping[str, ColumnOrName]]) -> DataFrame:
    """Project each feed onto a common schema using its column mapping, then union the results."""
    return union_all(
        *[
            feed.select(
                *[as_column(expr).alias(name) for name, expr in column_map.items()]
            )
            for feed, column_map in inputs
        ]
    )
