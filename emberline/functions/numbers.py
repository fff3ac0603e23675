"""Comparisons and formatting of doubles.

Spark orders NaN above every number. That is fine for maxima, but would make a faulty sensor exceed
every threshold, so the predicates here return false for NaN.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnan, lit, octet_length, reflect, split, when

from emberline.functions.columns import ColumnOrName, as_column

INFINITY = float("inf")
# For these subnormals Java prints two digits where one suffices, such as 4.9E-324 for 5.0E-324.
_SMALLEST_SUBNORMALS = [ulps * math.ulp(0.0) for ulps in range(-20, 21)]


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is finite. Uses a range comparison for Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -INFINITY) & (value < INFINITY)


def exceeds(value: ColumnOrName, threshold: float) -> Column:
    value = as_column(value)
    return (value > threshold) & ~isnan(value)


def differs_by(value: ColumnOrName, other: ColumnOrName, threshold: float) -> Column:
    """Check whether the absolute difference between two values is at least `threshold`."""
    abs_diff = F.abs(as_column(value) - as_column(other))
    return (abs_diff >= threshold) & ~isnan(abs_diff)


def format_double(value: ColumnOrName) -> Column:
    """Format a double as its shortest round-trip string: `30.0`, `1.0E7`, `5.0E-4`, `NaN`.

    Before Java 19 a plain cast can produce extra digits, such as 1.9999999999999998E23 for 2.0E23.
    Long results are reformatted with the exact formatter in Jackson, which ships with Spark.
    """
    value = as_column(value)
    cast_str = value.cast("string")
    formatter = lit("com.fasterxml.jackson.core.io.NumberOutput")
    exact_str = reflect(formatter, lit("toString"), value, lit(True))
    subnormal_lookup = split(
        lit(" ".join(f"{Decimal(repr(x)):.1E}" for x in _SMALLEST_SUBNORMALS)), " "
    )
    subnormal_str = get(
        subnormal_lookup,
        ((value - _SMALLEST_SUBNORMALS[0]) / math.ulp(0.0)).try_cast("int"),
    )
    is_small_subnormal = (value != 0) & (F.abs(value) <= _SMALLEST_SUBNORMALS[-1])
    return (
        when(octet_length(cast_str) > 16, exact_str)
        .when(is_small_subnormal, subnormal_str)
        .otherwise(cast_str)
    )
