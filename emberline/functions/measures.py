"""Mergeable aggregates.

Partial results, such as sums or maxima, can be re-aggregated. This lets operators split hot keys
into partial aggregations, share work between overlapping windows, and resume from stored results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when

from emberline.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True, eq=False)
class Measure:
    """An input expression, its aggregate function, and a function to merge two partial results.

    Null inputs are ignored. The result is null if there are no non-null inputs.
    """

    value: Column
    reduce: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]

    def of(self, value: ColumnOrName) -> "Measure":
        """Return a copy of this measure with a different input expression."""
        return replace(self, value=as_column(value))


def sum_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b))


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching `condition`."""
    indicator = lit(1) if condition is None else when(condition, 1).otherwise(0)
    return sum_measure(indicator.cast("bigint"))


def max_measure(value: ColumnOrName) -> Measure:
    """Return a max measure. For a struct, it selects a whole row, comparing fields in order."""
    return Measure(as_column(value), F.max, greatest)


def min_measure(value: ColumnOrName) -> Measure:
    """Return a min measure. For a struct, it selects a whole row, comparing fields in order."""
    return Measure(as_column(value), F.min, least)


def build_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    """Build `agg` expressions that compute the named measures from input rows."""
    return [
        measure.reduce(measure.value).alias(name) for name, measure in measures.items()
    ]


def build_merge_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    """Build `agg` expressions that merge partial results from columns named after the measures."""
    return [measure.reduce(name).alias(name) for name, measure in measures.items()]
