"""Stateful ordered scans that continue across micro-batches."""

from dataclasses import dataclass, field, replace
from typing import NoReturn

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from emberline.functions.measures import count
from emberline.operators.ordering import (
    WindowField,
    BoundedField,
    Ordering,
    UnboundedField,
    overall,
    cumulative,
)
from emberline.streaming.keyed_state import KeyedState
from emberline.streaming.micro_batches import OUT_OF_ORDER_ERROR, MicroBatch

_IS_NEW = "_is_new"


def stateful_ordering(batch: MicroBatch, by: Ordering, name: str = "keys") -> Ordering:
    """Return an ordering for a single scan in this micro-batch that resumes from earlier batches.

    Pass it to any operator that scans once and needs no following rows. Each key's rows must
    arrive in order across batches; otherwise the job fails to avoid producing incorrect results.
    """
    return _StatefulOrdering(by.keys, by.order, by.sample_by, batch=batch, name=name)


@dataclass(frozen=True)
class _StatefulOrdering(Ordering):
    """An ordering that stores each key's last few rows as state and rescans them with new rows.

    The stored rows provide the lookback for bounded fields. For cumulative fields, the last stored
    row contributes the running aggregate and the others contribute nothing.
    """

    batch: MicroBatch = field(kw_only=True)
    name: str = field(kw_only=True)

    def load(self, df: DataFrame) -> NoReturn:
        raise ValueError(
            "this operator does more than scan, so it cannot be continued on a stream"
        )

    def scan(self, df: DataFrame, **fields: WindowField) -> DataFrame:
        unbounded = {
            name: f for name, f in fields.items() if isinstance(f, UnboundedField)
        }
        bounded = [f for f in fields.values() if isinstance(f, BoundedField)]
        if any(f.ahead for f in bounded) or not all(
            f.is_cumulative for f in unbounded.values()
        ):
            raise ValueError(
                "a stream supports only so_far, previous and trailing fields"
            )

        agg_inputs = {
            f"_share_{name}": f.measure.value for name, f in unbounded.items()
        }
        new_df = df.withColumns(agg_inputs)
        state = KeyedState(self.batch, self.name, self.keys, new_df.schema)
        state_df = state.of(df).withColumn(_IS_NEW, lit(False))
        combined_df = new_df.withColumn(_IS_NEW, lit(True)).unionByName(state_df)

        fields = fields | {
            name: replace(f, measure=f.measure.of(f"_share_{name}"))
            for name, f in unbounded.items()
        }
        scanned_df = self.batch.keep(
            self._scan_with_age(combined_df, fields).drop(*agg_inputs)
        )
        offset_from_end = col("_age")
        lookback = max([1, *(f.back for f in bounded)])
        running_aggs = {
            f"_share_{name}": when(offset_from_end == 0, col(name))
            for name in unbounded
        }
        state.update(
            scanned_df.filter(offset_from_end < lookback).withColumns(running_aggs)
        )
        return scanned_df.filter(_IS_NEW).select(*df.columns, *fields)

    def _scan_with_age(
        self, df: DataFrame, fields: dict[str, WindowField]
    ) -> DataFrame:
        """Scan and add `_age`, the count of the key's later rows. Old rows must precede new ones."""
        is_new = col(_IS_NEW)
        counts = {
            "_new": cumulative(count(is_new)),
            "_nth": cumulative(count()),
            "_all": overall(count()),
        }
        scanned_df = Ordering(self.keys, self.order, self.sample_by).scan(
            df, **fields, **counts
        )
        offset_from_end = when(is_new | (col("_new") == 0), col("_all") - col("_nth"))
        return scanned_df.withColumn(
            "_age", offset_from_end.otherwise(raise_error(OUT_OF_ORDER_ERROR))
        ).drop(*counts)
