"""Ordered per-key window functions that handle skew by splitting hot keys across tasks.

    by_sensor = Ordering(keys=["id"], order=["seq"])
    by_sensor.scan(readings, n=cumulative(count()), before=lag_field("temperature"))

Without hot keys, a scan is an ordinary `Window.partitionBy(keys).orderBy(order)`. A hot key is
split into segments that are windowed in parallel. Frames that span segments work as follows:

* running aggregates are merged with the other segments' results, from a small broadcast table;
* bounded frames use rows replicated across the segment boundary, which are dropped afterwards.

In both cases the rows are shuffled once, the task count scales with the input size, and all work
stays in the JVM.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from emberline.functions.columns import ColumnOrName
from emberline.functions.measures import Measure, build_agg_exprs
from emberline.operators.segments import SEGMENT, LoadEstimate, Segments, estimate_load

_FIRST = Window.unboundedPreceding
_HERE = Window.currentRow
_LAST = Window.unboundedFollowing
_IS_COPY = "_is_copy"


@dataclass(frozen=True, eq=False)
class UnboundedField:
    """A measure over a row frame that is unbounded at one or both ends."""

    measure: Measure
    start: int
    end: int

    @property
    def is_cumulative(self) -> bool:
        return (self.start, self.end) == (_FIRST, _HERE)


@dataclass(frozen=True, eq=False)
class BoundedField:
    """A window function that reads at most `back` preceding and `ahead` following rows."""

    over: Callable[[WindowSpec], Column]
    back: int = 0
    ahead: int = 0


WindowField = UnboundedField | BoundedField


def cumulative(measure: Measure) -> UnboundedField:
    """Aggregate the key's rows up to and including the current row."""
    return UnboundedField(measure, _FIRST, _HERE)


def cumulative_exclusive(measure: Measure) -> UnboundedField:
    """Aggregate the key's rows before the current row; null for the first row."""
    return UnboundedField(measure, _FIRST, -1)


def reverse_cumulative(measure: Measure) -> UnboundedField:
    """Aggregate from the current row through the key's last row."""
    return UnboundedField(measure, _HERE, _LAST)


def overall(measure: Measure) -> UnboundedField:
    """Aggregate all of the key's rows."""
    return UnboundedField(measure, _FIRST, _LAST)


def lag_field(value: ColumnOrName, offset: int = 1) -> BoundedField:
    return BoundedField(lag(value, offset).over, back=offset)


def lead_field(value: ColumnOrName, offset: int = 1) -> BoundedField:
    return BoundedField(lead(value, offset).over, ahead=offset)


def trailing(
    aggregate: Column, num_rows: int, include_current: bool = True
) -> BoundedField:
    """Apply any aggregate over a trailing frame of up to `num_rows` rows within the key."""
    if num_rows < 1:
        raise ValueError("a trailing frame must hold at least one row")
    end = 0 if include_current else -1
    start = end - num_rows + 1
    return BoundedField(
        lambda window: aggregate.over(window.rowsBetween(start, end)), back=-start
    )


@dataclass(frozen=True)
class Ordering:
    """Partitions rows by `keys` and sorts them by `order`, which must be unique within a key.

    With no keys, all rows form one group. Hot keys are detected in a sample selected by hashing
    `sample_by`. The default, the key and order columns, always works; a column that exists before
    parsing makes sampling cheaper.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sample_by: Sequence[str] = ()

    def load(self, df: DataFrame) -> LoadEstimate:
        sample_by = self.sample_by or [*self.keys, *self.order]
        return estimate_load(df, self.keys, self.order, sample_by)

    def segments(self, df: DataFrame) -> Segments | None:
        return self.load(df).segments

    def scan(self, df: DataFrame, **fields: WindowField) -> DataFrame:
        """Add one column to `df` per window field."""
        return self.scan_load(df, self.load(df), **fields)

    def scan_segments(
        self, df: DataFrame, segments: Segments | None, **fields: WindowField
    ) -> DataFrame:
        """Run `scan` with the given `segments`, leaving the task count to the session."""
        return self.scan_load(df, LoadEstimate(segments=segments), **fields)

    def scan_load(
        self, df: DataFrame, load: LoadEstimate, /, **fields: WindowField
    ) -> DataFrame:
        """Run `scan` with a precomputed `load` estimate for `df`."""
        conflicts = fields.keys() & set(df.columns)
        if conflicts:
            raise ValueError(
                f"scan fields would replace input columns: {sorted(conflicts)}"
            )
        if (segments := load.segments) is None:
            return load.spread(df, self.keys).withColumns(
                {
                    name: _to_window_expr(field, self.keys, self.order)
                    for name, field in fields.items()
                }
            )
        unbounded = {
            name: field
            for name, field in fields.items()
            if isinstance(field, UnboundedField)
        }
        bounded = [
            field for field in fields.values() if isinstance(field, BoundedField)
        ]
        segmented_df = segments.assign(df)
        hot_df = segmented_df.filter(segments.is_hot)

        is_original = lit(True)
        if bounded:
            segmented_df = self._with_copies(segmented_df, hot_df, bounded)
            is_original = ~col(_IS_COPY)
        group = [*self.keys, SEGMENT]
        windowed_df = (
            load.spread(segmented_df, group)
            .withColumns(
                {
                    name: _to_window_expr(field, group, self.order, is_original)
                    for name, field in fields.items()
                }
            )
            .filter(is_original)
        )
        if unbounded:
            windowed_df = self._merge_other_segments(windowed_df, hot_df, unbounded)
        return windowed_df.select(*df.columns, *fields)

    def _with_copies(
        self, df: DataFrame, hot_df: DataFrame, fields: list[BoundedField]
    ) -> DataFrame:
        df = df.withColumn(_IS_COPY, lit(False))
        if lookback := max(field.back for field in fields):
            df = df.unionByName(self._copies_across_cuts(hot_df, lookback, asc, desc))
        if lookahead := max(field.ahead for field in fields):
            df = df.unionByName(self._copies_across_cuts(hot_df, lookahead, desc, asc))
        return df

    def _copies_across_cuts(
        self,
        hot_df: DataFrame,
        num_rows: int,
        sort_fn: Callable,
        reverse_sort_fn: Callable,
    ) -> DataFrame:
        """Replicate into each segment the `num_rows` rows that precede it in `sort_fn` order.

        Spark applies the per-segment limit before the shuffle, so only boundary rows are shuffled.
        They may come from several segments, which keeps results correct for very short segments.
        """
        segment_window = Window.partitionBy(*self.keys, SEGMENT).orderBy(
            *map(reverse_sort_fn, self.order)
        )
        boundary_df = hot_df.withColumn(
            "_depth", row_number().over(segment_window)
        ).filter(col("_depth") <= num_rows)
        key_window = Window.partitionBy(*self.keys).orderBy(*map(sort_fn, self.order))
        row = struct(*[name for name in hot_df.columns if name != SEGMENT])
        return (
            boundary_df.select(
                SEGMENT,
                lag(SEGMENT).over(key_window).alias("_came_from"),
                collect_list(row)
                .over(key_window.rowsBetween(-num_rows, -1))
                .alias("_passed"),
            )
            .filter(col("_came_from") != col(SEGMENT))
            .select(inline("_passed"), SEGMENT, lit(True).alias(_IS_COPY))
        )

    def _merge_other_segments(
        self,
        windowed_df: DataFrame,
        hot_df: DataFrame,
        fields: dict[str, UnboundedField],
    ) -> DataFrame:
        """Merge each field with the partial aggregates of the other segments its frame covers."""
        partials_df = hot_df.groupBy(*self.keys, SEGMENT).agg(
            *build_agg_exprs({name: field.measure for name, field in fields.items()})
        )
        key_window = Window.partitionBy(*self.keys).orderBy(SEGMENT)

        def aggregate_other_segments(name: str, field: UnboundedField) -> Column:
            preceding = field.measure.reduce(name).over(
                key_window.rowsBetween(_FIRST, -1)
            )
            following = field.measure.reduce(name).over(
                key_window.rowsBetween(1, _LAST)
            )
            if field.start == _FIRST and field.end == _LAST:
                return field.measure.merge(preceding, following)
            return preceding if field.start == _FIRST else following

        group = [*self.keys, SEGMENT]
        other_segments_df = partials_df.select(
            *[col(name).alias(f"_of_{name}") for name in group],
            *[
                aggregate_other_segments(name, field).alias(f"_outside_{name}")
                for name, field in fields.items()
            ],
        )
        join_condition = [col(name).eqNullSafe(col(f"_of_{name}")) for name in group]
        # Safe to broadcast: one row per hot segment, and the sample size caps the segment count.
        return windowed_df.join(
            broadcast(other_segments_df), join_condition, "left"
        ).withColumns(
            {
                name: field.measure.merge(col(f"_outside_{name}"), col(name))
                for name, field in fields.items()
            }
        )


def _to_window_expr(
    field: WindowField,
    group: Sequence[str],
    order: Sequence[str],
    row_filter: Column | None = None,
) -> Column:
    """Build a window expression partitioned by `group`; `row_filter` applies only to measures."""
    window = Window.partitionBy(*group)
    if isinstance(field, BoundedField):
        return field.over(window.orderBy(*order))
    value = (
        field.measure.value
        if row_filter is None
        else when(row_filter, field.measure.value)
    )
    if field.start == _FIRST:
        frame = window.orderBy(*order).rowsBetween(_FIRST, field.end)
    else:
        # Reverse the sort: Spark recomputes a shrinking frame per row, but extends a growing one.
        frame = window.orderBy(*map(desc, order)).rowsBetween(_FIRST, -field.start)
    return field.measure.reduce(value).over(frame)
