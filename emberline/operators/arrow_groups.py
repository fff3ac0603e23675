"""Apply a Python function to each group of a sorted partition in bounded-size chunks.

`applyInPandas` loads an entire group into memory and has high per-group overhead. Here, small
groups share an Arrow batch and large groups are streamed across multiple batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Consecutive rows of one group, stored as one array per column. Null floats become NaN, and
# integer columns containing nulls become masked arrays.
Chunk = dict[str, np.ndarray]
GroupFunction = Callable[[tuple, Iterator[Chunk]], Iterable[tuple]]

_OUTPUT_BATCH_ROWS = 10_000


def map_sorted_groups(
    df: DataFrame, keys: Sequence[str], func: GroupFunction, schema: str
) -> DataFrame:
    """Call `func(key, chunks)` for each group of consecutive rows with equal keys.

    `func` must yield tuples matching `schema`. The output contains the key columns followed by
    the `schema` columns.
    """
    output_schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            (*key, *result)
            for key, chunks in groupby(group_chunks(batches, keys), itemgetter(0))
            for result in func(key, map(itemgetter(1), chunks))
        )
        while batch_rows := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, output_schema)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal keys."""
    is_start = np.zeros(len(batch), dtype=bool)
    is_start[:1] = True
    for name in keys:
        codes = batch[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_start[1:] |= codes[1:] != codes[:-1]
    return is_start


def group_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple]:
    """Yield the key and a chunk of non-key columns for each run of equal keys within a batch."""
    for batch in batches:
        starts = np.flatnonzero(group_start_mask(batch, keys))
        bounds = [*starts.tolist(), len(batch)]
        key_values = [batch[name].take(starts).to_pylist() for name in keys]
        slicers = {
            name: _make_slicer(batch[name])
            for name in batch.column_names
            if name not in keys
        }
        for start, end, *key in zip(bounds, bounds[1:], *key_values):
            yield tuple(key), {
                name: slicer(slice(start, end)) for name, slicer in slicers.items()
            }


def iter_chunk_rows(chunk: Chunk, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns row by row, as tuples of native Python values."""
    return zip(*(chunk[name].tolist() for name in columns))


def _make_slicer(column: pa.Array) -> Callable[[slice], np.ndarray]:
    """Return a function that slices `column` as a NumPy array.

    Null integers are masked, because a single null makes Arrow convert the whole column to float.
    """
    if not (column.null_count and pa.types.is_integer(column.type)):
        return column.to_numpy(zero_copy_only=False).__getitem__
    values = column.fill_null(0).to_numpy()
    nulls = column.is_null().to_numpy(zero_copy_only=False)
    return lambda idx: (
        np.ma.array(values[idx], mask=nulls[idx]) if nulls[idx].any() else values[idx]
    )
