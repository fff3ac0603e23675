"""Process text in size-limited Arrow batches to keep Python worker memory bounded."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.functions.columns import ColumnOrName
from emberline.llm.text import or_empty, with_struct_fields

SLICE_BYTES = 1 << 20


def to_utf8(text: ColumnOrName) -> Column:
    """Return the text as UTF-8 bytes, aliased to the `text` column that `slice_batch` expects."""
    return or_empty(text).cast("binary").alias("text")


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices, each with at most `max_bytes` of `text` excluding its first row."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        // max_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_text_batches(
    docs: DataFrame,
    text: ColumnOrName,
    batch_fn: Callable[..., Sequence],
    schema: str,
    **extra_cols: Column,
) -> DataFrame:
    """Apply `batch_fn` to lists of UTF-8 texts and add its results as the columns in `schema`.

    `extra_cols` are passed to `batch_fn` by keyword, as Arrow arrays.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))
    extra_names = list(extra_cols)

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_batch(pa.RecordBatch.from_struct_array(batch)):
                columns = batch_fn(
                    chunk["text"].to_pylist(),
                    **{name: chunk[name] for name in extra_names},
                )
                arrays = [
                    pa.array(c, field.type)
                    for c, field in zip(columns, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    inputs = struct(
        to_utf8(text), *[column.alias(name) for name, column in extra_cols.items()]
    )
    return with_struct_fields(docs, process_batches(inputs))
