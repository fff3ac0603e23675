"""Column expressions for tokenization and document keys, and helpers for joining results back."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    xxhash64,
)

from emberline.functions.columns import ColumnOrName, as_column
from emberline.operators.lookup import join_lookup


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(as_column(text), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace, without normalization."""
    return _split_at(or_empty(text), r"[\x09-\x0D]")


def normalize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of letters, marks and digits."""
    return _split_at(lower(or_empty(text)), r"[^\p{L} \p{N}\p{M}]")


def normalize_text(text: ColumnOrName) -> Column:
    """Return the `normalize_words` tokens joined by spaces, computed without splitting the text."""
    # The lookaheads skip the most common characters, and spaces that need no replacement.
    separator_pattern = r"(?![a-z])(?! \p{L})[^\p{L}\p{N}\p{M}]+"
    return trim(regexp_replace(lower(or_empty(text)), separator_pattern, " "))


def _split_at(text: Column, separator_pattern: str) -> Column:
    # Splitting on a literal space avoids a regex match per word, which halves the cost.
    return array_remove(split(regexp_replace(text, separator_pattern, " "), " "), "")


def document_key(id_col: str, text_col: str) -> Column:
    """Build an (`id`, `text_hash`) struct that sorts by id and separates texts sharing an id."""
    return F.struct(
        col(id_col).alias("id"), xxhash64(or_empty(text_col)).alias("text_hash")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def evaluate_once(value: Column) -> Column:
    """Wrap `value` for a `select` so that Catalyst cannot inline it into filters and lambdas."""
    return explode(array(value))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def apply_lookup(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    apply_fn: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join a key-value table and call `apply_fn` with its value column (null if unmatched)."""
    key_col = temp_column_name()
    value_col = temp_column_name()
    joined = docs.withColumn(key_col, key).join(
        lookup_df.toDF(key_col, value_col), key_col, "left"
    )
    return apply_fn(joined, col(value_col)).drop(key_col, value_col)


def anti_join_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `excluded_keys`, a materialized single-column table."""
    key_col = temp_column_name()
    unmatched = join_lookup(
        docs.withColumn(key_col, key),
        excluded_keys.toDF(key_col),
        [key_col],
        "left_anti",
    )
    return unmatched.drop(key_col)
