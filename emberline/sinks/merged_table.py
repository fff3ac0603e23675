"""Merge streaming updates into a Parquet table when no table format with MERGE is available."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from emberline.operators.rolling import last_per_key
from emberline.sinks.batch_log import BatchLog
from emberline.sources.literals import create_empty_df

# (target rows, changes from one or more micro-batches) -> merged rows
Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Compact when pending changes reach this fraction of the snapshot size or this many micro-batches.
MAX_PENDING_RATIO = 0.5
MAX_PENDING_BATCHES = 64
_INITIAL_BATCH_ID = -1


class MergedTable:
    """A merge-on-read table stored as full `snapshots` plus the `changes` since the latest one.

    Rewriting the table for every micro-batch would get more expensive as it grows. Instead, each
    batch appends its changes, which are merged at read time. A batch that reaches the size or
    count threshold for pending changes also compacts them into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Merge,
        pending_share: float = MAX_PENDING_RATIO,
        write_options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._pending_share = pending_share
        self._write_options = write_options
        self._snapshots = BatchLog(spark, f"{path}/snapshots")
        self._changes = BatchLog(spark, f"{path}/changes")

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot, filling missing columns with null. No-op if one exists."""
        if self._snapshots.latest() is None:
            empty_df = create_empty_df(self._spark, self._schema)
            initial_df = empty_df.unionByName(df, allowMissingColumns=True).select(
                empty_df.columns
            )
            self._snapshots.append(_INITIAL_BATCH_ID, initial_df)

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply a micro-batch idempotently. `changes_df` is the table for this batch alone."""
        snapshot_id = self._snapshots.latest(before=batch_id)
        log = self._snapshots if snapshot_id is None else self._changes
        log.append(batch_id, changes_df, "parquet", self._write_options)
        if snapshot_id is None:
            return
        pending_ids = self._pending(snapshot_id, batch_id + 1)
        size_ratio = sum(map(self._changes.size, pending_ids)) / self._snapshots.size(
            snapshot_id
        )
        if size_ratio >= self._pending_share or len(pending_ids) >= MAX_PENDING_BATCHES:
            self._snapshots.append(
                batch_id,
                self._merged(snapshot_id, pending_ids),
                "parquet",
                self._write_options,
            )
            # Retain the previous version for concurrent readers and retries of this batch.
            self._snapshots.forget_before(snapshot_id)
            self._changes.forget_before(snapshot_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state prior to the batch ID given as `before`."""
        snapshot_id = self._snapshots.latest(before)
        if snapshot_id is None:
            return create_empty_df(self._spark, self._schema)
        return self._merged(snapshot_id, self._pending(snapshot_id, before))

    def _merged(self, snapshot_id: int, pending_ids: list[int]) -> DataFrame:
        snapshot_df = self._snapshots.read([snapshot_id], self._schema)
        return (
            self._merge(snapshot_df, self._changes.read(pending_ids, self._schema))
            if pending_ids
            else snapshot_df
        )

    def _pending(self, snapshot_id: int, before: int | None) -> list[int]:
        return [
            batch_id
            for batch_id in self._changes.numbers(before)
            if batch_id > snapshot_id
        ]


def upsert(keys: Sequence[str], version_cols: Sequence[str]) -> Merge:
    """Return a merge function that upserts the latest change for each key.

    A matching target row is updated only if the change is newer by `version_cols`, so replayed or
    out-of-order input is safe. A null version is older than any other. Rows are never deleted,
    so duplicate keys in the target are preserved.
    """

    def merge(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = last_per_key(changes_df, keys, version_cols).select(
            target_df.columns
        )
        source_df = latest_df.select(
            *keys,
            struct(*version_cols).alias("_version"),
            struct(*target_df.columns).alias("_row"),
        )
        is_newer = col("_version") > struct(*version_cols)
        merged_row = when(is_newer, col("_row")).otherwise(struct(*target_df.columns))
        updated_df = target_df.join(source_df, list(keys), "left").select(
            merged_row.alias("_row")
        )
        inserted_df = latest_df.join(
            target_df.select(*keys).distinct(), list(keys), "left_anti"
        )
        return updated_df.select("_row.*").unionByName(inserted_df)

    return merge


def keep_latest(keys: Sequence[str], version_cols: Sequence[str]) -> Merge:
    """Return a single-aggregation equivalent of `upsert` for tables with one row per key."""
    order_by = [struct(*version_cols)]
    return lambda target_df, changes_df: last_per_key(
        target_df.unionByName(changes_df), keys, order_by
    )
