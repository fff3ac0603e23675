"""Per-key streaming state. A micro-batch reads and writes state only for its own keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from emberline.streaming.micro_batches import MicroBatch

NUM_BUCKETS = 1024
# Rows are sorted by bucket, so small pages let Parquet skip the buckets a read does not need.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
# The table is not read in full, so it needs fewer snapshots than a table that users query.
_MAX_PENDING_RATIO = 2.0


class KeyedState:
    """A micro-batch's view of the job's state table `name`, whose rows have the given schema."""

    def __init__(
        self, batch: MicroBatch, name: str, keys: Sequence[str], schema: StructType
    ):
        self._number = batch.number
        self._keys = keys
        self._columns = schema.names
        # Joining on the hash is null-safe. A collision only loads the state of an extra key.
        self._hash = xxhash64(*keys) if keys else lit(0).cast("bigint")
        self._bucket = pmod(self._hash, lit(NUM_BUCKETS))
        metadata_fields = StructType.fromDDL(
            "_is_blank boolean, _bucket bigint, _batch int"
        )
        self._table = batch.table(
            f"state/{name}",
            StructType([*schema, *metadata_fields]),
            self._latest,
            pending_share=_MAX_PENDING_RATIO,
            write_options=_SMALL_PAGE_OPTIONS,
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Return the state saved by earlier micro-batches for the keys in `df`."""
        state_df = self._table.read(before=self._number)
        if self._number == 0 or not self._keys:
            return state_df.select(self._columns)
        if (bucket_ids := self._few_buckets(df)) is not None:
            # Parquet skips pages on equality predicates, but treats a long IN list as one range.
            state_df = state_df.filter(
                " OR ".join(f"_bucket = {n}" for n in bucket_ids) or "false"
            )
        key_hashes_df = df.select(self._hash.alias("_present")).distinct()
        matched_df = state_df.join(
            key_hashes_df, self._hash == col("_present"), "left_semi"
        )
        return matched_df.select(self._columns)

    def update(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Overwrite the state of the keys in `df`, and delete keys found only in `replacing`."""
        changes_df = df.select(*self._columns, lit(False).alias("_is_blank"))
        if replacing is not None:
            tombstones_df = replacing.select(*self._keys, lit(True).alias("_is_blank"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        bucketed_df = changes_df.withColumns(
            {"_bucket": self._bucket, "_batch": lit(self._number)}
        )
        self._table.apply(self._number, bucketed_df.sortWithinPartitions("_bucket"))

    def _few_buckets(self, df: DataFrame) -> list[int] | None:
        """Return the bucket IDs in `df`, or None if there are too many for pruning to help."""
        buckets_df = df.select(self._bucket)
        max_buckets = NUM_BUCKETS // 4
        # The first rows usually exceed the limit in a large batch, and cover all of a small one.
        rows = buckets_df.take(NUM_BUCKETS)
        if len(rows) == NUM_BUCKETS and len(set(rows)) <= max_buckets:
            rows = buckets_df.distinct().collect()
        return (
            sorted({bucket for (bucket,) in rows})
            if len(set(rows)) <= max_buckets
            else None
        )

    def _latest(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return each key's rows from its latest batch, without tombstones and in bucket order."""
        latest_batch_id = F.max("_batch").over(
            Window.partitionBy("_bucket", *self._keys)
        )
        versions_df = stored_df.unionByName(changes_df).withColumn(
            "_latest", latest_batch_id
        )
        return versions_df.filter("_batch = _latest AND NOT _is_blank").drop("_latest")
