"""Directory-backed log with exactly-once micro-batch appends."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from emberline.storage import Folder

_PREFIX = "batch="


class BatchLog:
    """A log with one `batch=<batch_id>` entry per micro-batch, readable as a partitioned table.

    After a failure, Spark retries the last micro-batch with the same batch ID and rows. Appends
    are idempotent: an existing entry is left unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._sizes: dict[int, int] = {}

    def numbers(self, before: int | None = None) -> list[int]:
        batch_ids = (int(name.removeprefix(_PREFIX)) for name in self._folder.names())
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )

    def latest(self, before: int | None = None) -> int | None:
        return max(self.numbers(before), default=None)

    def has(self, batch_id: int) -> bool:
        return self._folder.has(f"{_PREFIX}{batch_id}")

    def back_from(self, batch_id: int) -> Iterator[int]:
        """Yield earlier batch IDs, newest first, until one is missing. Avoids directory listing."""
        return takewhile(self.has, range(batch_id - 1, -1, -1))

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        writer = df.write.format(file_format).options(**options or {})
        self._folder.publish(f"{_PREFIX}{batch_id}", writer.save)

    def read(
        self, batch_ids: Iterable[int], schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self._folder.spark.read
        reader = reader if schema is None else reader.schema(schema)
        return reader.parquet(*[self._folder.child(f"{_PREFIX}{n}") for n in batch_ids])

    @staticmethod
    def with_numbers(df: DataFrame) -> DataFrame:
        """Add the batch ID from the file path as `batch`. `df` must come directly from `read`."""
        batch_id = regexp_extract("_metadata.file_path", rf"/{_PREFIX}(\d+)/[^/]*$", 1)
        return df.withColumn("batch", batch_id.cast("int"))

    def size(self, batch_id: int) -> int:
        """Return the size of an entry in bytes."""
        if batch_id not in self._sizes:
            self._sizes[batch_id] = self._folder.size(f"{_PREFIX}{batch_id}")
        return self._sizes[batch_id]

    def append_note(self, batch_id: int, text: str) -> None:
        """Like `append`, but write a small text value instead of a DataFrame."""
        self._folder.write_note(f"{_PREFIX}{batch_id}", text)

    def read_note(self, batch_id: int) -> str:
        return self._folder.read_note(f"{_PREFIX}{batch_id}")

    def forget_before(self, batch_id: int) -> None:
        """Delete older entries written by this instance. Entries from earlier runs are retained."""
        for expired_id in self.numbers(before=batch_id):
            self._folder.withdraw(f"{_PREFIX}{expired_id}")
