"""Buffer rows until the watermark reaches them. Each is written once and read back when due."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from emberline.sources.literals import create_empty_df
from emberline.streaming.micro_batches import MicroBatch


class PendingRowBuffer:
    """A micro-batch's view of the buffer `name`. Rows are due when `time` is at or before `now`.

    Each batch writes its rows along with metadata: the current cutoff time and the maximum
    timestamp of each log entry that still has pending rows.
    """

    def __init__(
        self, batch: MicroBatch, name: str, schema: StructType, time: str, now: int
    ):
        self._batch = batch
        self._schema = schema
        self._time = col(time)
        self._now = now
        self._rows = batch.log(f"state/{name}/rows")
        self._notes = batch.log(f"state/{name}/notes")
        self._previous = self._notes.latest(before=batch.number)
        self._then, self._open = now, []
        if self._previous is not None:
            self._then, self._open = json.loads(self._notes.read_note(self._previous))

    def due(self) -> DataFrame:
        """Return the rows buffered by earlier micro-batches that become due in this one."""
        if not self._open or self._then == self._now:
            return create_empty_df(self._batch.rows.sparkSession, self._schema)
        pending_df = self._rows.read(
            [batch_id for batch_id, _ in self._open], self._schema
        )
        return pending_df.filter((self._time > self._then) & (self._time <= self._now))

    def defer(self, df: DataFrame) -> None:
        """Buffer the rows of `df` that are not yet due. Must be called once per micro-batch."""
        if self._batch.is_closing:
            return
        batch_id = self._batch.number
        self._rows.append(
            batch_id, df.filter(self._time > self._now).sortWithinPartitions(self._time)
        )
        (max_time,) = (
            self._rows.read([batch_id], self._schema).agg(F.max(self._time)).first()
        )
        entries = (
            self._open if max_time is None else [*self._open, (batch_id, max_time)]
        )
        pending = [
            (entry_id, end_time)
            for entry_id, end_time in entries
            if end_time > self._now
        ]
        self._notes.append_note(batch_id, json.dumps([self._now, pending]))
        # Retain every entry that was pending before this micro-batch, in case it is retried.
        self._rows.forget_before(
            min((entry_id for entry_id, _ in self._open), default=batch_id)
        )
        self._notes.forget_before(self._previous or 0)
