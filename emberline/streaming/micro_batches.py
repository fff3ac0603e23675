"""Run the batch operators on each micro-batch of a stream, persisting state in tables.

Spark's keyed state sends all of a key's rows to one task, and its watermark advances only between
micro-batches. Jobs that depend on exact arrival order use `foreachBatch` instead. They can then
split hot keys like any batch job, and their output does not depend on batch boundaries.

Each job has its own directory:

    checkpoint/       Spark's checkpoint of the input read so far
    state/<name>/     state passed from each micro-batch to the next
    <output>/         one subdirectory per micro-batch, each written exactly once
"""

import uuid
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from emberline.session import stream_settings
from emberline.sinks.batch_log import BatchLog
from emberline.sinks.merged_table import Merge, MergedTable
from emberline.sources.literals import create_empty_df
from emberline.storage import Folder

# ID of the empty end-of-input batch, higher than any batch ID that Spark assigns.
FINAL_BATCH_ID = 2**31 - 1
OUT_OF_ORDER_ERROR = "a micro-batch holds rows that come before those of an earlier one"
_CLOSED_MARKER = "_closed"
_POLL_SECONDS = 0.2


class JobFolder(Folder):
    """A job's logs and tables. Each is opened once per run, so it can track that run's writes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._logs: dict[str, BatchLog] = {}
        self._tables: dict[str, MergedTable] = {}

    def identity(self) -> str:
        """Return a unique job ID that is stable across restarts."""
        self.write_note("_identity", uuid.uuid4().hex)
        return self.read_note("_identity")

    def log(self, name: str) -> BatchLog:
        if name not in self._logs:
            self._logs[name] = BatchLog(self.spark, self.child(name))
        return self._logs[name]

    def table(
        self, name: str, schema: StructType, merge_fn: Merge, **options
    ) -> MergedTable:
        if name not in self._tables:
            self._tables[name] = MergedTable(
                self.spark, self.child(name), schema, merge_fn, **options
            )
        return self._tables[name]


class MicroBatch:
    """The `rows` of one micro-batch, with access to the job's outputs and state."""

    def __init__(
        self, df: DataFrame, batch_id: int, job_folder: JobFolder, cleanup: ExitStack
    ):
        self.rows, self.number = df, batch_id
        self.log = job_folder.log
        self.table = job_folder.table
        self.job_identity = job_folder.identity
        self._cleanup = cleanup

    @property
    def is_closing(self) -> bool:
        """Whether this is the end-of-input batch, which must flush all pending results."""
        return self.number == FINAL_BATCH_ID

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache `df` for reuse until this micro-batch ends."""
        self._cleanup.callback(df.unpersist)
        return df.persist()

    def emit(
        self, output_name: str, df: DataFrame, file_format: str = "parquet"
    ) -> None:
        self.log(output_name).append(self.number, df, file_format)

    def carried(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame | None:
        """Return the state the previous micro-batch saved with `carry`, or None in the first."""
        state_log = self.log(f"state/{name}")
        previous_id = state_log.latest(before=self.number)
        return None if previous_id is None else state_log.read([previous_id], schema)

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union `df` with the previous micro-batch's state, which has the same columns."""
        state_df = self.carried(name, df.schema)
        return df if state_df is None else df.unionByName(state_df)

    def carry(self, name: str, df: DataFrame) -> None:
        if not self.is_closing:
            self._trimmed_state(name).append(self.number, df)

    def recalled(self, name: str) -> int | None:
        """Return the last integer an earlier micro-batch saved with `remember`, if any."""
        state_log = self.log(f"state/{name}")
        previous_id = state_log.latest(before=self.number)
        return None if previous_id is None else int(state_log.read_note(previous_id))

    def remember(self, name: str, value: int) -> None:
        self._trimmed_state(name).append_note(self.number, str(value))

    def check_order(self, order_col: str) -> None:
        """Raise unless all values of the integer `order_col` exceed those of earlier batches."""
        batch_min, batch_max = self.rows.agg(F.min(order_col), F.max(order_col)).first()
        if batch_min is None:
            return
        if (
            previous_max := self.recalled(f"last_{order_col}")
        ) is not None and batch_min <= previous_max:
            raise ValueError(OUT_OF_ORDER_ERROR)
        self.remember(f"last_{order_col}", batch_max)

    def _trimmed_state(self, name: str) -> BatchLog:
        """Prune and return the state log, retaining the previous version in case of a retry."""
        state_log = self.log(f"state/{name}")
        state_log.forget_before(state_log.latest(before=self.number) or 0)
        return state_log


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    job_dir: str,
    trigger_interval: str | None = None,
) -> None:
    """Run a streaming query, resuming from its checkpoint.

    By default it processes all available input and stops. With a `trigger_interval`, such as
    `"10 seconds"`, it polls for input at that interval until it is stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with stream_settings(spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=f"{job_dir}/checkpoint"
        )
    try:
        # Poll with a short timeout to stay responsive to interrupts.
        while not query.awaitTermination(_POLL_SECONDS):
            pass
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, job_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Stream into Spark's built-in exactly-once file sink at `table` and return all its rows."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{job_dir}/table")
    run_stream(stream_df.sparkSession, writer, job_dir, trigger_interval)
    return read_output(stream_df.sparkSession, job_dir, "table", stream_df.schema)


def run_micro_batches(
    stream_df: DataFrame,
    job_dir: str,
    batch_fn: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
    end_of_input: bool = False,
    output_mode: str = "append",
) -> None:
    """Run a streaming query with `run_stream`, calling `batch_fn` for each micro-batch.

    `end_of_input` declares that no more input will arrive. `batch_fn` is then called once more,
    with an empty final batch, and the job rejects any later input.
    """
    if trigger_interval and end_of_input:
        raise ValueError(
            "a job cannot both keep looking for input and take it as ended"
        )
    spark = stream_df.sparkSession
    job_folder = JobFolder(spark, job_dir)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        if batch_id != FINAL_BATCH_ID and job_folder.has(_CLOSED_MARKER):
            raise RuntimeError(f"input arrived after the job in {job_dir} was closed")
        with ExitStack() as cleanup:
            batch = MicroBatch(df, batch_id, job_folder, cleanup)
            if output_mode != "append":
                # Spark's state store must be updated exactly once, even if `batch_fn` is a no-op.
                batch.keep(df).count()
            batch_fn(batch)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_stream(spark, writer, job_dir, trigger_interval)
    if end_of_input:
        job_folder.write_note(_CLOSED_MARKER, "")
        with stream_settings(spark):
            process_batch(create_empty_df(spark, stream_df.schema), FINAL_BATCH_ID)


def read_output(
    spark: SparkSession,
    job_dir: str,
    output_name: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all rows that a job has appended to one of its outputs."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_folder = Folder(spark, f"{job_dir}/{output_name}")
    if not output_folder.names():
        return create_empty_df(spark, schema)
    return spark.read.load(output_folder.path, file_format, schema).select(schema.names)
