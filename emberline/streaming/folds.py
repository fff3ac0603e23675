"""Apply a user-defined fold incrementally to a stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from emberline.operators.custom import Fold, finish_states, merge_states, ordered_states
from emberline.operators.ordering import Ordering
from emberline.operators.segments import SEGMENT
from emberline.sinks.merged_table import MergedTable
from emberline.streaming.micro_batches import MicroBatch, run_micro_batches


def run_fold(
    stream_df: DataFrame,
    job_dir: str,
    ordering: Ordering,
    fold: Fold,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain per-key state in the `states` table and return the results when the run ends.

    Each micro-batch is folded separately and merged into the stored state. Batches must therefore
    be ordered by the first order column, an integer. An out-of-order batch fails the job.
    """
    if fold.merge is None:
        raise ValueError("a fold needs a merge rule to run on a stream")

    def merge(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return merge_states(stored_df.unionByName(changes_df), ordering.keys, fold)

    state_fields = StructType.fromDDL(f"{fold.state}, {SEGMENT} int")
    schema = StructType([*stream_df.select(*ordering.keys).schema, *state_fields])
    table = MergedTable(stream_df.sparkSession, f"{job_dir}/states", schema, merge)

    def process_batch(batch: MicroBatch) -> None:
        batch.check_order(ordering.order[0])
        state_df = merge_states(
            ordered_states(batch.rows, ordering, fold), ordering.keys, fold
        )
        table.apply(batch.number, state_df.withColumn(SEGMENT, lit(batch.number)))

    run_micro_batches(stream_df, job_dir, process_batch, trigger_interval)
    return finish_states(table.read(), ordering.keys, fold)
