"""Filter rows by node id using a bitmap to avoid a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from emberline.llm.workspace import Workspace
from emberline.operators.lookup import join_lookup

_LONGS_PER_BLOCK = 16
_BLOCK_INDEX_SQL = f"node div {64 * _LONGS_PER_BLOCK}"
_LONG_INDEX_SQL = f"int(node div 64 % {_LONGS_PER_BLOCK})"
_BIT_MASK_SQL = "shiftleft(1L, int(node % 64))"


class NodeBitmap:
    """A bitmap of the ids in the `node` column, stored under `name`. Ids must be non-negative.

    Ids from `monotonically_increasing_id` form consecutive runs, so each row packs up to 1,024 and
    the bitmap can be broadcast for far larger sets than an id list could. If the bitmap is too
    large to broadcast, filtering falls back to a shuffle join.
    """

    def __init__(self, workspace: Workspace, name: str, nodes: DataFrame):
        packed_longs = [
            expr(f"bit_or(if({_LONG_INDEX_SQL} = {n}, {_BIT_MASK_SQL}, 0))")
            for n in range(_LONGS_PER_BLOCK)
        ]
        blocks = nodes.groupBy(expr(_BLOCK_INDEX_SQL).alias("block")).agg(
            array(*packed_longs).alias("bits")
        )
        self._blocks = workspace.store(name, blocks)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `node` is in the bitmap."""
        return self._marked(df).filter("is_inside").select(df.columns)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `node` is not in the bitmap."""
        return self._marked(df).filter("NOT is_inside").select(df.columns)

    def _marked(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("block", expr(_BLOCK_INDEX_SQL))
        is_member = expr(
            f"(coalesce(bits[{_LONG_INDEX_SQL}], 0) & {_BIT_MASK_SQL}) != 0"
        )
        return join_lookup(keyed_df, self._blocks, ["block"], "left").withColumn(
            "is_inside", is_member
        )
