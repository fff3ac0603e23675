"""Compare lines that share a bucket, where comparisons are expensive and most may not match."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from emberline.llm.node_sets import NodeBitmap
from emberline.llm.text import evaluate_once
from emberline.llm.workspace import Workspace

# A line is replicated to each of its buckets, so process buckets in passes to cap shuffle disk use.
MEMBERS_PER_PASS = 2_000_000
_MOST_PASSES = 32
_PLACES = "places_in_pass"
# A bucket with n times this many members is salted into ceil(sqrt(n)) slices.
_WHOLE_BUCKET = 16
_ROWS_PER_TASK = 5_000
# Maximum number of already compared nodes tracked per line. Any others are simply compared again.
_REMEMBERED = 32


class LineComparator:
    """Compare nodes by applying `is_match` to their lines.

    `texts` is a materialized table with `node` and `line` columns.
    """

    def __init__(
        self,
        texts: DataFrame,
        is_match: Callable[[Column, Column], Column],
        workspace: Workspace,
    ):
        self._texts = texts
        self._is_link = is_match
        self._space = workspace
        self._tried: list[DataFrame] = []

    def __call__(self, pairs: DataFrame) -> DataFrame:
        """Return the matching (`a`, `b`) pairs, skipping any compared in earlier calls."""
        new_pairs = pairs.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        for compared_pairs in self._tried:
            new_pairs = new_pairs.join(compared_pairs, ["a", "b"], "left_anti")
        call_index = len(self._tried)
        new_pairs = self._space.store(f"pairs-{call_index}", new_pairs)
        self._tried.append(new_pairs)
        endpoints = new_pairs.select(explode(array("a", "b")).alias("node"))
        texts = (
            NodeBitmap(self._space, f"ends-{call_index}", endpoints)
            .inside(self._texts)
            .hint("merge")
        )
        is_match = self._is_link(col("line_a"), col("line_b"))
        return (
            new_pairs.join(texts.toDF("a", "line_a"), "a")
            .join(texts.toDF("b", "line_b"), "b")
            # Spread out the pairs of a long line to avoid a straggler task.
            .repartition(_estimate_num_partitions(new_pairs), "a", "b")
            .select("a", "b", evaluate_once(is_match).alias("is_link"))
            .filter("is_link")
            .select("a", "b")
        )

    def within_buckets(
        self, members: DataFrame, left_filter: Column, is_candidate: Column
    ) -> DataFrame:
        """Return matching (`a`, `b`) pairs within each `bucket`. `members` must include its `size`.

        `is_candidate` selects pairs from a self-join aliased `own` (left) and `other` (right), and
        `left_filter` restricts the left side. For given `fingerprint`s, two nodes must be selected
        in all their shared buckets or in none, because they are compared only in the first. The
        comparison runs in the join condition, so non-matching pairs are never written or shuffled.
        Pairs compared in earlier calls may be skipped.
        """
        keys = ["node", "fingerprint"]
        buckets = sort_array(collect_list("bucket")).alias("buckets")
        grouped = group_members_by_pass(members, keys, buckets)
        texts = NodeBitmap(self._space, "unsettled", members).inside(self._texts)
        grouped = self._space.store(
            "placed", self._with_partners(grouped.join(texts, "node"))
        )

        num_partitions = _estimate_num_partitions(grouped)
        num_slices = ceil(sqrt(col("size") / _WHOLE_BUCKET))
        same_slice = expr("own.bucket = other.bucket AND own.slice = other.slice")
        already_compared = expr(
            "array_contains(own.partners, other.node) OR array_contains(other.partners, own.node)"
        )
        is_new = ~arrays_overlap("own.earlier", "other.earlier") & ~already_compared
        is_match = self._is_link(col("own.line"), col("other.line"))

        def find_matches(df: DataFrame) -> DataFrame:
            earlier_buckets = expr(
                "slice(buckets, 1, int(array_position(buckets, bucket)) - 1)"
            )
            df = df.withColumn("earlier", earlier_buckets)
            left = df.filter(left_filter).withColumn(
                "slice", explode(sequence(lit(0), num_slices - 1))
            )
            right = df.withColumn("slice", pmod(xxhash64("node", "bucket"), num_slices))
            left, right = (
                side.repartition(num_partitions, "bucket", "slice")
                for side in (left, right)
            )
            return (
                left.alias("own")
                .join(
                    right.alias("other").hint("merge"),
                    same_slice & when(is_candidate & is_new, is_match),
                )
                .select(col("own.node").alias("a"), col("other.node").alias("b"))
            )

        return in_passes(grouped, find_matches, self._space, "links")

    def _with_partners(self, nodes: DataFrame) -> DataFrame:
        """Add `partners`: smaller node ids that each `node` was compared with in earlier calls."""
        empty_pairs = self._texts.selectExpr("node AS a", "node AS b").limit(0)
        compared_pairs = reduce(
            DataFrame.unionByName, self._tried, empty_pairs
        ).withColumnRenamed("b", "node")
        partners = F.slice(collect_list("a"), 1, _REMEMBERED).alias("partners")
        joined = nodes.join(
            compared_pairs.groupBy("node").agg(partners), "node", "left"
        )
        return joined.withColumn("partners", coalesce("partners", array()))


def group_members_by_pass(
    members: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Group `members` by `keys`, computing `aggregates` and one array column per pass.

    Each array holds the non-key fields of the members whose `bucket` hashes to that pass, so a pass
    reads and explodes only its own members, regardless of the number of passes.
    """
    num_passes = min(
        math.ceil(max(members.count(), 1) / MEMBERS_PER_PASS), _MOST_PASSES
    )
    pass_index = pmod(xxhash64("bucket"), num_passes)
    member_fields = struct(*members.drop(*keys).columns)
    pass_cols = [
        collect_list(when(pass_index == n, member_fields)).alias(f"{_PLACES}{n}")
        for n in range(num_passes)
    ]
    return members.groupBy(keys).agg(*aggregates, *pass_cols)


def in_passes(
    grouped: DataFrame,
    search: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    name: str,
) -> DataFrame:
    """Run `search` one pass at a time and return the union of the results.

    `grouped` is the materialized output of `group_members_by_pass`. `search` receives one row per
    member, including the table's other columns.
    """
    pass_cols = [column for column in grouped.columns if column.startswith(_PLACES)]
    pass_dfs = [
        grouped.select("*", inline(column)).drop(*pass_cols) for column in pass_cols
    ]
    results = [
        workspace.store(f"{name}-{n}", search(df)) for n, df in enumerate(pass_dfs)
    ]
    return reduce(DataFrame.unionByName, results)


def _estimate_num_partitions(materialized: DataFrame) -> int:
    """Size partitions by row count; AQE goes by bytes and would coalesce to too few tasks."""
    num_rows = materialized.count()
    num_cores = materialized.sparkSession.sparkContext.defaultParallelism
    return max(num_rows // _ROWS_PER_TASK, min(num_rows // 100, 8 * num_cores)) + 1
