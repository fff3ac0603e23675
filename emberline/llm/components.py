"""Connected components using iterative DataFrame joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, least, lit

from emberline.llm.workspace import Workspace
from emberline.operators.lookup import MAX_BROADCAST_ROWS

# A parent lookup is much cheaper than an iteration, so follow several parent pointers at once.
GENERATIONS = 3


def connected_components(
    input_edges: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable via (`a`, `b`) edges.

    The smallest node of each component is omitted. Nodes may be of any orderable type. In each
    iteration a node takes its smallest neighbour as parent, and all edges are shortcut to ancestors
    (Liu and Tarjan, 2019). The edge count never grows, and tree depth shrinks by a constant factor
    per iteration.
    """
    workspace = Workspace(input_edges.sparkSession)
    edges = workspace.store(
        "edges", _orient_edges(input_edges.withColumn("moved", lit(True)))
    )
    while True:
        num_edges, changed = edges.agg(count("*"), F.max("moved")).first()
        if not changed:
            return edges.select(
                col("high").alias("node"), col("low").alias("component")
            )
        parents = edges.groupBy("high").agg(F.min("low"))
        # The edge count is an upper bound on the parent count. If too large to broadcast,
        # materialize the parents so that AQE can split the skewed partitions of high-degree nodes.
        can_broadcast = num_edges <= broadcast_rows
        parents = (
            broadcast(parents) if can_broadcast else workspace.store("parents", parents)
        )
        edges = workspace.store("edges", _orient_edges(_shortcut_edges(edges, parents)))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to an ancestor, and move both endpoints of other edges to ancestors."""

    def replace_with_parent(df: DataFrame, endpoint: str) -> DataFrame:
        joined = df.join(parents.toDF(endpoint, "parent"), endpoint, "left")
        return joined.withColumn(endpoint, coalesce("parent", endpoint)).drop("parent")

    df = replace_with_parent(
        edges.selectExpr("high", "low", "high AS a", "low AS b"), "a"
    )
    df = df.withColumn("is_to_parent", col("a") == col("low"))
    for endpoint in ["a"] * (GENERATIONS - 1) + ["b"] * GENERATIONS:
        df = replace_with_parent(df, endpoint)
    return df.selectExpr(
        "if(is_to_parent, high, a) AS a", "b", "NOT is_to_parent OR b != low AS moved"
    )
