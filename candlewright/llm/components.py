"""Connected components for graphs of any size, using only DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from candlewright.llm.execution import materialize
from candlewright.sources.workspace import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``component``, its smallest reachable node.

    Isolated nodes and each component's smallest node are omitted, so callers should left join
    and coalesce with the node itself. Self-loops, duplicate edges and edges with a null endpoint
    are ignored. Nodes may be of any orderable type.

    In each iteration, every node takes its smallest neighbour as parent and then shortcuts to its
    grandparent, while all other edges move to their endpoints' parents (Liu and Tarjan, 2019).
    Path lengths halve per iteration. Edges of high-degree nodes are partially aggregated before
    each shuffle, and Spark splits their skewed partitions in the joins.
    """
    endpoints = [edges[name] for name in edges.columns]
    edges = materialize_to_parquet(
        _orient_edges(edges, *endpoints, moved=lit(True)), "edges"
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize_to_parquet(_contract_edges(edges), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = materialize(edges.groupBy("high").agg(F.min("low")))
    joined = edges.join(parents.toDF("high", "above_high"), "high").join(
        parents.toDF("low", "above_low"), "low", "left"
    )
    is_parent_edge = col("low") == col("above_high")
    return _orient_edges(
        joined,
        when(is_parent_edge, col("high")).otherwise(col("above_high")),
        coalesce("above_low", "low"),
        moved=~is_parent_edge | col("above_low").isNotNull(),
    )


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Return distinct edges, each directed from its larger endpoint to its smaller one."""
    high = greatest(src, dst).alias("high")
    low = least(src, dst).alias("low")
    return edges.filter(src != dst).groupBy(high, low).agg(F.max(moved).alias("moved"))
