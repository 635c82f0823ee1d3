"""Union-find over a table of parent pointers, using only DataFrame operations.

Every edge points from a node to a smaller one, and a node's parent is its smallest target. In each round, all nodes
follow a few parent pointers in parallel (find, with path compression), and their other edges are reassigned to their
parent (union). Path lengths shrink geometrically, and the number of edges per task is bounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from shelfmark import settings
from shelfmark.scratch import ScratchTable, stash

_STEPS_PER_ROUND = 3
_BYTES_PER_POINTER = 48


def _edges(links_df: DataFrame) -> DataFrame:
    edges_df = links_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("target"), "unsettled"
    )
    return (
        edges_df.filter("node != target")
        .groupBy("node", "target")
        .agg(F.max("unsettled").alias("unsettled"))
    )


def _stored(edges_df: DataFrame) -> ScratchTable:
    return ScratchTable(edges_df, count=count("*"), unsettled=count_if("unsettled"))


def _run_contraction_round(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Run one union-find round. It never adds edges, so ``edge_count`` bounds both the parent table and the result."""
    spark = edges_df.sparkSession
    parents_df = edges_df.groupBy("node").agg(F.min("target").alias("parent"))
    can_broadcast = edge_count * _BYTES_PER_POINTER <= settings.BROADCAST_BYTES.of(
        spark
    )
    parents_df = broadcast(parents_df) if can_broadcast else stash(parents_df)
    paths_df = edges_df.join(parents_df, "node", "left").withColumn(
        "reached", col("target")
    )
    for _ in range(_STEPS_PER_ROUND):
        ancestors_df = paths_df.join(
            parents_df.toDF("reached", "above"), "reached", "left"
        )
        updates = {
            "reached": coalesce("above", "reached"),
            "climbing": isnotnull("above"),
        }
        paths_df = ancestors_df.withColumns(updates).drop("above")
    is_parent_edge = col("target") == col("parent")
    links_df = paths_df.select(
        when(is_parent_edge, col("node")).otherwise(col("parent")).alias("a"),
        col("reached").alias("b"),
        (~is_parent_edge | col("climbing")).alias("unsettled"),
    )
    return _edges(links_df).coalesce(1 + edge_count // settings.TASK_EDGES.of(spark))


def find_roots(links_df: DataFrame) -> DataFrame:
    """Return (node, root) for integer edges (``a``, ``b``). The root, a component's smallest node, has no row."""
    edge_table = _stored(_edges(links_df.withColumn("unsettled", lit(True))))
    while edge_table.metrics["unsettled"]:
        previous_table = edge_table
        edge_table = _stored(
            _run_contraction_round(edge_table.rows, edge_table.metrics["count"])
        )
        previous_table.discard()
    return edge_table.rows.select("node", col("target").alias("root"))
