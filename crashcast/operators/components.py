"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.session import stage_table


def connected(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, root)``: nodes that ``edges`` (a, b) join directly or over others share a root, itself a node.

    In each round every node takes the name of that node among itself and its
    neighbours which comes first in an order made up for the round.  The graph
    of names shrinks by a fraction each time, however long its chains are.
    """
    spark, turn = nodes.sparkSession, 0
    roots = stage_table(spark, nodes.select("node", F.col("node").alias("root")), "roots")
    edges = stage_table(spark, edges.where("a <> b").distinct(), "edges")
    while not edges.isEmpty():
        ranked = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("n"))
        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(ranked("b")).alias("b")).select("a", F.least("b", ranked("a")).getField("n").alias("to"))
        first = stage_table(spark, first, "first-neighbours")
        renamed = edges.join(first, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(first, "a")
        edges = renamed.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
        edges = stage_table(spark, edges.where("a <> b").distinct(), "edges")
        moved = roots.join(first.withColumnRenamed("a", "root"), "root", "left")
        roots = stage_table(spark, moved.select("node", F.coalesce("to", "root").alias("root")), "roots")
        turn += 1
    return roots
