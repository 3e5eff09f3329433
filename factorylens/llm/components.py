"""Connected components by alternating stars: every round hangs neighbours below the smallest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorylens.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for each node of ``links`` (``a``, ``b``).

    Nodes that are their own root are left out.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        # Larger neighbours of each node move to the smallest node around it.
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        edges = materialize(around.join(least, "a").filter("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        # Smaller neighbours, and the node itself, move there too.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = materialize(moved.filter("a != b").distinct(), "links")
