"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges (a, b)`` the smallest node it is connected with.

    Returns ``(node, component)`` for all nodes that have an edge to another
    one. Each round ties a node's neighbours to the smallest of them, first
    the larger neighbours and then the smaller ones, until every node is tied
    to its component. Minima are aggregated before the shuffle, so a node with
    very many edges costs no task more than its share.
    """
    checkpoint_root(edges.sparkSession)
    ties = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = ties.union(ties.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        ties = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = ties.groupBy("a").agg(F.min("b").alias("least"))
        ties = (
            ties.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("t"))
            .select("t.*").where("a != b").distinct().checkpoint()
        )
        now = ties.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return ties.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                ties.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
