"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _stars(links: DataFrame) -> DataFrame:
    """One pass over (child, parent) links, parent < child: hang every node's
    larger neighbours, then its smaller ones, on its smallest neighbour."""
    both = links.union(links.select(F.col("parent"), F.col("child"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    larger = (both.where("other > node").join(least, "node")
              .select(F.col("other").alias("child"), F.col("least").alias("parent")).distinct())
    least = larger.groupBy("child").agg(F.min("parent").alias("least"))
    return (larger.join(least, "child").where("parent > least")
            .select(F.col("parent").alias("child"), F.col("least").alias("parent"))
            .union(least.select("child", F.col("least").alias("parent"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of a
    table of two long columns of node ids.

    Direction, repeated links and links of a node with itself do not matter;
    nodes without another link partner and nulls are left out. The links are
    kept in reliable checkpoints, and the number of passes grows with the
    logarithm of the longest chain. No group is ever collected into one row.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
                links.select("parent", "parent").distinct())
        seen = state
        links = _stars(links).checkpoint()
