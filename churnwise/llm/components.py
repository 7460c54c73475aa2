"""Connected components of a link table, without ever gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import materialise


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Map every node of ``links`` (long columns ``a`` and ``b``) to the smallest node it can reach.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every node hands its neighbours to the smallest of them until each
    component is a star around its smallest node.  The number of links never
    grows, and each round is written to the checkpoint folder.  Returns
    ``node`` and ``root``, the root itself included; an empty table gives none.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    def star(pairs: DataFrame) -> DataFrame:
        return pairs.join(least(pairs).withColumnRenamed("a", "hub"), F.col("a") == F.col("hub"))

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = mark(edges)
    for _ in range(max_rounds):
        if not before[0]:
            break
        both = edges.union(edges.select("b", "a"))
        large = star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = star(large)
        small = down.select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(down.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = materialise(small)
        after = mark(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select("b", "b").distinct())
