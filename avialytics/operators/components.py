"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of
    ``edges`` (``left``, ``right``: ids of one type that sorts, such as integers or text; no nulls).

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node among its neighbours and itself.  Chains
    shorten by half or better each time, so the number of rounds grows with the logarithm of
    a component's size, and no step gathers a component in one place.  Each round is written to
    the checkpoint folder, so a lost executor costs one round at most.
    """
    links = (edges.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("to"))
             .where("node <> to").distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = (both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")))
        larger = larger.unionByName(least.where("least < node").select("node", F.col("least").alias("to"))).distinct()

        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("to")),
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("link")).select("link.*")
        links = smaller.where("node <> to").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(tops)
