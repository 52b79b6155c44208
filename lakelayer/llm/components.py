"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayer.llm.corpus import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; component is its smallest node.

    Alternates two star operations until the links stop changing: each node's
    larger neighbours move to its smallest neighbour, then its smaller ones do.
    Links shrink to one star per component in a logarithmic number of steps, a
    node's neighbours are only ever aggregated, never gathered, and every step is
    written out. Loops and repeated links are allowed; an empty table gives none.
    """
    links = work.save(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = (both.join(lowest, "a").where("b > a and b != low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        links = work.save(moved.join(lowest, "a").where("b != low").select("b", "low")
                          .union(lowest).toDF("a", "b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.union(roots.select("b", F.col("b"))).toDF("node", "component")
