"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (columns ``a, b``) can reach.

    Each round ties the neighbours of a node to the smallest of them, first
    those larger than the node, then those smaller, until every component is
    a star around its smallest node.  The number of rounds grows with the
    logarithm of the longest path.  Every round is written to shared storage.
    Returns ``node, root``, also for nodes linked only to themselves.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = links.where("a != b")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.unionAll(least.select("a", F.col("least").alias("b")))
                      .where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("root")))
