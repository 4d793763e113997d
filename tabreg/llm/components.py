"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.store import written


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``links`` (a, b).

    Every round points each node, and each node that its links lead to, at the smallest
    root among its neighbours, then follows the new pointer once more. Chains so shrink
    to a fraction of their length each round. Rounds are written to the shared folder;
    the driver only learns how many pointers changed. No links give no rows."""
    links = links.select("a", "b").where("a <> b")
    links = written(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = written(links.groupBy("a").agg(F.min("b").alias("low"))
                    .select(F.col("a").alias("node"), F.least("a", "low").alias("root")), "roots")
    while True:
        near = (links.join(roots, links.b == roots.node).groupBy("a").agg(F.min("root").alias("low")))
        hooked = (roots.join(near, roots.node == near.a)
                  .select("node", F.col("root").alias("was"), F.least("root", "low").alias("low")))
        # A smaller root found by a member is also news for the member's former root.
        news = (hooked.select("node", "low")
                .unionByName(hooked.where("low < was").select(F.col("was").alias("node"), "low"))
                .groupBy("node").agg(F.min("low").alias("low")))
        jump = news.select(F.col("node").alias("low"), F.col("low").alias("next"))
        new = written(news.join(jump, "low", "left").select("node", F.coalesce("next", "low").alias("root")), "roots")
        changed = new.join(roots.withColumnRenamed("root", "was"), "node").where("root <> was").limit(1).count()
        roots = new
        if not changed:
            return roots
