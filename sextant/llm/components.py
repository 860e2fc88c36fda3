"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node it can reach.

    ``links`` has columns a and b.  Returns node and root for all nodes but
    the roots.  Each round points a node's neighbours at the least of them,
    first upwards and then downwards, until only stars are left; chains shrink
    by half or more a round.  No neighbour list is ever gathered.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    state = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        up = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = saved(down.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
    return edges
