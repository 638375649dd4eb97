"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node it is linked to) for links (``a``, ``b``) of longs.

    Nodes that are their own root are left out.  Each round first hangs the
    larger neighbours of every node under its smallest neighbour, then the
    smaller ones; rounds end when no link changes.  A node's neighbours are
    never gathered: their minimum is aggregated and joined back.
    """
    links = links.selectExpr("greatest(a, b) as node", "least(a, b) as root").where("node > root").distinct()
    links = stage(links, "links")
    while True:
        both = links.union(links.selectExpr("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (links.selectExpr("root as node", "node as far").join(lowest, "node")
                 .selectExpr("far as node", "least(node, low) as root").distinct())
        large = stage(large, "links")
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node").where("root > low").selectExpr("root as node", "low as root")
                 .union(lowest).distinct())
        small = stage(small, "links")
        if (small.exceptAll(links).isEmpty() and links.exceptAll(small).isEmpty()):
            return small
        links = small
