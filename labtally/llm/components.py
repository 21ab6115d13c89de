"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.storage import stored


def _lowest(links: DataFrame) -> DataFrame:
    # Written out, so that both sides of the joins below come straight from a
    # shuffle and Spark can split the rows of a node with very many links.
    return stored(links.groupBy("node").agg(F.min("root").alias("low")), "lowest-neighbours")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node with a link; ``root`` is its component's smallest node.

    ``links`` has two whole-number columns; nulls and links to itself are
    ignored.  Each round hangs every node's larger neighbours on its smallest
    one, then its smaller neighbours, until no row changes.  The number of
    rounds grows with the logarithm of the longest chain, and no round gathers
    a component anywhere.
    """
    a, b = (F.col(name) for name in links.columns)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        both = links.union(links.select("root", "node"))
        larger = (both.join(_lowest(both).withColumn("low", F.least("node", "low")), "node")
                  .where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")))
        larger = stored(larger.distinct(), "links")
        low = _lowest(larger)
        smaller = (larger.join(low, "node").where("root != low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        links = stored(smaller.union(low).distinct(), "links")
