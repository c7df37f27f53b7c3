"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.common import durable


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach: ``node``, ``root``.

    ``links`` has the columns ``high`` and ``low`` with high > low. Every round
    hooks neighbours to the smallest node next to them, first those above a
    node, then those below it, until nothing changes; the number of rounds grows
    with the logarithm of the longest chain. Smallest neighbours are combined
    before the shuffle and written before they are joined back, so a node with
    very many links is never gathered in one task. Nodes that are their own root
    are not returned.
    """
    links = durable(links.distinct())
    seen = _fingerprint(links)
    while seen[0]:
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")) \
            .union(links.select("high", "low"))
        nearest = durable(both.groupBy("node").agg(F.min("other").alias("other"))
                          .select("node", F.least("node", "other").alias("smallest")))
        links = durable(links.join(nearest, links["low"] == nearest["node"])
                        .select("high", F.col("smallest").alias("low")).distinct())
        nearest = durable(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest")))
        below = links.join(nearest, links["high"] == nearest["node"]) \
            .filter(F.col("low") > F.col("smallest")).select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        links = durable(below.union(nearest).distinct())
        before, seen = seen, _fingerprint(links)
        if seen == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
