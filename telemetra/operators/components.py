"""Connected components of a link table, computed by joins and aggregates.

Links are rewired in rounds until every node points straight at the smallest
node it can reach. Each round first links a node's larger neighbours to its
smallest one, then does the same among its smaller neighbours, so a long chain
shortens quickly and no step ever holds a whole component in one place. Links
are joined by merging sorted partitions, so none pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.session import drop_staged, stage


def _rewire(links: DataFrame) -> DataFrame:
    """One round over links (u, v) with v < u; the connected sets stay the same."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    upper = (both.join(lowest.hint("merge"), "u").where("v > u")
             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
    lowest = upper.groupBy("u").agg(F.min("v").alias("m"))
    lower = (upper.join(lowest.hint("merge"), "u").where("v <> m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return lower.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest node.

    Links may repeat, point either way or join a node to itself; rows with a
    null end are ignored. An empty table gives an empty result.
    """
    links = stage(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = None
    while True:
        following = stage(_rewire(links))
        drop_staged(links)
        links = following
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == mark:
            break
        mark = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
