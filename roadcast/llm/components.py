"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import materialize


def _size_and_sum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node that has a link.

    ``links`` has the integer columns ``a`` and ``b``; repeated links, both directions and
    links of a node with itself are fine.  Rounds alternate two steps that keep components
    intact: every node links its larger neighbours, then its smaller ones, to the smallest
    node it knows.  They end when every component is a star around its smallest node.
    Each round is written to the shared folder; no list of neighbours is ever gathered.
    """
    stars = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    state = _size_and_sum(stars)
    while state[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = large.join(smallest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
        stars = materialize(pairs.select("link.*").where("u != v").distinct(), "links")
        before, state = state, _size_and_sum(stars)
        if state == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
