"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorgrid.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``root``.  Self-links and repeated links are allowed,
    links with a null end are left out.  Every round hooks all neighbours of a
    node to its smallest neighbour: first the larger ones, then the smaller
    ones.  No neighbourhood is ever gathered, a hub only takes part in a
    partially aggregated minimum and a join.  The number of rounds grows with
    the logarithm of the longest chain.
    """
    known = cut_lineage(edges.where("a IS NOT NULL AND b IS NOT NULL")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, before = known.where("a <> b"), None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        links = cut_lineage(large.join(down, "a")
                            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                            .select("e.*").where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("root"))
