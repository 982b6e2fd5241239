"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.session import kept


#: Links for which a task is worth starting.
LINKS_A_TASK = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Links are rewired towards the smallest node that each end knows, first from the larger
    neighbours of every node, then among its smaller ones, until only stars are left.  The
    number of passes grows with the logarithm of the longest chain.  Each pass is written
    to the shared checkpoint folder.
    """
    def smallest(of: DataFrame) -> DataFrame:
        return of.groupBy("a").agg(F.min("b").alias("m"))

    def state(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = kept(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(stars)
    while before[0]:
        tasks = 1 + before[0] // LINKS_A_TASK
        stars = stars.coalesce(tasks)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = smallest(both).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).coalesce(tasks)
        roots = smallest(large)
        moved = large.join(roots, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = kept(moved.unionByName(roots.select("a", F.col("m").alias("b"))).coalesce(tasks).distinct().coalesce(tasks))
        after = state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
