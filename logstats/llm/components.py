"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logstats.session import stored


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes when a link does."""
    mark = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mark)).first())


def _contract(links: DataFrame, both_ways: bool, most: int) -> DataFrame:
    """Hook neighbours of each node to the smallest among them and the node.

    ``both_ways``: larger neighbours only, seen from both ends (large star);
    else smaller neighbours and the node itself, seen from the larger end
    (small star).  The smallest neighbours are stored before the join, so
    that Spark can split the rows of a node with very many links.  There are
    at most ``most`` links.
    """
    if both_ways:
        seen = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = links
    least = stored(seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "stars",
                   2 * most if both_ways else most)
    joined = seen.join(least, "u")
    if both_ways:
        hooked = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        hooked = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return hooked.filter(F.col("u") != F.col("v")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(``node``, ``component``) for every node with a link; the component is its smallest node.

    Links are undirected, repeats and loops allowed; rows with a null are left
    out.  Each round hooks nodes to smaller ones until every node hangs on the
    smallest of its component, in a number of rounds that grows with the
    logarithm of the graph's size.  Only counts reach the driver.
    """
    links = links.filter((F.col(a) != F.col(b))) \
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = stored(links, "links")
    before = _state(links)
    while before[0]:
        most = before[0]  # a contraction never adds links
        links = stored(_contract(links, True, most), "large_star", most)
        links = stored(_contract(links, False, most), "small_star", most)
        now = _state(links)
        if now == before:
            break
        before = now
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
