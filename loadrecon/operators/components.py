"""Connected components of a graph given as links, in a logarithmic number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadrecon.session import ensure_checkpoint_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    ways = _both_ways(links)
    least = ways.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return ways.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("least"))
    moved = down.join(least, "src").where("dst <> least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return moved.unionByName(least.select("src", F.col("least").alias("dst")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    `links` holds two columns of one orderable type, src and dst; direction, repeats,
    null ends and links from a node to itself do not matter. Returns node and component,
    its smallest node. Nodes without a link to another node have no row.

    Large-star and small-star steps take turns until every node hangs on the smallest
    node of its component. Their number grows with the logarithm of the longest chain,
    and no step holds a node's neighbours together in memory. Each turn is checkpointed
    in the shared folder, so lost executors repeat one turn at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("src", "dst").where("src <> dst")
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select("dst", "dst").toDF("node", "component").distinct()
            return links.toDF("node", "component").unionByName(roots)
        before = now
