"""Connected components by alternating star contractions.

Links are held as ``(high, low)`` pairs.  Each round first hangs every node's
larger neighbours on its smallest neighbour, then hangs a node and its smaller
neighbours on the smallest of them.  Both steps keep the components and never
add links.  Paths shrink by a factor each round, so the number of rounds grows
with the logarithm of the longest chain.  At the end every component is a star
around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfkit.session import Workspace


def _contract(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    lowest = both.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    wide = both.where(F.col("near") > F.col("node")).join(lowest, "node").select(
        F.col("near").alias("high"), F.col("least").alias("low")).distinct()
    root = wide.groupBy("high").agg(F.min("low").alias("root"))
    return (wide.join(root, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .where(F.col("high") != F.col("low"))
            .unionByName(root.select("high", F.col("root").alias("low"))).distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node hangs on one other node, or is itself what others hang on."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))).alias("end"))
    roles = ends.groupBy("end.node").agg(F.sum("end.hangs").alias("hangs"), F.max("end.holds").alias("holds"))
    return roles.where("hangs > 1 or hangs = 1 and holds = 1").isEmpty()


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, label)`` for every node of a link, ``label`` being the smallest
    node of its component.

    Rows with NULL at either end are ignored; a node linked only to itself is a
    component of one.  Node values order by Spark's comparison (code points for
    strings).
    """
    with Workspace(links.sparkSession, "components") as work:
        given = work.save(links.select(
            F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
            F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
        stars = given.where("high != low")
        while not _are_stars(stars):
            stars = work.save(_contract(stars))
        nodes = stars.select(F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("label"))
        alone = given.where("high = low").select(F.col("high").alias("node"), F.col("high").alias("label"))
        return work.keep(nodes.unionByName(alone).groupBy("node").agg(F.min("label").alias("label")))


def component_sizes(labels: DataFrame, node: str) -> DataFrame:
    """Add the number of nodes sharing each node's label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(node, "label", "size")
