"""Connected components by alternating star operations.

Each step replaces edges by shorter ones: the large-star step links every
node's larger neighbours to its smallest one, the small-star step links a
node and its smaller neighbours to the smallest.  Components are never
split or merged by a step, and the edges become one star per component
after a number of rounds that grows with the logarithm of the number of
nodes, however long the paths are.  Both steps are one aggregation and one
join, so a node with very many neighbours is split like any skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    others = down.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each node's component, for every node that has an edge.

    ``edges`` holds (src, dst) pairs of an orderable type, read as undirected; pairs with a null
    side are left out, and a node linked only to itself is a component of its own.  The rounds run
    until the edges no longer change, so the labels are always final.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct().checkpoint()
    stars = pairs.where(F.col("u") != F.col("v"))
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        state = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = stars.select(F.col("u").alias("node"), F.col("v").alias("label"))
    roots = stars.select("v").unionByName(pairs.where(F.col("u") == F.col("v")).select("v"))
    own = roots.select(F.col("v").alias("node")).distinct().join(nodes.select("node"), "node", "left_anti")
    return nodes.unionByName(own.select("node", F.col("node").alias("label")))
