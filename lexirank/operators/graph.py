"""Connected components of an edge list by hooking trees together and shortening them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_rdd_checkpoint_dir


def connected_components(edges: DataFrame, spark: SparkSession) -> DataFrame:
    """Label every node of ``edges(src, dst)`` with the smallest node of its component.

    Returns ``node, component``.  Every node points at a node of its component that is
    no larger.  In each round a node, and the node it points at, take over the smallest
    grandparent among its neighbours, and all pointers are then followed one step
    further.  Paths get shorter by a constant factor a round, so a chain of n links
    takes about log n rounds.  The rounds end when no grandparent changes.

    Pointers are checkpointed to the shared checkpoint folder each round, which keeps
    the plan short and lets a lost executor recompute one round only.
    """
    ensure_rdd_checkpoint_dir(spark)
    known = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    both = known.select("src", "dst").union(known.select("dst", "src")).toDF("node", "other").distinct().checkpoint()
    trees = both.groupBy("node").agg(F.least("node", F.min("other")).alias("parent"))
    trees = _with_grandparents(trees).checkpoint()
    while True:
        offers = (
            both.join(trees.select(F.col("node").alias("other"), F.col("grand").alias("offer")), "other")
            .groupBy("node").agg(F.min("offer").alias("offer"))
        )
        offered = trees.join(offers, "node")
        hooks = offered.groupBy("parent").agg(F.min("offer").alias("hook")).withColumnRenamed("parent", "node")
        parents = offered.join(hooks, "node", "left").select(
            "node", F.least("grand", "offer", "hook").alias("parent"), F.col("grand").alias("before"))
        trees = _with_grandparents(parents).checkpoint()
        if trees.where("grand != before").isEmpty():
            return trees.select("node", F.col("grand").alias("component"))


def _with_grandparents(trees: DataFrame) -> DataFrame:
    above = trees.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
    return trees.join(above, "parent")
