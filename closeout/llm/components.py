"""Connected components of a link table, by repeated contraction.

Each round hooks every node to its smallest neighbour, follows the hooks to their roots and
replaces the links' ends by these roots. At least half of the linked nodes vanish in a round.
Nodes and links stay in tables; the driver sees counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.llm.frames import staged


def roots_of(hooks: DataFrame) -> DataFrame:
    """Follow node -> root hooks, doubling the distance each time, until none changes."""
    while True:
        onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = staged(hooks.join(onward, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), (F.col("next") < F.col("root")).alias("moved")), "hooks")
        hooks = jumped.select("node", "root")
        if jumped.where("moved").isEmpty():
            return hooks


def renamed(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The links between different roots, with each end replaced by its root."""
    for end in ("a", "b"):
        onward = labels.select(F.col("node").alias(end), F.col("root").alias("onward"))
        links = links.join(onward, end, "left").withColumn(end, F.coalesce("onward", end)).drop("onward")
    return links.select("a", "b").where("a <> b")


def components(links: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Each linked node with the smallest node of its component: `node`, `root`.

    `links` has the columns `a` and `b`. Repeated links and links of a node to itself are
    allowed. Nodes without a link to another node may be left out. `labels` are the components
    of earlier links, which the new links extend.
    """
    edges = staged(links.select("a", "b").where("a <> b") if labels is None else renamed(links, labels), "links")
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = roots_of(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")))
        if labels is None:
            labels = roots
        else:
            onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = labels.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
            labels = staged(moved.union(roots.join(labels, "node", "left_anti")), "labels")
        edges = staged(renamed(edges, roots), "links")
    return links.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0) if labels is None else labels
