"""Connected components of a large link table, by repeated contraction.

In each step every node joins the neighbour that comes first in a random order, links are
renamed to the nodes joined, and links inside a node go. The number of nodes falls by a
constant factor a step, whatever the shape of the groups, so a few steps are enough for
chains and for hubs. Only links take part; nodes without one never appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.session import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, root) for every node of `links` (columns a, b); root names the component.

    The root is some member of the component. Self-links, repeated links and nulls are
    allowed and add nothing.
    """
    left = work.table(links.select("a", "b").where("a <> b").distinct(), "links")
    steps: list[DataFrame] = []
    while not left.isEmpty():
        order = F.xxhash64(F.lit(len(steps)), "other")
        both = left.select("a", F.col("b").alias("other")).union(left.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.struct(order.alias("rank"), "other")).alias("best"))
        own = F.struct(F.xxhash64(F.lit(len(steps)), "node").alias("rank"),
                       F.col("node").alias("other"))
        joined = work.table(first.select("node", F.least(own, "best")["other"].alias("root")), "joined")
        steps.append(joined)
        a = joined.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        b = joined.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        left = work.table(
            left.join(a, "a").join(b, "b").where("ra <> rb")
            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(),
            "links")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = work.table(
            steps.pop().join(later, "root", "left")
            .select("node", F.coalesce("last", "root").alias("root")), "joined")
    return found


def name_components(nodes: DataFrame, links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component_id): the smallest id that each node reaches by links, its own included.

    `nodes` has one row (node, id) for each node; ids may repeat or be null, and null counts
    only where a whole component has no other.
    """
    roots = connected_components(links, work)
    grouped = work.table(nodes.select("node", "id").join(roots, "node", "left")
                         .withColumn("root", F.coalesce("root", "node")), "grouped")
    smallest = work.table(grouped.groupBy("root").agg(F.min("id").alias("component_id")), "smallest")
    return work.table(grouped.join(smallest, "root").select("node", "component_id"), "named")
