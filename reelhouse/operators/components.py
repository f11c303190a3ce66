"""Connected components by star contraction.

Each round hangs every node on the smallest node it can see, first from above and
then from below, which halves long paths. The links end up as one star per component,
centred on its smallest node. A chain of n links takes about log n rounds, and rounds
repeat until nothing changes. A node with very many neighbours costs one partial
minimum per task, not one task with all its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import discard, materialize


def component_members(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every linked node.

    links: two columns of one orderable type; links with a NULL end or to the node itself are ignored.
    """
    a, b = links.columns
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "component-links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        contracted = materialize(_contract(edges), "component-links")
        discard(edges)
        edges = contracted
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(centres)


def _contract(edges: DataFrame) -> DataFrame:
    seen = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = seen.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    above = seen.where(F.col("other") > F.col("node")).join(smallest, "node")
    above = above.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    lowest = above.groupBy("high").agg(F.min("low").alias("least"))
    below = above.join(lowest, "high").where(F.col("low") > F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return below.union(lowest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node key of each node's component, where nodes sharing a hub are linked.

    nodes: ``node`` (unique); edges: ``node``, ``hub`` pairs.
    Returns ``node`` and ``component`` (the smallest ``node`` in its component).
    """
    first = edges.groupBy("hub").agg(F.min("node").alias("first"))
    members = component_members(edges.join(first, "hub").select("node", "first"))
    return nodes.join(members, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
