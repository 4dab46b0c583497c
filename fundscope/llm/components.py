"""Connected components of a link table by repeated contraction, all of it in distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``, both long, non-null).

    The component is the smallest node reachable.  Each round maps every node
    to the neighbour (or itself) that comes first in one fixed random order,
    and replaces links by the links between those targets.  Stars collapse in
    two rounds and chains in a number of rounds that grows with the logarithm
    of their length.  Every round's tables are written to shared storage.
    They grow with the links, so the joins shuffle and sort them and none is
    broadcast, which would collect it in the Spark driver.
    Repeated links and links of a node to itself are allowed.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("n"))
    edges = stored(links.select("a", "b").distinct(), "components")
    mapping = None
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (both.groupBy("a").agg(F.min(order("b")).alias("best"))
                .select(F.col("a").alias("node"), F.least("best", order("a"))["n"].alias("to")))
        step = stored(step, "components")
        ends = lambda side: step.select(F.col("node").alias(side), F.col("to").alias(f"to_{side}")).hint("merge")
        edges = stored(edges.join(ends("a"), "a").join(ends("b"), "b")
                       .where("to_a != to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(),
                       "components")
        if mapping is None:
            mapping = step
        else:
            later = step.select(F.col("node").alias("to"), F.col("to").alias("next")).hint("merge")
            mapping = stored(mapping.join(later, "to", "left")
                             .select("node", F.coalesce("next", "to").alias("to")), "components")
    if mapping is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = mapping.groupBy("to").agg(F.min("node").alias("component"))
    return mapping.join(smallest.hint("merge"), "to").select("node", "component")
