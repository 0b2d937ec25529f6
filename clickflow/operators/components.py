"""Connected components of a graph that is never brought to one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.tables import lookup, store


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node with a smaller one in its component, the smallest node there.

    ``links`` has ``node`` and ``other``, in either order and with repeats;
    links of a node to itself or to NULL say nothing. Returns ``node`` and
    ``other``; the smallest node of a component has no row.

    Every round ties all smaller neighbours of a node to the smallest of them,
    then lets each node skip from its parent to the parent's parent. Distances
    at least halve, so the number of rounds grows with their logarithm.
    """
    ends = F.struct(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    edges = store(
        links.where("node != other").select(ends.alias("e")).select("e.*").distinct(), "links"
    )
    while True:
        lowest = F.min("other").over(Window.partitionBy("node"))
        tied = (
            edges.select("node", "other", lowest.alias("low"))
            .select("low", F.explode(F.array("node", "other")).alias("node"))
            .where("node != low").distinct()
        )
        parents = tied.groupBy("node").agg(F.min("low").alias("lower")).withColumnRenamed("node", "low")
        edges = store(
            lookup(tied, parents, "low", "node").select(
                "node", F.coalesce("lower", "low").alias("other"), F.col("lower").isNotNull().alias("moved")
            ).groupBy("node", "other").agg(F.max("moved").alias("moved")),
            "links",
        )
        rows, nodes, moved = edges.agg(
            F.count("*"), F.count_distinct("node"), F.count_if("moved")
        ).first()
        if rows == nodes and not moved:
            return edges.select("node", "other")
