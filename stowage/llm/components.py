"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.storage import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or the node)."""
    if larger_only:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    linked = around.join(lowest, "u")
    if larger_only:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            lowest.select("u", F.col("low").alias("v"))
        )
    return linked.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges (u, v)`` to the smallest node it reaches.

    Returns ``(node, component)`` for all nodes with a link to another node.
    Alternates links to the smallest neighbour among larger and among smaller
    nodes until nothing changes; every pass is two joins and its links are
    stored, so neither the driver nor any task holds a whole component.
    """
    links = saved(edges.select("u", "v").where("u <> v").distinct(), "links")
    before = None
    while True:
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.sum(F.col("v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
        links = saved(_stars(_stars(links, True), False), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
