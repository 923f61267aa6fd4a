"""Connected components of a graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.llm.storage import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie a node's larger neighbors, or its smaller ones and itself, to the smallest node around it."""
    turned = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(turned) if larger else turned
    low = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    tied = around.where("v > u").join(low, "u") if larger else around.join(low, "u")
    ends = tied.select(F.col("low").alias("a"), F.col("v").alias("b"))
    if not larger:
        ends = ends.unionByName(low.select(F.col("low").alias("a"), F.col("u").alias("b")))
    return ends.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge (a, b).

    Stars alternate until nothing changes; every edge then leads from a component's smallest node
    to another of its nodes. Nodes of a hot star are counted by partial aggregation, and Spark may
    split the join on it.
    """
    edges = stored(
        edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges"
    )
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
        mark = now
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
