"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has columns ``a`` and ``b`` in either order, repeats allowed.
    Each round maps a node to the smallest node next to it and carries on
    with the links between the nodes mapped to, so links shrink from round
    to round and a node with very many links is only ever pre-aggregated.
    Returns ``node`` and ``component``; nodes without links are absent.
    """
    edges = scratch.store(links.where("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = scratch.store(both.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("to")))
        moved = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a") \
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        shrunk = scratch.store(moved.where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        if labels is None:
            merged = step.select("node", F.col("to").alias("component"))
        else:
            merged = labels.join(step.withColumnRenamed("node", "component"), "component", "left") \
                .select("node", F.coalesce("to", "component").alias("component"))
        stored = scratch.store(merged)
        scratch.drop(edges, step, *([labels] if labels is not None else []))
        edges, labels = shrunk, stored
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
