"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

Rows are leaves of a tree for each group, and the groups' own roots the leaves
of a last tree. Every eight neighbours become their parent until one node is
left. Work is cut into blocks of ``LEVELS`` levels, each small enough for a task
whatever a group's size: a first pass reduces every block to its top node, the
tops are treated in the same way, and each block's nodes then meet the few outer
nodes that its rows still need. That last step rebuilds the block, joins the
proofs and folds every row up to the root.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch

#: Children of a node, and the levels that a block spans.
CHILDREN = 8
LEVELS = 4
BLOCK = CHILDREN ** LEVELS

PATHS = "tree string, position long, top string, before array<string>, after array<string>"


def row_digest(values: Iterable[Column]) -> Column:
    """Digest of a row: every value as its size in bytes, a colon and its text; a dash for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(digests: Iterable[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def block_levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of a block, then their parents, and so on: up to its top or that of the whole tree.

    ``size`` counts the nodes of the tree on the first level.
    """
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below, size = levels[-1], -(-size // CHILDREN)
        levels.append([parent(below[i:i + CHILDREN]) for i in range(0, len(below), CHILDREN)])
    return levels


def siblings(levels: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node and its ancestors among the children of one parent, level by level."""
    before, after = [], []
    for level in levels[:-1]:
        first = i // CHILDREN * CHILDREN
        before.append("".join(level[first:i]))
        after.append("".join(level[i + 1:first + CHILDREN]))
        i //= CHILDREN
    return before, after


def numbered(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``position`` (from 0, by ``key``) and ``size`` within each ``tree``.

    Ranges of keys are counted first, so that a tree of any size is numbered in
    parts. Nodes of equal keys are ordered by digest.
    """
    dealt = scratch.store(nodes.repartitionByRange("tree", "key").withColumn("part", F.spark_partition_id()))
    counts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = Window.partitionBy("tree")
    before = F.sum("n").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(parts).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "digest"))
    return dealt.withColumn("within", within).join(starts, ["tree", "part"]).select(
        *nodes.columns, (F.col("start") + F.col("within") - 1).alias("position"), "size")


def by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"))


def block_tops(nodes: DataFrame) -> DataFrame:
    """The top node of every block, itself a node of a smaller tree."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        first = rows.iloc[0]
        levels = block_levels(rows["digest"].tolist(), first["size"])
        return pd.DataFrame({"tree": [first["tree"]], "position": [first["position"] // BLOCK],
                             "size": [-(-first["size"] // BLOCK)], "digest": [levels[-1][0]]})

    return by_block(nodes.select("tree", "position", "size", "digest")).applyInPandas(
        top, "tree string, position long, size long, digest string")


def outer_paths(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """For every block of ``nodes``: the siblings from its top to the top of its tree, and that top."""
    tops = scratch.store(block_tops(nodes))
    if tops.where("size > 1").isEmpty():
        none = F.array().cast("array<string>")
        return tops.select("tree", "position", F.col("digest").alias("top"), none.alias("before"), none.alias("after"))
    return scratch.store(inner_paths(tops, outer_paths(tops, scratch)))


def inner_paths(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """For every node: the siblings from it to the top of its tree, and that top."""
    def join(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        levels = block_levels(rows["digest"].tolist(), rows["size"].iloc[0])
        paths = [siblings(levels, i) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "position": rows["position"], "top": above["top"],
                             "before": [[*b, *above["before"]] for b, _ in paths],
                             "after": [[*a, *above["after"]] for _, a in paths]})

    return by_block(nodes.select("tree", "position", "size", "digest")) \
        .cogroup(outer.groupBy("tree", "position")).applyInPandas(join, PATHS)


def prove_rows(rows: DataFrame, scratch: Scratch, id_col: str = "doc_id") -> DataFrame:
    """Prove that rows belong to a dataset, and test the rows that a reader received.

    ``rows`` holds the id column, ``tree`` (text or NULL: the row's group),
    ``digest`` (see ``row_digest``) and ``received`` (the digest of the row as
    it reached the reader; NULL if it is the same). Groups are ordered by their
    name in UTF-8, NULL first; rows within one by id, NULL first, and by digest
    where ids repeat.

    Returns per row the id, ``leaf`` (its digest), ``position`` and ``size`` within its
    group, ``subroot`` (of the group), ``root``, ``proof`` (the siblings' digests from
    the leaf up to the root, left to right in every level), ``folded_root`` (what the received row
    and the proof lead to) and ``verified``: whether that is the root. A digest that is
    NULL counts as empty text. An empty table gives an empty one.
    """
    # A group's name gets a first letter that sorts a missing one before all others.
    tree = F.coalesce(F.concat(F.lit(":"), "tree"), F.lit("-"))
    leaves = scratch.store(numbered(rows.select(
        tree.alias("tree"), F.col(id_col).alias("key"), F.coalesce("digest", F.lit("")).alias("digest"), "received"), scratch))
    outer = outer_paths(leaves, scratch)
    groups = scratch.store(numbered(outer.where("position = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest")), scratch))
    last = inner_paths(groups, outer_paths(groups, scratch)).select(
        "position", F.col("top").alias("root"), F.col("before").alias("b"), F.col("after").alias("a"))
    last = groups.select(F.col("key").alias("tree"), "position").join(last, "position").drop("position")
    above = outer.join(last, "tree").select("tree", "position", "top", "root", F.concat("before", "b").alias("before"),
                                            F.concat("after", "a").alias("after"))

    def fold(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("position"), above.iloc[0]
        levels = block_levels(rows["digest"].tolist(), rows["size"].iloc[0])
        proofs, folded = [], []
        for i, node in enumerate(rows["received"].fillna(rows["digest"])):
            before, after = siblings(levels, i)
            pairs = [*zip(before, after), *zip(above["before"], above["after"])]
            proofs.append("".join(b + a for b, a in pairs))
            for b, a in pairs:
                node = parent((b, node, a))
            folded.append(node)
        return pd.DataFrame({"key": rows["key"], "leaf": rows["digest"], "position": rows["position"], "size": rows["size"],
                             "subroot": above["top"], "root": above["root"], "proof": proofs, "folded_root": folded})

    kind = rows.schema[id_col].dataType.simpleString()
    proved = by_block(leaves).cogroup(above.groupBy("tree", "position")).applyInPandas(
        fold, f"key {kind}, leaf string, position long, size long, subroot string, root string, proof string, folded_root string")
    return proved.select(F.col("key").alias(id_col), *proved.columns[1:], (F.col("folded_root") == F.col("root")).alias("verified"))
