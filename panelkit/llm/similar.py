"""Groups of documents that are alike, from an exact join on shared word shingles.

A token-group matrix: documents with a band of MinHash values in common form a
group. Each document is first compared with its groups' smallest members.
Only groups that this leaves in several parts are opened, and of these only
documents whose overlap with the union of the group's shingles is large enough
for any partner. All decisions rest on exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.minhash import bands, distinct_sets
from panelkit.llm.scratch import Scratch
from panelkit.llm.text import mix, shingles, slices, word_hashes

#: With 24 bands of 3 values, a pair at a similarity of 0.85 shares no band with a probability of 1e-10.
BANDS, ROWS = 24, 3
#: Documents of a group compared in one task; larger groups are compared block by block.
BLOCK = 1_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, letters A to Z in lower case: offsets and sorted hashes."""
    return distinct_sets(*shingles(*word_hashes(pc.ascii_lower(texts)), width))


def links(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets that share so many shingles reach the similarity."""
    return (shared > 0) & (100 * shared >= percent * (size_a + size_b - shared))


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """Number of shingles, a 128-bit hash of the set and its band keys, per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            offsets, values = shingle_sets(rows.column("text"), width)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            starts = offsets[:-1][full]
            sums = np.zeros((2, len(sizes)), np.uint64)
            keys = np.empty((0, BANDS), np.uint64)
            if len(full):
                for k in range(2):
                    sums[k, full] = np.add.reduceat(mix(values + np.uint64(k)), starts)
                keys = bands(np.append(starts, len(values)), values, BANDS, ROWS)
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def compare(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text_a"):
            found = []
            names, at = np.unique(rows.column("b").to_numpy(), return_index=True)
            whole = [shingle_sets(c, width) for c in (rows.column("text_a"), rows.column("text_b").take(pa.array(at)))]
            mine, theirs = ([v[x:y] for x, y in zip(o, o[1:])] for o, v in whole)
            for s, k in zip(mine, np.searchsorted(names, rows.column("b").to_numpy())):
                shared = len(s) + len(theirs[k]) - len(np.union1d(s, theirs[k]))
                found.append(bool(links(np.array(shared), len(s), len(theirs[k]), percent)))
            yield rows.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def open_group(members: pa.Table, width: int, percent: int) -> pa.Table:
    """Links that join the parts of a group: ``a`` and the smallest document linked with it."""
    return join_parts(members.column("doc_id").to_numpy(), members.column("component").to_numpy(),
                      *shingle_sets(members.column("text").combine_chunks(), width), percent)


def join_parts(ids: np.ndarray, part: np.ndarray, offsets: np.ndarray, values: np.ndarray, percent: int) -> pa.Table:
    """Links between members with these sets of distinct values: ``a`` and the smallest one linked with it."""
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(ids)), sizes)
    live = np.ones(len(ids), bool)
    while live.any():
        # The union of the other members' shingles bounds what a document can share with any of them.
        used = live[row]
        _, column, count = np.unique(values[used], return_inverse=True, return_counts=True)
        bound = np.bincount(row[used][count[column] > 1], minlength=len(ids))
        partner = np.maximum(sizes[live].min(), -(-percent * sizes // 100))
        still = live & links(bound, sizes, np.maximum(partner, bound), percent)
        if (still == live).all():
            break
        live = still
    if len(np.unique(part[live])) < 2:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    order = np.cumsum(live) - 1
    row, column = order[row[used]], column.astype(np.int64)
    ids, sizes, part = ids[live], sizes[live], part[live]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    for low in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(ids), 4096), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        shared += held @ held.T
    linked = links(shared, sizes[:, None], sizes[None, :], percent) | (part[:, None] == part[None, :])
    label = np.arange(len(ids))
    by_id = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(by_id, by_id)]
    while (lower := np.where(linked, label, len(label)).min(axis=1)).tolist() != label.tolist():
        label = lower
    a, b = ids[by_id], ids[by_id][label]
    return pa.table({"a": a[a != b], "b": b[a != b]})


def in_blocks(members: DataFrame, name: str) -> DataFrame:
    """Members of groups of a known ``size``, once for every pair of blocks ``i``, ``j`` to compare them in."""
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64(name), blocks)
    spread = members.select("band", "component", name, own.alias("own"),
                            F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    return spread.select("band", "component", name, F.least("own", "other").alias("i"),
                         F.greatest("own", "other").alias("j"))


def similar_documents(docs: DataFrame, scratch: Scratch, width: int = 4, percent: int = 85) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links lead to, one row per row of ``docs``. The sets are the distinct
    runs of ``width`` words, or the whole sequence of a shorter text. Empty and
    NULL texts have no shingles and link with nothing, not even one another.
    Repeated rows are alike and get the same component. doc_id must be an
    integer and not NULL.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.store(sketch(docs, width))
    # Equal sets count once from here on; their smallest document stands for all.
    key = ["n_shingles", "set_a", "set_b"]
    firsts = scratch.store(sketches.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.first("bands").alias("bands")))
    members = firsts.select("first", F.explode("bands").alias("band"))
    groups = members.groupBy("band").agg(F.min("first").alias("lead"), F.count(F.lit(1)).alias("size")) \
        .where("size > 1")
    grouped = scratch.store(members.join(groups, "band"))
    pairs = grouped.where("first != lead").select(F.col("first").alias("a"), F.col("lead").alias("b")).distinct()
    near = scratch.store(compare(pairs, texts, width, percent))
    parts = connected_components(near, scratch)

    # A group of two is settled by then, and so is one whose members are all connected.
    placed = grouped.where("size > 2").join(parts.withColumnRenamed("node", "first"), "first", "left") \
        .withColumn("component", F.coalesce("component", "first"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .where("x != y").select("band")
    left = in_blocks(placed.join(open_bands, "band").withColumnRenamed("first", "doc_id"), "doc_id")
    joined = left.join(texts, "doc_id").groupBy("band", "i", "j").applyInArrow(
        lambda rows: open_group(rows, width, percent), "a long, b long")
    more = parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(joined)
    whole = connected_components(more, scratch)
    return sketches.join(firsts.drop("bands"), key, "left") \
        .join(whole.withColumnRenamed("node", "first"), "first", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
