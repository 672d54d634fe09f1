"""Passages that several documents share, wherever they stand in the text.

Paragraph MinHash banding. Lines of 50 words or more are paragraphs, and as shared
passages often begin and end in the middle of a line, so are short runs of words
that start where the text itself says: at the smallest hash within a sliding
window. Equal passages are therefore cut alike. Paragraphs with a band of MinHash values in common are
compared exactly, first with the one of the smallest hash, then with one another
where that leaves a band in several parts. They are connected into clusters, and
all but the first of each cluster marked for removal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.minhash import bands, constants, distinct_sets
from panelkit.llm.scratch import Scratch
from panelkit.llm.similar import in_blocks, join_parts
from panelkit.llm.text import mix, shingles, slices, word_hashes

#: Words in a shingle and in a run. A passage of ``LENGTH`` + ``WINDOW`` words or more holds a run.
WIDTH, LENGTH, WINDOW = 5, 24, 26
#: Words of a line that is a paragraph. Longer lines that reach a similarity of 0.8 have stretches of over
#: 40 equal words between nine changes or more, and so equal runs.
LINE_WORDS = (50, 400)
ROWS = 2
#: A table of so many rows of a few numbers takes some 50 MB; larger ones are joined by a shuffle.
SENT_ROWS = 500_000


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` values that bring pairs of this similarity together with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingles(*word_hashes(pc.utf8_lower(texts)), WIDTH)


def paragraph_starts(values: np.ndarray) -> np.ndarray:
    """Where paragraphs start in a text with these shingles, in words."""
    first = values[:max(0, len(values) - (LENGTH - WIDTH))]
    if not len(first):
        return np.empty(0, np.int64)
    seen = np.lib.stride_tricks.sliding_window_view(first, min(WINDOW, len(first)))
    return np.unique(seen.argmin(axis=1) + np.arange(len(seen)))


def words_by_line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of every text, hashes of all words, and offsets of every line."""
    lines = pc.split_pattern(pc.fill_null(pc.utf8_lower(texts), ""), "\n")
    ends, hashes = word_hashes(lines.flatten())
    first = lines.offsets.to_numpy()
    return ends[first - first[0]], hashes, ends


def cut_runs(offsets: np.ndarray, values: np.ndarray, n_bands: int) -> tuple[np.ndarray, ...]:
    """Text, start, words, hash and band keys of every run in texts with these shingles."""
    seeds, factors = constants(n_bands * ROWS)
    within = np.arange(LENGTH - WIDTH + 1)
    starts = [paragraph_starts(values[a:b]) for a, b in zip(offsets, offsets[1:])]
    owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
    start = np.concatenate([np.empty(0, np.int64), *starts])
    sets = values[(offsets[owner] + start)[:, None] + within]
    whole = np.zeros(len(start), np.uint64)
    for k in within:
        whole = mix(whole + sets[:, k])
    keys = np.empty((len(start), n_bands), np.uint64)
    for band in range(n_bands):
        keys[:, band] = band
        for k in range(band * ROWS, (band + 1) * ROWS):
            keys[:, band] = mix(keys[:, band] + ((sets ^ seeds[k]) * factors[k]).min(axis=1))
    return owner, start, np.full(len(start), LENGTH), whole, keys


def cut_lines(texts: np.ndarray, lines: np.ndarray, offsets: np.ndarray, values: np.ndarray,
              n_bands: int) -> tuple[np.ndarray, ...]:
    """As ``cut_runs`` for lines, from the word offsets of texts and lines and the texts' shingles."""
    sizes = np.diff(lines)
    chosen = np.flatnonzero((sizes >= LINE_WORDS[0]) & (sizes <= LINE_WORDS[1]))
    owner = np.searchsorted(texts, lines[chosen], side="right") - 1
    start, counts = lines[chosen] - texts[owner], sizes[chosen] - WIDTH + 1
    ends = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
    sets = values[np.repeat(offsets[owner] + start, counts) + place]
    if not len(chosen):
        return owner, start, sizes[chosen], np.empty(0, np.uint64), np.empty((0, n_bands), np.uint64)
    whole = np.add.reduceat(mix(sets + mix(place.astype(np.uint64))), ends[:-1])
    return owner, start, sizes[chosen], whole, bands(ends, sets, n_bands, ROWS)


def cut_paragraphs(docs: DataFrame, n_bands: int) -> DataFrame:
    """Start, number of words, hash of all words and band keys of every paragraph."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            texts, hashes, lines = words_by_line(rows.column("text"))
            offsets, values = shingles(texts, hashes, WIDTH)
            for owner, start, n_words, whole, keys in (
                    cut_runs(offsets, values, n_bands), cut_lines(texts, lines, offsets, values, n_bands)):
                ends = np.arange(0, keys.size + 1, n_bands, dtype=np.int32)
                yield pa.record_batch(
                    [rows.column("doc_id").take(pa.array(owner)), pa.array(start.astype(np.int32)),
                     pa.array(n_words.astype(np.int32)), pa.array(whole.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64)))],
                    names=["doc_id", "start", "n_words", "whole", "bands"])

    return docs.mapInArrow(run, "doc_id long, start int, n_words int, whole long, bands array<long>")


def paragraph_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the ``wanted`` paragraphs: ``whole`` and ``values``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            offsets, values = shingled(rows.column("text"))
            names, found = [], []
            for at, chosen in zip(offsets, rows.column("chosen").to_pylist()):
                for p in chosen:
                    names.append(p["whole"])
                    found.append(values[at + p["start"]:at + p["start"] + p["n_words"] - WIDTH + 1].view(np.int64))
            yield pa.record_batch([pa.array(names, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                  names=["whole", "values"])

    per = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words", "whole")).alias("chosen"))
    return docs.join(per, "doc_id").select("text", "chosen").mapInArrow(run, "whole long, values array<long>")


def open_bands(members: DataFrame, parts: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links ``a``, ``b`` between paragraphs of a band that ``parts`` leaves in several components."""
    def run(rows: pa.Table) -> pa.Table:
        values = rows.column("values").combine_chunks()
        ends = values.offsets.to_numpy().astype(np.int64)
        flat = values.flatten().to_numpy().view(np.uint64)
        return join_parts(rows.column("whole").to_numpy(), rows.column("component").to_numpy(),
                          *distinct_sets(ends - ends[0], flat), percent)

    placed = scratch.store(members.join(parts.withColumnRenamed("node", "whole"), "whole", "left")
                           .withColumn("component", F.coalesce("component", "whole")))
    left = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                      F.count(F.lit(1)).alias("size")).where("x != y and size > 2").drop("x", "y")
    return in_blocks(placed.join(left, "band"), "whole").join(sets, "whole").groupBy("band", "i", "j") \
        .applyInArrow(run, "a long, b long")


def join_small(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Join with a stored table that is sent to all tasks while it has up to ``SENT_ROWS`` short rows."""
    return rows.join(F.broadcast(stored) if stored.count() <= SENT_ROWS else stored, key)


def shared_passages(docs: DataFrame, scratch: Scratch, similarity: float = 0.8, recall: float = 0.95) -> DataFrame:
    """Passages that occur in more than one document, and which of them to remove.

    Returns one row per passage: doc_id, ``first_word`` (from 0), ``n_words``,
    ``component_id`` of the cluster its first paragraph belongs to and
    ``removed``, false for the occurrence that stays (the one with the
    smallest doc_id). Every passage of 50 equal words or more is found; what is
    reported of it are the paragraphs inside. Nearly equal paragraphs count
    from a Jaccard similarity of five-word shingles of ``similarity``; bands
    are chosen so that such a pair meets with the probability ``recall``. This
    holds for changed passages that are lines of their own; of those inside longer
    lines, the equal runs between changes are found. Where a line and a run in it
    belong to different clusters, one can stay and the other go: they are two rows.
    Case doesn't count. Texts under 24 words, empty and NULL ones have no
    paragraphs. Repeated rows are one document. doc_id must be an integer and not NULL.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    paragraphs = scratch.store(cut_paragraphs(docs, bands_for(similarity, ROWS, recall)))
    banded = paragraphs.select("doc_id", "whole", F.explode("bands").alias("band"))
    # Paragraphs that overlap within one document meet as well, but don't count.
    groups = scratch.store(banded.groupBy("band").agg(
        F.min("whole").alias("lead"), F.max("whole").alias("other"), F.min("doc_id").alias("x"),
        F.max("doc_id").alias("y")).where("lead != other and x != y").select("band", "lead"))
    members = scratch.store(join_small(banded.select("whole", "band"), groups, "band").distinct())
    pairs = scratch.store(members.where("whole != lead").select("whole", "lead").distinct())
    wanted = scratch.store(pairs.select("whole").union(pairs.select("lead")).distinct())
    places = [F.min(F.struct("doc_id", "start", "n_words")).alias("first"), F.max("doc_id").alias("last")]
    places_of = lambda rows: rows.groupBy("whole").agg(*places)
    compared = scratch.store(places_of(join_small(paragraphs.drop("bands"), wanted, "whole")))
    classes = scratch.store(places_of(paragraphs).where("first.doc_id != last").unionByName(compared).distinct())
    sets = scratch.store(paragraph_sets(docs.dropDuplicates(["doc_id"]), compared.select(
        "whole", "first.doc_id", "first.start", "first.n_words")).dropDuplicates(["whole"]))
    both = pairs.join(sets.withColumnRenamed("values", "x"), "whole") \
        .join(sets.select(F.col("whole").alias("lead"), F.col("values").alias("y")), "lead")
    near = both.where(F.size(F.array_intersect("x", "y")) >= similarity * F.size(F.array_union("x", "y")))
    parts = connected_components(near.select(F.col("whole").alias("a"), F.col("lead").alias("b")), scratch)
    more = open_bands(members.select("whole", "band"), parts, sets, round(100 * similarity), scratch)
    joined = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more),
                                  scratch)

    placed = classes.join(joined.withColumnRenamed("node", "whole"), "whole", "left") \
        .withColumn("component", F.coalesce("component", "whole"))
    clusters = placed.groupBy("component").agg(F.min("first").alias("stays"), F.max("last").alias("last")) \
        .where("stays.doc_id != last").drop("last")
    repeated = scratch.store(placed.join(clusters, "component").select("whole", "component", "stays"))
    marked = join_small(paragraphs.drop("bands"), repeated, "whole").select(
        "doc_id", "start", (F.col("start") + F.col("n_words")).alias("end"), "component",
        (F.col("stays.doc_id") != F.col("doc_id")).alias("removed")).distinct()
    # Paragraphs that touch or overlap form one passage.
    order = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start") > before, F.lit(True))
    numbered = marked.withColumn("fresh", fresh.cast("int")).withColumn("passage", F.sum("fresh").over(order))
    return numbered.groupBy("doc_id", "removed", "passage").agg(
        F.min("start").alias("first_word"), (F.max("end") - F.min("start")).alias("n_words"),
        F.min_by("component", F.struct("start", "end", "component")).alias("component_id")) \
        .select("doc_id", "first_word", "n_words", "component_id", "removed")
