"""Benchmark items that leaked into a corpus, found even when their parts were moved.

Greedy string tiling: windows of words that a document shares with an item are
seeds; the longest match among unmarked words is marked again and again, and
the item counts as leaked when the marked tiles cover most of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import mix, slices, word_hashes

#: Between words: all but letters and digits.
GAP = r"[^\p{L}\p{N}]+"
_BASE = np.uint64(0x100000001B3)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of every window of ``width`` words."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + words[k:k + n]
    return out


def tile(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles of ``item`` found in ``text``: start in each, and length of ``least`` words or more.

    Takes the longest match first, on a tie the first in the text, and never
    uses a word of either side twice.
    """
    mine, theirs = rolling(text, least), rolling(item, least)
    order = np.argsort(theirs, kind="stable")
    low = np.searchsorted(theirs[order], mine, "left")
    count = np.searchsorted(theirs[order], mine, "right") - low
    i = np.repeat(np.arange(len(mine)), count)
    j = order[np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)]
    # Seeds next to one another on a diagonal belong to one match.
    along = np.lexsort((i, i - j))
    i, j = i[along], j[along]
    tiles = []
    while len(i):
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 1) | (np.diff(j) != 1)]))
        runs = np.diff(np.append(starts, len(i)))
        longest = starts[runs == runs.max()]
        at = longest[np.argmin(i[longest])]
        a, b, length = int(i[at]), int(j[at]), int(runs.max()) + least - 1
        tiles.append((a, b, length))
        free = ((i + least <= a) | (i >= a + length)) & ((j + least <= b) | (j >= b + length))
        i, j = i[free], j[free]
    return tiles


class Items:
    """A block of benchmark items with an index of their windows."""

    def __init__(self, ids: list, texts: list[str], least: int):
        offsets, words = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())), GAP)
        self.ids, self.least = ids, least
        self.words = [words[a:b] for a, b in zip(offsets, offsets[1:])]
        windows = [mix(rolling(w, least)) for w in self.words]
        owner = np.repeat(np.arange(len(ids)), [len(w) for w in windows])
        seeds = np.concatenate([np.empty(0, np.uint64), *windows])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.seeds >> np.uint64(42)] = True

    def leaks(self, text: np.ndarray, coverage: float) -> Iterator[tuple[int, float, list]]:
        """Items whose tiles cover at least ``coverage`` of their words."""
        windows = mix(rolling(text, self.least))
        windows = np.unique(windows[self.maybe[windows >> np.uint64(42)]])
        low, high = (np.searchsorted(self.seeds, windows, side) for side in ("left", "right"))
        for k in sorted({int(o) for a, b in zip(low, high) for o in self.owner[a:b]}):
            tiles = tile(text, self.words[k], self.least)
            covered = sum(t[2] for t in tiles) / len(self.words[k])
            if covered >= coverage:
                yield k, covered, tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_match: int = 5, coverage: float = 0.7,
               block_chars: int = 16_000_000) -> DataFrame:
    """Benchmark items contained in documents.

    Returns doc_id, item_id, ``coverage`` (share of the item's words in tiles
    of ``least_match`` words or more) and ``tiles`` (word positions in the
    document and the item, and length), one row for each document and item
    whose coverage reaches the given one. Case and punctuation don't count.
    Items with fewer words than ``least_match``, NULL and empty texts match
    nothing; repeated rows each give their rows. The benchmark is taken in
    blocks of about ``block_chars`` characters, so what is sent to the tasks
    stays bounded however large it is.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    chosen = docs.select("doc_id", "text")
    kinds = [f.dataType.simpleString() for f in (chosen.schema["doc_id"], items.schema["item_id"])]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, coverage double, " \
             "tiles array<struct<doc_word: int, item_word: int, length: int>>"
    tile_type = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("length", pa.int32())]))

    def search(number: int) -> DataFrame:
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = shared.value
            index = Items(held.column("item_id").to_pylist(), held.column("text").to_pylist(), least_match)
            for rows in slices(batches, "text"):
                offsets, words = word_hashes(pc.utf8_lower(pc.fill_null(rows.column("text"), "")), GAP)
                found = [(r, *leak) for r, (a, b) in enumerate(zip(offsets, offsets[1:]))
                         for leak in index.leaks(words[a:b], coverage)]
                if found:
                    row, item, covered, tiles = zip(*found)
                    yield pa.record_batch([
                        rows.column("doc_id").take(pa.array(row)),
                        held.column("item_id").combine_chunks().take(pa.array(item)), pa.array(covered),
                        pa.array([[dict(zip(("doc_word", "item_word", "length"), t)) for t in x] for x in tiles],
                                 tile_type)], names=["doc_id", "item_id", "coverage", "tiles"])

        return chosen.mapInArrow(run, schema)

    found = search(0)
    for number in range(1, blocks):
        found = found.unionByName(search(number))
    return found
