"""Fixed-length training sequences that waste as little room as possible.

Best-fit decreasing: the longest pieces go first, each into the open sequence
with the least room that still takes it, found in a segment tree over the room
left. Pieces of equal length are interchangeable, so the plan needs only the
number of pieces of each length, which is a table of at most as many rows as a
sequence has tokens, whatever the size of the corpus. The pieces themselves are
numbered and placed where they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm import bpe
from panelkit.llm.scratch import Scratch


class OpenSequences:
    """Runs of open sequences by the room they have left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences from number ``first`` on, each with this much room."""
        if room and count:
            self.runs[room].append((first, count))
            node = self.leaves + room
            while node and not self.filled[node]:
                self.filled[node] = 1
                node //= 2

    def take(self, length: int) -> tuple[int, int, int] | None:
        """Remove and return the tightest run that takes ``length`` tokens: room, first, count."""
        node = self.leaves + length
        while not self.filled[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            while node and not (node < self.leaves and (self.filled[2 * node] or self.filled[2 * node + 1])):
                self.filled[node] = 0
                node //= 2
        return room, first, count


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    A row says that the pieces of a length from a number on go into sequences
    from ``first`` on, so many into each, behind ``used`` tokens. Columns:
    length, number, first, used, each; in order of length and number. The
    result is that of placing the pieces one by one.
    """
    plan, sequences, open_ones = [], 0, OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        number = 0
        while number < counts[length]:
            left = counts[length] - number
            if (found := open_ones.take(length)) is None:
                found = capacity, sequences, -(-left // (capacity // length))
                sequences += found[2]
            room, first, count = found
            each = room // length
            placed = min(left, count * each)
            full, more = divmod(placed, each)
            plan.append((length, number, first, capacity - room, each))
            open_ones.put(room - each * length, first, full)
            open_ones.put(room - more * length, first + full, 1 if more else 0)
            open_ones.put(room, first + full + bool(more), count - full - bool(more))
            number += placed
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Tokens of every text and the id ``end`` behind them, cut where they exceed ``capacity``.

    Returns doc_id, ``piece`` (from 0), ``start`` (tokens of the text before it),
    ``length`` and ``tokens``, packed ids. A NULL text counts as empty: one
    piece that holds only ``end``. Repeated rows each give their own pieces.
    """
    size = 4 * capacity
    coded = bpe.encode(docs, tokenizer_file).select(
        "doc_id", F.concat("tokens", F.lit(end.to_bytes(4, "little"))).alias("tokens"))
    last = F.floor((F.octet_length("tokens") - 1) / size).cast("int")
    cut = coded.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    part = F.substring("tokens", F.col("piece") * size + 1, F.lit(size))
    return cut.select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                      F.expr(f"least({capacity}L, octet_length(tokens) div 4 - piece * {capacity}L)").alias("length"),
                      part.alias("tokens"))


def pack(pieces: DataFrame, key: list[str], scratch: Scratch, capacity: int = 2048) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a whole number ``length`` and the columns ``key`` that order
    pieces of equal length. Returns its columns with ``sequence_id`` and
    ``offset`` (columns of these names are replaced). Places in a sequence
    follow one another from 0 without gaps. Pieces whose length is NULL, below
    1 or over ``capacity`` have no place: both are NULL. Repeated rows each get
    a place; an empty table gives an empty one.
    """
    # Many pieces may have the same length, so they are numbered in slices.
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    carried = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = scratch.store(pieces.select(
        F.struct(*carried).alias("row"), F.col("length").cast("long").alias("length"), F.struct(*key).alias("key"),
        F.pmod(F.xxhash64(*key), F.lit(slices)).alias("slice")))
    sizes = scratch.store(stored.where(F.col("length").between(1, capacity)).groupBy("length", "slice")
                          .agg(F.count(F.lit(1)).alias("n")))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("key"))
    numbered = stored.withColumn("within", within).join(starts, ["length", "slice"], "left") \
        .select("row", "length", (F.col("before") + F.col("within") - 1).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The number of pieces of a length bounds their numbers, so one key orders both.
        span = int(max(counts.values(), default=0)) + 1
        keys = plan[:, 0] * span + plan[:, 1]
        for rows in batches:
            number = rows.column("number")
            fits = number.is_valid()
            n = number.fill_null(0).to_numpy()
            length = rows.column("length").fill_null(0).to_numpy()
            if len(plan):
                row = plan[np.searchsorted(keys, np.where(fits, length * span + n, keys[0]), "right") - 1]
                behind, turn = np.divmod(n - row[:, 1], row[:, 4])
                sequence, offset = row[:, 2] + behind, row[:, 3] + turn * length
            else:
                sequence = offset = n
            none = ~fits.to_numpy(zero_copy_only=False)
            yield pa.record_batch([rows.column("row"), pa.array(sequence, mask=none), pa.array(offset, mask=none)],
                                  names=["row", "sequence_id", "offset"])

    schema = numbered.select("row").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")
