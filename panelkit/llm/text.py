"""Words and word shingles, as Spark columns and as arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are runs of characters other than space, tab, newline, vertical tab, form feed, return.
WORD_GAP = r"[\x20\x09-\x0D]+"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(32)


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def slices(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, one row at least.

    Bounds what a task holds at once by text size, not by row count.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        part = np.cumsum(size.to_numpy(zero_copy_only=False)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> _FOLD)) * _ODD
    x ^= x >> np.uint64(29)
    return x * _ODD


def word_hashes(texts: pa.Array, gap: str = WORD_GAP) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text: row offsets and 64-bit hashes, back to back.

    The hash depends on the word alone, so it agrees between tasks.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    parts = pc.split_pattern_regex(pc.fill_null(texts, ""), pattern=gap)
    codes = parts.flatten().dictionary_encode()
    names = codes.dictionary.to_numpy(zero_copy_only=False).astype(object)
    of_name = pd.util.hash_array(names, categorize=False) if len(names) else np.empty(0, np.uint64)
    index = codes.indices.to_numpy(zero_copy_only=False)
    filled = (names != "")[index] if len(names) else np.empty(0, bool)
    offsets = parts.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(filled)])[offsets - offsets[0]]
    return offsets, of_name[index[filled]]


def shingles(offsets: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words of every text, in order.

    A text of fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    out = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(offsets[:-1] - out[:-1], counts) + np.arange(out[-1])
    length = np.repeat(np.minimum(sizes, width), counts)
    value = length.astype(np.uint64)
    for i in range(width):
        after = mix(value + hashes[np.minimum(start + i, len(hashes) - 1)])
        value = np.where(i < length, after, value)
    return out, value
