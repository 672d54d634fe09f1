"""Text quality as an ordered grade: cumulative-link regression on hashed words.

One weight per hashed word, shared by all grades, gives a text its score;
ordered thresholds cut the score into grades. The model yields the expected
grade and the probability of reaching a wanted one, which selects documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.text import slices, word_hashes

#: Words share this many weights (as a power of two).
BITS = 22


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed words each text has, once each: row numbers and weight numbers.

    Letters and digits form words, and so do runs of other characters, both in
    lower case. How many tenths of its words repeat the word before them counts
    as one more word of a text, unless none do.
    """
    apart = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")),
                                       pattern=r"([^\p{L}\p{N}\s]+)", replacement=r" \1 ")
    offsets, hashes = word_hashes(apart)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))
    sizes = np.diff(offsets)
    tenths = np.ceil(10 * np.bincount(row[again], minlength=len(sizes)) / np.maximum(sizes, 1)).astype(np.int64)
    repeating = np.flatnonzero(tenths)
    both = np.unique(np.concatenate([(row << BITS) | (hashes >> np.uint64(64 - BITS)).astype(np.int64),
                                     (repeating << BITS) | tenths[repeating]]))
    return both >> BITS, both & ((1 << BITS) - 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Weights by hashed word, and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to exceed each grade but the last."""
        row, word = features(texts)
        score = np.bincount(row, self.weights[word], len(texts))
        return sigmoid(score[:, None] - self.thresholds)


def fit_grades(row: np.ndarray, word: np.ndarray, grades: np.ndarray, n_grades: int,
               least_texts: int = 5, least_z: float = 4.0, penalty: float = 1.0, steps: int = 150) -> GradeModel:
    """Fit weights and thresholds to graded texts by penalised maximum likelihood.

    Only words that tell grades apart get a weight: those of ``least_texts``
    texts or more that exceed some grade ``least_z`` standard errors more or
    less often than all texts do. Thresholds are
    kept in order by fitting the distances between them. Adaptive gradient
    steps over all rows; the same rows give the same model.
    """
    count = np.bincount(word, minlength=1 << BITS)
    telling = np.zeros(1 << BITS, bool)
    for grade in range(n_grades - 1):
        over = grades > grade
        surplus = np.bincount(word, over[row], 1 << BITS) - count * over.mean()
        telling |= np.abs(surplus) > least_z * over.std() * np.sqrt(count)
    used = (telling & (count >= least_texts))[word]
    names, column = np.unique(word[used], return_inverse=True)
    row, n = row[used], len(grades)
    share = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / n
    share = np.clip(share, 0.5 / n, 1 - 0.5 / n)
    cuts = np.log(share / (1 - share))
    gaps = np.log(np.maximum(np.diff(cuts), 1e-3))
    params = np.concatenate([np.zeros(len(names)), cuts[:1], gaps])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, first, gaps = np.split(params, [len(names), len(names) + 1])
        cuts = np.concatenate([first, first + np.cumsum(np.exp(gaps))])
        score = np.bincount(row, w[column], n)
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        below, above = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        inside = np.maximum(above - below, 1e-12)
        d_below, d_above = below * (1 - below) / inside, above * (1 - above) / inside
        d_w = np.bincount(column, (d_above - d_below)[row], len(names)) + penalty * w
        d_cuts = np.bincount(grades, d_below, n_grades)[1:] - np.bincount(grades, d_above, n_grades)[:-1]
        later = np.cumsum(d_cuts[::-1])[::-1]
        slope = np.concatenate([d_w, later[:1], later[1:] * np.exp(gaps)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    w, first, gaps = np.split(params, [len(names), len(names) + 1])
    weights = np.zeros(1 << BITS, np.float32)
    weights[names] = w
    return GradeModel(weights, np.concatenate([first, first + np.cumsum(np.exp(gaps))]))


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = 20_000) -> GradeModel | None:
    """Fit a model to rated documents; None when no document has a rating.

    ``ratings`` has doc_id and ``grade`` from 0 to ``n_grades`` - 1; rows with
    a NULL in either are left out. About ``sample_rows`` rated documents are
    used, chosen by a hash of their id, so the fit costs the same at any size
    and the same rows are chosen each time. They are the only documents that
    reach the driver, and only as hashed words.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).dropna()
    share = min(1.0, sample_rows / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            row, word = features(rows.column("text"))
            cuts = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([rows.column("grade"), pa.ListArray.from_arrays(
                pa.array(cuts), pa.array(word.astype(np.int32)))], names=["grade", "words"])

    # The sample is bounded, so it can be sent to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text") \
        .mapInArrow(run, "grade int, words array<int>").toArrow()
    if not sample.num_rows:
        return None
    words = sample.column("words").combine_chunks()
    row = np.repeat(np.arange(sample.num_rows), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    return fit_grades(row, words.flatten().to_numpy(zero_copy_only=False),
                      sample.column("grade").to_numpy(), n_grades)


def grade_documents(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, wanted: int | None = None,
                    least_probability: float = 0.5, sample_rows: int = 20_000) -> DataFrame:
    """Grade every whole document and decide whether to keep it.

    Returns doc_id, ``expected_grade``, ``tail_probability`` (of the grade
    ``wanted`` or a better one; the best if not given) and ``kept``, true when
    that probability reaches ``least_probability``. Empty and NULL texts are
    graded by the thresholds alone. Without any rated document, the figures
    are NULL and everything is kept. Repeated rows are graded alike. Grades
    count from 0, which every document reaches, so ``wanted`` starts at 1.
    """
    if wanted is not None and not 1 <= wanted < n_grades:
        raise ValueError(f"wanted must be a grade from 1 to {n_grades - 1}, not {wanted}")
    model = train(docs, ratings, n_grades, sample_rows)
    chosen = docs.select("doc_id", "text")
    if model is None:
        return chosen.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                             F.lit(None).cast("double").alias("tail_probability"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tail = (n_grades - 1 if wanted is None else wanted) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            tails = shared.value.tails(rows.column("text"))
            yield pa.record_batch([rows.column("doc_id"), pa.array(tails.sum(axis=1)),
                                   pa.array(tails[:, tail]), pa.array(tails[:, tail] >= least_probability)],
                                  names=["doc_id", "expected_grade", "tail_probability", "kept"])

    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {kind}, expected_grade double, tail_probability double, kept boolean")
