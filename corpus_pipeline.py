"""From raw documents to training tokens, stage by stage.

Every stage takes the documents that the one before it kept, stored as a table
in between, so each can be run again by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, grading, leaks, queries, repeated_lines, similar
from panelkit.llm.scratch import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier grades as toxic or of poor quality."""
    ratings = queries.document_ratings(queries.table(spark, sf_dir, "labels"))
    graded = grading.grade_documents(docs, ratings)
    return docs.join(graded.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat across the documents, and count the characters again.

    Documents of which no line is left only repeat others and are dropped.
    """
    carried = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeated_lines.drop_repeated_lines(docs, Scratch(spark), carry=carried) \
        .where("n_removed = 0 or n_removed < n_lines")
    chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.select(*[chars.alias(c) if c == "n_chars" else c for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its five-word shingles."""
    groups = similar.similar_documents(docs, Scratch(spark), width=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaked = leaks.find_leaks(docs, queries.table(spark, sf_dir, "benchmark"))
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode(docs, queries.tokenizer_file(), with_decoded=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", fresh_lines),
    ("similar documents", one_of_each),
    ("benchmark decontamination", unseen_by_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, scratch = queries.table(spark, sf_dir, "documents"), Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
