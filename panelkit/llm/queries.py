"""The corpus jobs: each opens its tables in a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import (
    bpe, grading, leaks, licenses, packing, passages, quality_rules, repeated_lines, similar, warc, whitening,
)
from panelkit.llm.scratch import Scratch


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and decoded text of every document, as digests to compare tokenizers by."""
    coded = bpe.encode(table(spark, folder, "documents"), tokenizer_file(), with_decoded=True)
    return coded.select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the adaptive quality rules keep it."""
    return quality_rules.apply_rules(table(spark, folder, "documents"), Scratch(spark))


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 toxic, 1 of poor quality, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1) \
        .when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learnt from the labelled ones."""
    ratings = document_ratings(table(spark, folder, "labels"))
    return grading.grade_documents(table(spark, folder, "documents"), ratings)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and list what each record holds."""
    records = warc.read_archives(warc.write_archives(table(spark, folder, "pages"), Scratch(spark)))
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).cast("long")
    return records.where("record_type is not null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of 85 % shared four-word shingles."""
    return similar.similar_documents(table(spark, folder, "documents"), Scratch(spark))


def shared_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that several documents share."""
    return passages.shared_passages(table(spark, folder, "documents"), Scratch(spark))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat across the corpus."""
    return repeated_lines.drop_repeated_lines(table(spark, folder, "documents"), Scratch(spark))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of a document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file())
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(sums, ["doc_id", "piece"], Scratch(spark))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components, one row for each."""
    white = whitening.whiten(table(spark, folder, "embeddings"), Scratch(spark))
    rows = white.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened"))
    return rows.select("vec_id", (F.col("pos") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
                       F.col("col").alias("whitened"), F.col("explained")[F.col("pos")].alias("explained"), "identity_error")
