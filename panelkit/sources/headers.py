"""Wide files whose headers name their own years.

Each value belongs to the year above its column, so editions that cover other
years, in any order, load side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.cells import parse_cell, strip_trailing_cr, trim_cell
from panelkit.sources.wide_files import _has_data, delivered_files, serve


def header_periods(line: Column) -> Column:
    """The years that a header names, in order; NULL unless all are four digits and none comes twice."""
    fields = F.split(line, "\t", -1)
    years = F.transform(F.slice(fields, 2, F.size(fields)), lambda y: F.btrim(y, F.lit(" \r")))
    fits = (F.size(years) > 0) & F.forall(years, lambda y: y.rlike("^[0-9]{4}$")) & (F.size(F.array_distinct(years)) == F.size(years))
    return F.when(fits, F.transform(years, lambda y: y.cast("int")))


def split_by_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of a delivered file with its file's ``periods``, its fields and whether it is good."""
    heads = lines.where("line_no = 0").select("file_id", header_periods(F.col("line")).alias("periods"))
    known = heads.join(delivered_files(files).select("file_id", "dataset", "released_at"), "file_id")
    split = lines.join(known, "file_id").withColumn("text", strip_trailing_cr(F.col("line"))) \
        .withColumn("fields", F.split("text", "\t", -1)).withColumn("key_parts", F.split(F.get("fields", F.lit(0)), ",", -1))
    return split.withColumn("good", (F.size("fields") == F.size("periods") + 1) & (F.size("key_parts") == 4)) \
        .withColumn("cells", F.slice("fields", 2, F.size("fields")))


def load_files_by_header(files: DataFrame, lines: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Typed facts, each under the year its column names; the newest release wins cell by cell.

    A newer file that doesn't name a year leaves that year's older value in
    place. Columns: entity, period, indicator, value, flag, file_id.
    """
    good = split_by_header(files, lines).where((F.col("line_no") > 0) & F.col("periods").isNotNull() & _has_data() & F.col("good"))
    keyed = good.select("file_id", "dataset", "released_at", "line_no", F.get("key_parts", F.lit(1)).alias("breakdown"),
                        F.get("key_parts", F.lit(2)).alias("unit_code"), F.get("key_parts", F.lit(3)).alias("geo"),
                        F.arrays_zip(F.col("periods").alias("period"), F.col("cells").alias("cell")).alias("cells"))
    cells = serve(keyed, entities, indicators).select("entity", "indicator", "released_at", "file_id", "line_no", F.inline("cells"))
    newest = cells.groupBy("entity", "period", "indicator").agg(
        F.max_by(F.struct("file_id", "cell"), F.struct("released_at", "file_id", "line_no")).alias("w"))
    parsed = newest.withColumn("parsed", parse_cell(F.col("w.cell")))
    return parsed.select("entity", "period", "indicator", F.col("parsed.value").alias("value"),
                         F.col("parsed.flag").alias("flag"), F.col("w.file_id").cast("bigint").alias("file_id"))


def quarantine_by_header(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected headers, malformed lines and unreadable cells: file_id, line_no, period, reason, raw."""
    problem = lambda reason, raw, period: F.struct(period.cast("int").alias("period"), F.lit(reason).alias("reason"), raw.alias("raw"))
    none, head = F.lit(None), F.col("line_no") == 0
    cells = F.zip_with("periods", "cells", lambda p, c: problem("cell", trim_cell(c), F.when(parse_cell(c)["status"] == "bad", p)))
    found = F.when(head & F.col("periods").isNull(), F.array(problem("header", F.col("text"), none))) \
        .when(head | F.col("periods").isNull() | ~_has_data(), None) \
        .when(~F.col("good"), F.array(problem("line", F.col("text"), none))) \
        .otherwise(F.filter(cells, lambda c: c["period"].isNotNull()))
    return split_by_header(files, lines).select("file_id", "line_no", F.inline(found))
