"""Delivered wide files: from raw lines to typed facts.

A delivery is a file (``stat_files``: file_id, dataset, released_at,
received_at) and its raw lines (``stat_lines``: file_id, line_no, line). A
file is accepted when its header names exactly the expected periods. Its
data lines split at tabs into a key and one cell per period; the key splits
at commas into frequency, breakdown, unit and geo code. An indicator selects
the lines of its dataset with its breakdown and unit code.

Everything here is declarative: the lines are read with a declared all-text
schema, split with Spark's string functions and unpivoted with
``posexplode``, so the whole load is a few shuffle stages whatever the
number of files.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.cells import header_ok, parse_cell, strip_trailing_cr, trim_cell
from panelkit.operators.prefix import max_before

PERIODS = list(range(2013, 2025))

FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("released_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])
LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def delivered_files(files: DataFrame) -> DataFrame:
    """Each delivered file once (a file listed twice counts once)."""
    return files.select("file_id", "file_name", "dataset", "released_at",
                        "received_at").dropDuplicates(["file_id"])


def accepted_files(files: DataFrame, lines: DataFrame,
                   periods: list[int] = PERIODS) -> DataFrame:
    """Delivered files whose header names exactly ``periods``, in order."""
    ok = lines.where((F.col("line_no") == 0) & header_ok(F.col("line"), periods)).select("file_id")
    return delivered_files(files).join(ok, "file_id", "left_semi")


def _split_line(body: DataFrame, periods: list[int]) -> DataFrame:
    """Add ``text`` (CR removed), ``fields`` (split at tabs), ``key_parts`` and ``good``.

    A good line has the expected numbers of fields and key parts. The key is
    cut off by itself, so that conditions on its parts don't split the whole line.
    """
    split = body.withColumn("text", strip_trailing_cr(F.col("line"))) \
        .withColumn("fields", F.split("text", "\t", -1)) \
        .withColumn("key_parts", F.split(F.substring_index("text", "\t", 1), ",", -1))
    return split.withColumn(
        "good", (F.size("fields") == len(periods) + 1) & (F.size("key_parts") == 4))


def _has_data(text: str = "text"):
    return (F.col(text) != "") & ~F.col(text).startswith("#")


def good_lines(files: DataFrame, lines: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Good data lines with their key fields: breakdown, unit_code, geo and the raw cells."""
    acc = accepted_files(files, lines, periods).select("file_id", "dataset", "released_at")
    body = lines.where(F.col("line_no") >= 1).join(acc, "file_id")
    d = _split_line(body, periods).where(_has_data() & F.col("good"))
    kp = F.col("key_parts")
    return d.select(
        "file_id", "dataset", "released_at", "line_no",
        F.element_at(kp, 2).alias("breakdown"),
        F.element_at(kp, 3).alias("unit_code"),
        F.element_at(kp, 4).alias("geo"),
        F.slice(F.col("fields"), 2, len(periods)).alias("cells"),
    )


def _explode_cells(df: DataFrame, periods: list[int], cells: str = "cells") -> DataFrame:
    """One row per cell: ``period`` from the cell's column and its ``parsed`` struct."""
    first = periods[0]
    exploded = df.select("*", F.posexplode(F.col(cells)).alias("_pos", "_cell"))
    return exploded.withColumn("period", (F.col("_pos") + F.lit(first)).cast("int")) \
        .withColumn("parsed", parse_cell(F.col("_cell")))


def unpivot_wide_lines(files: DataFrame, lines: DataFrame,
                       periods: list[int] = PERIODS) -> DataFrame:
    """Every good line as one typed row per period with value, flag and status."""
    cells = _explode_cells(good_lines(files, lines, periods), periods)
    return cells.select(
        "file_id", "line_no", "breakdown", "unit_code", "geo", "period",
        F.col("parsed.value").alias("value"), F.col("parsed.flag").alias("flag"),
        F.col("parsed.status").alias("status"),
    )


def quarantine_wide_lines(files: DataFrame, lines: DataFrame,
                          periods: list[int] = PERIODS) -> DataFrame:
    """Every rejected header, malformed data line and unreadable cell, with its reason."""
    heads = lines.where(F.col("line_no") == 0).groupBy("file_id").agg(
        F.bool_or(header_ok(F.col("line"), periods)).alias("accepted"))
    known = heads.join(files.select("file_id"), "file_id", "left_semi")
    body = _split_line(lines.join(known, "file_id"), periods)
    problem = lambda reason, raw, period=F.lit(None): F.struct(
        period.cast("int").alias("period"), F.lit(reason).alias("reason"), raw.alias("raw"))
    cells = F.transform(F.slice("fields", 2, len(periods)), lambda c, i: problem(
        "cell", trim_cell(c), F.when(parse_cell(c)["status"] == "bad", i + periods[0])))
    is_head = F.col("line_no") == 0
    found = F.when(is_head & ~header_ok(F.col("line"), periods), F.array(problem("header", F.col("text")))) \
        .when(is_head | ~F.col("accepted") | ~_has_data(), None) \
        .when(~F.col("good"), F.array(problem("line", F.col("text")))) \
        .otherwise(F.filter(cells, lambda c: c["period"].isNotNull()))
    return body.select("file_id", "line_no", F.inline(found))


def serving_lines(files: DataFrame, lines: DataFrame, entities: DataFrame,
                  indicators: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Good lines selected by an indicator, for entities known to the dimension.

    Matching on dataset, breakdown, unit code and geo code is exact.
    """
    return serve(good_lines(files, lines, periods), entities, indicators)


def serve(good: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Those of the good lines that an indicator selects, for known entities."""
    specs = indicators.select(
        "indicator", "dataset", F.col("breakdown_code").alias("breakdown"), "unit_code")
    known = entities.select(F.col("entity").alias("geo"))
    return (
        good
        .join(specs, ["dataset", "breakdown", "unit_code"])
        .join(known, "geo", "left_semi")
        .withColumnRenamed("geo", "entity")
    )


def latest_lines(serving: DataFrame) -> DataFrame:
    """Per (indicator, entity), the line of the newest file.

    Newest means the latest ``released_at``, then the larger file_id, then the
    larger line number. Chosen by one aggregation, so partial aggregation
    keeps only one candidate per key and task before the shuffle.
    """
    order = F.struct("released_at", "file_id", "line_no")
    return serving.groupBy("indicator", "entity").agg(
        F.max_by(F.struct("file_id", "cells"), order).alias("w")).select(
        "indicator", "entity", F.col("w.file_id").alias("file_id"),
        F.col("w.cells").alias("cells"))


def load_wide_files(files: DataFrame, lines: DataFrame, entities: DataFrame,
                    indicators: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Typed facts from the delivered files; the newest release wins per series.

    Columns: entity, period, indicator, value decimal(12,3), flag, file_id.
    """
    return newest_facts(serving_lines(files, lines, entities, indicators, periods), periods)


def newest_facts(serving: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Typed facts of the newest line of every series."""
    cells = _explode_cells(latest_lines(serving), periods)
    return cells.select(
        "entity", "period", "indicator", F.col("parsed.value").alias("value"),
        F.col("parsed.flag").alias("flag"), F.col("file_id").cast("bigint"))


def file_outcomes(files: DataFrame, lines: DataFrame, good: DataFrame, max_bad_share: float,
                  periods: list[int] = PERIODS) -> DataFrame:
    """What becomes of each file: file_id, ``outcome``, ``n_cells`` and ``n_bad`` of its good lines.

    A file is rejected for its header, and stopped if more than ``max_bad_share``
    of its cells can't be read.
    """
    bad = F.size(F.filter("cells", lambda c: parse_cell(c)["status"] == "bad"))
    counts = good.groupBy("file_id").agg(F.sum(F.size("cells")).alias("n_cells"), F.sum(bad).alias("n_bad"))
    accepted = accepted_files(files, lines, periods).select("file_id", F.lit(True).alias("accepted"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    most = count("n_cells").cast("decimal(20,0)") * F.lit(Decimal(str(max_bad_share)))
    outcome = F.when(F.col("accepted").isNull(), "rejected").when(count("n_bad") > most, "stopped").otherwise("loaded")
    return delivered_files(files).select("file_id").join(accepted, "file_id", "left").join(counts, "file_id", "left").select(
        "file_id", outcome.alias("outcome"), count("n_cells").alias("n_cells"), count("n_bad").alias("n_bad"))


def flag_summary(loaded: DataFrame) -> DataFrame:
    """Counts of loaded values by publication flag per indicator and year."""
    return loaded.groupBy("indicator", "period", "flag").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count("value").cast("bigint").alias("n_values"))


def release_revisions(files: DataFrame, lines: DataFrame, entities: DataFrame,
                      indicators: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """Every value or flag that changed between consecutive files of a series.

    Per (entity, indicator), each file's serving line is its last one; files
    are taken in release order (released_at, then file_id). Identical resent
    copies give no rows.
    """
    serving = serving_lines(files, lines, entities, indicators, periods)
    per_file = serving.groupBy("entity", "indicator", "file_id", "released_at").agg(
        F.max_by(F.col("cells"), F.col("line_no")).alias("cells"))
    w = Window.partitionBy("entity", "indicator").orderBy("released_at", "file_id")
    paired = per_file.select(
        "entity", "indicator", "file_id", "cells",
        F.lag("file_id").over(w).alias("prev_file_id"),
        F.lag("cells").over(w).alias("prev_cells"),
    ).where(F.col("prev_file_id").isNotNull())
    both = paired.select(
        "entity", "indicator", "file_id", "prev_file_id",
        F.posexplode(F.arrays_zip(F.col("prev_cells").alias("a"), F.col("cells").alias("b")))
        .alias("_pos", "_pair"))
    first = periods[0]
    prev = parse_cell(F.col("_pair.a"))
    cur = parse_cell(F.col("_pair.b"))
    parsed = both.select(
        "entity", "indicator", (F.col("_pos") + F.lit(first)).cast("int").alias("period"),
        "prev_file_id", "file_id", prev.alias("p"), cur.alias("c"))
    changed = ~(F.col("p.value").eqNullSafe(F.col("c.value"))) | \
        ~(F.col("p.flag").eqNullSafe(F.col("c.flag")))
    return parsed.where(changed).select(
        "entity", "indicator", "period", F.col("prev_file_id").cast("bigint"),
        F.col("file_id").cast("bigint"), F.col("p.value").alias("prev_value"),
        F.col("c.value").alias("value"))


DAY_MICROS = 24 * 60 * 60 * 1_000_000


def late_files(files: DataFrame) -> DataFrame:
    """Files that arrived after a newer release of the same dataset had arrived.

    Newer means a later ``released_at``, or the same one and a larger file_id.
    ``newer_file_id`` is the newest file received strictly earlier; a file is
    late exactly when that file is newer than itself. The running maximum is
    computed day by day and carried over, so no dataset's files meet in one
    task and no pairs of files are formed.
    """
    f = delivered_files(files).withColumn("_arrival", F.unix_micros(F.col("received_at"))) \
        .withColumn("_rank", F.struct("released_at", "file_id"))
    newest = max_before(f, ["dataset"], "_arrival", "_rank", "_newest", DAY_MICROS)
    return newest.where(F.col("_newest") > F.col("_rank")).select(
        "file_id", "dataset", "released_at", "received_at",
        F.col("_newest.file_id").alias("newer_file_id"))


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The numbered lines of text files: path, modified, line_no (from 0) and line.

    Lines end at line feeds only. Large files are read in splits by many
    tasks: lines are numbered within their split, and a table with one row per
    split tells how many lines of the file come before it. An empty file has
    no lines.
    """
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split"))
    sizes = raw.groupBy("path", "split").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("path", "split").orderBy("_order")
    numbered = raw.withColumn("_order", F.monotonically_increasing_id()) \
        .withColumn("_place", F.row_number().over(order) - 1)
    return numbered.join(starts, ["path", "split"]).select(
        "path", "modified", (F.col("start") + F.col("_place")).cast("int").alias("line_no"), "line")


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def read_wide_files(spark: SparkSession, paths: str | list[str],
                    dataset_from_folder: bool = True) -> tuple[DataFrame, DataFrame]:
    """Wide tab-separated files without a manifest as (files, lines) frames for the load.

    Each file becomes one delivery: file_id is a hash of its path, released_at
    and received_at its modification time, dataset the ``dataset=`` folder it
    sits in (or the file name without extension).
    """
    raw = read_lines(spark, paths).withColumn("file_id", F.xxhash64("path"))
    folder = F.regexp_extract(F.col("path"), r"dataset=([^/]+)/", 1)
    stem = F.regexp_extract(F.col("path"), r"([^/]+?)(\.[^./]*)?$", 1)
    dataset = F.when(F.lit(dataset_from_folder) & (folder != ""), folder).otherwise(stem)
    file_rows = raw.where("line_no = 0").select(
        "file_id", file_name(F.col("path")).alias("file_name"), dataset.alias("dataset"),
        F.col("modified").alias("released_at"), F.col("modified").alias("received_at"))
    return file_rows, raw.select("file_id", "line_no", "line")
