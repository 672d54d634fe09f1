"""The wide-file load and area peer means kept current as files arrive.

File notifications (rows shaped like ``stat_files``) land as Parquet files
in a landing folder; Structured Streaming reads them oldest first, a few
landing files per micro-batch. Each micro-batch notes them and then makes a
pass over the files that wait: those noticed, with their raw lines landed, and
not applied yet. A pass upserts the newest line per series into a state table.

What a pass costs follows its files, not what is stored:

- state and facts are partitioned by indicator and by slices of its entities,
  and only slices with a delivered series are read and written again;
- peer means are kept as totals and counts. A pass adds the cells that its
  winning lines bring and subtracts those of the lines they replace, so a
  revised or withdrawn value leaves the means without reading other members.

Why this survives restarts and late files:

- a pass writes down its files before it changes anything, and its changes of
  totals before the lines they follow from. A pass that was cut short is
  finished with the same files before another begins, and finds its changes
  written, so nothing is counted twice or lost;
- the upsert keeps, per (indicator, entity), the line with the largest
  (released_at, file_id, line_no). That maximum does not depend on arrival
  order, so an older release arriving late changes nothing it covers yet
  still fills series the newer file lacks, and a resent copy changes nothing;
- a stream makes a pass when it starts, so lines that landed after the last
  notification are taken up without another.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.columns import as_double, mean_of
from panelkit.operators.panel import members
from panelkit.sources.sinks import materialize
from panelkit.sources.wide_files import (
    FILE_SCHEMA, LINE_SCHEMA, PERIODS, _explode_cells, delivered_files, quarantine_wide_lines,
    serving_lines,
)

SERIES = ["indicator", "entity"]
FACT_STATE = ("entity string, period int, indicator string, value decimal(12,3), flag string, "
              "file_id bigint")
CHANGE_STATE = "area string, period int, indicator string, total decimal(38,3), n bigint"
QUARANTINE_STATE = "file_id bigint, line_no int, period int, reason string, raw string, pass bigint"


def _folder(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it wants it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _folder(spark, path)
    return fs.exists(jpath)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table with the columns of ``schema``; empty before anything is stored."""
    if _exists(spark, path):
        stored = spark.read.schema(schema).parquet(path)
        return stored.select(*spark.createDataFrame([], schema).columns)
    return spark.createDataFrame([], schema)


class WideFileUpserter:
    """Applies micro-batches of file notifications to a state and a fact table.

    ``lines`` is the folder of the files' raw lines; the lines of one file must
    appear there together. ``store`` is a folder of one writer's own, holding ``series_lines`` (the
    winning line per series) and ``facts``, both partitioned by indicator and slice, and one folder per pass
    in ``passes`` (its files), ``quarantine``, ``mean_changes`` and ``applied_files``. With
    ``peer_means`` set, from a store's first run on, area peer means are kept too.
    ``slices`` divides the entities of an indicator; it must not change while a store is in use.
    """

    LINE_STATE = ("indicator string, entity string, released_at timestamp, file_id bigint, "
                  "line_no int, cells array<string>, slice int")

    def __init__(self, lines: str, entities: DataFrame, indicators: DataFrame,
                 store: str, periods: list[int] = PERIODS, peer_means: bool = False, slices: int = 4):
        self.lines = lines
        self.entities = entities
        self.indicators = indicators
        self.store = store
        self.periods = periods
        self.peer_means = peer_means
        self.slices = slices

    def path(self, name: str, number: int | None = None) -> str:
        return os.path.join(self.store, name, *[] if number is None else [f"pass={number}"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own notices.
        batch.write.mode("overwrite").parquet(os.path.join(self.path("noticed_files"), f"batch_id={batch_id}"))
        self.catch_up(batch.sparkSession)

    def catch_up(self, spark: SparkSession) -> None:
        """Finish a pass that was cut short, then apply the files that wait."""
        started = self._passes(spark, "passes")
        for number in sorted(started - self._passes(spark, "applied_files")):
            self._apply(spark, number)
        waiting = self._waiting(spark)
        if not waiting.isEmpty():
            number = max(started, default=-1) + 1
            waiting.write.mode("overwrite").parquet(self.path("passes", number))
            self._apply(spark, number)

    def _passes(self, spark: SparkSession, name: str) -> set[int]:
        """Numbers of the passes whose part of a table is complete."""
        fs, root = _folder(spark, self.path(name))
        found = [f.getPath().getName() for f in fs.listStatus(root)] if fs.exists(root) else []
        return {int(f[len("pass="):]) for f in found if f.startswith("pass=") and _exists(
            spark, os.path.join(self.path(name), f, "_SUCCESS"))}

    def _waiting(self, spark: SparkSession) -> DataFrame:
        noticed = spark.createDataFrame([], FILE_SCHEMA)
        if _exists(spark, self.path("noticed_files")):
            noticed = spark.read.schema(FILE_SCHEMA).parquet(self.path("noticed_files"))
        applied = _read_or_empty(spark, self.path("applied_files"), "file_id bigint")
        files = materialize(delivered_files(noticed).join(applied, "file_id", "left_anti"))
        return materialize(files.join(self._lines_of(spark, files).select("file_id"), "file_id", "left_semi"))

    def _lines_of(self, spark: SparkSession, files: DataFrame) -> DataFrame:
        """Raw lines of these files. The range of their ids lets the scan skip what holds only others."""
        ends = files.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high")).first()
        if ends.low is None:
            return spark.createDataFrame([], LINE_SCHEMA)
        return spark.read.schema(LINE_SCHEMA).parquet(self.lines).where(
            F.col("file_id").between(ends.low, ends.high)).join(files.select("file_id"), "file_id", "left_semi")

    def _apply(self, spark: SparkSession, number: int) -> None:
        files = spark.read.schema(FILE_SCHEMA).parquet(self.path("passes", number))
        # Kept for the pass: the lines of all other files are then skipped once, before any line is split.
        lines = self._lines_of(spark, files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._apply_lines(spark, number, files, lines)
        finally:
            lines.unpersist()

    def _apply_lines(self, spark: SparkSession, number: int, files: DataFrame, lines: DataFrame) -> None:
        quarantine_wide_lines(files, lines, self.periods).write.mode("overwrite").parquet(self.path("quarantine", number))

        keyed = [*SERIES, "slice"]
        line = ["released_at", "file_id", "line_no", "cells"]
        arrived = serving_lines(files, lines, self.entities, self.indicators, self.periods).select(
            *SERIES, *line, F.pmod(F.xxhash64("entity"), F.lit(self.slices)).cast("int").alias("slice"))
        touched = materialize(arrived.select("indicator", "slice").distinct())
        stored = _read_or_empty(spark, self.path("series_lines"), self.LINE_STATE) \
            .join(touched, ["indicator", "slice"], "left_semi")
        order, whole = F.struct(*line[:3]), F.struct(*line)
        both = arrived.withColumn("old", F.lit(False)).unionByName(stored.withColumn("old", F.lit(True)))
        merged = materialize(both.groupBy(*keyed).agg(
            F.max_by(whole, order).alias("new"), F.max(F.when(F.col("old"), whole)).alias("old")))
        if self.peer_means and number not in self._passes(spark, "mean_changes"):
            self._mean_changes(merged).write.mode("overwrite").parquet(self.path("mean_changes", number))
        winning = merged.select(*keyed, "new.*")
        self._replace_slices(winning, "series_lines")
        self._replace_slices(_explode_cells(winning, self.periods).select(
            "entity", "period", "indicator", F.col("parsed.value").alias("value"),
            F.col("parsed.flag").alias("flag"), F.col("file_id").cast("bigint"), "slice"), "facts")
        files.select("file_id").write.mode("overwrite").parquet(self.path("applied_files", number))

    def _replace_slices(self, rows: DataFrame, name: str) -> None:
        rows.hint("rebalance", "indicator", "slice").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("indicator", "slice").parquet(self.path(name))

    def _mean_changes(self, merged: DataFrame) -> DataFrame:
        """What changed lines add to and take from the totals and counts of their areas."""
        changed = merged.where(~F.col("new").eqNullSafe(F.col("old"))).join(members(self.entities), "entity")
        sides = changed.select("area", "indicator", F.inline(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("new.cells").alias("cells")),
            F.struct(F.lit(-1).alias("sign"), F.col("old.cells").alias("cells")))))
        cells = _explode_cells(sides, self.periods).select(
            "area", "period", "indicator", "sign", F.col("parsed.value").alias("value"))
        totals = cells.groupBy("area", "period", "indicator").agg(
            F.sum(F.col("value") * F.col("sign")).cast("decimal(38,3)").alias("total"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("sign"))).alias("n"))
        return totals.where("total != 0 or n != 0")


def start_wide_file_stream(spark: SparkSession, landing: str, lines: str,
                           entities: DataFrame, indicators: DataFrame, store: str,
                           checkpoint: str, peer_means: bool = False,
                           available_now: bool = True, files_per_batch: int = 16, slices: int = 4):
    """Start the stream over the landing folder; returns the streaming query.

    Landing files are taken oldest first, ``files_per_batch`` per
    micro-batch; the upsert does not depend on the order of files inside or
    across batches. ``lines`` is the folder where the files' raw lines land;
    a file whose lines are not there yet waits for the next start or
    micro-batch that finds them. With ``available_now`` the query processes every landed
    file and stops; otherwise it keeps watching the folder. ``slices`` is how
    many parts the entities of an indicator are stored in: more parts make
    small deliveries cheaper and files smaller.
    """
    notes = (spark.readStream.schema(FILE_SCHEMA)
             .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    upsert = WideFileUpserter(lines, entities, indicators, store, peer_means=peer_means, slices=slices)
    upsert.catch_up(spark)
    writer = notes.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def stream_facts(spark: SparkSession, store: str) -> DataFrame:
    """The fact table the stream maintains."""
    return _read_or_empty(spark, os.path.join(store, "facts"), FACT_STATE)


def stream_peer_means(spark: SparkSession, store: str) -> DataFrame:
    """The area peer means the stream maintains, from the changes of all passes."""
    changes = _read_or_empty(spark, os.path.join(store, "mean_changes"), CHANGE_STATE)
    totals = changes.groupBy("area", "period", "indicator").agg(F.sum("total").alias("total"), F.sum("n").alias("n_observed"))
    return totals.where("n_observed > 0").select(
        "area", "period", "indicator", as_double(mean_of(F.col("total"), F.col("n_observed"))).alias("peer_mean"), "n_observed")


def stream_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected headers, malformed lines and unreadable cells, with the pass that found each."""
    found = _read_or_empty(spark, os.path.join(store, "quarantine"), QUARANTINE_STATE)
    return found.select("file_id", "line_no", "period", F.col("pass").alias("batch"), "reason", "raw")
