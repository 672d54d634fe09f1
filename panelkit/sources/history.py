"""What was known when: the periods during which each delivered line was the newest.

A series is served by the newest release received so far. Each arrival that
changes the newest one ends a span and begins another, so a table of spans
answers for any past moment what a load would have given then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.wide_files import PERIODS, _explode_cells, delivered_files, serving_lines

SERIES = ["entity", "indicator"]


def line_history(files: DataFrame, lines: DataFrame, entities: DataFrame, indicators: DataFrame,
                 periods: list[int] = PERIODS) -> DataFrame:
    """Spans in which a line served its series: entity, indicator, known_from, known_until, cells.

    ``known_until`` is NULL for the line that serves it now. Files received at the
    same moment become known together. A series has one line per release,
    so a span needs only its own small group.
    """
    serving = serving_lines(files, lines, entities, indicators, periods) \
        .join(delivered_files(files).select("file_id", "received_at"), "file_id")
    order = F.struct("released_at", "file_id", "line_no")
    arrived = serving.groupBy(*SERIES, F.col("received_at").alias("known_from")).agg(
        F.max(F.struct(order.alias("order"), "cells")).alias("line"))
    by_arrival = Window.partitionBy(*SERIES).orderBy("known_from")
    newest = F.max("line.order").over(by_arrival.rowsBetween(Window.unboundedPreceding, -1))
    begins = arrived.withColumn("newest", newest).where(F.col("newest").isNull() | (F.col("line.order") > F.col("newest")))
    return begins.select(*SERIES, "known_from", F.lead("known_from").over(by_arrival).alias("known_until"),
                         F.col("line.cells").alias("cells"))


def value_history(spans: DataFrame, periods: list[int] = PERIODS) -> DataFrame:
    """The spans of every fact: entity, period, indicator, known_from, known_until, value, flag."""
    return _explode_cells(spans, periods).select(
        "entity", "period", "indicator", "known_from", "known_until",
        F.col("parsed.value").alias("value"), F.col("parsed.flag").alias("flag"))


def fact_history(files: DataFrame, lines: DataFrame, entities: DataFrame, indicators: DataFrame,
                 periods: list[int] = PERIODS) -> DataFrame:
    """Every value and flag a fact ever had, with the unbroken span of time in which it was current."""
    values = value_history(line_history(files, lines, entities, indicators, periods), periods)
    fact = Window.partitionBy("entity", "indicator", "period").orderBy("known_from")
    now = F.struct("value", "flag")
    begins = values.withColumn("before", F.lag(now).over(fact)).where(~now.eqNullSafe(F.col("before")))
    return begins.select("entity", "period", "indicator", "known_from",
                         F.lead("known_from").over(fact).alias("known_until"), "value", "flag")
