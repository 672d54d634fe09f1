"""One scorecard row per member and indicator, from the standard analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import as_double
from panelkit.operators.compare import member_gaps
from panelkit.operators.panel import member_rows
from panelkit.operators.ranking import directional_rank
from panelkit.operators.trends import cagr, rebase_index

SERIES = ["entity", "indicator"]


def every_member_scorecard(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                           period: int = 2024) -> DataFrame:
    """Latest value, gap to peers, observed rank, index and growth rate per member series.

    Each figure is NULL when its analysis has no row for the series at ``period``.
    """
    rows = member_rows(pnl, entities)
    base = rows.groupBy("entity", "area", "indicator").agg(
        F.max(F.when(F.col("period") == period, F.col("value"))).alias("value_2024"))
    gap = member_gaps(pnl, entities).where(F.col("period") == period).select(
        *SERIES, as_double(F.col("gap_exact")).alias("gap_2024"))
    rank = directional_rank(pnl, entities, indicators, observed=True).where(
        F.col("period") == period).select(*SERIES, F.col("rank").alias("rank_2024"))
    index = rebase_index(rows.select("entity", "period", "indicator", "value")).where(
        F.col("period") == period).select(*SERIES, F.col("trend_index").alias("index_2024"))
    growth = cagr(rows.select("entity", "period", "indicator", "value")).select(
        *SERIES, "cagr_percent")
    return (
        base.join(gap, SERIES, "left").join(rank, SERIES, "left")
        .join(index, SERIES, "left").join(growth, SERIES, "left")
        .select("entity", "area", "indicator", "value_2024", "gap_2024",
                F.col("rank_2024").cast("int"), F.col("index_2024").cast("decimal(18,2)"),
                "cagr_percent")
    )
