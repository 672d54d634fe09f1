"""Comparisons of members with their peer group and its published aggregate.

Peer statistics are aggregated once per cross-section. Where every member
needs them beside its own value, a window over the cross-section gives them: it
holds the members of one area, some hundred at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import (
    DIFF_TYPE, as_double, mean_of, round_ratio, unscaled,
)
from panelkit.operators.panel import aggregates, deal_panel, member_rows, members, with_direction

XS = ["area", "period", "indicator"]


def peer_stats(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Per cross-section: exact total and counts of member values.

    Columns: area, period, indicator, total, n_observed, n_rows, peer_mean_exact
    (a decimal, NULL when no member value is observed).
    """
    v = F.col("value")
    return (
        member_rows(pnl, entities)
        .groupBy(*XS)
        .agg(F.sum(v).alias("total"), F.count(v).alias("n_observed"),
             F.count(F.lit(1)).alias("n_rows"))
        .withColumn("peer_mean_exact", mean_of(F.col("total"), F.col("n_observed")))
    )


def peer_mean(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Unweighted mean of observed member values per cross-section."""
    return (
        peer_stats(pnl, entities)
        .where(F.col("n_observed") > 0)
        .select(*XS, as_double(F.col("peer_mean_exact")).alias("peer_mean"),
                F.col("n_observed").cast("bigint"))
    )


def member_gaps(pnl: DataFrame, entities: DataFrame, together: list[str] = XS) -> DataFrame:
    """Member rows with their cross-section's peer mean and the exact gap.

    Rows are dealt out by the columns ``together``, part of a cross-section's
    key: what is then grouped by them and others needs no further shuffle.
    """
    peers = Window.partitionBy(*XS)
    mean = mean_of(F.sum("value").over(peers), F.count("value").over(peers))
    return (
        deal_panel(member_rows(pnl, entities), entities, *together)
        .withColumn("peer_mean_exact", mean)
        .where(F.col("peer_mean_exact").isNotNull())
        .withColumn("gap_exact", F.col("value") - F.col("peer_mean_exact"))
    )


def gap_to_peer_mean(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Each member's value, its area's peer mean and the gap, per period."""
    return member_gaps(pnl, entities).select(
        "entity", "area", "period", "indicator", "value",
        as_double(F.col("peer_mean_exact")).alias("peer_mean"),
        as_double(F.col("gap_exact")).alias("gap"),
    )


def aggregate_rows(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Panel rows of published aggregates: aggregate, area, period, indicator, value."""
    return pnl.join(aggregates(entities).withColumnRenamed("aggregate", "entity"),
                    "entity").withColumnRenamed("entity", "aggregate")


def gap_to_aggregate(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Each member's value minus its area's published aggregate value."""
    agg = aggregate_rows(pnl, entities).withColumnRenamed("value", "aggregate_value")
    return (
        member_rows(pnl, entities).withColumnRenamed("value", "focus_value")
        .join(agg, XS)
        .select("entity", "aggregate", "period", "indicator", "focus_value",
                "aggregate_value",
                (F.col("focus_value") - F.col("aggregate_value")).cast(DIFF_TYPE)
                .alias("gap"))
    )


def aggregate_vs_peer_mean(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """The published aggregate minus the unweighted member mean."""
    stats = peer_stats(pnl, entities).where(F.col("n_observed") > 0)
    return (
        aggregate_rows(pnl, entities)
        .join(stats.select(*XS, "peer_mean_exact"), XS)
        .select("area", "aggregate", "period", "indicator",
                F.col("value").alias("aggregate_value"),
                as_double(F.col("peer_mean_exact")).alias("peer_mean"),
                as_double(F.col("value") - F.col("peer_mean_exact")).alias("difference"))
    )


def peer_mean_index(pnl: DataFrame, entities: DataFrame, base_period: int = 2013) -> DataFrame:
    """Area peer-mean series rebased to ``base_period`` = 100."""
    stats = peer_stats(pnl, entities).where(F.col("n_observed") > 0)
    series = Window.partitionBy("area", "indicator")
    base = stats.select(
        "*",
        F.max(F.when(F.col("period") == base_period, F.col("total"))).over(series)
        .alias("base_total"),
        F.max(F.when(F.col("period") == base_period, F.col("n_observed"))).over(series)
        .alias("base_n"),
    ).where(F.col("base_total").isNotNull() & (F.col("base_total") != 0))
    # peer_mean / base_mean = (total * base_n) / (n * base_total), kept exact.
    num = unscaled(F.col("total")) * F.col("base_n").cast("decimal(20,0)")
    den = unscaled(F.col("base_total")) * F.col("n_observed").cast("decimal(20,0)")
    return base.select(
        "area", "indicator", "period",
        as_double(F.col("peer_mean_exact")).alias("peer_mean"),
        as_double(round_ratio(num, den, 100, 2)).alias("peer_index"),
    )


def peer_mean_change(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Change of each area's peer mean from its previous observed period."""
    stats = peer_stats(pnl, entities).where(F.col("n_observed") > 0)
    w = Window.partitionBy("area", "indicator").orderBy("period")
    prev = F.lag("peer_mean_exact").over(w)
    return stats.select(
        "area", "indicator", "period",
        as_double(F.col("peer_mean_exact")).alias("peer_mean"),
        as_double(F.col("peer_mean_exact") - prev).alias("peer_change"),
    )


def reporting_counts(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """How many members of each area report each indicator in each year."""
    sizes = members(entities).groupBy("area").agg(F.count(F.lit(1)).alias("n_members"))
    stats = peer_stats(pnl, entities)
    return stats.join(sizes, "area").select(
        "area", "indicator", "period",
        F.col("n_members").cast("bigint"),
        F.col("n_rows").cast("bigint"),
        F.col("n_observed").cast("bigint").alias("n_values"),
        (F.col("n_observed") / F.col("n_members")).cast("double").alias("coverage"),
    )


def better_than_peers_count(pnl: DataFrame, entities: DataFrame,
                            indicators: DataFrame) -> DataFrame:
    """Per member and year: indicators where it beats or trails its peer mean."""
    gaps = with_direction(member_gaps(pnl, entities, ["area", "period"]), indicators, require=True).where(
        F.col("gap_exact").isNotNull())
    g = F.col("gap_exact")
    hib = F.col("higher_is_better")
    better = (hib & (g > 0)) | (~hib & (g < 0))
    worse = (hib & (g < 0)) | (~hib & (g > 0))
    return gaps.groupBy("entity", "area", "period").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_compared"),
        F.count(F.when(better, 1)).cast("bigint").alias("n_better"),
        F.count(F.when(worse, 1)).cast("bigint").alias("n_worse"),
    )


def gap_closing_by_area(pnl: DataFrame, entities: DataFrame,
                        start: int = 2013, end: int = 2024) -> DataFrame:
    """Per area and indicator: members whose gap to the peer mean closed or widened."""
    gaps = member_gaps(pnl, entities, ["area", "indicator"]).where(
        F.col("period").isin(start, end) & F.col("gap_exact").isNotNull())
    per_member = gaps.groupBy("entity", "area", "indicator").agg(
        F.max(F.when(F.col("period") == start, F.abs("gap_exact"))).alias("g0"),
        F.max(F.when(F.col("period") == end, F.abs("gap_exact"))).alias("g1"),
    ).where(F.col("g0").isNotNull() & F.col("g1").isNotNull())
    return per_member.groupBy("area", "indicator").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_compared"),
        F.count(F.when(F.col("g1") < F.col("g0"), 1)).cast("bigint").alias("n_closing"),
        F.count(F.when(F.col("g1") > F.col("g0"), 1)).cast("bigint").alias("n_widening"),
    ).withColumn("share_closing",
                 (F.col("n_closing") / F.col("n_compared")).cast("double"))


def gap_trend(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
              flat: float = 1e-9) -> DataFrame:
    """Per member series, the least-squares slope of its yearly gap to the peer mean.

    Uses the years with a non-NULL gap; series with fewer than two such years
    give no row. ``improving`` tells whether the member moves the right way
    relative to its peers: a rising gap when higher is better, a falling gap
    when lower is better. It is NULL for indicators without a direction and
    for slopes within ``flat`` of zero, the rounding noise of a floating-point
    regression over a flat series.
    """
    gaps = member_gaps(pnl, entities, ["area", "indicator"]).where(F.col("gap_exact").isNotNull())
    per_series = gaps.groupBy("entity", "area", "indicator").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.regr_slope(as_double(F.col("gap_exact")), F.col("period").cast("double"))
        .alias("gap_slope"),
    ).where(F.col("n_years") >= 2)
    with_dir = per_series.join(indicators.select("indicator", "higher_is_better"),
                               "indicator", "left")
    slope, hib = F.col("gap_slope"), F.col("higher_is_better")
    improving = F.when(hib.isNull() | (F.abs(slope) <= flat), F.lit(None).cast("boolean")).otherwise(
        (slope > 0) == hib)
    return with_dir.select("entity", "area", "indicator", "n_years", "gap_slope",
                           improving.alias("improving"))
