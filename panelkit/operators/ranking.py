"""Direction-aware rankings, leaderboards and percentile standings.

Ranks inside a peer group (one area) use a window: an area has some hundred
members however many areas there are. Rankings across areas, whose groups grow
with the number of areas, use ``prefix.competition_rank``.
Top-k lists use a row-number filter that Spark limits per partition before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import (
    DIFF_TYPE, as_double, better_key, decimal_change_percent, signed,
)
from panelkit.operators.compare import aggregate_rows
from panelkit.operators.panel import deal_panel, member_rows, members, with_direction
from panelkit.operators.prefix import competition_rank, rank_in_groups
from panelkit.operators.trends import cagr, entity_mean_exact

XS = ["area", "period", "indicator"]


def directional_rank(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                     observed: bool = False) -> DataFrame:
    """Competition rank (1, 2, 2, 4) of members per cross-section, best first.

    By default missing values are placed as a plain sort puts them: first
    when lower is better, last when higher is better, tied with each other.
    With ``observed`` they get a NULL rank and are not counted. Indicators
    without a direction get NULL ranks.
    """
    rows = with_direction(deal_panel(member_rows(pnl, entities), entities, *XS), indicators)
    hib = F.col("higher_is_better")
    v = F.col("value")
    if observed:
        key = F.when(v.isNotNull(), signed(v, hib))
    else:
        null_key = F.when(hib, v.isNull()).otherwise(v.isNotNull()).cast("int")
        key = F.struct(null_key.alias("k0"),
                       F.coalesce(signed(v, hib), F.lit(0).cast("decimal(13,3)")).alias("k1"))
    keyed = rows.withColumn("_key", F.when(hib.isNotNull(), key))
    ranked = rank_in_groups(keyed, XS, "_key")
    return ranked.select("entity", "area", "period", "indicator", "value",
                         F.col("rank").cast("int").alias("rank"))


def ordered_rank_report(pnl: DataFrame, entities: DataFrame,
                        indicators: DataFrame) -> DataFrame:
    """Directional ranks as the exploratory listing prints them, sorted."""
    ranks = directional_rank(pnl, entities, indicators)
    return ranks.select("indicator", "area", "period", "rank", "entity", "value").orderBy(
        F.col("indicator").asc(), F.col("area").asc(), F.col("period").asc(),
        F.col("rank").asc_nulls_last(), F.col("entity").asc())


def member_means(pnl: DataFrame, entities: DataFrame) -> DataFrame:
    """Exact all-period mean of each member's values: entity, area, indicator, mean_exact."""
    return entity_mean_exact(member_rows(pnl, entities), ["entity", "area", "indicator"])


def dense_rank_entities(pnl: DataFrame, entities: DataFrame,
                        blank_as_zero: bool = False) -> DataFrame:
    """Dense ascending rank of every area member by its all-period mean.

    Every member of an area is listed for each indicator the area's members
    report, including members without values. Their mean is NULL and so is
    their rank, unless ``blank_as_zero`` counts a missing mean as 0.
    """
    # An area's means of an indicator lie in one row, some hundred, so that all its members are looked up there.
    found = member_means(pnl, entities).groupBy("area", "indicator").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "mean_exact"))).alias("means"))
    listed = members(entities).groupBy("area").agg(F.collect_list("entity").alias("listed"))
    rows = found.join(listed, "area").select("area", "indicator", "means", F.explode("listed").alias("entity"))
    m = F.col("means")[F.col("entity")]
    if blank_as_zero:
        m = F.coalesce(m, F.lit(0).cast("decimal(38,19)"))
    keyed = rows.select("area", "indicator", "entity", m.alias("_key"))
    ranked = rank_in_groups(keyed, ["area", "indicator"], "_key", dense=True)
    return ranked.select(
        "area", "indicator", "entity", as_double(F.col("_key")).alias("mean_value"),
        F.col("rank").cast("int").alias("dense_rank"),
    )


def leaderboard(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                k: int = 3) -> DataFrame:
    """The ``k`` best members per area and indicator by all-period mean."""
    means = with_direction(member_means(pnl, entities), indicators, require=True).where(
        F.col("mean_exact").isNotNull())
    sort_key = better_key(F.col("mean_exact"), F.col("higher_is_better"))
    w = Window.partitionBy("area", "indicator").orderBy(sort_key.desc(), F.col("entity"))
    return means.select(
        "area", "indicator", F.row_number().over(w).alias("position"), "entity",
        as_double(F.col("mean_exact")).alias("mean_value"), as_double(sort_key).alias("sort_key"),
    ).where(F.col("position") <= k).withColumn("position", F.col("position").cast("int"))


def yearly_rankings(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                    k: int = 3) -> DataFrame:
    """Every member's value, dense rank and sort key of each year, and the year's ``k`` leaders.

    The dense rank ascends whatever the direction; the sort key is larger for
    better values. Missing values have neither and don't count.
    """
    rows = with_direction(member_rows(pnl, entities), indicators)
    hib = F.col("higher_is_better")
    key = F.when(hib.isNotNull(), better_key(F.col("value"), hib)).cast("decimal(12,3)")
    ranked = rank_in_groups(rows.withColumn("sort_key", key), XS, "value", dense=True)
    place = F.row_number().over(Window.partitionBy(*XS).orderBy(F.col("sort_key").desc_nulls_last(), "entity"))
    leads = F.col("sort_key").isNotNull() & (F.col("_place") <= k)
    return ranked.withColumn("_place", place).select(
        "area", "indicator", "period", "entity", "value", F.col("rank").alias("dense_rank"), "sort_key",
        F.when(leads, F.col("_place")).cast("int").alias("leader_position"))


def cagr_rank(pnl: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Members ranked within their area by growth rate, best first by direction."""
    rates = with_direction(
        cagr(pnl).join(members(entities), "entity"), indicators, require=True
    ).where(F.col("cagr_percent").isNotNull())
    keyed = rates.withColumn("_key", signed(F.col("cagr_percent"), F.col("higher_is_better")))
    ranked = rank_in_groups(keyed, ["area", "indicator"], "_key")
    return ranked.select("area", "indicator", "entity", "cagr_percent",
                         F.col("rank").cast("int").alias("rank"))


def top_improvers(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                  start: int = 2013, end: int = 2024, k: int = 3) -> DataFrame:
    """The ``k`` members per area and indicator that improved most."""
    rows = member_rows(pnl, entities).where(F.col("period").isin(start, end))
    ends = rows.groupBy("entity", "area", "indicator").agg(
        F.max(F.when(F.col("period") == start, F.col("value"))).alias("v0"),
        F.max(F.when(F.col("period") == end, F.col("value"))).alias("v1"),
    ).where(F.col("v0").isNotNull() & (F.col("v0") != 0) & F.col("v1").isNotNull())
    change = decimal_change_percent(F.col("v0"), F.col("v1"), 1)
    scored = with_direction(ends.withColumn("change", change), indicators, require=True)
    key = better_key(F.col("change"), F.col("higher_is_better"))
    w = Window.partitionBy("area", "indicator").orderBy(key.desc(), F.col("entity"))
    ranked = scored.select(
        "area", "indicator", F.row_number().over(w).alias("position"),
        "entity", as_double(F.col("change")).alias("change_percent"),
    ).where(F.col("position") <= k)
    return ranked.withColumn("position", F.col("position").cast("int"))


def gap_to_leader(pnl: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Distance of each member's value from the best member value of its area."""
    rows = with_direction(member_rows(pnl, entities), indicators, require=True).where(
        F.col("value").isNotNull())
    best = rows.groupBy(*XS, "higher_is_better").agg(
        F.max("value").alias("_max"), F.min("value").alias("_min"))
    leader = F.when(F.col("higher_is_better"), F.col("_max")).otherwise(F.col("_min"))
    best = best.select(*XS, leader.alias("leader_value"))
    return rows.join(best, XS).select(
        "entity", "area", "period", "indicator", "value", "leader_value",
        F.abs(F.col("value") - F.col("leader_value")).cast(DIFF_TYPE)
        .alias("distance_to_leader"),
    )


def area_rankings(pnl: DataFrame, entities: DataFrame, indicators: DataFrame) -> DataFrame:
    """Areas ranked by their published aggregate value per period and indicator."""
    rows = with_direction(aggregate_rows(pnl, entities), indicators, require=True).where(
        F.col("value").isNotNull())
    rows = rows.withColumn("_key", signed(F.col("value"), F.col("higher_is_better")))
    ranked = competition_rank(rows, ["period", "indicator"], "_key")
    return ranked.select("area", "aggregate", "period", "indicator", "value", "rank")


def rank_movement(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                  start: int = 2013, end: int = 2024) -> DataFrame:
    """How each member's observed directional rank moved from ``start`` to ``end``."""
    ranks = directional_rank(pnl, entities, indicators, observed=True).where(
        F.col("period").isin(start, end) & F.col("rank").isNotNull())
    moved = ranks.groupBy("entity", "area", "indicator").agg(
        F.max(F.when(F.col("period") == start, F.col("rank"))).alias("rank_2013"),
        F.max(F.when(F.col("period") == end, F.col("rank"))).alias("rank_2024"),
    )
    return moved.select(
        "entity", "area", "indicator", "rank_2013", "rank_2024",
        (F.col("rank_2013") - F.col("rank_2024")).cast("int").alias("rank_change"),
    )


def approx_rank_percentile(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                           steps: int = 100, accuracy: int = 10000) -> DataFrame:
    """Approximate share of better members, in percent, for every member row.

    Each cross-section is summarised by a mergeable quantile sketch at
    ``steps`` + 1 evenly spaced fractions, built by partial aggregation, so a
    huge area never has to be sorted in one task. A value's standing is the
    number of sketch points strictly better than it, taken at the middle of
    its step: within half a step (0.5 points for 100 steps) of the exact
    share, plus the sketch's own rank error of 1 / ``accuracy``.
    """
    rows = with_direction(member_rows(pnl, entities), indicators, require=True).where(
        F.col("value").isNotNull())
    rows = rows.withColumn("_key", as_double(signed(F.col("value"), F.col("higher_is_better"))))
    fractions = F.array(*[F.lit(i / steps) for i in range(steps + 1)])
    sketch = rows.groupBy(*XS).agg(
        F.percentile_approx("_key", fractions, accuracy).alias("_q"))
    joined = rows.join(sketch, XS)
    below = F.size(F.filter(F.slice(F.col("_q"), 2, steps), lambda q: q < F.col("_key")))
    is_best = F.element_at(F.col("_q"), 1) >= F.col("_key")
    pct = F.when(is_best, F.lit(0.0)).otherwise(
        (below.cast("double") + F.lit(0.5)) * F.lit(100.0 / steps))
    return joined.select("entity", "area", "period", "indicator",
                         F.least(pct, F.lit(100.0)).alias("percentile"))


def approx_reporting_counts(pnl: DataFrame, rsd: float | None = None) -> DataFrame:
    """Number of distinct entities with a value per indicator and year.

    The panel holds one row per (entity, period, indicator), so within an
    (indicator, period) every entity appears at most once and the distinct
    count is a plain row count: exact, fully map-side aggregated, and no
    costlier than a sketch. A HyperLogLog sketch with relative standard
    deviation ``rsd`` is used instead when ``rsd`` is given, for rows that
    are not keyed that way.
    """
    rows = pnl.where(F.col("value").isNotNull())
    if rsd is None:
        n = F.count(F.lit(1))
    else:
        n = F.approx_count_distinct("entity", rsd)
    return rows.groupBy("indicator", "period").agg(n.cast("double").alias("n_entities"))
