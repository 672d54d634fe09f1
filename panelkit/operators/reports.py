"""Report-card data: the numbers, classes and texts behind the dashboard's cards.

Every card is computed for all requests and indicators in one job, as typed
columns; rendering them as HTML is left to the report tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import (
    arrow, as_double, better_key, direction_status, mean_of, ordinal, round_ratio, signed, signed_fixed_text,
    unscaled,
)
from panelkit.operators.panel import clean_label, direction_text, member_rows
from panelkit.operators.requests import GROUP, RI, RequestScope, _change_columns, focus_rank


def kpi_columns() -> list[Column]:
    """Values, gap, changes, status by direction and arrows, from a row of exact totals."""
    f, p = F.col("focus_mean_exact"), F.col("peer_mean_exact")
    gap = f - p
    focus_change, peer_change = _change_columns()
    hib = F.col("higher_is_better")
    return [
        as_double(f).alias("focus_value"), as_double(p).alias("peer_value"),
        as_double(gap).alias("gap"),
        focus_change.alias("focus_change"), peer_change.alias("peer_change"),
        direction_status(gap, hib).alias("gap_status"),
        direction_status(focus_change, hib).alias("change_status"),
        arrow(focus_change, up_when_positive_only=False).alias("focus_arrow"),
        arrow(peer_change, up_when_positive_only=False).alias("peer_arrow"),
        arrow(gap).alias("gap_arrow"),
    ]


def kpi_summary(scope: RequestScope) -> DataFrame:
    """Values, gap, changes, good/bad status by direction and arrows."""
    s = scope.summary().join(scope.indicators.select("indicator", "higher_is_better"),
                             "indicator", "left")
    return s.select(*RI, *kpi_columns())


def rank_columns(good: int = 10, middle: int = 20) -> list[Column]:
    """Ordinal text and colour band of a ``rank`` among ``n_ranked``.

    When lower is better a rank up to ``good`` is good and up to ``middle``
    middle; when higher is better the outer bands swap.
    """
    rank, hib = F.col("rank"), F.col("higher_is_better")
    low, high = F.lit("good"), F.lit("bad")
    band = (
        F.when(rank.isNull() | hib.isNull(), F.lit(None).cast("string"))
        .when(rank <= good, F.when(hib, high).otherwise(low))
        .when(rank <= middle, F.lit("middle"))
        .otherwise(F.when(hib, low).otherwise(high))
    )
    text = F.when(rank.isNotNull(), F.concat(ordinal(rank), F.lit(" of "),
                                             F.col("n_ranked").cast("string")))
    return [text.alias("rank_text"), band.alias("band")]


def rank_summary(scope: RequestScope) -> DataFrame:
    """The focus's rank, peers ranked, ordinal text and colour band."""
    r = focus_rank(scope).join(scope.indicators.select("indicator", "higher_is_better"),
                               "indicator", "left")
    return r.select(*RI, "rank", "n_ranked", *rank_columns())


def gap_columns() -> list[Column]:
    """Signed gap text with its unit, and whether the focus is above or below its peers."""
    gap = F.col("focus_mean_exact") - F.col("peer_mean_exact")
    unit = F.when(F.col("gap_unit").isNotNull(), F.concat(F.lit(" "), F.col("gap_unit"))) \
        .otherwise(F.lit(""))
    cls = F.when(gap > 0, F.lit("above")).when(gap < 0, F.lit("below")).when(
        gap == 0, F.lit("level"))
    return [F.when(gap.isNotNull(), F.concat(signed_fixed_text(gap, 2), unit)).alias("gap_text"),
            cls.alias("gap_class")]


def gap_labels(scope: RequestScope) -> DataFrame:
    """Signed, unit-labelled gap text and an above / below / level class."""
    s = scope.summary().join(scope.indicators.select("indicator", "gap_unit"),
                             "indicator", "left")
    gap = F.col("focus_mean_exact") - F.col("peer_mean_exact")
    return s.select(*RI, as_double(gap).alias("gap"), *gap_columns())


def every_member_report_cards(pnl: DataFrame, entities: DataFrame, indicators: DataFrame,
                              start: int = 2013, end: int = 2024) -> DataFrame:
    """The KPI, gap and rank cards of every member and indicator, without requests.

    A row holds what a request for that member, indicator and window would
    get. Members are summed up first, so an area's window holds one row for
    each of its members.
    """
    rows = member_rows(pnl, entities).where(F.col("period").between(start, end))
    at = lambda period: F.max(F.when(F.col("period") == period, F.col("value")))
    own = rows.groupBy("entity", "area", "indicator").agg(
        F.sum("value").alias("focus_total"), F.count("value").alias("focus_n"),
        at(start).alias("focus_start"), at(end).alias("focus_end"),
    ).withColumn("focus_mean_exact", mean_of(F.col("focus_total"), F.col("focus_n")))
    area = Window.partitionBy("area", "indicator")
    rank = F.dense_rank().over(area.orderBy(F.col("focus_mean_exact").asc_nulls_last()))
    known = own.select(
        "*", F.when(F.col("focus_mean_exact").isNotNull(), rank).alias("rank"),
        F.count("focus_mean_exact").over(area).alias("n_ranked"),
        mean_of(F.sum("focus_total").over(area), F.sum("focus_n").over(area)).alias("peer_mean_exact"),
        *[f("focus_" + e).over(area).alias(f"peer_{e}_{name}")
          for e in ("start", "end") for f, name in ((F.sum, "total"), (F.count, "n"))],
    ).join(indicators.select("indicator", "higher_is_better", "gap_unit"), "indicator", "left")
    return known.select("entity", "area", "indicator", *kpi_columns(), *gap_columns(), "rank", "n_ranked",
                        *rank_columns()).select(
        "entity", "area", "indicator", "focus_value", "peer_value", "gap", "gap_text", "gap_class",
        "gap_status", "gap_arrow", "focus_change", "peer_change", "change_status", "focus_arrow",
        "peer_arrow", "rank", "n_ranked", "rank_text", "band")


def caption_rule_per_indicator(indicators: DataFrame, rules: DataFrame) -> DataFrame:
    """The caption rule of each indicator: first keyword rule found in its label.

    A rule matches when its keyword occurs in the label, ignoring case; rules
    without a keyword are fallbacks, used only when no keyword matches. Both
    inputs are fixed-size dimension tables, so the keyword test is a small
    nested-loop join of indicators with rules.
    """
    ind = indicators.select("indicator", clean_label(F.col("label"), F.col("indicator_name"))
                            .alias("label"))
    matches = F.col("keyword").isNull() | F.contains(F.lower(F.col("label")),
                                                     F.lower(F.col("keyword")))
    pairs = ind.join(F.broadcast(rules), matches)
    pick = F.min(F.struct(F.col("keyword").isNull().alias("fallback"), "rule_order",
                          "trend_title", "ranking_title"))
    return pairs.groupBy("indicator", "label").agg(pick.alias("rule")).select(
        "indicator", "label", F.col("rule.trend_title").alias("trend_title"),
        F.col("rule.ranking_title").alias("ranking_title"))


def part(name: str):
    """A text column with NULL written as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def _fill(template, label, first, last):
    filled = F.replace(template, F.lit("{start}"), first.cast("string"))
    filled = F.replace(filled, F.lit("{end}"), last.cast("string"))
    return F.replace(filled, F.lit("{label}"), label)


def indicator_captions(scope: RequestScope, rules: DataFrame) -> DataFrame:
    """Subtitle, chart title and ranking title per request and indicator."""
    ind = scope.indicators.select(
        "indicator", "short_unit",
        direction_text(F.col("higher_is_better")).alias("direction_text"))
    rule = caption_rule_per_indicator(scope.indicators, rules)
    s = scope.summary().select(*RI, "first_period", "last_period").join(
        ind, "indicator", "left").join(rule, "indicator", "left")
    subtitle = F.concat(F.lit("Selected indicator: "), part("label"), F.lit(" | Unit: "),
                        part("short_unit"), F.lit(" | "), part("direction_text"))
    first, last = F.col("first_period"), F.col("last_period")
    return s.select(
        "request_id", "indicator", subtitle.alias("subtitle"),
        _fill(F.col("trend_title"), part("label"), first, last).alias("trend_title"),
        _fill(F.col("ranking_title"), part("label"), first, last).alias("ranking_title"),
    )


def ranking_insights(scope: RequestScope) -> DataFrame:
    """Rank, nearest peers, leaders and the focus's ratio to the weakest leader.

    All of them follow from one list of peers per request and indicator: two
    orders of it pick the peers to name, and one aggregation sums up the card.
    """
    grid = scope.entity_grid().join(scope.indicators.select("indicator", "higher_is_better"), "indicator", "left")
    m, fm, hib = F.col("mean_exact"), F.col("focus_mean_exact"), F.col("higher_is_better")
    other = F.col("is_peer") & ~F.col("is_focus")
    # Means carry a rounding error in their last digits; without them, equal distances tie.
    distance = F.when(other, F.round(F.abs(m - fm), 12))
    merit = F.when(other & hib.isNotNull(), better_key(m, hib))
    place = lambda key: F.when(key.isNotNull(), F.row_number().over(Window.partitionBy(*GROUP).orderBy(
        key.asc_nulls_last(), "entity")))
    placed = grid.withColumn("nearness", place(distance)).withColumn("lead", place(-merit))
    named = lambda position: F.array_sort(F.collect_list(F.when(F.col(position) <= F.col("top_k"), F.struct(
        F.col(position).alias("position"), "entity", "total", "n", "mean_exact"))))
    cards = placed.groupBy(*GROUP).agg(
        F.max(fm).alias("fm"), F.max("focus_total").alias("focus_total"), F.max("focus_n").alias("focus_n"),
        F.count_distinct(F.when(F.col("is_peer") & (m < fm), m)).alias("below"),
        F.count(F.when(F.col("is_peer"), m)).alias("n_ranked"), named("nearness").alias("near"), named("lead").alias("lead"))
    names = lambda c: F.when(F.size(c) > 0, F.array_join(F.transform(c, lambda x: x["entity"]), ", "))
    weakest = F.get("lead", F.size("lead") - 1)
    ratio = round_ratio(unscaled(F.col("focus_total")) * weakest["n"].cast("decimal(20,0)"),
                        unscaled(weakest["total"]) * F.col("focus_n").cast("decimal(20,0)"), 1, 2)
    return cards.select(
        "request_id", "indicator", F.when(F.col("fm").isNotNull(), F.col("below") + 1).cast("int").alias("rank"), "n_ranked",
        names("near").alias("nearest"), names("lead").alias("leaders"), as_double(weakest["mean_exact"]).alias("weakest_leader_mean"),
        as_double(F.when((F.col("focus_n") > 0) & weakest["total"].isNotNull(), ratio)).alias("focus_to_leader"))


def trend_insights(scope: RequestScope) -> DataFrame:
    """Commentary data: position against peers over the window and how it moved.

    Per request and indicator: whether the focus stayed above or below the
    yearly peer mean in every observed year; its change from the first to the
    last year of the window against the peers' change (faster or slower
    progress, by direction; NULL unless both have both years); the gap at the window's
    ends and whether it narrowed or widened; its observed directional rank
    among the peers at both ends; and its distance to the best peer value at
    both ends.
    """
    cells = scope.cells().join(
        scope.indicators.select("indicator", "higher_is_better"), "indicator", "left")
    pm = F.try_divide(F.col("peer_total"), F.col("peer_n").cast("decimal(20,0)"))
    gap = F.col("focus_value") - pm
    hib = F.col("higher_is_better")
    best = F.when(hib, F.col("peer_max")).when(~hib, F.col("peer_min"))
    at_start = F.col("period") == F.col("start_period")
    at_end = F.col("period") == F.col("end_period")
    per = cells.groupBy(*RI, "higher_is_better").agg(
        F.count(gap).alias("n_years_compared"),
        F.coalesce(F.bool_and(F.when(gap.isNotNull(), gap > 0)), F.lit(False)).alias("_above"),
        F.coalesce(F.bool_and(F.when(gap.isNotNull(), gap < 0)), F.lit(False)).alias("_below"),
        (F.max(F.when(at_end, F.col("focus_value"))) - F.max(F.when(at_start, F.col("focus_value"))))
        .alias("focus_change"),
        (F.max(F.when(at_end, pm)) - F.max(F.when(at_start, pm))).alias("peer_change"),
        F.max(F.when(at_start, gap)).alias("gap_start"),
        F.max(F.when(at_end, gap)).alias("gap_end"),
        F.max(F.when(at_start, F.abs(F.col("focus_value") - best))).alias("leader_distance_start"),
        F.max(F.when(at_end, F.abs(F.col("focus_value") - best))).alias("leader_distance_end"),
    )
    out = per.join(_endpoint_ranks(scope), RI, "left")
    fc, pc = F.col("focus_change"), F.col("peer_change")
    faster = F.when(fc.isNull() | pc.isNull() | hib.isNull(), F.lit(None).cast("string")) \
        .when(fc == pc, F.lit("same")) \
        .when((fc > pc) == hib, F.lit("faster")).otherwise(F.lit("slower"))
    g0, g1 = F.abs(F.col("gap_start")), F.abs(F.col("gap_end"))
    gap_trend = F.when(g0.isNull() | g1.isNull(), F.lit(None).cast("string")) \
        .when(g1 < g0, F.lit("narrowed")).when(g1 > g0, F.lit("widened")) \
        .otherwise(F.lit("unchanged"))
    d0, d1 = F.col("leader_distance_start"), F.col("leader_distance_end")
    leader_trend = F.when(d0.isNull() | d1.isNull(), F.lit(None).cast("string")) \
        .when(d1 < d0, F.lit("closer")).when(d1 > d0, F.lit("further")) \
        .otherwise(F.lit("unchanged"))
    position = F.when(F.col("n_years_compared") == 0, F.lit(None).cast("string")) \
        .when(F.col("_above"), F.lit("always_above")) \
        .when(F.col("_below"), F.lit("always_below")).otherwise(F.lit("mixed"))
    return out.select(
        "request_id", "indicator", position.alias("position_vs_peers"),
        F.col("n_years_compared").cast("bigint"),
        as_double(F.col("focus_change")).alias("focus_change"),
        as_double(F.col("peer_change")).alias("peer_change"),
        faster.alias("progress"),
        as_double(F.col("gap_start")).alias("gap_start"),
        as_double(F.col("gap_end")).alias("gap_end"), gap_trend.alias("gap_trend"),
        "rank_start", "rank_end", "n_ranked_start", "n_ranked_end",
        as_double(d0).alias("leader_distance_start"),
        as_double(d1).alias("leader_distance_end"), leader_trend.alias("leader_trend"),
    )


def _endpoint_ranks(scope: RequestScope) -> DataFrame:
    """The focus's observed directional rank among its peers at the window's ends."""
    directed = scope.indicators.select("indicator", "higher_is_better").where(F.col("higher_is_better").isNotNull())
    grid, hib = scope.entity_grid().join(directed, "indicator"), F.col("higher_is_better")
    of_focus = lambda c: F.max(F.when(F.col("is_focus"), F.col(c))).over(Window.partitionBy(*GROUP))
    grid = grid.withColumn("focus_start", of_focus("start_value")).withColumn("focus_end", of_focus("end_value"))
    figures = []
    for at in ("start", "end"):
        value, focus = F.when(F.col("is_peer") & ~F.col("is_focus"), F.col(f"{at}_value")), F.col(f"focus_{at}")
        known = F.max(focus).isNotNull()
        better = F.count(F.when(signed(value, hib) < signed(focus, hib), 1))
        figures += [F.when(known, better + 1).cast("int").alias(f"rank_{at}"),
                    F.when(known, F.count(value) + 1).cast("bigint").alias(f"n_ranked_{at}")]
    return grid.groupBy(*GROUP).agg(*figures).drop("area")
