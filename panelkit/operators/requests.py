"""Dashboard requests answered as Spark jobs.

A request names a focus entity, a period window, one indicator or all of
them, and a number of peers or leaders to list. Its peers are the members of
the focus's area. Every request is answered in bulk. Cards that pool the peers
join requests to yearly totals of their area; cards that rank or compare single
peers join them to each peer's series. Either way the facts are dealt out by
entity and then by area and indicator, where all else happens, and the work grows with the requests and their peer groups, never with
all pairs of entities.

All means are kept as exact decimal totals and counts until the output
columns are cast, so ties, signs and roundings are decided exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import (
    DIFF_TYPE, VALUE_TYPE, as_double, mean_of, round_ratio, selected_value, unscaled,
)
from panelkit.operators.panel import deal, deal_panel, members
from panelkit.operators.running import TOTAL_TYPE

REQ = ["request_id", "focus", "area", "start_period", "end_period", "top_k",
       "focus_is_member"]
RI = ["request_id", "indicator"]
#: A request's indicator, with the area by which its peers are dealt out.
GROUP = ["area", *RI]
#: Peers that a request lists, roughly: those of an area, for one indicator or all of them.
PEERS_PER_REQUEST = 30_000


def valid_requests(requests: DataFrame, entities: DataFrame, start: int = 2013,
                   end: int = 2024, top_k: int = 3) -> DataFrame:
    """Requests whose focus is a known entity with an area and whose window is ordered.

    Missing start, end and top_k take the defaults. Adds the focus's area and
    whether the focus is itself a member of it.
    """
    r = requests.select(
        "request_id", "focus",
        F.coalesce(F.col("start_period"), F.lit(start)).alias("start_period"),
        F.coalesce(F.col("end_period"), F.lit(end)).alias("end_period"),
        F.col("indicator").alias("req_indicator"),
        F.coalesce(F.col("top_k"), F.lit(top_k)).alias("top_k"),
    ).where(F.col("start_period") <= F.col("end_period"))
    focus = entities.where(F.col("area").isNotNull()).select(
        F.col("entity").alias("focus"), "area")
    member_flag = members(entities).select(
        F.col("entity").alias("focus"), F.lit(True).alias("focus_is_member"))
    return (
        r.join(focus, "focus")
        .join(member_flag, "focus", "left")
        .withColumn("focus_is_member", F.coalesce("focus_is_member", F.lit(False)))
    )


@dataclass
class RequestScope:
    """What the requests' cards derive from.

    Peers are summed up per area, indicator and year before requests join
    them, so pooled figures never see single peers. Figures per peer come from
    their series, a row each.
    """

    requests: DataFrame
    pnl: DataFrame
    entities: DataFrame
    indicators: DataFrame

    def __post_init__(self):
        self.valid = valid_requests(self.requests, self.entities)

    def selections(self) -> DataFrame:
        """Every valid request with each indicator it may select: the one it names, or all."""
        choices = self.indicators.select("indicator", F.explode(F.array("indicator", F.lit(None))).alias("choice"))
        return self.valid.join(choices, F.col("req_indicator").eqNullSafe(F.col("choice"))).select(*REQ, "indicator")

    def places(self) -> DataFrame:
        """Area of every entity that can be a peer or a focus, and whether it is a peer."""
        peers = members(self.entities).select("entity", F.lit(True).alias("is_peer"))
        return self.entities.where(F.col("area").isNotNull()).select("entity", "area") \
            .join(peers, "entity", "left").withColumn("is_peer", F.coalesce("is_peer", F.lit(False)))

    def cells(self) -> DataFrame:
        """Per request, indicator and period with a focus or peer row.

        Columns: request columns, indicator, period, focus_value, peer_total,
        peer_n (non-NULL peer values), peer_max, peer_min.
        """
        focuses = self.valid.select(F.col("focus").alias("entity"), F.lit(True).alias("is_focus")).distinct()
        rows = self.pnl.join(self.places().join(focuses, "entity", "left"), "entity").where(F.col("is_peer") | F.col("is_focus"))
        v = F.when(F.col("is_peer"), F.col("value"))
        # An area's totals carry the values of the few entities that requests focus on.
        own = F.when(F.col("is_focus"), F.struct("entity", F.struct("value").alias("cell")))
        totals = deal_panel(rows.select("area", "indicator", "period", v.alias("v"), "is_peer", own.alias("own")),
                            self.entities, "area", "indicator").groupBy("area", "indicator", "period").agg(
            F.sum("v").alias("peer_total"), F.count("v").alias("peer_n"), F.max("v").alias("peer_max"), F.min("v").alias("peer_min"),
            F.bool_or("is_peer").alias("has_peers"), F.map_from_entries(F.collect_set("own")).alias("focuses"))
        return self.selections().join(totals, ["area", "indicator"]).where(
            F.col("period").between(F.col("start_period"), F.col("end_period"))
        ).withColumn("own", F.col("focuses")[F.col("focus")]).where(F.col("has_peers") | F.col("own").isNotNull()).select(
            *REQ, "indicator", "period", F.col("own.value").alias("focus_value"),
            "peer_total", "peer_n", "peer_max", "peer_min")

    def summary(self) -> DataFrame:
        """One row per valid request and selected indicator, with exact totals.

        Window totals of the focus and the pooled peers, and their values at
        the window's start and end periods.
        """
        p = F.col("period")
        at_start = p == F.col("start_period")
        at_end = p == F.col("end_period")
        fv = F.col("focus_value")
        return self.cells().groupBy(*REQ, "indicator").agg(
            F.sum(fv).alias("focus_total"),
            F.count(fv).alias("focus_n"),
            F.sum("peer_total").alias("peer_total"),
            F.sum("peer_n").alias("peer_n"),
            F.max(F.when(at_start, fv)).alias("focus_start"),
            F.max(F.when(at_end, fv)).alias("focus_end"),
            F.sum(F.when(at_start, F.col("peer_total"))).alias("peer_start_total"),
            F.sum(F.when(at_start, F.col("peer_n"))).alias("peer_start_n"),
            F.sum(F.when(at_end, F.col("peer_total"))).alias("peer_end_total"),
            F.sum(F.when(at_end, F.col("peer_n"))).alias("peer_end_n"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        ).select(
            "*",
            mean_of(F.col("focus_total"), F.col("focus_n")).alias("focus_mean_exact"),
            mean_of(F.col("peer_total"), F.col("peer_n")).alias("peer_mean_exact"),
        )

    def entity_grid(self, absent: bool = False) -> DataFrame:
        """Per selected (request, indicator): every peer and the focus with its window mean.

        Only those with a series for the indicator are listed, unless
        ``absent`` asks for all peers; without values in the window the mean is
        NULL. Columns: request columns, indicator, entity, is_focus, is_peer, total, n,
        mean_exact, start_value and end_value (those of the window's first and last
        period), focus_total, focus_n, focus_mean_exact.
        """
        places = self.places()
        cells = F.collect_list(F.struct("period", "value"))
        series = self.pnl.groupBy("entity", "indicator").agg(cells.alias("cells")).join(places, "entity").select(
            "area", "indicator", "entity", "is_peer", F.col("cells.period").alias("periods"), F.col("cells.value").alias("amounts"))
        if absent:
            series = series.unionByName(self._without_series(places), allowMissingColumns=True)
        # Everything from here on happens inside an area's indicator, where its series are now.
        series = deal(series, PEERS_PER_REQUEST * self.requests.count(), "area", "indicator")
        grid = self.selections().join(series, ["area", "indicator"]) \
            .withColumn("is_focus", F.col("entity") == F.col("focus")).where(F.col("is_peer") | F.col("is_focus"))
        inside = F.filter("amounts", lambda _, i: F.get("periods", i).between(F.col("start_period"), F.col("end_period")))
        total = F.aggregate("inside", F.lit(0).cast(TOTAL_TYPE), lambda s, v: (s + F.coalesce(v, F.lit(0))).cast(TOTAL_TYPE))
        value_at = lambda period: F.get("amounts", (F.array_position("periods", F.col(period)) - 1).cast("int"))
        sums = grid.withColumn("inside", F.coalesce(inside, F.array().cast(f"array<{VALUE_TYPE}>"))).select(
            *REQ, "indicator", "entity", "is_peer", "is_focus", total.alias("total"),
            F.size(F.array_compact("inside")).cast("bigint").alias("n"), F.size("inside").alias("n_rows"),
            value_at("start_period").alias("start_value"), value_at("end_period").alias("end_value"),
        ).withColumn("mean_exact", mean_of(F.col("total"), F.col("n")))
        group = Window.partitionBy(*GROUP)
        of_focus = lambda c: F.max(F.when(F.col("is_focus"), F.col(c))).over(group).alias(f"focus_{c}")
        return sums.select("*", of_focus("total"), of_focus("n"), of_focus("mean_exact"),
                           F.max("n_rows").over(group).alias("selected")).where("selected > 0").drop("n_rows", "selected")

    def _without_series(self, places: DataFrame) -> DataFrame:
        """Entities of an area and the indicators that others of the area have, but they don't."""
        own = self.pnl.groupBy("entity").agg(F.collect_set("indicator").alias("own"))
        listed = places.join(own, "entity", "left").withColumn("own", F.coalesce("own", F.array().cast("array<string>")))
        reported = listed.select("area", F.explode("own").alias("indicator")).groupBy("area").agg(
            F.collect_set("indicator").alias("reported"))
        return listed.join(reported, "area").select(
            "area", F.explode(F.array_except("reported", "own")).alias("indicator"), "entity", "is_peer")


def focus_vs_peers(scope: RequestScope, blank_as_zero: bool = False) -> DataFrame:
    """The focus's window mean, its peers' pooled mean and the gap."""
    s = scope.summary()
    f, p = F.col("focus_mean_exact"), F.col("peer_mean_exact")
    if blank_as_zero:
        zero = F.lit(0).cast("decimal(38,19)")
        f2 = F.when(f.isNull() & p.isNotNull(), zero).otherwise(f)
        p2 = F.when(p.isNull() & f.isNotNull(), zero).otherwise(p)
        f, p = f2, p2
    return s.select("request_id", "indicator", as_double(f).alias("focus_mean"),
                    as_double(p).alias("peer_mean"), as_double(f - p).alias("gap"))


def gap_as_requested(scope: RequestScope, history: DataFrame) -> DataFrame:
    """The gap each request could have shown when it was made, beside today's.

    ``history`` holds the spans of every fact: entity, period, indicator,
    known_from, known_until (NULL: still current) and value. Peers' totals
    are summed up over their changes first, so a request meets a few totals of
    its area for each year, and picks those known at its moment. Requests
    without a time give no rows.
    """
    asked = scope.requests.where(F.col("requested_at").isNotNull()).select("request_id", "requested_at")
    asks = scope.selections().join(asked, "request_id").select(
        *RI, "focus", "area", "start_period", "end_period", F.inline(F.array(
            F.struct(F.lit("then").alias("moment"), F.col("requested_at").alias("at")),
            F.struct(F.lit("now").alias("moment"), F.lit(None).cast("timestamp").alias("at")))))
    cell, v = ["area", "indicator", "period"], F.col("value")
    # A span adds its value when it begins and takes it away when it ends.
    changes = history.join(members(scope.entities), "entity").select(*cell, "value", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("known_from").alias("at")),
        F.struct(F.lit(-1).alias("sign"), F.col("known_until").alias("at"))))).where("at IS NOT NULL")
    sign = F.col("sign")
    steps = changes.groupBy(*cell, F.col("at").alias("known_from")).agg(
        F.sum(v * sign).alias("total"), F.sum(F.when(v.isNotNull(), sign)).alias("n"), F.sum(sign).alias("n_rows"))
    by_time = Window.partitionBy(*cell).orderBy("known_from")
    peers = steps.select(*cell, "known_from", F.lead("known_from").over(by_time).alias("known_until"), *[
        F.sum(c).over(by_time).alias(f"peer_{c}") for c in ("total", "n", "n_rows")])
    own = history.select(F.col("entity").alias("focus"), "indicator", "period", "known_from", "known_until", v.alias("focus_total"),
                         v.isNotNull().cast("int").alias("focus_n"), F.lit(1).alias("focus_n_rows"))
    known = F.when(F.col("at").isNull(), F.col("known_until").isNull()).otherwise(
        (F.col("known_from") <= F.col("at")) & (F.col("known_until").isNull() | (F.col("known_until") > F.col("at"))))
    in_span = known & F.col("period").between(F.col("start_period"), F.col("end_period"))
    figures = [f"{who}_{c}" for who in ("peer", "focus") for c in ("total", "n", "n_rows")]
    met = asks.join(peers, ["area", "indicator"]).where(in_span).select(*RI, "moment", *figures[:3]).unionByName(
        asks.join(own, ["focus", "indicator"]).where(in_span).select(*RI, "moment", *figures[3:]), allowMissingColumns=True)
    at = lambda moment, c: F.coalesce(F.sum(F.when(F.col("moment") == moment, F.col(c))), F.lit(0))
    mean = lambda moment, who: mean_of(at(moment, f"{who}_total"), at(moment, f"{who}_n"))
    means = met.groupBy(*RI).agg(
        *[mean(m, who).alias(f"{name}_{m}") for m in ("then", "now") for who, name in (("focus", "focus"), ("peer", "peers"))],
        (at("now", "peer_n_rows") + at("now", "focus_n_rows")).alias("n_rows")).where("n_rows > 0")
    return means.select(*RI, *[as_double(c).alias(name) for m in ("then", "now") for name, c in (
        (f"focus_{m}", F.col(f"focus_{m}")), (f"peers_{m}", F.col(f"peers_{m}")), (f"gap_{m}", F.col(f"focus_{m}") - F.col(f"peers_{m}")))])


def pinned_values(scope: RequestScope) -> DataFrame:
    """Focus value and peer mean at the window's start and end periods."""
    s = scope.summary()
    return s.select(
        "request_id", "indicator",
        F.col("focus_start").cast(VALUE_TYPE), F.col("focus_end").cast(VALUE_TYPE),
        as_double(mean_of(F.col("peer_start_total"), F.col("peer_start_n"))).alias("peer_start"),
        as_double(mean_of(F.col("peer_end_total"), F.col("peer_end_n"))).alias("peer_end"),
    )


def _change_columns() -> tuple[Column, Column]:
    """Exact percent changes of the focus and of the peer mean, to 1 decimal.

    A NULL or zero start gives 0; otherwise a NULL end gives NULL.
    """
    fs, fe = F.col("focus_start"), F.col("focus_end")
    focus = F.when(fs.isNull() | (fs == 0), F.lit(0).cast("decimal(38,1)")).otherwise(
        round_ratio(unscaled(fe) - unscaled(fs), unscaled(fs), 100, 1))
    ts, ns = F.col("peer_start_total"), F.col("peer_start_n").cast("decimal(20,0)")
    te, ne = F.col("peer_end_total"), F.col("peer_end_n").cast("decimal(20,0)")
    start_missing = ts.isNull() | (ns == 0) | (ts == 0)
    num = unscaled(te) * ns - unscaled(ts) * ne
    den = unscaled(ts) * ne
    peer = F.when(start_missing, F.lit(0).cast("decimal(38,1)")).when(
        te.isNull() | (ne == 0), F.lit(None)).otherwise(round_ratio(num, den, 100, 1))
    return as_double(focus), as_double(peer)


def endpoint_change(scope: RequestScope) -> DataFrame:
    """Percent change from start to end for the focus and for the peer mean."""
    focus, peer = _change_columns()
    return scope.summary().select("request_id", "indicator", focus.alias("focus_change"),
                                  peer.alias("peer_change"))


def distance_to_focus(scope: RequestScope) -> DataFrame:
    """Each peer's (and the focus's) window mean, distance from the focus and similarity."""
    g = scope.entity_grid(absent=True)
    d = F.abs(F.col("mean_exact") - F.col("focus_mean_exact"))
    return g.select("request_id", "indicator", "entity",
                    as_double(F.col("mean_exact")).alias("entity_mean"),
                    as_double(d).alias("distance"), as_double(-d).alias("similarity"))


def focus_rank(scope: RequestScope) -> DataFrame:
    """Dense ascending rank of the focus's window mean among its peers' means."""
    m, fm = F.col("mean_exact"), F.col("focus_mean_exact")
    peer_mean = F.when(F.col("is_peer"), m)
    ranked = scope.entity_grid().groupBy(*GROUP).agg(
        F.max(fm).alias("fm"), F.count_distinct(F.when(peer_mean < fm, m)).alias("below"),
        F.count(peer_mean).alias("n_ranked"))
    return ranked.select(*RI, as_double(F.col("fm")).alias("focus_mean"),
                         F.when(F.col("fm").isNotNull(), F.col("below") + 1).cast("int").alias("rank"), "n_ranked")


def nearest_peers(scope: RequestScope) -> DataFrame:
    """The ``top_k`` peers whose window mean is closest to the focus's."""
    g = scope.entity_grid().where(F.col("is_peer") & ~F.col("is_focus"))
    # Means carry a rounding error in their last digits; without them, equal distances tie.
    d = F.round(F.abs(F.col("mean_exact") - F.col("focus_mean_exact")), 12)
    cand = g.withColumn("_d", d).where(F.col("_d").isNotNull())
    w = Window.partitionBy(*GROUP).orderBy(F.col("_d"), F.col("entity"))
    return cand.select(
        "request_id", "indicator", F.row_number().over(w).cast("int").alias("position"),
        "entity", as_double(F.col("_d")).alias("distance"), "top_k",
    ).where(F.col("position") <= F.col("top_k")).drop("top_k")


def request_ranking_chart(scope: RequestScope) -> DataFrame:
    """Every peer's and the focus's window mean with a signed sort key and dense rank."""
    g = scope.entity_grid().where(F.col("mean_exact").isNotNull())
    g = g.join(scope.indicators.select("indicator", "higher_is_better"), "indicator", "left")
    # A focus that is no peer gets the rank its mean would take: peers with a smaller one come first.
    by_mean = Window.partitionBy(*GROUP).orderBy("mean_exact")
    new_mean = F.col("is_peer") & (F.row_number().over(Window.partitionBy(*GROUP, "mean_exact").orderBy(F.desc("is_peer"), "entity")) == 1)
    g = g.withColumn("new_mean", new_mean.cast("int"))
    smaller = F.sum("new_mean").over(by_mean) - F.max("new_mean").over(Window.partitionBy(*GROUP, "mean_exact"))
    m = F.col("mean_exact")
    return g.select(
        "request_id", "indicator", "entity", as_double(m).alias("entity_mean"),
        as_double(F.when(F.col("higher_is_better") == F.lit(False), -m).otherwise(m)).alias("sort_key"),
        (smaller + 1).cast("int").alias("dense_rank"), F.col("is_focus"))


def request_trend_series(scope: RequestScope) -> DataFrame:
    """Yearly focus value, peer mean, gap and both rebased to the window's start."""
    c = scope.cells()
    w = Window.partitionBy(*GROUP)
    at_start = F.col("period") == F.col("start_period")
    fs = F.max(F.when(at_start, F.col("focus_value"))).over(w)
    ts = F.max(F.when(at_start, F.col("peer_total"))).over(w)
    ns = F.max(F.when(at_start, F.col("peer_n"))).over(w)
    c = c.select("*", fs.alias("fs"), ts.alias("ts"), ns.alias("ns"))
    pm = mean_of(F.col("peer_total"), F.col("peer_n"))
    focus_index = round_ratio(unscaled(F.col("focus_value")), unscaled(F.col("fs")), 100, 2)
    peer_num = unscaled(F.col("peer_total")) * F.col("ns").cast("decimal(20,0)")
    peer_den = unscaled(F.col("ts")) * F.col("peer_n").cast("decimal(20,0)")
    peer_ok = (F.col("peer_n") > 0) & (F.col("ns") > 0)
    return c.select(
        "request_id", "indicator", "period",
        F.col("focus_value").cast(VALUE_TYPE).alias("focus_value"),
        as_double(pm).alias("peer_mean"),
        as_double(F.col("focus_value") - pm).alias("gap"),
        as_double(focus_index).alias("focus_index"),
        as_double(F.when(peer_ok, round_ratio(peer_num, peer_den, 100, 2))).alias("peer_index"),
    )


def request_leader_gap_series(scope: RequestScope) -> DataFrame:
    """Yearly distance between the focus and the best peer value, by the indicator's direction."""
    c = scope.cells().join(scope.indicators.select("indicator", "higher_is_better")
                           .where(F.col("higher_is_better").isNotNull()), "indicator")
    leader = F.when(F.col("higher_is_better"), F.col("peer_max")).otherwise(F.col("peer_min"))
    return c.select(
        "request_id", "indicator", "period", F.col("focus_value").cast(VALUE_TYPE),
        leader.cast(VALUE_TYPE).alias("leader_value"),
        F.abs(F.col("focus_value") - leader).cast(DIFF_TYPE).alias("distance_to_leader"))


def dashboard_parity_figures(scope: RequestScope) -> DataFrame:
    """Changes, focus rank and peer distances with missing figures read as zero.

    The dashboard's own measures do so; these rows reconcile it with the other
    queries, which keep missing figures apart. One row per request, indicator,
    measure and entity. A distance is NULL when neither side has values.
    """
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    percent = lambda num, den: as_double(
        F.when(den == 0, F.lit(0).cast("decimal(38,1)")).otherwise(round_ratio(num, den, 100, 1)))
    fs, fe = (unscaled(zero(c).cast(VALUE_TYPE)) for c in ("focus_start", "focus_end"))
    ts, te = (unscaled(zero(c).cast("decimal(22,3)")) for c in ("peer_start_total", "peer_end_total"))
    ns, ne = (F.greatest(zero(c), F.lit(1)).cast("decimal(20,0)") for c in ("peer_start_n", "peer_end_n"))
    measure = lambda name, entity, value: F.struct(
        F.lit(name).alias("measure"), entity.alias("entity"), value.cast("double").alias("value"))
    changes = scope.summary().select(*RI, F.inline(F.array(
        measure("focus_change", F.col("focus"), percent(fe - fs, fs)),
        measure("peer_change", F.col("focus"), percent(te * ns - ts * ne, ts * ne)))))
    g = scope.entity_grid(absent=True).select(*GROUP, "focus", "entity", "is_peer", zero("mean_exact").alias("m"),
                                   zero("focus_mean_exact").alias("fm"),
                                   F.coalesce("mean_exact", "focus_mean_exact").isNotNull().alias("known"))
    # The focus's own row also carries its rank, so that one list of peers gives both. Of peers with the same
    # mean one counts, and only that number is kept beside a row, never the list of means.
    same_mean = Window.partitionBy(*GROUP, "m").orderBy(F.desc("is_peer"), "entity")
    smaller = F.col("is_peer") & (F.col("m") < F.col("fm")) & (F.row_number().over(same_mean) == 1)
    g = g.withColumn("smaller", smaller.cast("int")).withColumn(
        "rank", F.sum("smaller").over(Window.partitionBy(*GROUP)) + 1)
    distance = measure("distance", F.col("entity"), F.when(F.col("known"), F.abs(F.col("m") - F.col("fm"))))
    rank = measure("focus_rank", F.col("focus"), F.col("rank"))
    of_peers = g.select(*RI, F.inline(F.array_compact(F.array(
        distance, F.when(F.col("entity") == F.col("focus"), rank)))))
    return changes.unionByName(of_peers)


def request_units(scope: RequestScope) -> DataFrame:
    """The single unit of a request's selected indicators, or NULL when they differ."""
    sel = scope.summary().select("request_id", "indicator").join(
        scope.indicators.select("indicator", "short_unit"), "indicator")
    return sel.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_indicators"),
        selected_value(F.col("short_unit")).cast("string").alias("unit"),
    )
