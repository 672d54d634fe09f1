"""Operators on a small invented panel, against values worked out by hand."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelkit.operators import compare, panel, ranking, reports, requests, trends
from panelkit.operators.panel import DuplicateKeyError
from panelkit.sources import sinks
from tests.small_panel import frames, requests as request_frame


def _map(df, key_cols, value_col):
    return {tuple(r[k] for k in key_cols) if len(key_cols) > 1 else r[key_cols[0]]:
            (None if r[value_col] is None else float(r[value_col]))
            for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    v, e, i = frames(spark)
    return panel.panel(v, i), e, i


def test_peer_mean_per_year(tables):
    pnl, e, _ = tables
    got = _map(compare.peer_mean(pnl, e), ["indicator", "period"], "peer_mean")
    assert got[("GHG_PC", 2013)] == pytest.approx(10.25)
    assert got[("GHG_PC", 2014)] == pytest.approx(8.375)
    assert got[("GHG_PC", 2024)] == pytest.approx(7.3)
    assert got[("REN_SHARE", 2013)] == pytest.approx(18.5)
    assert got[("REN_SHARE", 2014)] == pytest.approx(20.75)
    assert got[("REN_SHARE", 2024)] == pytest.approx(18.0)


def test_gap_to_peer_mean_and_gaps_sum_to_zero(tables):
    pnl, e, _ = tables
    gaps = compare.gap_to_peer_mean(pnl, e)
    pl = _map(gaps.where("entity = 'PL'"), ["indicator", "period"], "gap")
    assert pl[("GHG_PC", 2013)] == pytest.approx(-0.25)
    assert pl[("GHG_PC", 2014)] == pytest.approx(1.125)
    assert pl[("GHG_PC", 2024)] == pytest.approx(1.7)
    assert pl[("REN_SHARE", 2024)] == pytest.approx(-2.0)
    sums = gaps.groupBy("indicator", "period").agg(F.sum("gap").alias("s")).collect()
    assert all(abs(r["s"]) < 1e-9 for r in sums)
    assert gaps.where("entity = 'EU27_2020'").count() == 0


def test_gap_to_aggregate(tables):
    pnl, e, _ = tables
    got = _map(compare.gap_to_aggregate(pnl, e).where("entity = 'PL'"),
               ["indicator", "period"], "gap")
    assert got == {("GHG_PC", 2013): 1.0, ("GHG_PC", 2014): 1.0, ("GHG_PC", 2024): 2.0}


def test_period_change_crosses_gaps_and_propagates_null(tables):
    pnl, _, _ = tables
    ch = trends.period_change(pnl)
    assert _map(ch.where("entity = 'PL' AND indicator = 'GHG_PC'"), ["period"], "yoy_change") == {
        2013: None, 2014: -0.5, 2024: -0.5}
    assert set(_map(ch.where("entity = 'DE' AND indicator = 'GHG_PC'"), ["period"],
                    "yoy_change").values()) == {None}
    assert _map(ch.where("entity = 'PL' AND indicator = 'REN_SHARE'"), ["period"],
                "yoy_change") == {2013: None, 2014: 2.0, 2024: 4.0}


def test_directional_rank_places_missing_values_as_a_sort_does(tables):
    pnl, e, i = tables
    r = ranking.directional_rank(pnl, e, i)
    def at(ind, period):
        return _map(r.where(f"indicator = '{ind}' AND period = {period}"), ["entity"], "rank")
    assert at("GHG_PC", 2013) == {"MT": 1, "SE": 2, "PL": 3, "DE": 4, "CZ": 5}
    assert at("GHG_PC", 2024) == {"MT": 1, "SE": 2, "PL": 3, "DE": 3, "CZ": 5}
    assert at("REN_SHARE", 2013) == {"SE": 1, "DE": 2, "PL": 3, "MT": 4, "CZ": 5}
    assert at("REN_SHARE", 2024) == {"DE": 1, "PL": 2, "MT": 2, "SE": 4, "CZ": 4}


def test_directional_rank_observed(tables):
    pnl, e, i = tables
    r = ranking.directional_rank(pnl, e, i, observed=True)
    got = _map(r.where("indicator = 'REN_SHARE' AND period = 2024"), ["entity"], "rank")
    assert got == {"DE": 1, "PL": 2, "MT": 2, "SE": None, "CZ": None}


def test_dense_rank_on_2024_only(spark):
    v, e, i = frames(spark)
    pnl = panel.panel(v.where("period = 2024"), i)
    plain = ranking.dense_rank_entities(pnl, e)
    assert _map(plain.where("indicator = 'GHG_PC'"), ["entity"], "dense_rank") == {
        "MT": 1, "SE": 2, "PL": 3, "DE": 3, "CZ": 4}
    assert _map(plain.where("indicator = 'REN_SHARE'"), ["entity"], "dense_rank") == {
        "PL": 1, "MT": 1, "DE": 2, "SE": None, "CZ": None}
    zero = ranking.dense_rank_entities(pnl, e, blank_as_zero=True)
    assert _map(zero.where("indicator = 'REN_SHARE'"), ["entity"], "dense_rank") == {
        "SE": 1, "CZ": 1, "PL": 2, "MT": 2, "DE": 3}


def test_change_over_period_rows(tables):
    pnl, _, _ = tables
    c = trends.change_over_period(pnl)
    got = _map(c, ["entity", "indicator"], "percent_change")
    assert got[("PL", "GHG_PC")] == pytest.approx(-10.0)
    assert got[("DE", "GHG_PC")] == pytest.approx(-25.0)
    assert got[("MT", "GHG_PC")] is None
    assert got[("PL", "REN_SHARE")] == pytest.approx(60.0)
    assert got[("SE", "REN_SHARE")] is None
    assert got[("MT", "REN_SHARE")] is None
    assert got[("CZ", "REN_SHARE")] is None


def test_rebase_index(tables):
    pnl, _, _ = tables
    idx = trends.rebase_index(pnl)
    assert _map(idx.where("entity = 'PL' AND indicator = 'GHG_PC'"), ["period"],
                "trend_index") == {2013: 100.0, 2014: 95.0, 2024: 90.0}
    assert _map(idx.where("entity = 'DE' AND indicator = 'GHG_PC'"), ["period"],
                "trend_index") == {2013: 100.0, 2014: None, 2024: 75.0}
    assert _map(idx.where("entity = 'PL' AND indicator = 'REN_SHARE'"), ["period"],
                "trend_index") == {2013: 100.0, 2014: 120.0, 2024: 160.0}
    dropped = {(r["entity"], r["indicator"]) for r in idx.select("entity", "indicator").collect()}
    assert ("MT", "GHG_PC") not in dropped and ("MT", "REN_SHARE") not in dropped
    assert ("CZ", "REN_SHARE") not in dropped


def test_cagr(tables):
    pnl, _, _ = tables
    got = _map(trends.cagr(pnl), ["entity", "indicator"], "cagr_percent")
    expected = {("PL", "GHG_PC"): -0.95, ("DE", "GHG_PC"): -2.58, ("SE", "GHG_PC"): -3.62,
                ("MT", "GHG_PC"): -6.70, ("CZ", "GHG_PC"): -1.51,
                ("EU27_2020", "GHG_PC"): -2.26, ("PL", "REN_SHARE"): 4.37,
                ("DE", "REN_SHARE"): 4.19, ("SE", "REN_SHARE"): 4.00}
    assert got == pytest.approx(expected)


def test_cagr_edge_cases(spark):
    rows = [("A", 2013, "GHG_PC", 5), ("A", 2020, "GHG_PC", 0),        # end 0: -100
            ("B", 2013, "GHG_PC", 5), ("B", 2020, "GHG_PC", -2),       # negative end: NULL
            ("C", 2013, "GHG_PC", -5), ("C", 2020, "GHG_PC", 2),       # negative start: dropped
            ("D", 2013, "GHG_PC", 4)]                                  # one row: dropped
    v, e, i = frames(spark, values=[(a, b, c, Decimal(d)) for a, b, c, d in rows])
    got = _map(trends.cagr(panel.panel(v, i)), ["entity"], "cagr_percent")
    assert got == {"A": -100.0, "B": None}


def test_conflicting_and_repeated_copies(spark):
    rows = [("PL", 2013, "GHG_PC", Decimal("1.000")), ("PL", 2013, "GHG_PC", Decimal("1.000")),
            ("DE", 2013, "GHG_PC", Decimal("1.000")), ("DE", 2013, "GHG_PC", Decimal("2.000")),
            ("SE", 2013, "GHG_PC", Decimal("3.000")), ("SE", 2013, "GHG_PC", None),
            ("XX", 2013, "GHG_PC", Decimal("3.000")), (None, 2013, "GHG_PC", Decimal("3.000")),
            ("PL", 2013, "OLD_OLD", Decimal("3.000"))]
    v, e, i = frames(spark, values=rows)
    got = _map(panel.panel(v, i, e), ["entity"], "value")
    assert got == {"PL": 1.0, "DE": None, "SE": None}
    problems = {(r["entity"], r["indicator"], r["problem"], r["n_rows"])
                for r in panel.validate_facts(v, e, i).collect()}
    assert problems == {("PL", "GHG_PC", "repeated_row", 2), ("DE", "GHG_PC", "conflict", 2),
                        ("SE", "GHG_PC", "conflict", 2), ("XX", "GHG_PC", "unknown_entity", 1),
                        (None, "GHG_PC", "null_key", 1), ("PL", "OLD_OLD", "unknown_indicator", 1)}


def test_dimensions_fail_on_repeated_codes(spark):
    v, e, i = frames(spark)
    with pytest.raises(DuplicateKeyError):
        panel.entity_dimension(e.unionByName(e.limit(1)))
    with pytest.raises(DuplicateKeyError):
        panel.indicator_dimension(i.unionByName(i.limit(1)))
    dim = {r["indicator"]: r for r in panel.indicator_dimension(i).collect()}
    assert dim["GHG_PC"]["label"] == "GHG per capita"
    assert dim["REN_SHARE"]["label"] == "Share of renewable energy"
    assert dim["GHG_PC"]["direction_text"] == "lower value = better"


def test_requests_over_the_small_panel(spark):
    v, e, i = frames(spark)
    pnl = panel.panel(v, i)
    reqs = request_frame(spark, [
        (1, "PL", 2013, 2024, None, 3, None),
        (2, "PL", 2024, 2024, None, 3, None),
        (3, "PL", 2024, 2013, None, 3, None),      # window out of order: not answered
        (4, "XX", None, None, None, None, None),   # unknown focus: not answered
    ])
    scope = requests.RequestScope(reqs, pnl, e, i)
    change = {(r["request_id"], r["indicator"]): (r["focus_change"], r["peer_change"])
              for r in requests.endpoint_change(scope).collect()}
    assert change[(1, "GHG_PC")] == pytest.approx((-10.0, -28.8))
    assert change[(1, "REN_SHARE")] == pytest.approx((60.0, -2.7))
    assert {k[0] for k in change} == {1, 2}
    dist = _map(requests.distance_to_focus(scope).where("request_id = 2"),
                ["indicator", "entity"], "distance")
    assert dist[("GHG_PC", "PL")] == 0 and dist[("GHG_PC", "DE")] == 0
    assert dist[("GHG_PC", "CZ")] == 2 and dist[("GHG_PC", "SE")] == 5
    assert dist[("GHG_PC", "MT")] == 5.5
    assert dist[("REN_SHARE", "MT")] == 0 and dist[("REN_SHARE", "DE")] == 6
    assert dist[("REN_SHARE", "SE")] is None
    near = requests.nearest_peers(scope).where("request_id = 2").orderBy("indicator", "position")
    names = {}
    for r in near.collect():
        names.setdefault(r["indicator"], []).append(r["entity"])
    assert names == {"GHG_PC": ["DE", "CZ", "SE"], "REN_SHARE": ["MT", "DE"]}
    pooled = _map(requests.focus_vs_peers(scope).where("request_id = 1"), ["indicator"],
                  "peer_mean")
    assert pooled["GHG_PC"] == pytest.approx(111 / 13)
    assert pooled["REN_SHARE"] == pytest.approx(211 / 11)
    ranks = {r["indicator"]: (r["rank"], r["n_ranked"], r["rank_text"], r["band"])
             for r in reports.rank_summary(scope).where("request_id = 2").collect()}
    assert ranks["GHG_PC"] == (3, 5, "3rd of 5", "good")
    assert ranks["REN_SHARE"] == (1, 3, "1st of 3", "bad")


def test_gap_text_and_kpi_status(spark):
    v, e, i = frames(spark)
    scope = requests.RequestScope(request_frame(spark, [(2, "PL", 2024, 2024, None, 3, None)]),
                                  panel.panel(v, i), e, i)
    labels = {r["indicator"]: (r["gap_text"], r["gap_class"])
              for r in reports.gap_labels(scope).collect()}
    assert labels == {"GHG_PC": ("+1.70 t/cap", "above"), "REN_SHARE": ("-2.00 p.p.", "below")}
    kpi = {r["indicator"]: r for r in reports.kpi_summary(scope).collect()}
    assert kpi["GHG_PC"]["gap_status"] == "bad" and kpi["GHG_PC"]["gap_arrow"] == "↑"
    assert kpi["REN_SHARE"]["gap_status"] == "bad"


def test_ordinals(spark):
    from panelkit.functions.columns import ordinal
    ns = [1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 101, 111, 112, 113, 121]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in ns], "n int").select(
        ordinal(F.col("n"))).collect()]
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "22nd", "23rd",
                   "101st", "111th", "112th", "113th", "121st"]


def test_exact_half_away_rounding(spark):
    from panelkit.functions.columns import round_ratio
    rows = [(1, 8, 1), (-1, 8, 1), (1005, 1000, 2), (2, 3, 2), (-2, 3, 2), (5, 0, 2)]
    df = spark.createDataFrame(rows, "n long, d long, k int")
    got = [r[0] for r in df.select(round_ratio(F.col("n").cast("decimal(38,0)"),
                                               F.col("d").cast("decimal(38,0)"), 100, 2)
                                   .cast("double")).collect()]
    assert got[:5] == [12.5, -12.5, 100.5, 66.67, -66.67] and got[5] is None
    assert not any(isinstance(x, float) and math.isnan(x) for x in got if x is not None)


def test_progress_against_peers_needs_both_ends_and_takes_negative_starts(spark):
    v, e, i = frames(spark)
    rows = [(1, "PL", 2013, 2024, None, None, None), (2, "MT", 2013, 2024, "GHG_PC", None, None),
            (3, "SE", 2013, 2024, "REN_SHARE", None, None)]
    scope = requests.RequestScope(request_frame(spark, rows), panel.panel(v, i), e, i)
    got = {(r.request_id, r.indicator): r.progress for r in reports.trend_insights(scope).collect()}
    assert got == {(1, "GHG_PC"): "slower", (1, "REN_SHARE"): "faster", (2, "GHG_PC"): None, (3, "REN_SHARE"): None}
    below_zero = [("PL", 2013, "REN_SHARE", Decimal(-10)), ("PL", 2024, "REN_SHARE", Decimal(-4)),
                  ("DE", 2013, "REN_SHARE", Decimal(10)), ("DE", 2024, "REN_SHARE", Decimal(11))]
    v, e, i = frames(spark, values=below_zero)
    scope = requests.RequestScope(request_frame(spark, [rows[0]]), panel.panel(v, i), e, i)
    got = {r.indicator: r.progress for r in reports.trend_insights(scope).collect()}
    assert got["REN_SHARE"] == "faster"


def test_an_empty_fact_table_can_be_stored(spark, tmp_path):
    v, _, _ = frames(spark, values=[])
    assert sinks.write_facts(v, str(tmp_path / "facts")).count() == 0
