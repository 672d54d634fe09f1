"""How often rows are dealt out anew, and results when no table is small enough to broadcast."""

import pytest

from panelkit.operators import compare, panel, reports, requests
from panelkit.plans import jobs
from panelkit.sources import sinks
from tests import small_panel
from tests.conftest import data_dir


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def scope_of(spark):
    """Made-up requests of a member and of an aggregate, for one indicator and for all."""
    v, e, i = small_panel.frames(spark)
    rows = [(1, "PL", 2013, 2024, None, 2, None), (2, "EU27_2020", 2014, 2024, "GHG_PC", None, None)]
    return requests.RequestScope(small_panel.requests(spark, rows), panel.panel(v, i), e, i)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("card", ["trend_insights", "dashboard_parity_figures"])
def test_cards_when_only_the_dimensions_are_broadcast(spark, no_broadcasts, card):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert getattr(jobs, card)(spark, data_dir("sf0.01")).select("request_id").distinct().count() > 0


@pytest.mark.parametrize("card", [
    requests.distance_to_focus, requests.focus_rank, requests.nearest_peers, requests.request_ranking_chart,
    reports.rank_summary, reports.ranking_insights])
def test_peers_of_a_request_stay_where_their_area_is(spark, no_broadcasts, card):
    assert "hashpartitioning(request_id" not in plan_of(card(scope_of(spark)))


def test_gaps_deal_out_facts_by_entity_and_by_cross_section_only(spark, no_broadcasts):
    v, e, i = small_panel.frames(spark)
    assert plan_of(compare.gap_to_peer_mean(panel.panel(v, i), e)).count("Exchange hashpartitioning(") <= 5


def test_a_large_indicator_is_written_by_several_tasks(spark, tmp_path):
    # Made-up facts of one indicator.
    facts = spark.range(200000).selectExpr("concat('E', id) AS entity", "2020 AS period", "'GHG_PC' AS indicator",
                                           "cast(id % 9973 AS decimal(12,3)) AS value")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        assert sinks.write_facts(facts, str(tmp_path / "facts"), replace_all=True).count() == 200000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(list(tmp_path.glob("facts/indicator=GHG_PC/*.parquet"))) > 1
