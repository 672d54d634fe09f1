"""Laws the analyses must satisfy, checked on the stored tables and small frames."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from panelkit.functions.columns import selected_value
from panelkit.operators import compare, panel, trends
from panelkit.plans import jobs
from panelkit.sources import sinks
from tests.conftest import data_dir
from tests.small_panel import frames


def _folder(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


def test_merging_the_same_load_twice_changes_nothing(spark):
    v, e, i = frames(spark)
    old = sinks.clean_facts(v, e, i)
    new = old.where("indicator = 'GHG_PC'").withColumn(
        "value", (F.col("value") * 2).cast("decimal(12,3)"))
    once = sinks.merge_facts(old, new)
    twice = sinks.merge_facts(once.drop("source"), new)
    cols = ["entity", "period", "indicator", "value"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0
    assert once.count() == old.count()
    assert {r["source"] for r in once.where("indicator = 'GHG_PC'").collect()} == {"file"}


def test_indices_are_100_at_the_base(spark):
    root = _folder("sf0.001")
    t = jobs.load_tables(spark, root)
    pnl = jobs._panel(t)
    base = trends.rebase_index(pnl).where("period = 2013 AND value IS NOT NULL")
    assert base.count() > 0 and base.where("trend_index <> 100").count() == 0
    peer = compare.peer_mean_index(pnl, t.geo_units).where("period = 2013")
    assert peer.count() > 0 and peer.where("peer_index <> 100").count() == 0


def test_changes_telescope_on_complete_series(spark):
    root = _folder("sf0.001")
    pnl = jobs._panel(jobs.load_tables(spark, root))
    complete = pnl.groupBy("entity", "indicator").agg(
        (F.count("value") == F.count(F.lit(1))).alias("ok")).where("ok")
    ch = trends.period_change(pnl).join(complete, ["entity", "indicator"], "left_semi")
    sums = ch.groupBy("entity", "indicator").agg(F.sum("yoy_change").alias("s"))
    ends = trends.change_over_period(pnl).select("entity", "indicator", "absolute_change")
    bad = sums.join(ends, ["entity", "indicator"]).where(
        F.coalesce(F.col("s"), F.lit(0)) != F.col("absolute_change"))
    assert sums.count() > 0 and bad.count() == 0


def test_selected_value_and_combined_indicators(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None),
                                (4, "a"), (4, None)], "g int, u string")
    got = {r["g"]: r["u"] for r in df.groupBy("g").agg(
        selected_value(F.col("u"), "mixed").alias("u")).collect()}
    assert got == {1: "a", 2: "mixed", 3: None, 4: "mixed"}
    v, e, i = frames(spark)
    pnl = panel.panel(v, i)
    parts = [pnl.where(F.col("indicator") == c) for c in ("GHG_PC", "REN_SHARE")]
    combined = sinks.combine_indicators(*parts)
    assert combined.exceptAll(pnl).count() == 0 and pnl.exceptAll(combined).count() == 0
    assert Decimal("10.000") in {r["value"] for r in combined.collect()}
