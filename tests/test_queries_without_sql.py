"""Queries whose result has no SQL restatement, checked against brute force or by property."""

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelkit.operators import panel, prefix, ranking
from panelkit.plans import jobs, views
from panelkit.sources import wide_files
from tests.conftest import data_dir
from tests.small_panel import frames


def _folder(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


def test_approx_rank_percentile_within_one_point(spark):
    root = _folder("sf0.01")
    t = jobs.load_tables(spark, root)
    pnl = jobs._panel(t)
    approx = ranking.approx_rank_percentile(pnl, t.geo_units, t.indicator_specs)
    exact = ranking.directional_rank(pnl, t.geo_units, t.indicator_specs, observed=True).where(
        F.col("rank").isNotNull())
    n = exact.groupBy("area", "period", "indicator").agg(F.count(F.lit(1)).alias("n"))
    exact = exact.join(n, ["area", "period", "indicator"]).select(
        "entity", "period", "indicator",
        (F.lit(100.0) * (F.col("rank") - 1) / F.col("n")).alias("exact"))
    both = approx.join(exact, ["entity", "period", "indicator"], "full")
    stats = both.agg(F.count(F.lit(1)).alias("rows"),
                     F.count("percentile").alias("a"), F.count("exact").alias("e"),
                     F.max(F.abs(F.col("percentile") - F.col("exact"))).alias("err")).first()
    assert stats["rows"] == stats["a"] == stats["e"] > 0
    assert stats["err"] <= 1.0


def test_approx_reporting_counts_within_two_percent(spark):
    root = _folder("sf0.01")
    pnl = jobs._panel(jobs.load_tables(spark, root))
    approx = ranking.approx_reporting_counts(pnl)
    exact = pnl.where(F.col("value").isNotNull()).groupBy("indicator", "period").agg(
        F.count_distinct("entity").alias("exact"))
    both = approx.join(exact, ["indicator", "period"], "full")
    rows = both.collect()
    assert rows and all(r["n_entities"] is not None and r["exact"] is not None for r in rows)
    assert max(abs(r["n_entities"] - r["exact"]) / r["exact"] for r in rows) <= 0.02


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cluster_profiles_cover_every_member_once(spark, scale):
    root = _folder(scale)
    found = jobs.peer_cluster_profiles(spark, root).toPandas()
    members = panel.members(jobs.load_tables(spark, root).geo_units)
    means = jobs.entity_mean(spark, root).join(members, "entity").where("mean_value IS NOT NULL").toPandas()
    for indicator, rows in found.groupby("indicator"):
        values = means[means.indicator == indicator].mean_value
        assert rows.n_members.sum() == len(values)
        assert abs((rows.n_members * rows.mean_score).sum()) < 1e-6
        squares = (rows.n_members * (rows.mean_score ** 2 + rows.score_spread ** 2)).sum()
        assert abs(squares - (len(values) if values.nunique() > 1 else 0)) < 1e-6
    assert set(found.indicator) == set(means.indicator)
    assert not found.duplicated(["cluster", "indicator"]).any()


def test_register_views_replaces_and_serves_rows(spark):
    root = _folder("sf0.001")
    first = {r["view_name"]: r["query_name"] for r in views.register_views_job(spark, root).collect()}
    views.register_views_job(spark, root)
    assert len(first) == 7
    for view, query in first.items():
        via_sql = spark.sql(f"SELECT * FROM {view}")
        direct = getattr(jobs, query)(spark, root)
        assert via_sql.columns == direct.columns
        assert via_sql.exceptAll(direct).count() == 0 and direct.exceptAll(via_sql).count() == 0


def test_refreshed_views_serve_appended_facts(spark, tmp_path):
    from tests.small_panel import VALUE_SCHEMA, frames
    values, entities, indicators = frames(spark)
    stored = str(tmp_path / "facts")
    values.write.parquet(stored)
    views.register_views(spark, spark.read.parquet(stored), entities, indicators)
    before = {v: spark.table(v).count() for v in ("v_flat", "v_rankings", "v_yoy_change")}
    spark.createDataFrame([("PL", 2020, "GHG_PC", None)], VALUE_SCHEMA).write.mode("append").parquet(stored)
    views.refresh_views(spark)
    assert {v: spark.table(v).count() for v in before} == {v: n + 1 for v, n in before.items()}


def test_views_show_appended_facts_by_themselves(spark, tmp_path):
    from tests.small_panel import VALUE_SCHEMA, frames
    stored = {name: str(tmp_path / name) for name in ("facts", "entities", "indicators")}
    for frame, path in zip(frames(spark), stored.values()):
        frame.write.parquet(path)
    views.register_views(spark, *map(views.stored_table, stored.values()))
    names = [v for v, _ in views.STANDARD_VIEWS if v not in ("v_change_over_period", "v_cagr")]
    before = {v: spark.table(v).count() for v in names}
    spark.createDataFrame([("PL", 2020, "GHG_PC", 3)], "entity string, period int, indicator string, value int") \
        .selectExpr("entity", "period", "indicator", "CAST(value AS DECIMAL(12,3)) value").write.mode("append").parquet(stored["facts"])
    assert {v: spark.table(v).count() for v in names} == {v: n + 1 for v, n in before.items()}
    mean = spark.table("v_focus_vs_peers").where("period = 2020").first()
    assert (mean.entity, mean.peer_mean, mean.gap) == ("PL", 3.0, 0.0)
    spark.createDataFrame([("PL", 2025, "GHG_PC", None)], VALUE_SCHEMA).write.mode("append").parquet(stored["facts"])
    assert spark.table("v_change_over_period").where("entity = 'PL' AND indicator = 'GHG_PC'").first().last_period == 2025


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_view_text_gives_the_same_rows_and_types_as_its_query(spark, scale):
    root = _folder(scale)
    for view, query in ((r.view_name, r.query_name) for r in views.register_views_job(spark, root).collect()):
        via_sql, direct = spark.table(view), getattr(jobs, query)(spark, root)
        assert via_sql.dtypes == direct.dtypes
        assert via_sql.exceptAll(direct).isEmpty() and direct.exceptAll(via_sql).isEmpty(), view


BATCH_JOBS = ["gap_to_peer_mean", "directional_rank", "dense_rank_entities", "cagr",
              "rebase_index", "kpi_summary", "nearest_peers_all", "area_rankings",
              "load_wide_files", "late_files", "approx_rank_percentile"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_stay_in_the_jvm_and_never_pair_rows(spark, name):
    root = _folder("sf0.001")
    df = getattr(jobs, name)(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_parquet_scans_prune_columns(spark):
    root = _folder("sf0.001")
    df = jobs.gap_to_peer_mean(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<entity:string,is_member:boolean,is_aggregate:boolean,area:string>" \
        in plan
    assert "entity_name" not in plan


@pytest.mark.parametrize("name", ["leaderboard", "top_improvers"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    root = _folder("sf0.001")
    plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_late_files_match_a_plain_window(spark):
    files = spark.range(200_000).select(
        F.col("id").alias("file_id"), F.concat(F.lit("f"), "id").alias("file_name"),
        F.concat(F.lit("d"), F.col("id") % 3).alias("dataset"),
        F.timestamp_seconds(1_700_000_000 + F.pmod(F.xxhash64("id"), F.lit(9_000_000))).alias("released_at"),
        F.timestamp_seconds(1_700_000_000 + F.pmod(F.xxhash64("id", F.lit(1)), F.lit(9_000_000))).alias("received_at"))
    before = Window.partitionBy("dataset").orderBy(F.unix_micros("received_at")).rangeBetween(
        Window.unboundedPreceding, -1)
    rank = F.struct("released_at", "file_id")
    expected = files.withColumn("newest", F.max(rank).over(before)).where(F.col("newest") > rank) \
        .select("file_id", F.col("newest.file_id").alias("newer_file_id"))
    got = wide_files.late_files(files).select("file_id", "newer_file_id")
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_range_ranks_match_a_plain_window(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 2).alias("g"), ((F.pmod(F.xxhash64("id"), F.lit(9_000)) - 4_000) / 8).cast("decimal(12,3)").alias("k"))
    for dense in (False, True):
        window = prefix.rank_in_groups(rows, ["g"], "k", dense=dense)
        by_range = prefix.competition_rank(rows, ["g"], "k", dense=dense).select(*window.columns)
        assert by_range.exceptAll(window).isEmpty() and by_range.count() == 20_000


def test_members_are_dealt_out_to_their_rows(spark):
    v, e, i = frames(spark)
    plan = panel.member_rows(panel.panel(v, i), e)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "BroadcastHashJoin [entity" not in plan


def test_panel_keeps_the_sessions_partitions(spark):
    v, _, i = frames(spark)
    assert panel.panel(v, i).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
