"""Deliveries over time: what was known when, files with years of their own, and guarded loads.

All files are made up for the tests.
"""

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from panelkit.operators.panel import panel
from panelkit.operators.requests import RequestScope, focus_vs_peers, gap_as_requested
from panelkit.plans import jobs
from panelkit.sources import headers, history, wide_files
from panelkit.sources.sinks import wide_header
from panelkit.sources.tables import load_tables
from panelkit.sources.wide_files import FILE_SCHEMA, LINE_SCHEMA, PERIODS
from tests.conftest import data_dir
from tests.small_panel import frames, requests

DAY = lambda n: datetime(2025, 1, n)


def notice(file_id, released, received):
    return file_id, f"f{file_id}", "nrg_ind_ren", DAY(released), DAY(received)


def file_lines(file_id, cells, periods=PERIODS):
    return [(file_id, 0, wide_header(periods))] + [
        (file_id, i, "\t".join([f"A,REN,PC,{e}", *([c] * len(periods) if isinstance(c, str) else c)]))
        for i, (e, c) in enumerate(cells.items(), 1)]


def test_a_late_release_changes_only_what_was_known_after_it(spark):
    _, entities, indicators = frames(spark)
    # File 2 is newer than file 1 but both come after file 3's old figures; file 4 is an old release that comes late.
    files = spark.createDataFrame([notice(1, 5, 10), notice(2, 6, 20), notice(4, 1, 25)], FILE_SCHEMA)
    lines = spark.createDataFrame([*file_lines(1, {"PL": "10", "DE": "20"}), *file_lines(2, {"PL": "16"}),
                                   *file_lines(4, {"PL": "99", "SE": "40"})], LINE_SCHEMA)
    asked = [(i, "PL", 2013, 2024, "REN_SHARE", 3, DAY(day) if day else None) for i, day in enumerate((9, 10, 20, 26, None))]
    scope = RequestScope(requests(spark, asked), None, entities, indicators)
    spans = history.value_history(history.line_history(files, lines, entities, indicators))
    got = {r.request_id: tuple(r)[2:] for r in gap_as_requested(scope, spans).collect()}
    now = (16.0, (16 + 20 + 40) / 3, 16 - (16 + 20 + 40) / 3)
    assert {k: v[:3] for k, v in got.items()} == {
        0: (None, None, None), 1: (10.0, 15.0, -5.0), 2: (16.0, 18.0, -2.0), 3: tuple(got[3][3:])}
    assert all(abs(a - b) < 1e-9 for v in got.values() for a, b in zip(v[3:], now))
    facts = history.fact_history(files, lines, entities, indicators).where("period = 2020").collect()
    assert sorted((r.entity, r.known_from.day, r.known_until and r.known_until.day, int(r.value)) for r in facts) == [
        ("DE", 10, None, 20), ("PL", 10, 20, 10), ("PL", 20, None, 16), ("SE", 25, None, 40)]


def test_history_and_gaps_agree_with_loads_of_the_files_known_then(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    moment = t.report_requests.agg(F.percentile_approx("requested_at", 0.5)).first()[0]
    known = t.stat_files.where(F.col("received_at") <= F.lit(moment))
    load = lambda files: wide_files.load_wide_files(files, t.stat_lines, t.geo_units, t.indicator_specs).drop("file_id")
    spans = history.fact_history(t.stat_files, t.stat_lines, t.geo_units, t.indicator_specs)
    then = spans.where((F.col("known_from") <= F.lit(moment)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(moment))))
    for part, facts in ((then, load(known)), (spans.where("known_until IS NULL"), load(t.stat_files))):
        part = part.select(facts.columns)
        assert part.exceptAll(facts).isEmpty() and facts.exceptAll(part).isEmpty()
    asked = t.report_requests.withColumn("requested_at", F.lit(moment))
    scope = lambda facts: RequestScope(asked, panel(facts, t.indicator_specs), t.geo_units, t.indicator_specs)
    got = gap_as_requested(scope(load(known)), history.value_history(
        history.line_history(t.stat_files, t.stat_lines, t.geo_units, t.indicator_specs)))
    for when, facts in (("then", load(known)), ("now", load(t.stat_files))):
        expected = focus_vs_peers(scope(facts)).where("focus_mean IS NOT NULL OR peer_mean IS NOT NULL")
        part = got.select("request_id", "indicator", *[f"{c}_{when}" for c in ("focus", "peers", "gap")]) \
            .where(f"focus_{when} IS NOT NULL OR peers_{when} IS NOT NULL")
        assert part.exceptAll(expected).isEmpty() and expected.exceptAll(part).isEmpty() and not part.isEmpty()


def test_values_load_under_the_years_of_their_header(spark):
    _, entities, indicators = frames(spark)
    files = spark.createDataFrame([notice(n, n, n) for n in (1, 2, 3, 4)], FILE_SCHEMA)
    lines = spark.createDataFrame([
        *file_lines(1, {"PL": ["1", "2", "3 p"]}, [2022, 2023, 2024]), *file_lines(2, {"PL": ["5", ":"]}, [2025, 2023]),
        *file_lines(3, {"PL": ["8", "8"]}, [2020, 2020]), *file_lines(4, {"DE": ["7"], "SE": ["7", "7"], "MT": ["x"]}, [2021])], LINE_SCHEMA)
    got = {(r.entity, r.period): (r.value, r.flag, r.file_id) for r in headers.load_files_by_header(files, lines, entities, indicators).collect()}
    assert got == {("PL", 2022): (Decimal(1), None, 1), ("PL", 2023): (None, None, 2), ("PL", 2024): (Decimal(3), "p", 1),
                   ("PL", 2025): (Decimal(5), None, 2), ("DE", 2021): (Decimal(7), None, 4), ("MT", 2021): (None, None, 4)}
    problems = {(r.file_id, r.line_no, r.period, r.reason) for r in headers.quarantine_by_header(files, lines).collect()}
    assert problems == {(3, 0, None, "header"), (4, 2, None, "line"), (4, 3, 2021, "cell")}


def test_files_with_the_usual_years_load_as_ever(spark):
    t = load_tables(spark, data_dir("odd"))
    usual = wide_files.accepted_files(t.stat_files, t.stat_lines)
    args = t.stat_lines, t.geo_units, t.indicator_specs
    by_header, plain = headers.load_files_by_header(usual, *args), wide_files.load_wide_files(usual, *args)
    assert by_header.exceptAll(plain).isEmpty() and plain.exceptAll(by_header).isEmpty()


def test_files_with_many_bad_cells_change_no_fact(spark, tmp_path):
    root = data_dir("sf0.001")
    everything = jobs.guarded_load(spark, root, str(tmp_path / "all"), max_bad_share=1)
    facts = jobs.loaded_facts(spark, root)
    stored = spark.read.parquet(os.path.join(tmp_path, "all", "panelkit", "guarded_facts")).select(facts.columns)
    assert stored.exceptAll(facts).isEmpty() and facts.exceptAll(stored).isEmpty()
    assert everything.where("outcome = 'stopped'").isEmpty()
    strict = jobs.guarded_load(spark, root, str(tmp_path / "strict"), max_bad_share=0).collect()
    assert {r.outcome for r in strict} >= {"stopped", "loaded"}
    assert all((r.n_bad > 0) == (r.outcome == "stopped") for r in strict if r.outcome != "rejected")
    assert sum(r.n_facts for r in strict if r.outcome != "loaded") == 0 < sum(r.n_facts for r in strict)
    assert len(strict) == load_tables(spark, root).stat_files.select("file_id").distinct().count()
