"""Streams over small tables that change while the stream is stopped."""

import random
from datetime import datetime
from decimal import Decimal

from panelkit.operators.compare import peer_mean
from panelkit.operators.panel import panel
from panelkit.operators.reports import kpi_summary
from panelkit.operators.requests import RequestScope
from panelkit.sources.sinks import wide_header
from panelkit.sources.wide_files import FILE_SCHEMA, LINE_SCHEMA, PERIODS, load_wide_files
from panelkit.streaming import requests as request_stream
from panelkit.streaming import wide_files as file_stream
from tests.small_panel import VALUE_SCHEMA, frames, requests, values_rows


def _notice(file_id, day):
    return file_id, f"f{file_id}", "nrg_ind_ren", datetime(2025, 1, day), datetime(2025, 1, day)


def _lines(file_id, cell, header=None):
    # Made up for the test: one series, the same cell in every period.
    return [(file_id, 0, header or wide_header(PERIODS)),
            (file_id, 1, "\t".join(["A,REN,PC,PL", *[cell] * len(PERIODS)]))]


def test_files_wait_for_their_lines_and_withdrawn_values_leave_the_means(spark, tmp_path):
    _, entities, indicators = frames(spark)
    landing, lines, store, progress = (str(tmp_path / n) for n in ("landing", "lines", "store", "progress"))

    def arrive(notices=(), rows=()):
        if notices:
            spark.createDataFrame(notices, FILE_SCHEMA).write.mode("append").parquet(landing)
        if rows:
            spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(lines)

    def run():
        file_stream.start_wide_file_stream(
            spark, landing, lines, entities, indicators, store, progress, peer_means=True).awaitTermination()
        facts = file_stream.stream_facts(spark, store).where("value is not null")
        return ({(r["value"], r["file_id"]) for r in facts.collect()},
                {r["peer_mean"] for r in file_stream.stream_peer_means(spark, store).collect()})

    arrive([_notice(1, 1)], _lines(1, "5", header="no such header"))
    assert run() == (set(), set())
    arrive([_notice(2, 2)])
    assert run() == (set(), set())
    arrive([_notice(3, 3)], _lines(2, "7"))
    assert run() == ({(Decimal(7), 2)}, {7.0})
    arrive([_notice(4, 4)], _lines(3, ":") + _lines(4, ":"))
    assert run() == (set(), set())


def test_lines_after_the_last_notice_are_loaded_at_the_next_start(spark, tmp_path):
    _, entities, indicators = frames(spark)
    landing, lines, store, progress = (str(tmp_path / n) for n in ("landing", "lines", "store", "progress"))
    start = lambda: file_stream.start_wide_file_stream(
        spark, landing, lines, entities, indicators, store, progress, peer_means=True).awaitTermination()
    spark.createDataFrame([_notice(1, 1)], FILE_SCHEMA).write.parquet(landing)
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(lines)
    start()
    assert file_stream.stream_facts(spark, store).isEmpty()
    spark.createDataFrame(_lines(1, "5"), LINE_SCHEMA).write.mode("append").parquet(lines)
    start()
    assert file_stream.stream_facts(spark, store).where("value = 5").count() == len(PERIODS)


def test_means_follow_revisions_through_passes_that_were_cut_short(spark, tmp_path):
    _, entities, indicators = frames(spark)
    lines, store = str(tmp_path / "lines"), str(tmp_path / "store")
    upsert = file_stream.WideFileUpserter(lines, entities, indicators, store, peer_means=True, slices=3)
    rng = random.Random(5)
    delivered = []

    class Cut(Exception):
        pass

    for number in range(1, 6):
        # Made up: each release gives some members new figures and withdraws others.
        chosen = rng.sample(["PL", "DE", "SE", "MT", "CZ", "EU27_2020"], 4)
        rows = [(number, 0, wide_header(PERIODS))] + [
            (number, i, "\t".join([f"A,REN,PC,{e}", *[rng.choice([":", "1.5", str(number)]) for _ in PERIODS]]))
            for i, e in enumerate(chosen, 1)]
        delivered += rows
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(lines)
        notice = spark.createDataFrame([_notice(number, 9 if number == 3 else number)], FILE_SCHEMA)
        replace, fails = upsert._replace_slices, ["series_lines", "facts", None][number % 3]

        def cut(rows, name):
            if name == fails:
                raise Cut(name)
            replace(rows, name)

        upsert._replace_slices = cut
        try:
            upsert(notice, number)
        except Cut:
            upsert._replace_slices = replace
            upsert(notice, number)
        upsert._replace_slices = replace
    files = spark.createDataFrame([_notice(n, 9 if n == 3 else n) for n in range(1, 6)], FILE_SCHEMA)
    facts = load_wide_files(files, spark.createDataFrame(delivered, LINE_SCHEMA), entities, indicators)
    assert sorted(file_stream.stream_facts(spark, store).collect()) == sorted(facts.collect())
    columns = ["area", "period", "indicator", "peer_mean", "n_observed"]
    expected = peer_mean(facts.drop("flag", "file_id"), entities).select(columns)
    assert sorted(file_stream.stream_peer_means(spark, store).select(columns).collect()) == sorted(expected.collect())


def test_small_deliveries_rewrite_only_their_slices(spark, tmp_path):
    _, entities, indicators = frames(spark)
    lines, store = str(tmp_path / "lines"), tmp_path / "store"
    upsert = file_stream.WideFileUpserter(lines, entities, indicators, str(store), slices=16)
    seen = []
    for number, members in ((1, ["PL", "DE", "SE", "MT", "CZ"]), (2, ["SE"])):
        rows = [(number, 0, wide_header(PERIODS))] + [
            (number, i, "\t".join([f"A,REN,PC,{e}", *["3"] * len(PERIODS)])) for i, e in enumerate(members, 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(lines)
        upsert(spark.createDataFrame([_notice(number, number)], FILE_SCHEMA), number)
        seen.append({str(p) for p in (store / "facts").rglob("part-*.parquet")})
    replaced = seen[0] - seen[1]
    assert len(seen[0]) > 2 and len(replaced) == 1 and len(seen[1]) == len(seen[0])


def test_no_request_gives_no_answers(spark, tmp_path):
    answers = request_stream.stream_answers(spark, str(tmp_path / "none"))
    _, entities, indicators = frames(spark)
    scope = RequestScope(requests(spark, []), panel(frames(spark)[0], indicators), entities, indicators)
    assert answers.collect() == [] and answers.dtypes == kpi_summary(scope).dtypes


def test_requests_are_answered_from_the_current_facts(spark, tmp_path):
    _, entities, indicators = frames(spark)
    landing, facts, answers, progress = (str(tmp_path / n) for n in ("landing", "facts", "answers", "progress"))

    def ask(request_id, focus):
        row = (request_id, focus, 2013, 2024, "REN_SHARE", 3, datetime(2025, 1, request_id))
        requests(spark, [row]).write.mode("append").parquet(landing)
        request_stream.start_request_stream(
            spark, landing, lambda: panel(spark.read.parquet(facts), indicators), entities, indicators,
            answers, progress).awaitTermination()
        return {r["request_id"]: r["focus_value"] for r in request_stream.stream_answers(spark, answers).collect()}

    spark.createDataFrame(values_rows(), VALUE_SCHEMA).write.parquet(facts)
    assert ask(1, "NOBODY") == {}
    before = ask(2, "PL")
    assert list(before) == [2]
    spark.createDataFrame([("PL", 2020, "REN_SHARE", Decimal(90))], VALUE_SCHEMA).write.mode("append").parquet(facts)
    after = ask(3, "PL")
    assert after[2] == before[2] and after[3] > after[2]


def test_a_pass_reads_only_its_own_lines_and_once(spark, tmp_path, monkeypatch):
    _, entities, indicators = frames(spark)
    lines, seen = str(tmp_path / "lines"), []
    spark.createDataFrame(_lines(1, "3") + _lines(2, "4") + _lines(3, "5"), LINE_SCHEMA).write.parquet(lines)

    def watched(step):
        def run(files, rows, *rest):
            seen.append(({r.file_id for r in rows.collect()}, rows.storageLevel.useDisk))
            return step(files, rows, *rest)
        return run

    for name in ("quarantine_wide_lines", "serving_lines"):
        monkeypatch.setattr(file_stream, name, watched(getattr(file_stream, name)))
    upsert = file_stream.WideFileUpserter(lines, entities, indicators, str(tmp_path / "store"))
    upsert(spark.createDataFrame([_notice(1, 1), _notice(3, 3)], FILE_SCHEMA), 0)
    assert seen == [({1, 3}, True)] * 2
