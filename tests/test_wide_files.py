"""The wide-file rules on small invented files, and the export/load round trip."""

import datetime
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from panelkit.operators import panel
from panelkit.sources import sinks, wide_files
from tests.small_panel import frames

HEADER = "freq,src,unit,geo\\period\t" + "\t".join(str(p) for p in range(2013, 2025))
T0 = datetime.datetime(2025, 1, 1)


def _files(spark, rows):
    return spark.createDataFrame(rows, wide_files.FILE_SCHEMA)


def _lines(spark, rows):
    return spark.createDataFrame(rows, wide_files.LINE_SCHEMA)


def _line(key, cells):
    return key + "\t" + "\t".join(cells)


def test_cell_rule(spark):
    cells = ["10.5 ", "10.5 \r", ":", ": ", ": c", "1.2345", "-1.2345", "7.4 p", "",
             "1000000000", "999999999.9994", "n.a.", "12,5", "#REF", "–", ".5", "3 p q"]
    df = spark.createDataFrame([(c,) for c in cells], "c string").select(
        "c", wide_files.parse_cell(F.col("c")).alias("p"))
    got = {r["c"]: (r["p"]["value"], r["p"]["flag"], r["p"]["status"]) for r in df.collect()}
    assert got["10.5 "] == (Decimal("10.500"), None, "ok")
    assert got["10.5 \r"] == (Decimal("10.500"), None, "ok")
    assert got[":"] == (None, None, "missing")
    assert got[": "] == (None, None, "missing")
    assert got[": c"] == (None, "c", "missing")
    assert got["1.2345"] == (Decimal("1.235"), None, "ok")
    assert got["-1.2345"] == (Decimal("-1.235"), None, "ok")
    assert got["7.4 p"] == (Decimal("7.400"), "p", "ok")
    assert got[""] == (None, None, "missing")
    assert got["999999999.9994"] == (Decimal("999999999.999"), None, "ok")
    for bad in ("1000000000", "n.a.", "12,5", "#REF", "–", ".5", "3 p q"):
        assert got[bad] == (None, None, "bad"), bad


def _delivery(spark):
    """Two releases of one dataset, a resend, a file with a wrong header; made up for the test."""
    files = _files(spark, [
        (1, "a_1.tsv", "sdg_13_10", T0, T0 + datetime.timedelta(hours=1)),
        (2, "a_2.tsv", "sdg_13_10", T0 + datetime.timedelta(days=30),
         T0 + datetime.timedelta(days=30, hours=1)),
        (2, "a_2.tsv", "sdg_13_10", T0 + datetime.timedelta(days=30),
         T0 + datetime.timedelta(days=30, hours=1)),
        (3, "a_1b.tsv", "sdg_13_10", T0, T0 + datetime.timedelta(days=31)),
        (4, "a_bad.tsv", "sdg_13_10", T0 + datetime.timedelta(days=40),
         T0 + datetime.timedelta(days=41)),
    ])
    twelve = [":"] * 12
    old_pl = ["10", "9.5 p"] + [":"] * 9 + ["9"]
    new_pl = ["10", "9.4"] + [":"] * 9 + ["8.9 e"]
    lines = _lines(spark, [
        (1, 0, HEADER + "\r"),
        (1, 1, _line("A,TOTX4_MEMO,T_HAB,PL", old_pl) + "\r"),
        (1, 2, _line("A,TOTX4_MEMO,T_HAB,DE", ["12"] + twelve[1:]) + "\r"),
        (1, 3, _line("A,TOTX4_MEMO,T_HAB,NO", twelve)),
        (1, 4, ""),
        (1, 5, "# a note line"),
        (1, 6, _line("A,TOTX4_MEMO,T_HAB,SE", ["6", "n.a."] + twelve[2:])),
        (1, 7, "A,B\t1"),
        (2, 0, HEADER),
        (2, 1, _line("A,TOTX4_MEMO,T_HAB,PL", new_pl)),
        (2, 2, _line("A,TOTX4_MEMO,OTHER,PL", twelve)),
        (3, 0, HEADER),
        (3, 1, _line("A,TOTX4_MEMO,T_HAB,PL", old_pl)),
        (3, 2, _line("A,TOTX4_MEMO,T_HAB,CZ", ["13"] + twelve[1:])),
        (4, 0, HEADER.replace("2013\t", "") + "\t2025"),
        (4, 1, _line("A,TOTX4_MEMO,T_HAB,PL", ["1"] * 12)),
    ])
    return files, lines


def test_load_newest_release_wins(spark):
    files, lines = _delivery(spark)
    _, e, i = frames(spark)
    loaded = wide_files.load_wide_files(files, lines, e, i)
    got = {(r["entity"], r["period"]): (r["value"], r["flag"], r["file_id"])
           for r in loaded.collect()}
    assert got[("PL", 2014)] == (Decimal("9.400"), None, 2)
    assert got[("PL", 2024)] == (Decimal("8.900"), "e", 2)
    assert got[("PL", 2015)] == (None, None, 2)
    assert got[("DE", 2013)] == (Decimal("12.000"), None, 1)
    assert got[("CZ", 2013)] == (Decimal("13.000"), None, 3)
    assert got[("SE", 2014)] == (None, None, 1)
    assert {k[0] for k in got} == {"PL", "DE", "CZ", "SE"}
    assert loaded.count() == 4 * 12


def test_quarantine_reasons(spark):
    files, lines = _delivery(spark)
    q = {(r["file_id"], r["line_no"], r["period"], r["reason"], r["raw"])
         for r in wide_files.quarantine_wide_lines(files, lines).collect()}
    assert (4, 0, None, "header", HEADER.replace("2013\t", "") + "\t2025") in q
    assert (1, 7, None, "line", "A,B\t1") in q
    assert (1, 6, 2014, "cell", "n.a.") in q
    assert len(q) == 3


def test_late_files_and_revisions(spark):
    files, lines = _delivery(spark)
    late = {r["file_id"]: r["newer_file_id"] for r in wide_files.late_files(files).collect()}
    assert late == {3: 2}
    _, e, i = frames(spark)
    rev = {(r["entity"], r["period"], r["prev_file_id"], r["file_id"])
           for r in wide_files.release_revisions(files, lines, e, i).collect()}
    assert rev == {("PL", 2014, 3, 2), ("PL", 2024, 3, 2)}


def test_export_then_load_round_trip(spark):
    v, e, i = frames(spark)
    facts = sinks.clean_facts(v, e, i)
    out = os.path.join(tempfile.mkdtemp(prefix="panelkit-export-"), "wide")
    lines = sinks.wide_lines(facts, i, wide_files.PERIODS)
    sinks.write_wide_files(lines, out, wide_files.PERIODS)
    written = sorted(os.listdir(out))
    assert written[:2] == ["dataset=nrg_ind_ren", "dataset=sdg_13_10"]
    files, raw = wide_files.read_wide_files(spark, out)
    loaded = wide_files.load_wide_files(files, raw, e, i)
    exported = {(r["entity"], r["period"], r["indicator"]): r["value"]
                for r in facts.where("period BETWEEN 2013 AND 2024").collect()}
    back = {(r["entity"], r["period"], r["indicator"]): r["value"] for r in loaded.collect()}
    for key, value in exported.items():
        assert back[key] == value, key
    extra = {k: v for k, v in back.items() if k not in exported}
    assert extra and all(v is None for v in extra.values())
    series = {(k[0], k[2]) for k in exported}
    assert {(k[0], k[2]) for k in back} == series


def test_write_facts_replaces_only_given_indicators(spark):
    v, e, i = frames(spark)
    facts = sinks.clean_facts(v, e, i)
    path = os.path.join(tempfile.mkdtemp(prefix="panelkit-facts-"), "facts")
    first = sinks.write_facts(facts, path)
    assert first.count() == facts.count()
    changed = facts.where("indicator = 'GHG_PC'").withColumn(
        "value", F.col("value") + F.lit(1)).withColumn("value", F.col("value").cast("decimal(12,3)"))
    sinks.write_facts(changed, path)
    again = panel.panel(first.sparkSession.read.parquet(path), i)
    by_ind = {r["indicator"]: r["n"] for r in again.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert by_ind == {r["indicator"]: r["n"] for r in facts.groupBy("indicator").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    pl = again.where("entity = 'PL' AND period = 2013").collect()
    assert {r["indicator"]: r["value"] for r in pl} == {
        "GHG_PC": Decimal("11.000"), "REN_SHARE": Decimal("10.000")}
    sinks.write_facts(changed, path)
    assert spark.read.parquet(path).count() == facts.count()


def test_lines_of_files_read_in_splits_keep_their_numbers(spark, tmp_path):
    texts = {"long": [f"line {n}" for n in range(400)], "short": ["a\r", "", "b"], "empty": []}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{x}\n" for x in lines), newline="")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = wide_files.read_lines(spark, str(tmp_path)).select(
            wide_files.file_name(F.col("path")).alias("name"), "line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(map(tuple, rows)) == sorted((k, n, x) for k, v in texts.items() for n, x in enumerate(v))
