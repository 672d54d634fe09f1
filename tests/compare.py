"""Row-by-row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("geo_units", "indicator_specs", "caption_rules", "stat_files", "stat_lines",
          "indicator_values", "report_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((v is None, round(v, 6)))
        else:
            out.append((v is None, "" if v is None else str(v)))
    return tuple(out)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False)]


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} != {list(expected.columns)}")
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = []
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, actual.columns):
            if ca is None or ce is None:
                same = ca is None and ce is None
            elif isinstance(ca, float) or isinstance(ce, float):
                same = math.isclose(float(ca), float(ce), rel_tol=rel, abs_tol=abs_tol)
            else:
                same = ca == ce
            if not same:
                bad.append((name, ra, re_))
                break
        if len(bad) >= 5:
            break
    assert not bad, "rows differ:\n" + "\n".join(f"{n}: {x}\n   vs {y}" for n, x, y in bad)
