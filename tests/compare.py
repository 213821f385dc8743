"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from lakeshore.sources.tables import RAW_TABLES, table_path


def run_reference(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6g}") for v in row)


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    """Same column names and the same multiset of rows (doubles to 1e-9)."""
    cols, expected = run_reference(folder, sql)
    assert spark_df.columns == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_equal(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
