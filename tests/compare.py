"""Comparing a Spark result with the rows of a DuckDB query."""

from __future__ import annotations

import math
import datetime as dt

import duckdb

TABLES = ["impressions", "users", "campaigns", "answers", "forecasts", "model_scores", "campaign_plans"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, round(float(v), 6)))
        elif isinstance(v, dt.datetime):
            out.append((3, v.isoformat()))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_df, root: str, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark DataFrame and the SQL result (empty when equal)."""
    cols, expected = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        problems.append(f"columns differ: spark {got_cols} vs sql {cols}")
        common = [c for c in got_cols if c in cols]
        idx = [cols.index(c) for c in common]
        expected = [tuple(r[i] for i in idx) for r in expected]
        got = [tuple(r[c] for c in common) for r in spark_df.collect()]
    else:
        got = [tuple(r) for r in spark_df.collect()]
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(x, y, rel) for x, y in zip(g, e)):
            problems.append(f"row differs: spark {g} vs sql {e}")
            if len(problems) > 5:
                break
    return problems
