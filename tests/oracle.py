"""Compare a Spark result with DuckDB reference SQL over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["job_specs", "input_files", "text_lines", "kv_records", "job_runs", "task_counters", "text_blocks", "pair_files"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") if v != 0 else 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=12, sort_lists=()):
    names = df.columns
    out = []
    for r in df.collect():
        vals = []
        for n, v in zip(names, r):
            if n in sort_lists and v is not None:
                v = sorted(v, key=lambda x: (x is None, x))
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return names, out


def rows_of_sql(con, sql, digits=12, sort_lists=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        vals = []
        for n, v in zip(names, r):
            if n in sort_lists and v is not None:
                v = sorted(v, key=lambda x: (x is None, x))
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return names, out


def _coarse(row):
    return tuple(_norm(v, 4) if isinstance(v, float) else v for v in row)


def _close(a, b, rel=1e-7):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _tolerant_equal(srows, drows) -> bool:
    """Rows equal up to a relative float tolerance (floats rounded to 4 digits pair them up)."""
    if len(srows) != len(drows):
        return False
    key = lambda r: tuple((v is None, str(type(v)), v) for v in _coarse(r))
    try:
        s2, d2 = sorted(srows, key=key), sorted(drows, key=key)
    except TypeError:
        return False
    return all(_close(a, b) for a, b in zip(s2, d2))


def assert_same(df, con, sql, digits=12, sort_lists=()):
    sn, srows = rows_of_spark(df, digits, sort_lists)
    dn, drows = rows_of_sql(con, sql, digits, sort_lists)
    assert sn == dn, f"columns differ: {sn} vs {dn}"
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd and not _tolerant_equal(srows, drows):
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only spark: {only_s}; only sql: {only_d}")
