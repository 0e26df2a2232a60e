"""Compare a Spark result with reference SQL run by DuckDB on the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("subscribers", "service_records", "engagement", "ad_spend")


def duck(base_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_matches(df, sql: str, base_dir: str, digits: int = 6, check_names: bool = True):
    con = duck(base_dir)
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected = normalise(rel.fetchall(), digits)
    actual = normalise([tuple(r) for r in df.collect()], digits)
    if check_names:
        assert list(df.columns) == expected_cols, (df.columns, expected_cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=10 ** -digits), (a, e)
            else:
                assert x == y, (a, e)
