"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("crm_customers", "erp_billing", "churn_base", "crm_landing_lines", "deletion_requests")


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 6)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, source_dir: str, sql: str, ordered: bool = False):
    names, expected = duck(source_dir, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of(df)
    expected = [tuple(_norm(x) for x in r) for r in expected]
    if ordered:
        assert got == expected
    else:
        cg, ce = Counter(got), Counter(expected)
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        assert cg == ce, f"missing {missing} extra {extra} ({len(got)} vs {len(expected)})"
