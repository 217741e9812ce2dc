"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("drug_dictionary", "pubmed_lines", "trial_lines", "client_tr", "product_nomenclature")


def canon(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [canon(r) for r in con.execute(sql).fetchall()]


def spark_rows(df):
    return [canon(r) for r in df.collect()]


def assert_same_rows(actual, expected, ordered: bool = False):
    if ordered:
        assert actual == expected
        return
    a, e = Counter(actual), Counter(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
