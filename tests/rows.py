"""Builders for small input frames used by the tests."""

from __future__ import annotations

import datetime as dt

from mention_analytics import schemas

T0 = dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def line_table(spark, lines, file_name="f1.csv", file_time=T0):
    """Line rows numbered from 1 in the given order, all in one file."""
    return spark.createDataFrame(
        [(file_name, i + 1, file_time, line) for i, line in enumerate(lines)], schemas.LINES
    )


def multi_file_lines(spark, files: dict[str, list[str]], times: dict[str, dt.datetime] | None = None):
    rows = []
    for name, lines in files.items():
        t = (times or {}).get(name, T0)
        rows += [(name, i + 1, t, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.LINES)


def dictionary(spark, names, codes=None):
    codes = codes or [f"C{i}" for i in range(len(names))]
    return spark.createDataFrame(list(zip(codes, names)), schemas.DRUGS)


def transactions(spark, rows):
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def products(spark, rows):
    return spark.createDataFrame([(p, t, n) for p, t, n in rows], schemas.PRODUCTS)
