"""Every report with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from mention_analytics.plans import queries, reference_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir

CASES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(reference_sql)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(queries, name[: -len("_SQL")].lower())
)
FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_dir(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_dir(), folder)
    actual = spark_rows(getattr(queries, name)(spark, tables))
    expected = duckdb_rows(tables, getattr(reference_sql, name.upper() + "_SQL"))
    ordered = name in ("daily_revenue", "sort_by_parsed_date")
    if ordered:
        # Only the day order is fixed: compare the order of the day keys.
        assert sorted(actual) == sorted(expected)
        key = (lambda r: r[0][-4:] + r[0][3:5] + r[0][:2]) if name == "daily_revenue" else (lambda r: r[1])
        assert [key(r) for r in actual] == sorted(key(r) for r in actual)
    else:
        assert_same_rows(actual, expected)
