import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mention_analytics.operators import quality, sales
from tests.rows import products, transactions


def D(x):
    return Decimal(x)


def test_date_range_is_inclusive_and_years_follow_the_century_rule(spark):
    t = transactions(spark, [(s, 1, 1, D("1.00"), 1) for s in ["31/12/18", "01/01/19", "31/12/19", "01/01/20", None, "1/1/19"]])
    kept = sorted(r.tr_date for r in sales.filter_date_range(t).collect())
    assert kept == ["01/01/19", "1/1/19", "31/12/19"]
    days = {r.tr_date: r.day for r in sales.parse_transaction_dates(transactions(spark, [(s, 1, 1, D("1"), 1) for s in ["31/12/68", "01/01/69"]])).collect()}
    assert days == {"31/12/68": dt.date(2068, 12, 31), "01/01/69": dt.date(1969, 1, 1)}


@pytest.mark.parametrize("bad", ["31/02/19", "2019-01-01", "1/1/2019", "x"])
def test_bad_dates_fail(spark, bad):
    t = transactions(spark, [(bad, 1, 1, D("1.00"), 1)])
    with pytest.raises(Exception):
        sales.parse_transaction_dates(t).collect()
    with pytest.raises(Exception):
        sales.daily_revenue(t).collect()


def test_daily_revenue_groups_raw_strings_and_sorts_by_day(spark):
    t = transactions(spark, [
        ("1/1/19", 1, 1, D("2.00"), 3), ("01/01/19", 2, 1, D("1.50"), 2), ("01/02/19", 1, 1, D("1.00"), 1),
        ("02/01/19", 1, 1, D("5.00"), -1), ("03/01/19", 1, 1, None, 1), ("03/01/19", 1, 1, D("1.00"), None),
    ])
    rows = [(r.DATE, r.VENTES) for r in sales.daily_revenue(t).collect()]
    assert rows[:2] in ([("01/01/2019", D("6.00")), ("01/01/2019", D("3.00"))], [("01/01/2019", D("3.00")), ("01/01/2019", D("6.00"))])
    assert rows[2:] == [("02/01/2019", D("-5.00")), ("03/01/2019", None), ("01/02/2019", D("1.00"))]


def test_sort_by_parsed_date_orders_by_calendar(spark):
    t = transactions(spark, [(s, 1, 1, D("1"), 1) for s in ["01/02/19", "02/01/19", "05/01/98", "01/01/18"]])
    assert [r.tr_date for r in sales.sort_by_parsed_date(t).collect()] == ["05/01/98", "01/01/18", "02/01/19", "01/02/19"]


def test_client_category_sales_rules(spark):
    p = products(spark, [(10, "deco", "n"), (11, "meuble", "n"), (12, "DECO", "n"), (13, "deco", "n"), (13, "deco", "n")])
    t = transactions(spark, [
        ("01/01/19", 1, 10, D("2.00"), 1),   # deco
        ("01/01/19", 1, 11, D("3.00"), 2),   # meuble
        ("01/01/19", 2, 12, D("9.00"), 1),   # DECO only: no row
        ("01/01/19", 3, 99, D("9.00"), 1),   # unknown product: no row
        ("01/01/19", 4, 10, None, 1),        # deco with NULL price: zeros
        ("01/01/19", None, 10, D("6.00"), 1),
        ("01/01/19", None, 11, D("7.00"), 1),
        ("01/01/19", 5, 13, D("1.00"), 1),   # product listed twice: counted twice
        ("01/01/20", 6, 10, D("1.00"), 1),   # outside 2019
    ])
    rows = sorted(((r.client_id if r.client_id is not None else -1), r.ventes_deco, r.ventes_meuble) for r in sales.client_category_sales(t, p).collect())
    assert rows == [(-1, D("0.00"), D("7.00")), (-1, D("6.00"), D("0.00")), (1, D("2.00"), D("6.00")), (4, D("0.00"), D("0.00")), (5, D("2.00"), D("0.00"))]
    filled = sales.fill_missing_sales(sales.full_join_category_sales(
        sales.filter_product_type(sales.sum_sales_by_client_type(t, p), "deco"),
        sales.filter_product_type(sales.sum_sales_by_client_type(t, p), "meuble")))
    assert sorted(filled.collect(), key=str) == sorted(sales.client_category_sales(t, p).collect(), key=str)


def test_line_amount_is_exact_decimal(spark):
    t = transactions(spark, [("01/01/19", 1, 1, D("0.10"), 3), ("01/01/19", 1, 1, D("9999999999999999.99"), 2), ("01/01/19", 1, 1, None, 2)])
    out = sales.line_amounts(t)
    assert str(out.schema["amount"].dataType) == "DecimalType(29,2)"
    assert [r.amount for r in out.collect()] == [D("0.30"), D("19999999999999999.98"), None]


def test_unknown_products_and_repeated_lines(spark):
    p = products(spark, [(10, "deco", "n")])
    t = transactions(spark, [("01/01/19", 1, 99, D("1.00"), 1), ("01/01/19", 1, 99, D("1.00"), 1), ("01/01/19", 1, None, D("1.00"), 1), ("01/01/19", 1, 10, D("1.00"), 1)])
    unknown = sales.unknown_product_sales(t, p).collect()
    assert [(r.prop_id, r.n_lines, r.ventes) for r in unknown] == [(99, 2, D("2.00"))]
    repeated = quality.repeated_transaction_lines(t).collect()
    assert [(r.prop_id, r.n_copies) for r in repeated] == [(99, 2)]
    nulls = transactions(spark, [(None, None, None, None, None), (None, None, None, None, None)])
    assert quality.repeated_transaction_lines(nulls).first().n_copies == 2


def test_conflicting_product_types(spark):
    p = products(spark, [(1, "deco", "a"), (1, "deco", "a"), (2, "deco", "a"), (2, "Deco", "a"), (3, None, "a"), (3, "meuble", "a"), (4, "x", "a")])
    got = {r.product_id: (r.n_rows, r.types, r.conflicting) for r in quality.conflicting_product_types(p).collect()}
    assert got == {1: (2, ["deco"], False), 2: (2, ["Deco", "deco"], True), 3: (2, ["meuble"], True)}


def test_approx_distinct_clients(spark):
    rows = [("01/01/19", c, 1, D("1.00"), 1) for c in range(2000)] + [("02/01/19", c % 5, 1, D("1.00"), 1) for c in range(50)]
    rows.append(("02/01/19", None, 1, D("1.00"), 1))
    got = {r.day: r.n_clients_approx for r in sales.approx_distinct_clients_by_day(transactions(spark, rows)).collect()}
    assert abs(got[dt.date(2019, 1, 1)] - 2000) <= 100 and abs(got[dt.date(2019, 1, 2)] - 5) <= 2


def test_sales_reports_on_hand_worked_lines(spark):
    p = products(spark, [(10, "deco", "n"), (11, "meuble", "n"), (12, None, "n")])
    t = transactions(spark, [
        ("01/01/19", 1, 10, D("2.00"), 3),
        ("1/1/19", 1, 10, D("1.00"), -1),    # a return, on the same day in its other spelling
        ("31/01/19", 1, 11, D("5.00"), 1),
        ("01/02/19", 1, 11, D("4.00"), 1),
        ("01/02/19", None, 10, D("3.00"), 1),
        ("01/02/19", None, 11, D("2.00"), 2),
        ("02/02/19", 2, 12, D("7.00"), 1),   # product without a type
        ("02/02/19", 2, 99, D("8.00"), 1),   # unknown product
        ("02/02/19", 3, 10, None, -2),       # a return without a price
        ("31/12/18", 1, 10, D("9.00"), 1),   # outside 2019
        (None, 1, 10, D("9.00"), 1),
    ])
    rows = lambda df: {tuple(r) for r in df.collect()}
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert rows(sales.client_revenue(t)) == {(1, D("14.00"), 4), (None, D("7.00"), 2), (2, D("15.00"), 2), (3, None, 1)}
    assert rows(sales.product_type_revenue(t, p)) == {("deco", D("8.00"), 2), ("meuble", D("13.00"), 1), (None, D("7.00"), 1)}
    assert rows(sales.daily_revenue_by_product_type(t, p)) == {
        (january, "deco", D("5.00")), (dt.date(2019, 1, 31), "meuble", D("5.00")), (february, "deco", D("3.00")),
        (february, "meuble", D("8.00")), (dt.date(2019, 2, 2), None, D("7.00")), (dt.date(2019, 2, 2), "deco", None),
    }
    assert rows(sales.sum_sales_by_day(t)) == {
        ("01/01/19", D("6.00")), ("1/1/19", D("-1.00")), ("31/01/19", D("5.00")), ("01/02/19", D("11.00")),
        ("02/02/19", D("15.00")), ("31/12/18", D("9.00")), (None, D("9.00")),
    }
    monthly = sales.client_monthly_category_sales(t, p)
    assert monthly.count() == 5
    assert rows(monthly) == {
        (1, january, D("5.00"), D("5.00")), (1, february, D("0.00"), D("4.00")), (None, february, D("3.00"), D("0.00")),
        (None, february, D("0.00"), D("4.00")), (3, february, D("0.00"), D("0.00")),
    }
    assert rows(sales.client_return_rate(t)) == {
        (1, 4, 1, 0.25, D("1.00")), (None, 2, 0, 0.0, D("0.00")), (2, 2, 0, 0.0, D("0.00")), (3, 1, 1, 1.0, D("0.00")),
    }


def test_category_revenue_check(spark):
    catalogue = products(spark, [
        (1, "meuble", "a"), (1, "meuble", "a"), (2, " D\u00c9CO ", "b"), (3, "deco", "c"), (3, "textile", "c"), (4, None, "d"), (4, "Jardins", "d"), (5, "other", "e"),
        (6, "de\u0301coration", "f"),
    ])
    lines = [("01/02/19", 1, p, Decimal(10**p), 1) for p in range(1, 7)]
    lines += [("01/02/19", 1, None, Decimal(3), 1), ("01/02/19", 1, 9, Decimal(4), 1), ("01/02/18", 1, 1, Decimal(5), 1), ("1/2/19", 1, 1, None, 1)]
    rows = {r[0]: (int(r[1]), int(r[2])) for r in sales.category_revenue_check(transactions(spark, lines), catalogue).collect()}
    assert rows == {
        "meuble": (20, 10), "deco": (1000, 1_000_100), "luminaire": (0, 0), "textile": (1000, 0), "rangement": (0, 0), "jardin": (0, 10_000), None: (0, 101_007),
    }
