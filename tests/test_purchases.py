import datetime as dt
import itertools
import random
import re
from decimal import Decimal
from mention_analytics.plans import ledger, versioned
from tests.rows import products, transactions

PRICE = Decimal("2.50")


def _sales(spark, rows):
    """Lines (date, client, product, quantity) at one price."""
    return transactions(spark, [(day, client, product, PRICE, qty) for day, client, product, qty in rows])


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ledger_sets_lines_aside_and_takes_a_load_once(spark, tmp_path):
    root = str(tmp_path / "ledger")
    lines = transactions(spark, [
        ("3/7/19", 1, 7, PRICE, 2), ("03/07/19", None, None, PRICE, -1), ("01/08/19", 1, 7, PRICE, 1),
        ("31/02/19", 1, 7, PRICE, 1), ("soon", 1, 7, PRICE, 1), (None, 1, 7, PRICE, 1), ("03/07/19", 1, 7, None, 1), ("03/07/19", 1, 7, PRICE, None),
    ])
    for _ in range(2):
        assert ledger.load_sales(spark, root, lines, "july") == 5
        assert versioned.latest_committed(spark, root) == 1
    july = dt.date(2019, 7, 3)
    kept = [(july, 1, 7, PRICE, 2, Decimal("5.00")), (july, None, None, PRICE, -1, Decimal("-2.50"))]
    assert _rows(ledger.sales_ledger(spark, root, dt.date(2019, 7, 2), dt.date(2019, 7, 31))) == sorted(kept, key=repr)
    assert ledger.sales_ledger(spark, root).count() == 3
    assert sorted(p.name for p in (tmp_path / "ledger" / "v=000001" / "ledger").glob("month=*")) == ["month=2019-07-01", "month=2019-08-01"]
    assert ledger.load_sales(spark, root, lines.limit(0), "august") == 0 and ledger.sales_ledger(spark, root).count() == 3
