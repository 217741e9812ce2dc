import datetime as dt
import random
from decimal import Decimal

from mention_analytics.plans import client_counts, versioned
from tests.rows import transactions


def _exact(rows):
    months = {}
    for day, client, *_ in rows:
        if day and client is not None:
            _, month, year = map(int, day.split("/"))
            months.setdefault(dt.date(2000 + year, month, 1), set()).add(client)
    return {(a, b): len(set().union(*(c for m, c in months.items() if a <= m <= b))) for a in months for b in months if a <= b}


def _estimates(spark, store):
    return {(r[0], r[1]): r[2] for r in client_counts.distinct_clients_any_period(spark, store).collect()}


def test_loads_in_any_order_give_close_counts(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(f"{rng.randint(1, 28)}/{rng.randint(1, 7)}/19", rng.randint(1, 6000), 1, Decimal("1.00"), rng.choice([1, -1])) for _ in range(20_000)]
    rows += [("1/9/19", c, 1, None, None) for c in range(30)] + [(None, 9999, 1, None, 1), ("1/12/19", None, 1, None, 1)]
    store = f"{scratch_dir}/clients"
    for part in (rows[12_000:], rows[:12_000]):
        client_counts.load_clients(spark, store, transactions(spark, part))
    found, exact = _estimates(spark, store), _exact(rows)
    assert set(found) == set(exact)
    assert all(abs(found[k] - n) <= (2 if n < 40 else 0.05 * n) for k, n in exact.items())

    client_counts.load_clients(spark, store, transactions(spark, rows[:3000]))
    assert _estimates(spark, store) == found


def test_a_load_touches_its_own_months_only(spark, scratch_dir):
    store = f"{scratch_dir}/clients"
    line = lambda day, client: (day, client, 1, Decimal("1.00"), 1)
    client_counts.load_clients(spark, store, transactions(spark, [line("1/1/19", 1), line("1/2/19", 1)]))
    client_counts.load_clients(spark, store, transactions(spark, [line("2/2/19", 2)]))
    written = versioned.read_table(spark, store, versioned.latest_committed(spark, store), "months", client_counts.SUMMARIES)
    assert [r["month"] for r in written.collect()] == [dt.date(2019, 2, 1)]
    january, february = dt.date(2019, 1, 1), dt.date(2019, 2, 1)
    assert _estimates(spark, store) == {(january, january): 1, (january, february): 2, (february, february): 2}
