"""Date parsing and formatting for sales and publication records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January|February|March|April|May|June|July|August|September|October|November|December"
)


# Longest accepted spelling of a sale date: one or two digits for day and
# month, exactly two for the year.  Each calendar day therefore has at most
# four spellings, which bounds any table of distinct date strings by
# ``SPELLINGS_PER_DAY * days``.
SALE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
SPELLINGS_PER_DAY = 4


def try_transaction_date(s: Column | str = "tr_date") -> Column:
    """Parse ``day/month/two-digit year`` (leading zeros optional) into a DATE; NULL for any other string.

    Two-digit years 00-68 mean 2000-2068 and 69-99 mean 1969-1999.
    """
    s = F.col(s) if isinstance(s, str) else s
    parsed = F.when(s.rlike(SALE_DATE_PATTERN), F.try_to_date(s, "d/M/yy"))
    return F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)


def parse_transaction_date(s: Column | str = "tr_date") -> Column:
    """As :func:`try_transaction_date`, but a string that is not a real day fails the job; NULL gives NULL.

    Batch plans apply this to the distinct date strings only (see
    :func:`mention_analytics.operators.sales.sale_days`), not to every line.
    """
    s = F.col(s) if isinstance(s, str) else s
    bad = F.raise_error(F.concat(F.lit("unparseable sale date: "), s)).cast("date")
    return F.when(s.isNotNull(), F.coalesce(try_transaction_date(s), bad))


def format_report_date(d: Column | str) -> Column:
    """Format a DATE as ``dd/MM/yyyy`` with leading zeros."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "dd/MM/yyyy")


def parse_publication_date(s: Column | str = "date") -> Column:
    """Parse the three publication date spellings; anything else gives NULL.

    Accepted whole strings: ``3/7/2019`` or ``03/07/2019`` (day first),
    ``2019-07-03``, and ``3 July 2019`` (English month name with an initial
    capital, single spaces).  Impossible days give NULL instead of failing.
    """
    s = F.col(s) if isinstance(s, str) else s
    day_first = s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    iso = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    spelled = s.rlike(r"^[0-9]{1,2} (" + MONTH_NAMES + r") [0-9]{4}$")
    return (
        F.when(day_first, F.try_to_date(s, "d/M/yyyy"))
        .when(iso, F.try_to_date(s, "yyyy-MM-dd"))
        .when(spelled, F.try_to_date(s, "d MMMM yyyy"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
