"""Sales reporting over transaction lines and the product nomenclature.

Dates are strings ``day/month/two-digit year``.  Batch jobs parse each
distinct string once (:func:`sale_days`) and join the in-range strings back to
the lines by broadcast; streams parse each line.  Amounts are exact decimals.  Aggregations
are hash aggregates with map-side partial aggregation, so the client account
holding a large share of all lines is combined inside each task before the
shuffle.  The nomenclature is joined by broadcast only when its row count is
proven small, otherwise by a shuffle join that AQE may split for skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mention_analytics.functions.dates import SPELLINGS_PER_DAY, format_report_date, parse_transaction_date
from mention_analytics.functions.money import line_amount
from mention_analytics.schemas import CATEGORIES
from mention_analytics.settings import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded, materialize

YEAR_START = dt.date(2019, 1, 1)
YEAR_END = dt.date(2019, 12, 31)
TRANSACTION_COLUMNS = ("tr_date", "client_id", "prop_id", "prod_price", "prod_qty")


def parse_transaction_dates(transactions: DataFrame) -> DataFrame:
    """Each line's ``tr_date`` and its parsed ``day``; bad strings fail the job."""
    return transactions.select("tr_date", parse_transaction_date("tr_date").alias("day"))


def distinct_date_strings(transactions: DataFrame) -> DataFrame:
    """The distinct non-NULL ``tr_date`` strings, materialised in the shared folder.

    One partially aggregated pass over a single column.  The result holds at
    most a few spellings per calendar day (or the job fails on a bad string
    when it is parsed), and materialising it keeps Catalyst from pushing the
    parse back below the aggregate onto every line.
    """
    strings = transactions.select("tr_date").where(F.col("tr_date").isNotNull()).distinct()
    return materialize(strings, "sale-date-strings")


def sale_days(transactions: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """``(tr_date, day)`` for every distinct date string whose day is in ``[start, end]``.

    Every distinct string is parsed (a bad one fails the job), once.  The
    result has at most ``SPELLINGS_PER_DAY`` rows per day of the range, a
    bound known before running, so it is broadcast when that bound is small.
    """
    parsed = distinct_date_strings(transactions).select("tr_date", parse_transaction_date("tr_date").alias("day"))
    # Materialised too: otherwise Catalyst infers the range filter on the
    # parsed string across the join and re-applies it to every line.
    days = materialize(parsed.where(F.col("day").between(F.lit(start), F.lit(end))), "sale-days")
    bound = SPELLINGS_PER_DAY * ((end - start).days + 1)
    return F.broadcast(days) if bound <= DEFAULT_BROADCAST_ROWS else days


def with_day(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("day", parse_transaction_date("tr_date"))


def filter_date_range(
    transactions: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END, keep_day: bool = False
) -> DataFrame:
    """Lines whose parsed date lies in ``[start, end]``; NULL dates are dropped.

    Batch input joins the small table of in-range date strings by broadcast:
    one hash lookup per line instead of a date parse.  A stream parses each
    line as it arrives.
    """
    if transactions.isStreaming:
        dated = with_day(transactions).where(F.col("day").between(F.lit(start), F.lit(end)))
    else:
        dated = transactions.join(sale_days(transactions, start, end), "tr_date")
    return dated.select(*TRANSACTION_COLUMNS, "day") if keep_day else dated.select(*TRANSACTION_COLUMNS)


def line_amounts(transactions: DataFrame) -> DataFrame:
    """Price, quantity and their exact product ``amount``."""
    return transactions.select("prod_price", "prod_qty", line_amount().alias("amount"))


def format_report_dates(transactions: DataFrame) -> DataFrame:
    """Distinct raw date strings with their day and ``dd/MM/yyyy`` label."""
    days = distinct_date_strings(transactions)
    return days.select("tr_date", parse_transaction_date("tr_date").alias("day")).withColumn(
        "label", format_report_date("day")
    )


def sort_by_parsed_date(transactions: DataFrame) -> DataFrame:
    """Distinct raw date strings in calendar order, not string order."""
    days = distinct_date_strings(transactions)
    return days.select("tr_date", parse_transaction_date("tr_date").alias("day")).orderBy("day", "tr_date")


def sum_sales_by_day(transactions: DataFrame) -> DataFrame:
    """Sum of line amounts per raw date string (NULL is one group)."""
    return transactions.groupBy("tr_date").agg(F.sum(line_amount()).alias("ventes"))


def daily_revenue(transactions: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Revenue per raw date string in the range, labelled ``dd/MM/yyyy``, in date order.

    Lines are summed per raw string first (map-side partial aggregation, one
    pass, no per-line parsing); the per-string totals are stored, and only they
    are parsed.  Two spellings of one day stay two rows with the same label, and a
    group whose amounts are all NULL totals NULL.
    """
    per_string = (
        transactions.where(F.col("tr_date").isNotNull())
        .groupBy("tr_date")
        .agg(F.sum(line_amount()).alias("VENTES"))
    )
    dated = with_day(materialize(per_string, "daily-sums")).where(F.col("day").between(F.lit(start), F.lit(end)))
    return dated.orderBy("day", "tr_date").select(format_report_date("day").alias("DATE"), "VENTES")


def product_lookup(products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(product_id, product_type)`` rows, broadcast when provably small."""
    return broadcast_if_bounded(products.select("product_id", "product_type"), max_broadcast_rows)


def join_transactions_products(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Inner equi-join on ``prop_id = product_id``; a product listed twice doubles its lines."""
    lookup = product_lookup(products)
    joined = transactions.join(lookup, transactions["prop_id"] == lookup["product_id"], "inner")
    return joined.select(*[transactions[c] for c in transactions.columns], lookup["product_type"])


def sum_sales_by_client_type(
    transactions: DataFrame, products: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Sum of amounts per ``(client_id, ptype)`` over the date range."""
    joined = join_transactions_products(filter_date_range(transactions, start, end), products)
    return joined.groupBy("client_id", F.col("product_type").alias("ptype")).agg(
        F.sum(line_amount()).alias("ventes")
    )


def filter_product_type(totals: DataFrame, ptype: str = "meuble") -> DataFrame:
    """One category's per-client totals, by exact case-sensitive equality."""
    return totals.where(F.col("ptype") == F.lit(ptype)).select("client_id", "ventes")


def full_join_category_sales(deco: DataFrame, meuble: DataFrame) -> DataFrame:
    """Full outer join of the two per-client totals; NULL clients never match."""
    d = deco.select(F.col("client_id").alias("deco_client_id"), F.col("ventes").alias("deco_ventes"))
    m = meuble.select(F.col("client_id").alias("meuble_client_id"), F.col("ventes").alias("meuble_ventes"))
    return d.join(m, d["deco_client_id"] == m["meuble_client_id"], "full")


def fill_missing_sales(joined: DataFrame) -> DataFrame:
    """Merge the outer-join keys and turn missing totals into 0."""
    zero = F.lit(0).cast("decimal(38,2)")
    return joined.select(
        F.coalesce("deco_client_id", "meuble_client_id").alias("client_id"),
        F.coalesce(F.col("deco_ventes").cast("decimal(38,2)"), zero).alias("ventes_deco"),
        F.coalesce(F.col("meuble_ventes").cast("decimal(38,2)"), zero).alias("ventes_meuble"),
    )


def category_sales_partials(
    transactions: DataFrame,
    products: DataFrame,
    start: dt.date = YEAR_START,
    end: dt.date = YEAR_END,
    categories: tuple[str, str] = ("deco", "meuble"),
) -> DataFrame:
    """Per-client deco and meuble sums, keyed so NULL clients never merge.

    ``_null_kind`` is NULL for real clients and the category for the NULL
    client, which reproduces the full join of two per-category tables with a
    single aggregate (one shuffle instead of three).  Sums stay NULL where a
    category has no non-NULL amount; :func:`client_category_sales` fills 0.
    """
    deco, meuble = categories
    joined = join_transactions_products(filter_date_range(transactions, start, end), products)
    chosen = joined.where(F.col("product_type").isin(deco, meuble))
    amount = line_amount()
    return chosen.groupBy(
        "client_id", F.when(F.col("client_id").isNull(), F.col("product_type")).alias("_null_kind")
    ).agg(
        F.sum(F.when(F.col("product_type") == deco, amount)).cast("decimal(38,2)").alias("ventes_deco"),
        F.sum(F.when(F.col("product_type") == meuble, amount)).cast("decimal(38,2)").alias("ventes_meuble"),
    )


def client_category_sales(
    transactions: DataFrame, products: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Each client's furniture and decoration spending over the range, 0 when absent."""
    zero = F.lit(0).cast("decimal(38,2)")
    partial = category_sales_partials(transactions, products, start, end)
    return partial.select(
        "client_id",
        F.coalesce("ventes_deco", zero).alias("ventes_deco"),
        F.coalesce("ventes_meuble", zero).alias("ventes_meuble"),
    )


def client_revenue(transactions: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Spending and line count per client (NULL one group) over the range."""
    dated = filter_date_range(transactions, start, end)
    return dated.groupBy("client_id").agg(
        F.sum(line_amount()).alias("ventes"), F.count(F.lit(1)).alias("n_lines")
    )


def product_type_revenue(
    transactions: DataFrame, products: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Revenue and distinct buying clients per product type as written."""
    joined = join_transactions_products(filter_date_range(transactions, start, end), products)
    return joined.groupBy("product_type").agg(
        F.sum(line_amount()).alias("ventes"), F.count_distinct("client_id").alias("n_clients")
    )


def daily_revenue_by_product_type(
    transactions: DataFrame, products: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Revenue per calendar day and product type; both spellings of a day merge."""
    dated = filter_date_range(transactions, start, end, keep_day=True)
    joined = join_transactions_products(dated, products)
    return joined.groupBy("day", "product_type").agg(F.sum(line_amount()).alias("ventes"))


def unknown_product_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product is missing from the nomenclature, per ``prop_id``."""
    ids = products.select("product_id").distinct()
    # The row count of the catalogue bounds its distinct ids; counting the
    # raw rows stops early, where counting the distinct ids would not.
    if products.limit(DEFAULT_BROADCAST_ROWS + 1).count() <= DEFAULT_BROADCAST_ROWS:
        ids = F.broadcast(ids)
    known = transactions.where(F.col("prop_id").isNotNull())
    missing = known.join(ids, known["prop_id"] == ids["product_id"], "left_anti")
    return missing.groupBy("prop_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_amount()).alias("ventes")
    )


def approx_distinct_clients_by_day(
    transactions: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END, relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL buying clients per day.

    Each day's state is a fixed-size sketch, so the hot client account and
    very busy days cost no more memory than quiet ones.
    """
    dated = filter_date_range(transactions, start, end, keep_day=True)
    return dated.groupBy("day").agg(
        F.approx_count_distinct("client_id", rsd=relative_sd).cast("bigint").alias("n_clients_approx")
    )


def client_monthly_category_sales(
    transactions: DataFrame, products: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Furniture and decoration spending per client and calendar month of the range.

    Same rules as :func:`client_category_sales` (NULL clients keep one row per
    category), split by the month of the sale day.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    dated = filter_date_range(transactions, start, end, keep_day=True)
    joined = join_transactions_products(dated, products).where(F.col("product_type").isin("deco", "meuble"))
    amount = line_amount()
    grouped = joined.groupBy(
        "client_id",
        F.when(F.col("client_id").isNull(), F.col("product_type")).alias("_null_kind"),
        F.trunc("day", "month").alias("month"),
    ).agg(
        F.sum(F.when(F.col("product_type") == "deco", amount)).cast("decimal(38,2)").alias("ventes_deco"),
        F.sum(F.when(F.col("product_type") == "meuble", amount)).cast("decimal(38,2)").alias("ventes_meuble"),
    )
    return grouped.select(
        "client_id",
        "month",
        F.coalesce("ventes_deco", zero).alias("ventes_deco"),
        F.coalesce("ventes_meuble", zero).alias("ventes_meuble"),
    )


def client_return_rate(transactions: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
    """Returns per client (NULL one group) over the range.

    ``n_lines`` counts the client's lines, ``n_returns`` those with a negative
    quantity, ``return_share`` their ratio, and ``returned`` the absolute
    amount of the returned lines (NULL amounts skipped; 0 without returns).
    """
    dated = filter_date_range(transactions, start, end)
    is_return = F.col("prod_qty") < 0
    grouped = dated.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_return, 1)).alias("n_returns"),
        F.coalesce(F.sum(F.when(is_return, -line_amount())), F.lit(0)).cast("decimal(38,2)").alias("returned"),
    )
    return grouped.select(
        "client_id", "n_lines", "n_returns", (F.col("n_returns") / F.col("n_lines")).alias("return_share"), "returned"
    )


def named_category(product_type: Column | str = "product_type") -> Column:
    """The category whose name ``product_type`` begins with, whatever its case, accents and leading white space; else NULL."""
    text = F.collate(F.regexp_replace(product_type, r"^(?U)\s+", ""), "UNICODE_CI_AI")
    return F.coalesce(*[F.when(F.startswith(text, F.lit(name)), F.lit(name)) for name in CATEGORIES])


def category_revenue_check(
    transactions: DataFrame, products: DataFrame, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Revenue per category as the reports show it and as it is: category, ventes_reported, ventes_corrected.

    Reports match ``product_type`` exactly and count a sale once for every
    catalogue row of its product.  Corrected, a sale counts once, in the one
    category that its product's rows name; the row with category NULL holds
    sales of products that are unknown, or name no category or several.
    """
    total = F.coalesce(F.sum("_sales"), F.lit(0)).cast("decimal(38,2)")
    # Lines are summed by product first, so a product with many sales is one row in the joins.
    sold = filter_date_range(transactions, start, end).groupBy("prop_id").agg(F.sum(line_amount()).alias("_sales"))
    sold = materialize(sold, "product-sales")
    listed = products.where(F.col("product_type").isin(*CATEGORIES)).select(F.col("product_id").alias("prop_id"), F.col("product_type").alias("category"))
    named = products.groupBy(F.col("product_id").alias("prop_id")).agg(F.min(named_category()).alias("category"), F.max(named_category()).alias("_other"))
    named = named.where(F.col("category") == F.col("_other")).drop("_other")
    reported = sold.join(listed, "prop_id").groupBy("category").agg(total.alias("ventes_reported"))
    corrected = sold.join(named, "prop_id", "left").groupBy("category").agg(total.alias("ventes_corrected"))
    rows = transactions.sparkSession.createDataFrame([(name,) for name in (*CATEGORIES, None)], "category string")
    for totals in (reported, corrected):
        rows = rows.join(totals.withColumnRenamed("category", "_category"), F.col("category").eqNullSafe(F.col("_category")), "left").drop("_category")
    return rows.na.fill(0)
