"""Distinct clients of any span of months, from one small stored summary a month.

A summary is a sketch of the month's clients.  Sketches of several months, or of
several loads of one month, merge into that of all their clients, so a period
never needs the sales lines again, and a line loaded twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mention_analytics.operators import sales
from mention_analytics.operators.purchases import FIRST_DAY, LAST_DAY
from mention_analytics.plans import versioned

SUMMARIES = StructType().add("month", "date").add("load", "integer").add("clients", "binary")
# A sketch of 2**14 counters: 16 KB a month, and a standard error of 0.8%.
SKETCH_BITS = 14


def client_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The current summary of every month in ``store``: month, clients."""
    parts = versioned.read_all(spark, store, "months", SUMMARIES)
    return parts.groupBy("month").agg(F.max_by("clients", "load").alias("clients"))


def load_clients(spark: SparkSession, store: str, transactions: DataFrame) -> None:
    """Add the clients of ``transactions`` to the summaries of the months they bought in, in one commit.

    Returns count as lines of their client.  Lines without a date or client don't count.
    """
    lines = transactions.where("client_id IS NOT NULL").select("tr_date", "client_id").distinct()
    dated = lines.join(sales.sale_days(lines, FIRST_DAY, LAST_DAY), "tr_date")
    new = dated.groupBy(F.trunc("day", "month").alias("month")).agg(F.hll_sketch_agg("client_id", F.lit(SKETCH_BITS)).alias("_new"))
    both = new.join(client_summaries(spark, store), "month", "left")
    merged = F.when(F.col("clients").isNull(), F.col("_new")).otherwise(F.hll_union("clients", "_new"))
    load = versioned.next_version(spark, store)
    versioned.write_version(spark, store, {"months": both.select("month", F.lit(load).alias("load"), merged.alias("clients"))})


def distinct_clients_any_period(spark: SparkSession, store: str) -> DataFrame:
    """The estimated number of different clients from each month to each later one: first_month, last_month, n_clients_approx."""
    months = client_summaries(spark, store)
    # There are as many months as the calendar has, each with a sketch of fixed size.
    later = F.broadcast(months.select(F.col("month").alias("last_month"), "clients"))
    periods = months.select(F.col("month").alias("first_month")).join(later, F.col("first_month") <= F.col("last_month"))
    until = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = periods.withColumn("_all", F.hll_union_agg("clients").over(until))
    return counted.select("first_month", "last_month", F.hll_sketch_estimate("_all").alias("n_clients_approx"))
