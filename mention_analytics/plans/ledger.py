"""Raw sale lines as a typed ledger, stored by month of sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mention_analytics import schemas
from mention_analytics.functions.dates import try_transaction_date
from mention_analytics.functions.money import line_amount
from mention_analytics.operators.sales import TRANSACTION_COLUMNS
from mention_analytics.plans import versioned

LEDGER = T.StructType(
    [
        T.StructField("day", T.DateType()),
        *[schemas.TRANSACTIONS[c] for c in TRANSACTION_COLUMNS if c != "tr_date"],
        T.StructField("amount", T.DecimalType(29, 2)),
        T.StructField("month", T.DateType()),
    ]
)
LOADS = T.StructType([T.StructField("load", T.StringType())])


def load_sales(spark: SparkSession, root: str, transactions: DataFrame, load: str) -> int:
    """Add the lines of one load to the ledger at ``root``; returns how many were set aside.

    ``load`` names the delivery: one that the ledger already holds changes nothing.
    Lines without a price, a quantity or a valid date go unchanged to the
    quarantine table.
    """
    if versioned.read_all(spark, root, "loads", LOADS).where(F.col("load") == load).isEmpty():
        dated = transactions.select(*TRANSACTION_COLUMNS, try_transaction_date().alias("day"), line_amount().alias("amount"))
        usable = F.col("day").isNotNull() & F.col("prod_price").isNotNull() & F.col("prod_qty").isNotNull()
        ledger = dated.where(usable).withColumn("month", F.trunc("day", "month")).select(*LEDGER.fieldNames())
        tables = {
            # Rebalancing gives a month few files, and splits a month with many lines.
            "ledger": ledger.hint("rebalance", "month"),
            "quarantine": dated.where(~usable).select(*TRANSACTION_COLUMNS, F.lit(load).alias("load")),
            "loads": spark.createDataFrame([(load,)], LOADS),
        }
        versioned.write_version(spark, root, tables, partition_by={"ledger": "month"})
    return quarantined_sales(spark, root).where(F.col("load") == load).count()


def sales_ledger(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The ledger's lines from ``start`` to ``end``, both included; only the months between them are read."""
    lines = versioned.read_all(spark, root, "ledger", LEDGER)
    if start:
        lines = lines.where((F.col("month") >= F.lit(start.replace(day=1))) & (F.col("day") >= F.lit(start)))
    if end:
        lines = lines.where((F.col("month") <= F.lit(end)) & (F.col("day") <= F.lit(end)))
    return lines.drop("month")


def quarantined_sales(spark: SparkSession, root: str) -> DataFrame:
    """The lines set aside, as they came, with the ``load`` that brought them."""
    return versioned.read_all(spark, root, "quarantine", T.StructType([*schemas.TRANSACTIONS, *LOADS]))
