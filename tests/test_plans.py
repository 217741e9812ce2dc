"""The physical plans keep their intended shape: built-in expressions, broadcast
lookups, and no nested-loop or Python evaluation."""

import os

from mention_analytics.operators import pairs
from mention_analytics.plans import queries
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mention_graph_plan(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    plan = _plan(queries.drug_mention_graph(spark, folder))
    assert "BroadcastHashJoin" in plan
    for forbidden in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_sales_plans_read_only_needed_columns(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    plan = _plan(queries.client_category_sales(spark, folder))
    assert "product_name" not in plan
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
    revenue = _plan(queries.daily_revenue(spark, folder))
    assert "client_id" not in revenue and "prop_id" not in revenue


def test_top_journal_is_a_bounded_top_k(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    plan = _plan(queries.top_journal(spark, folder))
    assert "TakeOrderedAndProject" in plan


def test_sale_dates_are_not_parsed_per_line(spark):
    # The in-range date table is joined by broadcast; no date parsing may be
    # copied onto the scan of the transaction lines.
    folder = os.path.join(data_dir(), "sf0.001")
    for name in ("filter_date_range", "client_category_sales"):
        plan = _plan(getattr(queries, name)(spark, folder))
        client_scans = [line for line in plan.splitlines() if "client_tr.parquet" in line]
        assert client_scans and not any("gettimestamp" in line or "to_date" in line for line in client_scans), name
        assert "BroadcastHashJoin" in plan, name
    # Daily revenue parses stored sums per date string and doesn't go back to the lines.
    plan = _plan(queries.daily_revenue(spark, folder))
    assert "struct<tr_date:string,VENTES:decimal(38,2)>" in plan and "client_tr" not in plan


def test_shared_group_counts_never_copy_their_input_to_every_task(spark, tmp_path):
    # Repeated values make tiny files, whatever the number of rows in memory.
    path = str(tmp_path / "incidence")
    spark.range(2000).selectExpr("concat('g', id % 20) AS g", "concat('i', id DIV 20) AS item").write.parquet(path)
    assert "BroadcastExchange" not in _plan(pairs.shared_group_counts(spark.read.parquet(path), ["g"], "item"))


def test_drug_pairs_are_counted_without_a_shuffle_of_pairs(spark):
    rows = spark.range(2000).selectExpr("concat('j', id % 20) AS journal", "concat('d', id DIV 20) AS drug")
    plan = _plan(pairs.drug_journal_jaccard(rows))
    # Journals' drugs are dealt out once; the others count the journals of each drug, for either side of a pair.
    assert plan.count("Exchange hashpartitioning") == 3
