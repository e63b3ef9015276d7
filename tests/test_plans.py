"""Physical plans: scans prune columns and push filters; no Cartesian products or Python rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll import jobs
from tillroll.operators.enrich import customer_lines, order_economics
from tillroll.plans import profitability, publish
from tillroll.plans.profitability import product_actions
from tillroll.plans.quality import clean_orders
from tillroll.sources.tables import load_retail
from tillroll.storage import fresh_folder, materialize
from tillroll.streaming.order_streams import _known_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["monthly_kpi_trend", "region_profitability", "churn_risk_customers", "executive_kpis", "product_actions",
     "cohort_retention", "geo_drilldown", "deep_discount_review", "channel_quality", "churn_trend_monthly",
     "late_delivery_repeat_impact", "winback_list", "data_quality_report", "mart_reconciliation"],
)
def test_no_cartesian_or_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, table_dir("sf0.001")))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.monthly_kpi_trend(spark, table_dir("sf0.001")))
    scan = [line for line in plan.split("\n") if "retail_orders" in line][0]
    assert "payment_method" not in scan and "loaded_at" not in scan


def _final_lines(plan: str):
    """Lines of an executed plan without the initial plans that adaptive execution replaced."""
    skipped = None
    for line in plan.split("\n"):
        indent = len(line) - len(line.lstrip(" :+-"))
        if skipped is not None and indent >= skipped:
            continue
        skipped = indent if "== Initial Plan ==" in line else None
        if skipped is None:
            yield line


@pytest.mark.parametrize("name", ["product_actions", "deep_discount_review", "channel_quality"])
def test_lines_are_read_once(spark, name):
    report = getattr(jobs, name)(spark, table_dir("sf0.01"))
    report.collect()
    scans = [line for line in _final_lines(_plan(report)) if "FileScan" in line and "unit_price_inr" in line]
    assert len(scans) == 1


def test_slice_filters_reach_the_scan(spark):
    t = load_retail(spark, table_dir("sf0.001"))
    fact = order_economics(t.orders, t.customers, t.products)
    plan = _plan(profitability.filtered_kpis(fact, month=["2025-03"], country=["India"]))
    orders_scan = [line for line in plan.split("\n") if "retail_orders" in line][0]
    customers_scan = [line for line in plan.split("\n") if "retail_customers" in line][0]
    assert "order_date" in orders_scan.split("PushedFilters")[1]
    assert "country" in customers_scan.split("PushedFilters")[1]


def test_heavy_buyer_is_split_in_the_customer_join(spark):
    """One buyer with most lines must not end in a single task once customers are too many to broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    t = load_retail(spark, table_dir("sf0.01"))
    lines = t.orders.repartition(8).withColumn("customer_id", F.when(F.rand(1) < 0.7, "C0001").otherwise(F.col("customer_id")))
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = customer_lines(lines, t.customers).select("order_id", "country")
        joined.write.format("noop").mode("overwrite").save()
        joined.collect()
        assert "SortMergeJoin(skew=true)" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def test_customers_are_not_broadcast(spark):
    """Customers grow with the business, and their file size says little about their size in memory."""
    t = load_retail(spark, table_dir("sf0.001"))
    plan = _plan(customer_lines(t.orders, t.customers).select("order_id", "country"))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_negative_revenue_counts_by_its_margin(spark):
    """Margins of 130 % and 10 %: the first is high although its revenue is negative."""
    rows = [("P1", "a", "x", Decimal(-100), Decimal(-130)), ("P2", "a", "y", Decimal(1000), Decimal(100))]
    fact = spark.createDataFrame(rows, "product_id string, category string, product_name string, revenue_inr decimal(24,2), gross_profit_inr decimal(24,2)")
    assert [r["action"] for r in product_actions(fact).collect()] == ["bundle", "promote"]


def test_tasks_stay_small_in_a_session_with_few_partitions(spark):
    """More lines must make more tasks, not larger ones."""
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k"}
    t = load_retail(spark, table_dir("sf0.01"))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        tasks = customer_lines(t.orders, t.customers).select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    assert tasks > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rollup_counts_orders_once_at_each_level(spark):
    """One order with two products of a category and one of another; NULL is a group of its own."""
    rows = [("O1", "a", "x"), ("O1", "a", "y"), ("O1", "b", "z"), ("O1", "a", "x"), ("O2", None, None), ("O2", "a", None)]
    fact = spark.createDataFrame([(*r, Decimal(10), Decimal(1)) for r in rows], "order_id string, category string, product_name string, revenue_inr decimal(24,2), gross_profit_inr decimal(24,2)")
    matrix = profitability.category_product_matrix(fact)
    found = {(r["level"], r["category"], r["product_name"]): (r["orders"], int(r["revenue_inr"])) for r in matrix.collect()}
    assert found == {
        ("total", None, None): (2, 60), ("category", None, None): (1, 10), ("category", "a", None): (2, 40), ("category", "b", None): (1, 10),
        ("product", None, None): (1, 10), ("product", "a", None): (1, 10), ("product", "a", "x"): (1, 20), ("product", "a", "y"): (1, 10), ("product", "b", "z"): (1, 10),
    }
    expands = [line for line in _plan(matrix).split("\n") if "Expand [" in line]
    assert expands and not any("order_id" in line for line in expands), "sums are rolled up, not orders"


def test_cleaning_shuffles_order_lines_once(spark):
    """One shuffle of the lines and one of the customers serve both the removal of repeats and the join."""
    t = load_retail(spark, table_dir("sf0.001"))
    assert _plan(clean_orders(t.orders, t.customers, t.products)).count("Exchange hashpartitioning") == 2


def test_marts_are_built_from_the_columns_they_use(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(publish, "materialize", lambda df, name: stored.setdefault(name, df.columns) and materialize(df, name))
    publish.publish_marts(load_retail(spark, table_dir("sf0.001")), fresh_folder(spark, "marts"))
    assert set(stored["marts_fact"]) == {"order_date", "customer_id", "country", "segment", "revenue_inr", "gross_profit_inr", "is_late"}


def test_streams_read_only_the_country_of_customers(spark):
    t = load_retail(spark, table_dir("sf0.001"))
    plan = _plan(_known_lines(t.orders, t.customers, t.products))
    scan = [line for line in plan.split("\n") if "retail_customers" in line][0]
    assert "country" in scan and "segment" not in scan
