"""CSV round trips, published marts and month-partitioned storage."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.plans import publish
from tillroll.plans.publish import csv_roundtrip, publish_marts, read_orders_by_month, store_orders_by_month
from tillroll.plans.quality import MartMismatchError
from tillroll.sources.schemas import CUSTOMERS
from tillroll.sources.tables import load_retail
from tillroll.storage import materialize, short_lived_shuffles

# Made-up customers with awkward text: commas, quotes, spaces, decomposed accents, NULLs.
AWKWARD = [
    ("C0001", None, "Québec", "Canada", "Quebec", "Family", "Organic"),
    ("C0002", None, " pune  ", "india", "West", None, "Paid, Search"),
    ("C0003", None, 'say "hi"', "Canada", " Ontario", "Student", None),
    ("C0003", None, 'say "hi"', "Canada", " Ontario", "Student", None),
    ("C0004", dt.date(2025, 1, 2), "two\nlines", "Canada\t", "a\\b", " ", "'x'"),
]


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_roundtrip_keeps_every_byte(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, CUSTOMERS)
    back = csv_roundtrip(df, os.path.join(scratch_dir, "c"))
    assert back.schema == df.schema
    assert _multiset(back) == _multiset(df)
    text = b"".join(open(f, "rb").read() for f in glob.glob(os.path.join(scratch_dir, "c", "part-*")))
    assert text.startswith(b"customer_id,signup_date,city")
    assert text.endswith(b"\r\n") and b"\n" not in text.replace(b"\r\n", b"").replace(b"two\nlines", b"")
    assert b'C0002,," pune  ",india,West,,"Paid, Search"\r\n' in text
    assert b'C0004,2025-01-02,"two\nlines","Canada\t",a\\b," ",\'x\'\r\n' in text
    assert b'"say ""hi"""' in text and b'"Paid, Search"' in text


def test_csv_roundtrip_of_odd_customers(spark, scratch_dir):
    df = load_retail(spark, table_dir("odd")).customers
    back = csv_roundtrip(df, os.path.join(scratch_dir, "odd"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_publish_marts_writes_six_folders_and_reruns_cleanly(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    first = {r["table"]: r["rows"] for r in publish_marts(t, scratch_dir).collect()}
    assert set(first) == {"customers", "products", "orders", "monthly_kpis", "segment_profitability", "churn_risk"}
    assert first["orders"] == t.orders.count() and first["customers"] == t.customers.count()
    files = sorted(glob.glob(os.path.join(scratch_dir, "*", "part-*")))
    again = {r["table"]: r["rows"] for r in publish_marts(t, scratch_dir).collect()}
    assert again == first
    assert len(sorted(glob.glob(os.path.join(scratch_dir, "*", "part-*")))) == len(files)
    head = open(glob.glob(os.path.join(scratch_dir, "monthly_kpis", "part-*"))[0], "rb").read()
    assert head.startswith(b"month,orders,revenue_inr,gross_profit_inr,gross_margin_pct,sla_breach_rate_pct\r\n")


def test_store_orders_by_month_round_trip_and_pruning(spark, scratch_dir):
    orders = load_retail(spark, table_dir("odd")).orders
    path = os.path.join(scratch_dir, "by_month")
    summary = store_orders_by_month(orders, path)
    assert summary.agg(F.sum("rows")).collect()[0][0] == orders.count()
    store_orders_by_month(orders, path)
    back = read_orders_by_month(spark, path)
    assert back.drop("month").exceptAll(orders).count() == 0 and orders.exceptAll(back.drop("month")).count() == 0
    plan = back.filter(F.col("month") == F.lit("2024-03-01").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_views_answer_sql(spark):
    from tillroll.operators.enrich import order_economics
    from tillroll.plans.profitability import region_profitability
    from tillroll.sources.tables import register_views

    t = load_retail(spark, table_dir("odd"))
    register_views(t, prefix="retail_")
    total = spark.sql(
        "SELECT SUM(o.quantity * o.unit_price_inr) FROM retail_orders o "
        "JOIN retail_products p ON p.product_id = o.product_id "
        "JOIN (SELECT DISTINCT * FROM retail_customers) c ON c.customer_id = o.customer_id"
    ).collect()[0][0]
    fact = order_economics(t.orders, t.customers, t.products)
    assert total == region_profitability(fact).agg(F.sum("revenue_inr")).collect()[0][0]


def test_publishing_stops_on_inconsistent_reports(spark, scratch_dir, monkeypatch):
    from tillroll.plans import profitability, quality
    from tillroll.plans.publish import publish_dashboard_tables

    t = load_retail(spark, table_dir("odd"))
    counts = {r["table"]: r["rows"] for r in publish_dashboard_tables(t, scratch_dir, reconcile=True).collect()}
    assert len(counts) == 23
    # A broken region report that loses one region must stop publishing before anything is written.
    original = profitability.region_profitability
    monkeypatch.setattr(profitability, "region_profitability", lambda fact: original(fact).limit(1))
    with pytest.raises(quality.MartMismatchError):
        publish_dashboard_tables(t, os.path.join(scratch_dir, "bad"), reconcile=True)
    assert not os.path.exists(os.path.join(scratch_dir, "bad"))


@pytest.mark.parametrize("damaged", ["monthly_kpis", "segment_profitability", "churn_risk"])
def test_damaged_mart_files_stop_publishing(spark, scratch_dir, monkeypatch, damaged):
    """Rows lost after a mart was computed, between writing and reading it, are noticed."""
    written = publish.materialize

    def lossy(df, name):
        out = written(df, name)
        return out.limit(1) if name == f"staged_{damaged}" else out

    monkeypatch.setattr(publish, "materialize", lossy)
    folder = os.path.join(scratch_dir, "marts")
    with pytest.raises(MartMismatchError):
        publish_marts(load_retail(spark, table_dir("odd")), folder)
    assert not os.path.exists(folder)


def test_base_tables_come_back_equal(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    for name in ("orders", "customers", "products"):
        table = getattr(t, name)
        back = csv_roundtrip(table, os.path.join(scratch_dir, name))
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_shuffle_files_go_when_a_query_ends(spark):
    """A job of many queries must not keep the shuffled data of all of them."""
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        names = [files.getAllFiles().apply(k).getName() for k in range(files.getAllFiles().size())]
        return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}

    before = shuffled()
    with short_lived_shuffles(spark):
        materialize(spark.range(1000).repartition(3, "id"), "shuffled")
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled() - before
