"""Stream jobs survive a stop and restart without loss or double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.operators.enrich import order_economics
from tillroll.plans import profitability, quality, retention
from tillroll.sources.tables import load_feed, load_retail
from tillroll.streaming import order_streams as S


def _land(df, landing, period_col, periods):
    for p in periods:
        df.filter(period_col == p).coalesce(1).write.mode("overwrite").parquet(f"{landing}/period={p}")


def _periods(df, period_col):
    return [r[0] for r in df.select(period_col.alias("p")).distinct().orderBy("p").collect()]


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_monthly_kpis_and_churn_survive_restart(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    period = F.date_format("loaded_at", "yyyy-MM")
    periods = _periods(t.orders, period)
    half = len(periods) // 2
    landing = os.path.join(scratch_dir, "landing")
    mart, state = os.path.join(scratch_dir, "mart"), os.path.join(scratch_dir, "state")
    ck1, ck2 = os.path.join(scratch_dir, "ck1"), os.path.join(scratch_dir, "ck2")

    def run():
        S.start_monthly_kpis(spark, landing, t.customers, t.products, mart, ck1, trigger_once=True, files_per_batch=3).awaitTermination()
        S.start_churn_state(spark, landing, state, ck2, trigger_once=True, files_per_batch=3).awaitTermination()

    _land(t.orders, landing, period, periods[:half])
    run()
    partial = S.read_monthly_kpis(spark, mart).count()
    assert partial > 0
    _land(t.orders, landing, period, periods[half:])
    run()
    fact = order_economics(t.orders, t.customers, t.products)
    assert _same(S.read_monthly_kpis(spark, mart), profitability.monthly_kpis(fact))
    assert _same(S.read_churn_state(spark, state, t.customers), retention.churn_risk(t.orders, t.customers))


def test_ingest_ignores_redelivered_files_across_runs(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    feed = load_feed(spark, table_dir("odd"))
    period = F.regexp_extract("source_file", r"(\d{4}-\d{2})-\d{2}", 1)
    periods = _periods(feed, period)
    landing, out, ck = (os.path.join(scratch_dir, x) for x in ["landing", "out", "ck"])
    _land(feed, landing, period, periods[:3])
    S.start_order_ingest(spark, landing, t.customers, t.products, out, ck, trigger_once=True).awaitTermination()
    # The same first month arrives again under a new folder, with the rest.
    feed.filter(period == periods[0]).write.mode("overwrite").parquet(f"{landing}/again={periods[0]}")
    _land(feed, landing, period, periods[3:])
    S.start_order_ingest(spark, landing, t.customers, t.products, out, ck, trigger_once=True).awaitTermination()
    assert _same(S.read_ingested(spark, out), quality.parse_order_feed(feed, t.customers, t.products))
    for part in ("orders", "quarantine"):
        folders = [files for _, _, files in os.walk(f"{out}/{part}") if any(f.endswith(".parquet") for f in files)]
        assert max(sum(f.endswith(".parquet") for f in files) for files in folders) == 1


def test_incremental_refresh_restates_late_months(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    period = F.date_format("loaded_at", "yyyy-MM")
    periods = _periods(t.orders, period)
    landing, store, ck = (os.path.join(scratch_dir, x) for x in ["landing", "store", "ck"])
    _land(t.orders, landing, period, periods[:-3])
    S.start_incremental_refresh(spark, landing, t.customers, t.products, store, ck, trigger_once=True, files_per_batch=4).awaitTermination()
    _land(t.orders, landing, period, periods[-3:])
    S.start_incremental_refresh(spark, landing, t.customers, t.products, store, ck, trigger_once=True, files_per_batch=4).awaitTermination()
    fact = order_economics(t.orders, t.customers, t.products)
    assert _same(S.read_incremental_mart(spark, store), profitability.monthly_kpis(fact))
    touched = S.touched_lines(spark, f"{store}/lines", 0)
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert 0 < len(touched.inputFiles())
    progress = S.read_progress(spark, store)
    assert progress.agg(F.sum("lines")).collect()[0][0] == t.orders.count()


def test_snapshots_keep_results_and_shorten_reads(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    period = F.date_format("loaded_at", "yyyy-MM")
    periods = _periods(t.orders, period)
    landing, mart, ck = (os.path.join(scratch_dir, x) for x in ["landing", "mart", "ck"])
    _land(t.orders, landing, period, periods[:10])
    S.start_monthly_kpis(spark, landing, t.customers, t.products, mart, ck, trigger_once=True, files_per_batch=2, compact_every=2).awaitTermination()
    _land(t.orders, landing, period, periods[10:])
    S.start_monthly_kpis(spark, landing, t.customers, t.products, mart, ck, trigger_once=True, files_per_batch=2, compact_every=2).awaitTermination()
    assert os.path.isdir(mart + "_snapshots")
    fact = order_economics(t.orders, t.customers, t.products)
    assert _same(S.read_monthly_kpis(spark, mart), profitability.monthly_kpis(fact))


def test_churn_alerts_rise_with_time_and_late_lines_withdraw_them(spark, scratch_dir):
    """Lines made up for the test land in four deliveries, the job stopping after each."""
    landing, store, checkpoint = (os.path.join(scratch_dir, x) for x in ["landing", "store", "ck"])
    customers = spark.createDataFrame([(c, "India", "Family") for c in ("A", "A", "B")], "customer_id string, country string, segment string")

    def deliver(name, lines):
        rows = spark.createDataFrame(lines, "customer_id string, day string").selectExpr("customer_id", "CAST(day AS DATE) AS order_date")
        rows.write.parquet(f"{landing}/{name}")
        S.start_churn_alerts(spark, landing, store, checkpoint, trigger_once=True).awaitTermination()
        found = S.read_churn_alerts(spark, store, customers).collect()
        return [(r["customer_id"], *(str(r[c]) for c in ("last_order_date", "alert_date", "returned_on"))) for r in found]

    assert deliver("a", [("A", "2025-01-01"), ("B", "2025-01-10"), ("B", "2025-03-31")]) == []
    # Another buyer's order, even an unknown one's, moves the clock to the 90th day.
    alert = ("A", "2025-01-01", "2025-04-01", "None")
    assert deliver("b", [("Z", "2025-04-01")]) == [alert]
    assert deliver("c", [("A", "2025-06-01")]) == [(*alert[:3], "2025-06-01")]
    # A late line shows that A was never away for 90 days; B's silence is due by now.
    last = deliver("d", [("A", "2025-03-05"), ("A", "2025-03-05"), ("Z", "2025-07-01")])
    assert last == [("B", "2025-03-31", "2025-06-29", "None")]


def test_alerts_without_a_return_are_the_churned_customers(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    landing, store, checkpoint = (os.path.join(scratch_dir, x) for x in ["landing", "store", "ck"])
    period = F.date_format("loaded_at", "yyyy-MM")
    periods = _periods(t.orders, period)
    for some in (periods[:9], periods[9:]):
        _land(t.orders, landing, period, some)
        S.start_churn_alerts(spark, landing, store, checkpoint, trigger_once=True, files_per_batch=5).awaitTermination()
    away = S.read_churn_alerts(spark, store, t.customers).where("returned_on IS NULL").select("customer_id", "last_order_date")
    assert _same(away, retention.churn_risk_customers(t.orders, t.customers).select("customer_id", "last_order_date"))
