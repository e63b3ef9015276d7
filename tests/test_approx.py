"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.operators.enrich import order_economics
from tillroll.plans import approx, profitability
from tillroll.sources.tables import load_retail


def test_active_customers_within_five_percent(spark):
    t = load_retail(spark, table_dir("sf0.01"))
    exact = {r["month"]: r["active_customers"] for r in profitability.monthly_kpi_trend(t.orders, t.products).collect()}
    est = {r["month"]: r["approx_active_customers"] for r in approx.approx_active_customers(t.orders, t.products).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_order_value_quantiles_rank_error(spark):
    t = load_retail(spark, table_dir("sf0.01"))
    fact = order_economics(t.orders, t.customers, t.products)
    got = {r["country"]: r for r in approx.approx_order_value_quantiles(fact).collect()}
    values = fact.groupBy("country", "order_id").agg(F.sum("revenue_inr").cast("double").alias("v"))
    by_country = {}
    for r in values.collect():
        by_country.setdefault(r["country"], []).append(r["v"])
    for country, vals in by_country.items():
        vals.sort()
        n = len(vals)
        assert got[country]["orders"] == n
        for q, col in [(0.5, "p50_inr"), (0.9, "p90_inr"), (0.99, "p99_inr")]:
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got[country][col] <= hi


def test_full_sample_is_exact(spark):
    t = load_retail(spark, table_dir("odd"))
    fact = order_economics(t.orders, t.customers, t.products)
    est = {str(r["month"]): r["est_revenue_inr"] for r in approx.sampled_kpi_estimate(fact, fraction=1.0).collect()}
    exact = fact.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.sum("revenue_inr").cast("double").alias("r"))
    for r in exact.collect():
        assert abs(est[str(r["m"])] - r["r"]) < 1e-3


def test_sample_estimate_close_to_total(spark):
    t = load_retail(spark, table_dir("sf0.01"))
    fact = order_economics(t.orders, t.customers, t.products)
    est = approx.sampled_kpi_estimate(fact, fraction=0.2).agg(F.sum("est_revenue_inr"), F.sqrt(F.sum(F.col("revenue_std_error") ** 2))).collect()[0]
    exact = float(fact.agg(F.sum("revenue_inr")).collect()[0][0])
    assert abs(est[0] - exact) <= 4 * est[1]
