"""The dashboard store answers filters like the reports that read the order lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.operators.enrich import order_economics
from tillroll.plans import cube, profitability
from tillroll.sources.tables import load_retail
from tillroll.storage import fresh_folder

EXACT = ["revenue_inr", "gross_profit_inr", "gross_margin_pct", "sla_breach_rate_pct"]


def assert_close(got, exact):
    assert [got[c] for c in EXACT] == [exact[c] for c in EXACT]
    assert abs(got["approx_orders"] - exact["orders"]) <= 0.05 * exact["orders"]
    assert abs(got["approx_buyers"] - exact["buyers"]) <= 0.05 * exact["buyers"]
    assert abs(got["approx_repeat_rate_pct"] - float(exact["repeat_customer_rate_pct"])) <= 3


@pytest.mark.parametrize(("folder", "sampled"), [("sf0.01", 8192), ("sf0.1", 4096), ("odd", 8192)])
def test_store_answers_filters(spark, folder, sampled):
    t = load_retail(spark, table_dir(folder))
    fact = order_economics(t.orders, t.customers, t.products).cache()
    path = fresh_folder(spark, "cube")
    cube.write_cube(fact, path, sampled)
    rows = {(r["field"], r["value"]): r for r in cube.read_cube(spark, path, by=cube.FIELDS).collect()}
    assert_close(rows["all", None], profitability.executive_kpis(fact).first())
    assert [k for k in rows if k[1] is None] == [("all", None)]
    for field in cube.FIELDS:
        value = max(v for f, v in rows if f == field)
        assert_close(rows[field, value], profitability.filtered_kpis(fact, **{field: [value]}).first())
    countries, segments = sorted(v for f, v in rows if f == "country"), sorted(v for f, v in rows if f == "segment")
    some = {"country": countries[:2], "segment": segments[-2:], "month": []}
    assert_close(cube.read_cube(spark, path, **some).first(), profitability.filtered_kpis(fact, **some).first())
    fact.unpersist()


def test_thin_samples_estimate_all_buyers(spark):
    t = load_retail(spark, table_dir("sf0.1"))
    path = fresh_folder(spark, "cube")
    one = order_economics(t.orders, t.customers, t.products)
    for field in ("country", "region", "segment", "category", "acquisition_channel"):
        one = one.withColumn(field, F.lit("one"))
    cube.write_cube(one, path, 200)
    assert spark.read.parquet(f"{path}/totals").where("share < 1").count() > 0
    row, exact = cube.read_cube(spark, path).first(), profitability.executive_kpis(one).first()
    assert abs(row["approx_buyers"] - exact["buyers"]) <= 0.3 * exact["buyers"]


def test_buyers_are_shuffled_before_they_are_copied_per_field(spark):
    t = load_retail(spark, table_dir("sf0.001"))
    path = fresh_folder(spark, "cube")
    cube.write_cube(order_economics(t.orders, t.customers, t.products), path)
    plan = cube.read_cube(spark, path, by=cube.FIELDS)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(buyer#" in plan


def test_store_keeps_each_buyer_once_per_combination(spark):
    """Buyer C1 has two orders in one combination and one in another; the order O1 has two lines."""
    rows = [("C1", "O1", "a"), ("C1", "O1", "a"), ("C1", "O2", "a"), ("C1", "O3", None), ("C2", "O4", "a")]
    fact = spark.createDataFrame(rows, "customer_id string, order_id string, category string").select(
        "*", *[F.lit("one").alias(c) for c in ("country", "region", "segment", "acquisition_channel")],
        F.lit("2025-01-01").cast("date").alias("order_date"), F.lit(False).alias("is_late"),
        *[F.lit(1).cast("decimal(24,2)").alias(c) for c in ("revenue_inr", "gross_profit_inr")],
    )
    path = fresh_folder(spark, "cube")
    cube.write_cube(fact, path)
    buyers = spark.read.parquet(f"{path}/buyers").select("category", "buyer", "first", "last")
    expected = fact.groupBy("category", F.xxhash64("customer_id")).agg(F.min(F.xxhash64("order_id")), F.max(F.xxhash64("order_id")))
    assert sorted(map(str, buyers.collect())) == sorted(map(str, expected.toDF(*buyers.columns).collect()))
