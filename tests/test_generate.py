"""Seeded order generation: reproducible, keyed into the given tables, right frequencies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.plans.generate import DISCOUNT_WEIGHTS, QUANTITY_WEIGHTS, generate_customers, generate_orders, uniform
from tillroll.sources.tables import load_retail

N = 20000


@pytest.fixture(scope="module")
def generated(spark):
    t = load_retail(spark, table_dir("odd"))
    return t, generate_orders(spark, t.customers, t.products, N, seed=43).cache()


def test_same_rows_whatever_the_partitioning(spark, generated):
    t, rows = generated
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = generate_orders(spark, t.customers, t.products, N, seed=43)
        assert again.exceptAll(rows).count() == 0 and rows.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_keys_and_shape(generated):
    t, rows = generated
    assert rows.count() == N
    assert rows.select("order_id").distinct().count() == N
    assert rows.join(t.customers, "customer_id", "left_anti").count() == 0
    assert rows.join(t.products, "product_id", "left_anti").count() == 0
    nulls = rows.select([F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns]).collect()[0]
    assert all(v == 0 for v in nulls)
    bounds = rows.agg(F.min("order_date"), F.max("order_date")).collect()[0]
    assert str(bounds[0]) >= "2024-01-01" and str(bounds[1]) <= "2025-12-31"
    assert rows.filter(F.col("actual_delivery_date") <= F.col("order_date")).count() == 0


@pytest.mark.parametrize("column,weights", [("quantity", QUANTITY_WEIGHTS), ("discount_pct", DISCOUNT_WEIGHTS)])
def test_frequencies_within_four_standard_errors(generated, column, weights):
    _, rows = generated
    counts = {r[0]: r[1] for r in rows.groupBy(column).count().collect()}
    total = sum(w for _, w in weights)
    for value, w in weights:
        p = w / total
        se = math.sqrt(p * (1 - p) / N)
        assert abs(counts.get(value, 0) / N - p) <= 4 * se, (value, counts.get(value))


def test_net_price_and_delivery_rules(spark, generated):
    t, rows = generated
    joined = rows.join(t.products.select("product_id", "list_price_inr"), "product_id")
    expected = F.round(F.col("list_price_inr") * (100 - F.col("discount_pct")) / 100, 2)
    assert joined.filter(F.col("unit_price_inr") != expected).count() == 0
    cust = t.customers.dropDuplicates(["customer_id"]).select("customer_id", "country")
    d = rows.join(cust, "customer_id").withColumn(
        "_base", F.when(F.col("country") == "India", 90).otherwise(260)
    ).withColumn("_extra", F.col("delivery_cost_inr") - F.col("_base"))
    assert d.filter((F.col("_extra") < 0) | (F.col("_extra") > 220)).count() == 0


def test_draws_reach_beyond_32_bits(spark):
    size = 1 << 40
    draws = spark.range(2000).select(F.floor(uniform(1, "key", F.col("id")) * size).cast("bigint").alias("k"))
    low = draws.select(F.col("k").bitwiseAND((1 << 8) - 1).alias("low")).distinct().count()
    assert draws.filter(F.col("k") > 1 << 32).count() > 1900 and low > 200


def test_generated_customers_follow_the_landed_ones(spark):
    t = load_retail(spark, table_dir("odd"))
    n = 20000
    people = generate_customers(spark, t.customers, n, seed=42).cache()
    assert people.select("customer_id").distinct().count() == people.count() == n
    landed = t.customers.distinct()
    total = landed.count()
    for column in ("segment", "acquisition_channel", "region"):
        counts = {r[0]: r[1] for r in people.groupBy(column).count().collect()}
        for value, seen in landed.groupBy(column).count().collect():
            p = seen / total
            assert abs(counts.get(value, 0) / n - p) <= 5 * math.sqrt(p * (1 - p) / n)
    orders = generate_orders(spark, people, t.products, 5000, seed=43)
    assert orders.join(people, "customer_id", "left_anti").count() == 0


def test_customers_are_drawn_without_broadcasts(spark):
    """The landed customers may be many millions, so no draw may send them to every task."""
    customers = load_retail(spark, table_dir("sf0.001")).customers
    plan = generate_customers(spark, customers, 50)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 4 and "Broadcast" not in plan
