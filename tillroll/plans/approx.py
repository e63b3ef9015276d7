"""Approximate reports: cheap enough to refresh on every dashboard load.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) merge map-side like any other aggregate, so their cost is one
pass with no exact distinct or sort per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.operators.enrich import product_lines


def approx_active_customers(orders: DataFrame, products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per calendar month (relative standard deviation ``rsd``)."""
    lines = product_lines(orders, products)
    return (
        lines.groupBy(M.month_start().alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_active_customers"))
        .orderBy("month")
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per customer country.

    Rank error is at most ``1 / accuracy`` of the country's orders.
    """
    per_order = fact.groupBy("country", "order_id").agg(F.sum("revenue_inr").alias("value"))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        per_order.groupBy("country")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "country",
            "orders",
            F.col("_q")[0].alias("p50_inr"),
            F.col("_q")[1].alias("p90_inr"),
            F.col("_q")[2].alias("p99_inr"),
        )
        .orderBy("country")
    )


def sampled_kpi_estimate(fact: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Monthly revenue and gross profit estimated from a random sample of whole orders.

    An order is kept when a hash of its id and ``seed`` falls under
    ``fraction``, so all its lines are kept or dropped together and the
    sample is the same on every run and partitioning. Estimates scale
    sampled sums by ``1 / fraction`` (Horvitz-Thompson); the standard errors
    come from the sampled orders' squared totals.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(buckets)) < int(fraction * buckets)
    sampled = fact.filter(keep)
    per_order = sampled.groupBy(M.month_start().alias("month"), "order_id").agg(
        F.sum("revenue_inr").cast("double").alias("r"), F.sum("gross_profit_inr").cast("double").alias("g")
    )
    p = float(fraction)
    scale = 1.0 / p
    var_factor = (1.0 - p) / (p * p)
    return (
        per_order.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sampled_orders"),
            (F.sum("r") * scale).alias("est_revenue_inr"),
            (F.sum("g") * scale).alias("est_gross_profit_inr"),
            F.sqrt(F.sum(F.col("r") * F.col("r")) * var_factor).alias("revenue_std_error"),
            F.sqrt(F.sum(F.coalesce(F.col("g"), F.lit(0.0)) * F.coalesce(F.col("g"), F.lit(0.0))) * var_factor).alias(
                "gross_profit_std_error"
            ),
        )
        .withColumn("sample_fraction", F.lit(p))
        .orderBy("month")
    )
