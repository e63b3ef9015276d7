"""Where gross profit goes: returns, discounts, product cost and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import metrics as M


def returns_margin_impact(fact: DataFrame, returns: DataFrame) -> DataFrame:
    """Per sold product: return rate, refunds, and revenue, profit and margin after them.

    Sales are first summed per order and product, so a return meets one row
    however many lines it matches. Returns of unknown sales are left out; goods
    fit for resale give their unit cost back.
    """
    quantity = F.col("quantity").cast("bigint")
    returned = (
        returns.distinct()
        .groupBy("order_id", "product_id")
        .agg(
            F.sum(quantity).alias("_returned"),
            F.sum("refund_inr").alias("_refund"),
            F.sum(F.when(F.col("resaleable"), quantity)).alias("_resaleable"),
        )
    )
    sold = fact.groupBy("order_id", "product_id", "unit_cost_inr").agg(
        F.sum("quantity").alias("_units"), M.sum_money("revenue_inr").alias("_rev"), M.sum_money("gross_profit_inr").alias("_gp")
    )

    def money(name):
        return F.coalesce(M.sum_money(name), F.lit(0)).cast(M.MONEY)

    totals = (
        sold.join(returned, ["order_id", "product_id"], "left")
        .withColumn("_recovered", F.col("_resaleable") * F.col("unit_cost_inr"))
        .groupBy("product_id")
        .agg(
            F.sum("_units").alias("units"),
            F.coalesce(F.sum("_returned"), F.lit(0)).alias("returned_units"),
            money("_refund").alias("refund_inr"),
            money("_recovered").alias("recovered_cost_inr"),
            money("_rev").alias("_revenue"),
            money("_gp").alias("_profit"),
        )
        .withColumn("net_revenue_inr", (F.col("_revenue") - F.col("refund_inr")).cast(M.MONEY))
        .withColumn("net_profit_inr", (F.col("_profit") - F.col("refund_inr") + F.col("recovered_cost_inr")).cast(M.MONEY))
    )
    return totals.select(
        "product_id",
        "units",
        "returned_units",
        M.pct("returned_units", "units").alias("return_rate_pct"),
        "refund_inr",
        "recovered_cost_inr",
        "net_revenue_inr",
        "net_profit_inr",
        M.pct("net_profit_inr", "net_revenue_inr").alias("net_margin_pct"),
    ).orderBy("product_id")


def profit_change_drivers(
    fact: DataFrame,
    before: tuple[str, str] = ("2024-01-01", "2024-12-31"),
    after: tuple[str, str] = ("2025-01-01", "2025-12-31"),
) -> DataFrame:
    """Per category, the change in gross profit between two date ranges split by cause.

    Volume is measured at list prices. Had discounts, costs and delivery grown
    in step with it, only the volume effect would remain; each other effect is
    what that item cost beyond its share, negative where it lowered profit.
    The effects add up to the change. They are NULL without earlier sales.
    """
    parts = {
        "g": F.col("gross_profit_inr"),
        "d": F.col("discount_given_inr"),
        "c": F.col("cogs_inr"),
        "v": F.col("delivery_cost_inr"),
        "l": F.col("quantity") * F.col("list_price_inr"),
    }
    periods = [F.col("order_date").between(*(F.lit(day).cast("date") for day in period)) for period in (before, after)]
    sums = [
        F.coalesce(M.sum_money(F.when(inside, value)), F.lit(0)).cast(M.MONEY).alias(f"{name}{i}")
        for i, inside in enumerate(periods)
        for name, value in parts.items()
    ]
    totals = fact.where((periods[0] | periods[1]) & F.col("delivery_cost_inr").isNotNull()).groupBy("category").agg(*sums)

    def amount(name):
        return F.col(name).cast("double")

    growth = F.when(F.col("l0") != 0, amount("l1") / amount("l0"))
    return totals.select(
        "category",
        F.col("g0").alias("profit_before_inr"),
        F.col("g1").alias("profit_after_inr"),
        (amount("g0") * (growth - 1)).alias("volume_effect_inr"),
        (amount("d0") * growth - amount("d1")).alias("discount_effect_inr"),
        (amount("c0") * growth - amount("c1")).alias("cost_effect_inr"),
        (amount("v0") * growth - amount("v1")).alias("delivery_effect_inr"),
    ).orderBy("category")
