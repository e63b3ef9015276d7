"""When first-time buyers order again, and whether a deep first discount brings them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.combine import scalar_of
from tillroll.operators.enrich import unique_customers


def first_two_orders(orders: DataFrame, *first_values: Column) -> DataFrame:
    """Per customer_id: ``first_date``, ``next_date`` of the second order (NULL if none) and values of the first order.

    ``orders`` has one row per customer_id and order_id with its order_date.
    Orders of a day are merged first, so a window never holds more rows of a
    buyer than there are days.
    """
    first = F.min(F.struct("order_id", *first_values)).alias("_first")
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_orders"), first)
    in_time = Window.partitionBy("customer_id").orderBy("order_date")
    next_day = F.when(F.col("_orders") > 1, F.col("order_date")).otherwise(F.lead("order_date").over(in_time))
    return (
        days.withColumn("next_date", next_day)
        .withColumn("_nth", F.row_number().over(in_time))
        .where("_nth = 1")
        .select("customer_id", F.col("order_date").alias("first_date"), "next_date", "_first.*")
    )


def repeat_purchase_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated share of a segment's buyers still without a second order, by days since the first (Kaplan-Meier).

    Buyers without a second order count for as long as they were watched, up to
    the latest order date, and then leave; so recent buyers lower no rate. One
    row per segment and day on which somebody repeats.
    """
    latest = scalar_of(orders, F.max("order_date"))
    lines = orders.select("customer_id", "order_id", "order_date").join(unique_customers(customers, "customer_id", "segment"), "customer_id")
    placed = lines.groupBy("customer_id", "segment", "order_id").agg(F.min("order_date").alias("order_date"))
    buyers = first_two_orders(placed, F.col("segment"))
    ends = buyers.groupBy("segment", F.date_diff(F.coalesce("next_date", latest), "first_date").alias("day")).agg(
        F.count("next_date").alias("repeated"), F.count(F.lit(1)).alias("_ended")
    )
    by_day = Window.partitionBy("segment").orderBy("day")
    rest = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    kept = 1 - F.col("repeated") / F.col("at_risk")
    return (
        ends.withColumn("at_risk", F.sum("_ended").over(rest))
        .withColumn("single_share", F.product(kept).over(by_day))
        .where("repeated > 0")
        .select("segment", "day", "at_risk", "repeated", "single_share")
        .orderBy("segment", "day")
    )


def discount_effect(orders: DataFrame, fact: DataFrame, above: int = 20, days: int = 180) -> DataFrame:
    """Per segment, how much more often buyers return within ``days`` after a first order discounted by more than ``above`` percent.

    The plain difference mixes the discount with who gets it. The adjusted one
    compares buyers of the same country, segment, channel and quarter only, each
    such kind weighted by its discounted buyers. Buyers whose ``days`` are not
    over yet do not count.
    """
    latest = scalar_of(orders, F.max("order_date"))
    kind = ["country", "segment", "acquisition_channel"]
    deep = F.coalesce(F.max(F.col("discount_pct") > above), F.lit(False)).alias("deep")
    placed = fact.groupBy("customer_id", *kind, "order_id").agg(F.min("order_date").alias("order_date"), deep)
    buyers = first_two_orders(placed, F.col("deep"), *map(F.col, kind)).where(F.col("first_date") <= F.date_sub(latest, days))
    returned = F.coalesce(F.date_diff("next_date", "first_date") <= days, F.lit(False))

    def counts(name: str, of: Column) -> list[Column]:
        return [F.count_if(of).alias(f"{name}_buyers"), F.count_if(of & returned).alias(f"{name}_returned")]

    kinds = buyers.groupBy(*kind, F.trunc("first_date", "quarter").alias("_quarter")).agg(
        *counts("deep", F.col("deep")), *counts("other", ~F.col("deep"))
    )
    comparable = (F.col("deep_buyers") > 0) & (F.col("other_buyers") > 0)

    difference = F.col("deep_returned") / F.col("deep_buyers") - F.col("other_returned") / F.col("other_buyers")
    sums = kinds.withColumn("_gain", F.when(comparable, F.col("deep_buyers") * difference)).groupBy("segment").agg(
        *[F.sum(c).alias(c) for c in ("deep_buyers", "deep_returned", "other_buyers", "other_returned")],
        F.coalesce(F.sum(F.when(comparable, F.col("deep_buyers"))), F.lit(0)).alias("compared_buyers"),
        F.sum("_gain").alias("_gain"),
    )
    return sums.select(
        "segment",
        (F.col("deep_buyers") + F.col("other_buyers")).alias("buyers"),
        "deep_buyers",
        F.when(comparable, difference).alias("plain_effect"),
        "compared_buyers",
        F.when(F.col("compared_buyers") > 0, F.col("_gain") / F.col("compared_buyers")).alias("adjusted_effect"),
    ).orderBy("segment")
