"""Retention reports: repeat purchase, churn, cohorts and customer value.

Per-customer state is always built by aggregation (``groupBy`` with
partial aggregation), never by collecting a customer's lines, so a buyer
with a huge share of all orders costs no more than any other key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.operators.combine import null_safe_join, scalar_of
from tillroll.operators.enrich import unique_customers
from tillroll.operators.first_order import flag_first_order_lines
from tillroll.operators.ranking import count_below, count_below_few_values, row_number_within
from tillroll.storage import materialize


def latest_order_date(orders: DataFrame) -> Column:
    """The data's as-of date: the latest order_date of all order lines, as a scalar column."""
    return scalar_of(orders, F.max("order_date"))


def _repeat_by_channel(lines: DataFrame, min_orders: int) -> DataFrame:
    per_buyer = lines.groupBy("acquisition_channel", "customer_id").agg(F.countDistinct("order_id").alias("_n"))
    return (
        per_buyer.groupBy("acquisition_channel")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_n") >= min_orders).alias("repeat_customers"))
        .select(
            "acquisition_channel",
            "customers",
            "repeat_customers",
            M.pct("repeat_customers", "customers").alias("repeat_rate_pct"),
        )
        .orderBy(F.desc_nulls_first("repeat_rate_pct"), "acquisition_channel")
    )


def _customer_order_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    side = unique_customers(customers).select("customer_id", "acquisition_channel")
    return orders.select("customer_id", "order_id", "order_date").join(side, "customer_id")


def repeat_rate_by_channel(orders: DataFrame, customers: DataFrame, min_orders: int = 2) -> DataFrame:
    """Share of buyers with at least ``min_orders`` distinct orders, per acquisition channel."""
    return _repeat_by_channel(_customer_order_lines(orders, customers), min_orders)


def repeat_rate_in_period(
    orders: DataFrame,
    customers: DataFrame,
    start: str | date = "2025-01-01",
    end: str | date = "2025-12-31",
    min_orders: int = 2,
) -> DataFrame:
    """Repeat rate per channel counting only orders dated within ``[start, end]``."""
    in_range = orders.filter(
        (F.col("order_date") >= F.lit(str(start)).cast("date")) & (F.col("order_date") <= F.lit(str(end)).cast("date"))
    )
    return _repeat_by_channel(_customer_order_lines(in_range, customers), min_orders)


def last_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per known customer: country, segment and latest order date.

    Orders are aggregated per customer before the join, so the join sees one
    row per buyer.
    """
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    side = unique_customers(customers).select("customer_id", "country", "segment", "region", "acquisition_channel")
    return last.join(side, "customer_id")


def churn_risk(orders: DataFrame, customers: DataFrame, days: int = 90, as_of=None) -> DataFrame:
    """Every buyer labelled High (inactive ``days`` or more) or Low, measured from ``as_of``.

    ``as_of`` defaults to the latest order date of all lines, unknown
    customers included.
    """
    anchor = latest_order_date(orders) if as_of is None else F.lit(str(as_of)).cast("date")
    labelled = last_orders(orders, customers).withColumn(
        "inactive_days", F.date_diff(anchor, F.col("last_order_date")).cast("int")
    )
    return labelled.select(
        "customer_id",
        "country",
        "segment",
        "last_order_date",
        "inactive_days",
        F.when(F.col("inactive_days") >= days, "High").otherwise("Low").alias("churn_risk"),
    ).orderBy("customer_id")


def churn_risk_customers(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Buyers inactive ``days`` or more before the latest order date, longest inactive first."""
    return (
        churn_risk(orders, customers, days)
        .filter(F.col("churn_risk") == "High")
        .select("customer_id", "country", "segment", "last_order_date", "inactive_days")
        .orderBy(F.desc("inactive_days"), "customer_id")
    )


def churn_by_segment(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Buyers and high-risk buyers per country and segment."""
    return (
        churn_risk(orders, customers, days)
        .groupBy("country", "segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("churn_risk") == "High").alias("high_risk_customers"))
        .select("country", "segment", "customers", "high_risk_customers", M.pct("high_risk_customers", "customers").alias("high_risk_pct"))
        .orderBy("country", "segment")
    )


def filtered_churn_risk(
    orders: DataFrame,
    customers: DataFrame,
    as_of=None,
    days: int = 90,
    country=None,
    region=None,
    segment=None,
    acquisition_channel=None,
) -> DataFrame:
    """Churn labels for a slice of customers, from an as-of date that filters do not move."""
    anchor = latest_order_date(orders) if as_of is None else F.lit(str(as_of)).cast("date")
    side = unique_customers(customers)
    slices = [("country", country), ("region", region), ("segment", segment), ("acquisition_channel", acquisition_channel)]
    for name, values in slices:
        if values:
            side = side.filter(F.col(name).isin(list(values)))
    last = (
        orders.filter(F.col("order_date") <= anchor)
        .groupBy("customer_id")
        .agg(F.max("order_date").alias("last_order_date"))
    )
    joined = last.join(side.select("customer_id", "country", "segment"), "customer_id")
    inactive = F.date_diff(anchor, F.col("last_order_date")).cast("int")
    return joined.select(
        "customer_id",
        "country",
        "segment",
        "last_order_date",
        inactive.alias("inactive_days"),
        F.when(inactive >= days, "High").otherwise("Low").alias("churn_risk"),
    ).orderBy("customer_id")


def customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, order month) pairs with each buyer's cohort month and month offset.

    A buyer contributes at most one row per month, so the per-customer
    window that finds the cohort has a bounded partition.
    """
    months = fact.select("customer_id", M.month_start().alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_month", cohort).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )


def _cohort_size(active: str) -> Column:
    """The buyers of a cohort: those active in its first month, where every one of them bought."""
    return F.max(F.when(F.col("month_offset") == 0, F.col(active))).over(Window.partitionBy("cohort_month"))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort buying in each later month, long form."""
    cm = customer_months(fact)
    active = cm.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return (
        active.withColumn("cohort_size", _cohort_size("active_customers"))
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            M.pct("active_customers", "cohort_size").alias("retention_pct"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def cohort_profit(fact: DataFrame) -> DataFrame:
    """Revenue and profit per cohort and month offset, with cumulative profit per cohort buyer.

    Lines are first summed per (customer, month), so the window that finds a
    buyer's cohort sees one row per active month.
    """
    per_month = fact.groupBy("customer_id", M.month_start().alias("month")).agg(
        F.sum("revenue_inr").alias("_rev"), F.sum("gross_profit_inr").alias("_gp")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    cm = per_month.withColumn("cohort_month", cohort).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    cells = cm.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("_active"), M.sum_money("_rev").alias("revenue_inr"), M.sum_money("_gp").alias("gross_profit_inr")
    )
    w = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (
        cells.withColumn("cohort_size", _cohort_size("_active"))
        .withColumn("cumulative_profit_inr", F.sum("gross_profit_inr").over(w).cast(M.MONEY))
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "revenue_inr",
            "gross_profit_inr",
            "cumulative_profit_inr",
            M.money_quotient("cumulative_profit_inr", "cohort_size").alias("profit_per_buyer_inr"),
        )
        .orderBy("cohort_month", "month_offset")
    )


def channel_quality(fact: DataFrame) -> DataFrame:
    """Repeat rate and margin per acquisition channel, with a growth ``focus`` flag.

    Lines are read once and summed per order, then per buyer. A customer has one
    channel, so the overall rate adds up the channels, of which there are few.
    """
    buyer = ["acquisition_channel", "customer_id"]
    money = ["revenue_inr", "gross_profit_inr"]
    per_order = fact.groupBy(*buyer, "order_id").agg(*[F.sum(c).alias(c) for c in money])
    per_buyer = per_order.groupBy(*buyer).agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(c) for c in money])
    per_channel = per_buyer.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_n") >= 2).alias("_repeat"), *M.money_aggs()
    )
    all_channels = Window.partitionBy(F.lit(1))
    at_least_overall = F.col("_repeat") * F.sum("buyers").over(all_channels) >= F.sum("_repeat").over(all_channels) * F.col("buyers")
    return per_channel.select(
        "acquisition_channel",
        "buyers",
        M.pct("_repeat", "buyers").alias("repeat_rate_pct"),
        "revenue_inr",
        "gross_profit_inr",
        M.margin_pct(),
        F.coalesce(at_least_overall & (F.col("gross_profit_inr") > 0), F.lit(False)).alias("focus"),
    ).orderBy("acquisition_channel")


def winback_list(orders: DataFrame, customers: DataFrame, fact: DataFrame, days: int = 90) -> DataFrame:
    """Churn-risk buyers ranked by lifetime gross profit within country and segment.

    Ranks are numbered across range partitions, so a country and segment
    holding most churned buyers is still spread over many tasks.
    """
    candidates = churn_risk_customers(orders, customers, days)
    lifetime = fact.groupBy("customer_id").agg(M.sum_money("gross_profit_inr").alias("lifetime_profit_inr"))
    joined = candidates.join(lifetime, "customer_id", "left")
    ranked = row_number_within(
        joined, ["country", "segment"], [F.desc_nulls_last("lifetime_profit_inr"), F.asc("customer_id")], "rank"
    )
    return ranked.select(
        "country", "segment", "customer_id", "last_order_date", "inactive_days", "lifetime_profit_inr", "rank"
    ).orderBy("country", "segment", "rank")


def cac_proxy(fact: DataFrame) -> DataFrame:
    """Discount given on buyers' first orders, per buyer, per acquisition channel.

    Lines are summed per order; a buyer's first order then carries its own discount.
    """
    buyer = ["acquisition_channel", "customer_id"]
    per_order = fact.groupBy(*buyer, "order_id").agg(
        F.min("order_date").alias("d"), F.sum("discount_given_inr").alias("discount")
    )
    per_buyer = per_order.groupBy(*buyer).agg(F.min(F.struct("d", "order_id", "discount")).alias("_first"))
    return (
        per_buyer.groupBy("acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.coalesce(M.sum_money("_first.discount"), F.lit(0).cast(M.MONEY)).alias("first_order_discount_inr"),
        )
        .select(
            "acquisition_channel",
            "buyers",
            "first_order_discount_inr",
            M.money_quotient("first_order_discount_inr", "buyers").alias("cac_proxy_inr"),
        )
        .orderBy("acquisition_channel")
    )


def new_vs_returning_monthly(fact: DataFrame) -> DataFrame:
    """Monthly buyers, orders, revenue and profit split into first-order and returning rows.

    Lines are summed per order and month and written once, so finding first
    orders does not read them again.
    """
    per_order = fact.groupBy("customer_id", "order_id", M.month_start().alias("month")).agg(
        F.min("order_date").alias("order_date"), *M.money_aggs()
    )
    flagged = flag_first_order_lines(materialize(per_order, "orders_by_month_and_buyer")).withColumn(
        "buyer_type", F.when(F.col("is_first_order"), "new").otherwise("returning")
    )
    return (
        flagged.groupBy("month", "buyer_type")
        .agg(
            F.countDistinct("customer_id").alias("buyers"),
            F.countDistinct("order_id").alias("orders"),
            *M.money_aggs(),
        )
        .orderBy("month", "buyer_type")
    )


def late_delivery_repeat_impact(fact: DataFrame) -> DataFrame:
    """Repeat rate of buyers whose first order had a late line versus an on-time first order."""
    per_order = fact.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("d"), F.bool_or("is_late").alias("late")
    )
    per_buyer = per_order.groupBy("customer_id").agg(
        F.min(F.struct("d", "order_id", "late")).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    return (
        per_buyer.groupBy(F.col("_first.late").alias("first_order_late"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_n") >= 2).alias("repeat_buyers"))
        .select("first_order_late", "buyers", "repeat_buyers", M.pct("repeat_buyers", "buyers").alias("repeat_rate_pct"))
        .orderBy("first_order_late")
    )


def customer_features(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """One behaviour row per buyer: dates, inactivity, orders, value, margin, discount, lateness."""
    anchor = latest_order_date(orders)
    per = fact.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        *M.money_aggs(),
        F.sum("discount_pct").alias("_disc_sum"),
        F.count("discount_pct").alias("_disc_n"),
        F.count_if("is_late").alias("_late"),
    )
    return per.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        F.date_diff(anchor, F.col("last_order_date")).cast("int").alias("inactive_days"),
        "orders",
        "lines",
        "units",
        "revenue_inr",
        "gross_profit_inr",
        M.margin_pct(),
        M.money_quotient("revenue_inr", "orders").alias("average_order_value_inr"),
        M.mean_half_up("_disc_sum", "_disc_n").alias("avg_discount_pct"),
        M.pct("_late", "lines").alias("late_rate_pct"),
    ).orderBy("customer_id")


def churn_trend_monthly(orders: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """For each month end: buyers so far and those inactive ``days`` or more by then.

    A buyer is active at a month end when they ordered in the ``days``
    before it; each distinct (buyer, order day) is expanded only to the few
    month ends it keeps the buyer active for, so work stays proportional to
    the data. Buyers so far come from a running count of first-order months.
    """
    side = unique_customers(customers).select("customer_id")
    buyer_days = orders.select("customer_id", "order_date").join(side, "customer_id").distinct()
    bounds = buyer_days.agg(
        F.trunc(F.min("order_date"), "month").alias("lo"), F.trunc(F.max("order_date"), "month").alias("hi")
    )
    month_ends = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).select(F.last_day("month").alias("as_of"))

    firsts = buyer_days.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    new_buyers = firsts.groupBy(F.last_day("first_date").alias("as_of")).agg(F.count(F.lit(1)).alias("_new"))

    # month ends m with d <= m < d + days keep the buyer active at m
    active_ends = buyer_days.select(
        "customer_id",
        F.explode(
            F.sequence(
                F.last_day("order_date"),
                F.last_day(F.date_add("order_date", days - 1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("m"),
        "order_date",
    ).select("customer_id", F.last_day("m").alias("as_of"), "order_date")
    active_ends = active_ends.filter(F.date_diff("as_of", "order_date") < days)
    active = (
        active_ends.select("customer_id", "as_of").distinct().groupBy("as_of").agg(F.count(F.lit(1)).alias("_active"))
    )

    timeline = month_ends.join(new_buyers, "as_of", "left").join(active, "as_of", "left")
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    out = timeline.select(
        "as_of",
        F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("buyers"),
        F.coalesce("_active", F.lit(0)).cast("bigint").alias("_active"),
    ).withColumn("at_risk", (F.col("buyers") - F.col("_active")).cast("bigint"))
    return out.select("as_of", "buyers", "at_risk", M.pct("at_risk", "buyers").alias("at_risk_pct")).orderBy("as_of")


def reorder_interval_by_segment(fact: DataFrame) -> DataFrame:
    """Gaps in days between a buyer's consecutive distinct order days: count, mean and median per segment.

    The median comes from a histogram of gap lengths per segment, which is
    bounded by the date range, so no segment's gaps are ever collected.
    """
    days = fact.select("customer_id", "segment", "order_date").distinct()
    prev = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gaps = days.select("segment", F.date_diff("order_date", prev).alias("gap")).filter(F.col("gap").isNotNull())
    hist = gaps.groupBy("segment", "gap").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("segment").orderBy("gap")
    cum = hist.withColumn("_hi", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_lo", F.col("_hi") - F.col("n") + 1
    )
    totals = hist.groupBy("segment").agg(F.sum("n").alias("gaps"), F.sum(F.col("gap") * F.col("n")).alias("_total"))
    with_tot = null_safe_join(cum, totals, ["segment"])
    # positions of the middle gap(s), 1-based
    lower_pos = F.floor((F.col("gaps") + 1) / 2)
    upper_pos = F.floor(F.col("gaps") / 2) + 1
    picks = with_tot.select(
        "segment",
        F.when((F.col("_lo") <= lower_pos) & (lower_pos <= F.col("_hi")), F.col("gap")).alias("_mid_lo"),
        F.when((F.col("_lo") <= upper_pos) & (upper_pos <= F.col("_hi")), F.col("gap")).alias("_mid_hi"),
    )
    medians = picks.groupBy("segment").agg(F.max("_mid_lo").alias("_a"), F.max("_mid_hi").alias("_b"))
    return (
        null_safe_join(totals, medians, ["segment"])
        .select(
            "segment",
            F.col("gaps").cast("bigint").alias("gaps"),
            M.mean_half_up("_total", "gaps").alias("mean_gap_days"),
            M.mean_half_up(F.col("_a") + F.col("_b"), F.lit(2)).alias("median_gap_days"),
        )
        .orderBy("segment")
    )


def activation_lag_by_channel(fact: DataFrame) -> DataFrame:
    """Days from signup to first order per acquisition channel (negative when ordered before signup)."""
    per_buyer = (
        fact.filter(F.col("signup_date").isNotNull())
        .groupBy("customer_id", "acquisition_channel", "signup_date")
        .agg(F.min("order_date").alias("_first"))
        .withColumn("lag_days", F.date_diff("_first", "signup_date"))
    )
    return (
        per_buyer.groupBy("acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("lag_days").alias("_lag_sum"),
            F.count_if(F.col("lag_days") < 0).alias("before_signup"),
            F.count_if(F.col("lag_days").between(0, 30)).alias("within_30_days"),
        )
        .select(
            "acquisition_channel",
            "buyers",
            M.mean_half_up("_lag_sum", "buyers").alias("mean_lag_days"),
            "before_signup",
            "within_30_days",
        )
        .orderBy("acquisition_channel")
    )


def rfm_scores(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buyer from exact rank counts.

    A score is ``1 + floor(5 * (buyers strictly worse) / N)``, capped at 5.
    Counts of strictly smaller values come from distributed range ranks, so
    no single task sees all buyers.
    """
    anchor = latest_order_date(orders)
    per = fact.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.countDistinct("order_id").alias("frequency"),
        M.sum_money("revenue_inr").alias("monetary_inr"),
    )
    per = per.select(
        "customer_id",
        F.date_diff(anchor, F.col("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary_inr",
        (-F.date_diff(anchor, F.col("_last"))).alias("_neg_recency"),
    )
    n = scalar_of(per, F.count(F.lit(1)))
    # recency and order counts take few distinct values; money takes many
    ranked = count_below_few_values(per, "_neg_recency", "_r_below")
    ranked = count_below_few_values(ranked, "frequency", "_f_below")
    ranked = count_below(ranked, "monetary_inr", "_m_below")

    def score(below: str) -> Column:
        return F.least(F.lit(5), F.lit(1) + F.floor(F.col(below) * 5 / n)).cast("int")

    return ranked.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_inr",
        score("_r_below").alias("r_score"),
        score("_f_below").alias("f_score"),
        score("_m_below").alias("m_score"),
    ).withColumn("rfm", F.concat(*[F.col(c).cast("string") for c in ["r_score", "f_score", "m_score"]]))


def signup_conversion(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per signup month: signups, those who ever bought, and those who bought within 30 days."""
    people = unique_customers(customers).filter(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    buyer_days = orders.select("customer_id", "order_date").distinct()
    per_buyer = (
        buyer_days.join(people, "customer_id")
        .groupBy("customer_id")
        .agg(F.bool_or(F.date_diff("order_date", "signup_date").between(0, 30)).alias("_in30"))
    )
    flagged = people.join(per_buyer, "customer_id", "left")
    return (
        flagged.groupBy(F.trunc("signup_date", "month").alias("signup_month"))
        .agg(
            F.count(F.lit(1)).alias("signups"),
            F.count_if(F.col("_in30").isNotNull()).alias("buyers"),
            F.count_if(F.coalesce("_in30", F.lit(False))).alias("converted_30d"),
        )
        .select(
            "signup_month",
            "signups",
            "buyers",
            "converted_30d",
            M.pct("buyers", "signups").alias("conversion_pct"),
            M.pct("converted_30d", "signups").alias("conversion_30d_pct"),
        )
        .orderBy("signup_month")
    )
