"""Profitability reports: where revenue and gross profit come from.

Most reports take ``fact``, the enriched order lines of
:func:`tillroll.operators.enrich.order_economics`. The three reports that
only need the catalogue take the raw ``orders`` and ``products`` so that
lines of unknown customers still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.operators.combine import scalar_of, top_k
from tillroll.operators.enrich import product_lines
from tillroll.operators.ranking import row_number_within

MONEY_OUT = ["revenue_inr", "gross_profit_inr", "gross_margin_pct"]


def monthly_kpi_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, active customers, revenue, gross profit and margin per calendar month.

    Lines are summed per (month, buyer, order) first, so the two distinct
    counts expand orders rather than lines.
    """
    lines = product_lines(orders, products)
    per_order = lines.groupBy(M.month_start().alias("month"), "customer_id", "order_id").agg(
        F.sum("revenue_inr").alias("revenue_inr"), F.sum("gross_profit_inr").alias("gross_profit_inr")
    )
    return (
        per_order.groupBy("month")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.countDistinct("customer_id").alias("active_customers"),
            *M.money_aggs(),
        )
        .select("month", "orders", "active_customers", "revenue_inr", "gross_profit_inr", M.margin_pct())
        .orderBy("month")
    )


def region_profitability(fact: DataFrame) -> DataFrame:
    """Money columns by customer country and region, highest gross profit first."""
    return (
        fact.groupBy("country", "region")
        .agg(F.countDistinct("order_id").alias("orders"), *M.money_aggs())
        .select("country", "region", "orders", "revenue_inr", "gross_profit_inr", M.margin_pct())
        .orderBy(F.desc_nulls_first("gross_profit_inr"), "country", "region")
    )


def weak_margin_products(orders: DataFrame, products: DataFrame, min_revenue=500000) -> DataFrame:
    """Products (grouped by category and name) selling over ``min_revenue``, lowest profit first."""
    lines = product_lines(orders, products)
    return (
        lines.groupBy("category", "product_name")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            *M.money_aggs(),
            F.sum("discount_pct").alias("_disc_sum"),
            F.count("discount_pct").alias("_disc_n"),
        )
        .filter(F.lit(True) if min_revenue is None else F.col("revenue_inr") > F.lit(min_revenue))
        .select(
            "category",
            "product_name",
            "orders",
            "revenue_inr",
            "gross_profit_inr",
            M.mean_half_up("_disc_sum", "_disc_n").alias("avg_discount_pct"),
        )
        .orderBy(F.asc_nulls_last("gross_profit_inr"), "category", "product_name")
    )


def discount_band_profitability(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Money columns per discount band, best margin first (NULL margin first)."""
    lines = product_lines(orders, products)
    return (
        lines.groupBy("discount_band")
        .agg(F.countDistinct("order_id").alias("orders"), *M.money_aggs())
        .select("discount_band", "orders", "revenue_inr", "gross_profit_inr", M.margin_pct())
        .orderBy(F.desc_nulls_first("gross_margin_pct"), "discount_band")
    )


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Monthly mart: lines, revenue, profit, margin (0 when no revenue) and SLA breach rate."""
    return (
        fact.groupBy(M.month_label().alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), *M.money_aggs(), F.count_if("is_late").alias("_late"))
        .select(
            "month",
            "orders",
            "revenue_inr",
            "gross_profit_inr",
            F.coalesce(M.pct("gross_profit_inr", "revenue_inr"), F.lit(0).cast(M.RATE)).alias("gross_margin_pct"),
            M.pct("_late", "orders").alias("sla_breach_rate_pct"),
        )
        .orderBy("month")
    )


def segment_profitability(fact: DataFrame) -> DataFrame:
    """Segment mart: lines, revenue, profit and margin (0 when no revenue) per country and segment."""
    return (
        fact.groupBy("country", "segment")
        .agg(F.count(F.lit(1)).alias("orders"), *M.money_aggs())
        .select(
            "country",
            "segment",
            "orders",
            "revenue_inr",
            "gross_profit_inr",
            F.coalesce(M.pct("gross_profit_inr", "revenue_inr"), F.lit(0).cast(M.RATE)).alias("gross_margin_pct"),
        )
        .orderBy("country", "segment")
    )


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One-row summary: orders, money columns, buyers, repeat-customer rate, SLA breach rate.

    Lines are first summed per (buyer, order); the totals, the distinct
    counts and the repeat-buyer count all read that smaller table.
    """
    per_order = fact.groupBy("customer_id", "order_id").agg(
        F.sum("revenue_inr").alias("_rev"),
        F.sum("gross_profit_inr").alias("_gp"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_late").alias("_l"),
    )
    per_buyer = per_order.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    repeat_buyers = scalar_of(per_buyer, F.count_if(F.col("_orders") >= 2))
    totals = per_order.agg(
        F.countDistinct("order_id").alias("orders"),
        M.sum_money("_rev").alias("revenue_inr"),
        M.sum_money("_gp").alias("gross_profit_inr"),
        F.countDistinct("customer_id").alias("buyers"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_lines"),
        F.coalesce(F.sum("_l"), F.lit(0)).alias("_late"),
    )
    return totals.select(
        "orders",
        "revenue_inr",
        "gross_profit_inr",
        M.margin_pct(),
        "buyers",
        M.pct(repeat_buyers, F.col("buyers")).alias("repeat_customer_rate_pct"),
        M.pct("_late", "_lines").alias("sla_breach_rate_pct"),
    )


def filter_slice(
    fact: DataFrame,
    country=None,
    region=None,
    segment=None,
    category=None,
    month=None,
    acquisition_channel=None,
) -> DataFrame:
    """Keep rows matching every given field exactly; an omitted or empty list does not filter.

    ``month`` values are ``yyyy-MM`` text; they are turned into an order_date
    range so the filter reaches the Parquet scan.
    """
    out = fact
    for name, values in [
        ("country", country),
        ("region", region),
        ("segment", segment),
        ("category", category),
        ("acquisition_channel", acquisition_channel),
    ]:
        if values:
            out = out.filter(F.col(name).isin(list(values)))
    if month:
        cond = None
        for label in month:
            start = F.to_date(F.lit(f"{label}-01"))
            c = (F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 1))
            c = c & (M.month_label() == F.lit(label))
            cond = c if cond is None else cond | c
        out = out.filter(cond)
    return out


def filtered_kpis(fact: DataFrame, **filters) -> DataFrame:
    """Executive KPIs recomputed on a dashboard slice (see :func:`filter_slice`)."""
    return executive_kpis(filter_slice(fact, **filters))


def average_order_value(fact: DataFrame) -> DataFrame:
    """Revenue per distinct order, per calendar month."""
    return (
        fact.groupBy(M.month_start().alias("month"))
        .agg(F.countDistinct("order_id").alias("orders"), M.sum_money("revenue_inr").alias("revenue_inr"))
        .select("month", "orders", "revenue_inr", M.money_quotient("revenue_inr", "orders").alias("average_order_value_inr"))
        .orderBy("month")
    )


def product_group_money(fact: DataFrame) -> DataFrame:
    """Orders and money columns per (category, product_name)."""
    return (
        fact.groupBy("category", "product_name")
        .agg(F.countDistinct("order_id").alias("orders"), *M.money_aggs())
        .select("category", "product_name", "orders", "revenue_inr", "gross_profit_inr", M.margin_pct())
    )


def top_profit_drivers(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (category, product_name) groups with the most gross profit."""
    groups = product_group_money(fact)
    ranked = top_k(groups, k, [F.desc_nulls_last("gross_profit_inr"), F.asc("category"), F.asc("product_name")])
    return ranked.select("rank", "category", "product_name", "orders", *MONEY_OUT).orderBy("rank")


def top_margin_leakages(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` groups losing most to discounts plus delivery cost, with both parts."""
    groups = fact.groupBy("category", "product_name").agg(
        M.sum_money("discount_given_inr").alias("discount_given_inr"),
        M.sum_money("delivery_cost_inr").alias("delivery_cost_inr"),
        M.sum_money("revenue_inr").alias("revenue_inr"),
    )
    groups = groups.withColumn(
        "leakage_inr",
        (F.coalesce("discount_given_inr", F.lit(0)) + F.coalesce("delivery_cost_inr", F.lit(0))).cast(M.MONEY),
    )
    ranked = top_k(groups, k, [F.desc_nulls_last("leakage_inr"), F.asc("category"), F.asc("product_name")])
    return ranked.select(
        "rank", "category", "product_name", "discount_given_inr", "delivery_cost_inr", "leakage_inr", "revenue_inr"
    ).orderBy("rank")


def rollup_orders(fact: DataFrame, *levels: str) -> DataFrame:
    """Distinct orders and money columns per group of ``levels``, at each higher level and in total; ``_gid`` tells the level.

    The lines of an order meet once. There the first line within each level is
    marked, so marks add up to distinct orders, and only the sums of the lowest
    groups are rolled up, not the lines.
    """
    in_order = Window.partitionBy("order_id").orderBy(*levels)
    lines = fact.select(*levels, "order_id", *M.money_aggs_names()).withColumn("_before", F.lag(F.struct(*levels)).over(in_order))
    new, firsts = F.col("_before").isNull(), []
    for level in (None, *levels):
        new = new if level is None else new | ~F.col(level).eqNullSafe(F.col("_before")[level])
        firsts.append(F.count_if(new & F.col("order_id").isNotNull()).alias(f"_orders{len(firsts)}"))
    groups = lines.groupBy(*levels).agg(*firsts, *M.money_aggs())
    # A rollup numbers its levels 0, 1, 3, 7... from the lowest to the total.
    orders = [F.when(F.grouping_id() == 2 ** (len(levels) - k) - 1, F.sum(f"_orders{k}")) for k in range(len(firsts))]
    return groups.rollup(*levels).agg(F.grouping_id().alias("_gid"), F.coalesce(*orders).alias("orders"), *M.money_aggs())


def category_product_matrix(fact: DataFrame) -> DataFrame:
    """Per product name, per category and in total; every level counts the distinct orders it covers."""
    rolled = rollup_orders(fact, "category", "product_name")
    level = F.when(F.col("_gid") == 0, "product").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(
        level.alias("level"), "category", "product_name", "orders", *M.money_aggs_names(), M.margin_pct()
    ).orderBy("category", "product_name")


def geo_drilldown(fact: DataFrame) -> DataFrame:
    """Orders and money columns at total, country, region and city level; each counts the distinct orders it covers."""
    rolled = rollup_orders(fact, "country", "region", "city")
    level = (
        F.when(F.col("_gid") == 0, "city")
        .when(F.col("_gid") == 1, "region")
        .when(F.col("_gid") == 3, "country")
        .otherwise("total")
    )
    return rolled.select(
        level.alias("level"), "country", "region", "city", "orders", *M.money_aggs_names(), M.margin_pct()
    ).orderBy("country", "region", "city")


def product_money(fact: DataFrame) -> DataFrame:
    """Money columns per product_id, with its category and name."""
    return fact.groupBy("product_id", "category", "product_name").agg(*M.money_aggs())


def _exact_margin(gp: str = "gross_profit_inr", rev: str = "revenue_inr"):
    """Unrounded margin ratio; NULL when revenue is 0."""
    return F.when(F.col(rev) == 0, F.lit(None)).otherwise(F.col(gp) / F.col(rev))


def product_ranking(fact: DataFrame) -> DataFrame:
    """Rank of each product within its category by revenue, gross profit and margin.

    Equal values share a rank. Each rank is counted across range partitions,
    so a category with most of the catalogue is spread over many tasks.
    """
    products = product_money(fact).withColumn("_margin", _exact_margin())
    for value, rank in [("revenue_inr", "revenue_rank"), ("gross_profit_inr", "profit_rank"), ("_margin", "margin_rank")]:
        products = row_number_within(products, ["category"], [F.desc_nulls_last(value)], rank, ties=True)
    return products.select(
        "product_id",
        "category",
        "product_name",
        "revenue_inr",
        "gross_profit_inr",
        M.margin_pct(),
        "revenue_rank",
        "profit_rank",
        "margin_rank",
    ).orderBy("category", "revenue_rank", "product_id")


def product_actions(fact: DataFrame) -> DataFrame:
    """Promote, reprice, bundle or deprioritize each product against company averages.

    The averages add up the product sums, so the lines are read once. Ratios are
    compared crosswise, without division.
    """
    products = product_money(fact)
    sums = [F.sum("revenue_inr").cast(M.MONEY).alias("revenue"), F.sum("gross_profit_inr").cast(M.MONEY).alias("profit")]
    company = scalar_of(products, F.struct(*sums, F.count(F.lit(1)).alias("products")))
    revenue, profit = F.col("revenue_inr"), F.col("gross_profit_inr")
    high_revenue = revenue * company["products"] >= company["revenue"]

    def signed(value, by):
        return F.when(by < 0, -value).otherwise(value)

    # a / b >= c / d, where neither b nor d is 0; a product or company without revenue has no margin.
    own = signed(profit, revenue) * F.abs(company["revenue"])
    overall = signed(company["profit"], company["revenue"]) * F.abs(revenue)
    high_margin = F.coalesce((revenue != 0) & (company["revenue"] != 0) & (own >= overall), F.lit(False))
    action = (
        F.when(high_revenue & high_margin, "promote")
        .when(high_revenue, "reprice")
        .when(high_margin, "bundle")
        .otherwise("deprioritize")
    )
    return products.select(
        "product_id", "category", "product_name", "revenue_inr", "gross_profit_inr", M.margin_pct(), action.alias("action")
    ).orderBy("product_id")


def profitable_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month change in revenue, profit and margin per segment.

    The lag window is partitioned by segment over the monthly aggregate, so a
    partition holds one row per month.
    """
    monthly = (
        fact.groupBy("segment", M.month_start().alias("month"))
        .agg(*M.money_aggs())
        .withColumn("gross_margin_pct", M.pct("gross_profit_inr", "revenue_inr"))
    )
    w = Window.partitionBy("segment").orderBy("month")
    prev_month = F.lag("month").over(w)
    adjacent = prev_month == F.add_months(F.col("month"), -1)

    def change(c, t):
        return F.when(adjacent, (F.col(c) - F.lag(c).over(w)).cast(t))

    return monthly.select(
        "segment",
        "month",
        "revenue_inr",
        "gross_profit_inr",
        "gross_margin_pct",
        change("revenue_inr", M.MONEY).alias("revenue_change_inr"),
        change("gross_profit_inr", M.MONEY).alias("profit_change_inr"),
        change("gross_margin_pct", M.RATE).alias("margin_change_pts"),
    ).orderBy("segment", "month")


def deep_discount_review(fact: DataFrame, above: int = 20) -> DataFrame:
    """Per segment: money of discounts over ``above`` percent, and keep or reduce them.

    Lines are read once and summed per buyer and order. Each sum then counts for
    its buyer and, if it holds deep discounts, for its order, as an order id may
    belong to several buyers. A customer has one segment, so the overall rate adds
    up the segments.
    """
    deep = F.col("discount_pct") > above
    money = ["revenue_inr", "gross_profit_inr", "discount_given_inr"]
    per_order = fact.groupBy("segment", "customer_id", "order_id").agg(
        F.coalesce(F.bool_or(deep), F.lit(False)).alias("deep"), *[F.sum(F.when(deep, F.col(c))).alias(c) for c in money]
    )
    buyer = F.struct(F.lit("buyer").alias("kind"), F.col("customer_id").alias("id"), *money)
    order = F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("id"), *[F.lit(None).cast("decimal(38,2)").alias(c) for c in money])
    counted = per_order.select("segment", F.inline(F.when(F.col("deep"), F.array(buyer, order)).otherwise(F.array(buyer))))
    per_id = counted.groupBy("segment", "kind", "id").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in money])
    is_buyer = F.col("kind") == "buyer"
    per_segment = per_id.groupBy("segment").agg(
        F.count_if(~is_buyer).alias("orders"),
        F.count_if(is_buyer).alias("_buyers"),
        F.count_if(is_buyer & (F.col("n") >= 2)).alias("_repeat"),
        *[M.sum_money(c).alias(c) for c in money],
    )
    all_segments = Window.partitionBy(F.lit(1))
    rated = per_segment.withColumn("_all_buyers", F.sum("_buyers").over(all_segments)).withColumn("_all_repeat", F.sum("_repeat").over(all_segments))
    # repeat/buyers > R/B  <=>  repeat * B > R * buyers (all counts positive)
    keep = F.col("_repeat") * F.col("_all_buyers") > F.col("_all_repeat") * F.col("_buyers")
    return rated.where(F.col("orders") > 0).select(
        "segment",
        "orders",
        "revenue_inr",
        "gross_profit_inr",
        M.margin_pct(),
        "discount_given_inr",
        M.pct("_repeat", "_buyers").alias("segment_repeat_rate_pct"),
        M.pct("_all_repeat", "_all_buyers").alias("overall_repeat_rate_pct"),
        F.when(keep, "keep").otherwise("reduce").alias("action"),
    ).orderBy("segment")


def payment_method_mix(fact: DataFrame) -> DataFrame:
    """Orders, money columns, revenue share and late rate per payment method as stored.

    The company's revenue is the sum over the methods, of which there are few.
    """
    total_rev = F.sum("revenue_inr").over(Window.partitionBy(F.lit(1)))
    return (
        fact.groupBy("payment_method")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            *M.money_aggs(),
            F.count(F.lit(1)).alias("_lines"),
            F.count_if("is_late").alias("_late"),
        )
        .select(
            "payment_method",
            "orders",
            "revenue_inr",
            "gross_profit_inr",
            M.margin_pct(),
            M.pct(F.col("revenue_inr"), total_rev.cast(M.MONEY)).alias("revenue_share_pct"),
            M.pct("_late", "_lines").alias("late_rate_pct"),
        )
        .orderBy(F.desc_nulls_last("revenue_inr"), "payment_method")
    )


def supplier_margin_review(fact: DataFrame) -> DataFrame:
    """Products, orders, money columns, cost of goods and loss lines per supplier country."""
    return (
        fact.groupBy("supplier_country")
        .agg(
            F.countDistinct("product_id").alias("products"),
            F.countDistinct("order_id").alias("orders"),
            *M.money_aggs(),
            M.sum_money("cogs_inr").alias("cogs_inr"),
            F.count_if(F.col("gross_profit_inr") < 0).alias("loss_lines"),
        )
        .select(
            "supplier_country", "products", "orders", "revenue_inr", "gross_profit_inr", M.margin_pct(), "cogs_inr", "loss_lines"
        )
        .orderBy("supplier_country")
    )


def region_monthly_trend(fact: DataFrame) -> DataFrame:
    """Orders and money columns per customer country, region and month."""
    return (
        fact.groupBy("country", "region", M.month_start().alias("month"))
        .agg(F.countDistinct("order_id").alias("orders"), *M.money_aggs())
        .select("country", "region", "month", "orders", "revenue_inr", "gross_profit_inr", M.margin_pct())
        .orderBy("country", "region", "month")
    )


def category_discount_bands(fact: DataFrame) -> DataFrame:
    """Money columns and discount given per product category and discount band."""
    return (
        fact.groupBy("category", "discount_band")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            *M.money_aggs(),
            M.sum_money("discount_given_inr").alias("discount_given_inr"),
        )
        .select(
            "category", "discount_band", "orders", "revenue_inr", "gross_profit_inr", M.margin_pct(), "discount_given_inr"
        )
        .orderBy("category", "discount_band")
    )


def loss_making_lines(fact: DataFrame) -> DataFrame:
    """Per category: lines losing money after cost of goods and delivery, and the loss."""
    loss = F.col("gross_profit_inr") < 0
    return (
        fact.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(loss).alias("loss_lines"),
            F.coalesce(M.sum_money(F.when(loss, F.col("gross_profit_inr"))), F.lit(0).cast(M.MONEY)).alias("loss_inr"),
            F.coalesce(M.sum_money(F.when(loss, F.col("revenue_inr"))), F.lit(0).cast(M.MONEY)).alias("loss_revenue_inr"),
        )
        .select("category", "lines", "loss_lines", M.pct("loss_lines", "lines").alias("loss_line_pct"), "loss_inr", "loss_revenue_inr")
        .orderBy("category")
    )


def product_performance(fact: DataFrame) -> DataFrame:
    """Per product: orders, units, money columns, mean discount and late rate."""
    return (
        fact.groupBy("product_id", "category", "product_name")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            *M.money_aggs(),
            F.sum("discount_pct").alias("_disc_sum"),
            F.count("discount_pct").alias("_disc_n"),
            F.count(F.lit(1)).alias("_lines"),
            F.count_if("is_late").alias("_late"),
        )
        .select(
            "product_id",
            "category",
            "product_name",
            "orders",
            "units",
            "revenue_inr",
            "gross_profit_inr",
            M.margin_pct(),
            M.mean_half_up("_disc_sum", "_disc_n").alias("avg_discount_pct"),
            M.pct("_late", "_lines").alias("late_rate_pct"),
        )
        .orderBy("product_id")
    )


def order_summaries(fact: DataFrame) -> DataFrame:
    """One row per order: date, buyer, lines, units, revenue, profit, delivery cost, any late line."""
    return (
        fact.groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min("customer_id").alias("customer_id"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            *M.money_aggs(),
            M.sum_money("delivery_cost_inr").alias("delivery_cost_inr"),
            F.bool_or("is_late").alias("any_late"),
        )
        .select("order_id", "order_date", "customer_id", "lines", "units", "revenue_inr", "gross_profit_inr", "delivery_cost_inr", "any_late")
    )


def top_customers_by_profit(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime gross profit."""
    per_customer = fact.groupBy("customer_id", "country", "segment").agg(
        F.countDistinct("order_id").alias("orders"), *M.money_aggs()
    )
    ranked = top_k(per_customer, k, [F.desc_nulls_last("gross_profit_inr"), F.asc("customer_id")])
    return ranked.select(
        "rank", "customer_id", "country", "segment", "orders", "revenue_inr", "gross_profit_inr"
    ).orderBy("rank")
