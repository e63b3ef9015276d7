"""Runnable jobs: each reads the retail tables from a folder and returns one report.

Every function here takes ``(spark, folder)`` where ``folder`` holds the
Parquet tables ``retail_orders``, ``retail_customers``, ``retail_products``
(and ``order_feed_raw`` for feed ingestion), and returns a lazy DataFrame
with default parameters. Jobs that write files write under a fresh folder
below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.enrich import ECONOMICS_COLUMNS, order_economics as _order_economics
from tillroll.plans import (
    acquisition,
    actions,
    approx,
    baskets,
    cube,
    delivery,
    forecast,
    generate,
    margins,
    models,
    offers,
    profitability,
    publish,
    quality,
    repeat_buyers,
    retention,
)
from tillroll.sources.tables import load_feed, load_retail, read_table
from tillroll.storage import fresh_folder, materialize


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    t = load_retail(spark, folder)
    return _order_economics(t.orders, t.customers, t.products)


def order_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a known customer and product, enriched with both and with line metrics."""
    return _fact(spark, folder).select(*ECONOMICS_COLUMNS)


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, active customers, revenue, gross profit and margin per calendar month."""
    t = load_retail(spark, folder)
    return profitability.monthly_kpi_trend(t.orders, t.products)


def region_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Money columns by customer country and region, highest gross profit first."""
    return profitability.region_profitability(_fact(spark, folder))


def weak_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products (grouped by category and name) selling over ``min_revenue``, lowest profit first."""
    t = load_retail(spark, folder)
    return profitability.weak_margin_products(t.orders, t.products)


def repeat_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buyers with at least ``min_orders`` distinct orders, per acquisition channel."""
    t = load_retail(spark, folder)
    return retention.repeat_rate_by_channel(t.orders, t.customers)


def churn_risk_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers inactive ``days`` or more before the latest order date, longest inactive first."""
    t = load_retail(spark, folder)
    return retention.churn_risk_customers(t.orders, t.customers)


def sla_breach_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Late-line rate per customer country and segment, highest first."""
    t = load_retail(spark, folder)
    return delivery.sla_breach_by_segment(t.orders, t.customers)


def discount_band_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Money columns per discount band, best margin first (NULL margin first)."""
    t = load_retail(spark, folder)
    return profitability.discount_band_profitability(t.orders, t.products)


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mart: lines, revenue, profit, margin (0 when no revenue) and SLA breach rate."""
    return profitability.monthly_kpis(_fact(spark, folder))


def segment_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Segment mart: lines, revenue, profit and margin (0 when no revenue) per country and segment."""
    return profitability.segment_profitability(_fact(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer labelled High (inactive ``days`` or more) or Low, measured from ``as_of``."""
    t = load_retail(spark, folder)
    return retention.churn_risk(t.orders, t.customers)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary: orders, money columns, buyers, repeat-customer rate, SLA breach rate."""
    return profitability.executive_kpis(_fact(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per distinct order, per calendar month."""
    return profitability.average_order_value(_fact(spark, folder))


def top_profit_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` (category, product_name) groups with the most gross profit."""
    return profitability.top_profit_drivers(_fact(spark, folder))


def top_margin_leakages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` groups losing most to discounts plus delivery cost, with both parts."""
    return profitability.top_margin_leakages(_fact(spark, folder))


def category_product_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per product name, per category and in total; every level recomputed from lines."""
    return profitability.category_product_matrix(_fact(spark, folder))


def delivery_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery cost as a percentage of revenue per customer country and region."""
    return delivery.delivery_cost_share(_fact(spark, folder))


def product_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of each product within its category by revenue, gross profit and margin."""
    return profitability.product_ranking(_fact(spark, folder))


def product_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Promote, reprice, bundle or deprioritize each product against company averages."""
    return profitability.product_actions(_fact(spark, folder))


def churn_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers and high-risk buyers per country and segment."""
    t = load_retail(spark, folder)
    return retention.churn_by_segment(t.orders, t.customers)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-month cohort buying in each later month, long form."""
    return retention.cohort_retention(_fact(spark, folder))


def sla_breach_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Late-line rate per customer country, city and segment."""
    return delivery.sla_breach_by_city(_fact(spark, folder))


def delivery_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly delivery cost: total, per distinct order and as a share of revenue."""
    return delivery.delivery_cost_trend(_fact(spark, folder))


def late_delivery_repeat_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat rate of buyers whose first order had a late line versus an on-time first order."""
    return retention.late_delivery_repeat_impact(_fact(spark, folder))


def profitable_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in revenue, profit and margin per segment."""
    return profitability.profitable_growth(_fact(spark, folder))


def deep_discount_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment: money of discounts over ``above`` percent, and keep or reduce them."""
    return profitability.deep_discount_review(_fact(spark, folder))


def channel_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat rate and margin per acquisition channel, with a growth ``focus`` flag."""
    return retention.channel_quality(_fact(spark, folder))


def winback_list(spark: SparkSession, folder: str) -> DataFrame:
    """Churn-risk buyers ranked by lifetime gross profit within country and segment."""
    t = load_retail(spark, folder)
    return retention.winback_list(t.orders, t.customers, _order_economics(t.orders, t.customers, t.products))


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Executive KPIs recomputed on a dashboard slice (see :func:`filter_slice`)."""
    return profitability.filtered_kpis(_fact(spark, folder))


def geo_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and money columns at total, country, region and city level."""
    return profitability.geo_drilldown(_fact(spark, folder))


def cac_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Discount given on buyers' first orders, per buyer, per acquisition channel."""
    return retention.cac_proxy(_fact(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """One behaviour row per buyer: dates, inactivity, orders, value, margin, discount, lateness."""
    t = load_retail(spark, folder)
    return retention.customer_features(t.orders, _order_economics(t.orders, t.customers, t.products))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, money columns, revenue share and late rate per payment method as stored."""
    return profitability.payment_method_mix(_fact(spark, folder))


def supplier_margin_review(spark: SparkSession, folder: str) -> DataFrame:
    """Products, orders, money columns, cost of goods and loss lines per supplier country."""
    return profitability.supplier_margin_review(_fact(spark, folder))


def region_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and money columns per customer country, region and month."""
    return profitability.region_monthly_trend(_fact(spark, folder))


def category_discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Money columns and discount given per product category and discount band."""
    return profitability.category_discount_bands(_fact(spark, folder))


def churn_trend_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """For each month end: buyers so far and those inactive ``days`` or more by then."""
    t = load_retail(spark, folder)
    return retention.churn_trend_monthly(t.orders, t.customers)


def reorder_interval_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in days between a buyer's consecutive distinct order days: count, mean and median per segment."""
    return retention.reorder_interval_by_segment(_fact(spark, folder))


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly buyers, orders, revenue and profit split into first-order and returning rows."""
    return retention.new_vs_returning_monthly(_fact(spark, folder))


def cohort_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and profit per cohort and month offset, with cumulative profit per cohort buyer."""
    return retention.cohort_profit(_fact(spark, folder))


def loss_making_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: lines losing money after cost of goods and delivery, and the loss."""
    return profitability.loss_making_lines(_fact(spark, folder))


def top_customers_by_profit(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` customers with the highest lifetime gross profit."""
    return profitability.top_customers_by_profit(_fact(spark, folder))


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: orders, units, money columns, mean discount and late rate."""
    return profitability.product_performance(_fact(spark, folder))


def order_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: date, buyer, lines, units, revenue, profit, delivery cost, any late line."""
    return profitability.order_summaries(_fact(spark, folder))


def delivery_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per whole-day delivery delay against the promise, per customer country."""
    return delivery.delivery_delay_histogram(_fact(spark, folder))


def sla_breach_trend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly late-line rate per customer country and region."""
    return delivery.sla_breach_trend_by_region(_fact(spark, folder))


def activation_lag_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Days from signup to first order per acquisition channel (negative when ordered before signup)."""
    return retention.activation_lag_by_channel(_fact(spark, folder))


def repeat_rate_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat rate per channel counting only orders dated within ``[start, end]``."""
    t = load_retail(spark, folder)
    return retention.repeat_rate_in_period(t.orders, t.customers)


def filtered_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Churn labels for a slice of customers, from an as-of date that filters do not move."""
    t = load_retail(spark, folder)
    return retention.filtered_churn_risk(t.orders, t.customers)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per buyer from exact rank counts."""
    t = load_retail(spark, folder)
    return retention.rfm_scores(t.orders, _order_economics(t.orders, t.customers, t.products))


def signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per signup month: signups, those who ever bought, and those who bought within 30 days."""
    t = load_retail(spark, folder)
    return retention.signup_conversion(t.orders, t.customers)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts for the twelve order and customer rules, all rules always present."""
    t = load_retail(spark, folder)
    return quality.data_quality_report(t.orders, t.customers, t.products)


def deduplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with exact repeats (all twelve columns, NULLs equal) removed."""
    t = load_retail(spark, folder)
    out = fresh_folder(spark, "deduplicated_orders")
    quality.deduplicate_orders(t.orders).write.mode("overwrite").parquet(out)
    return spark.read.schema(t.orders.schema).parquet(out)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines, payment method trimmed, each tagged with the first reject reason."""
    t = load_retail(spark, folder)
    out = fresh_folder(spark, "clean_orders")
    return quality.write_clean_orders(quality.clean_orders(t.orders, t.customers, t.products), out)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One record per customer with place names in NFC, trimmed, single-spaced and capitalised."""
    t = load_retail(spark, folder)
    out = fresh_folder(spark, "clean_customers")
    cleaned = quality.clean_customers(t.customers)
    cleaned.write.mode("overwrite").parquet(out)
    return spark.read.schema(cleaned.schema).parquet(out)


def ingest_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order-file lines parsed and validated; accepted and quarantined lines stored once each."""
    t = load_retail(spark, folder)
    out = fresh_folder(spark, "order_feed")
    parsed = quality.parse_order_feed(load_feed(spark, folder), t.customers, t.products)
    return quality.write_parsed_feed(parsed, out)


def strict_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose customer or product is unknown (exact text match); the enriched lines if there are none.

    On the command line, the run fails once the list is delivered.
    """
    t = load_retail(spark, folder)
    problems = materialize(quality.strict_enrichment(t.orders, t.customers, t.products), "unknown_keys")
    return order_economics(spark, folder) if problems.isEmpty() else problems


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each base table, repeats and NULL rows included."""
    return publish.dataset_summary(load_retail(spark, folder))


def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table written as header CSV and read back with its declared schema."""
    t = load_retail(spark, folder)
    return publish.csv_roundtrip(t.customers, fresh_folder(spark, "csv_roundtrip"))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three base tables and the monthly, segment and churn marts as CSV folders."""
    return publish.publish_marts(load_retail(spark, folder), fresh_folder(spark, "marts"))


def publish_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write each dashboard table to ``folder/<name>`` as Parquet, replacing earlier contents."""
    return publish.publish_dashboard_tables(load_retail(spark, folder), fresh_folder(spark, "dashboard"))


def store_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store every order line as Parquet partitioned by order month, replacing earlier contents."""
    t = load_retail(spark, folder)
    return publish.store_orders_by_month(t.orders, fresh_folder(spark, "orders_by_month"))


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Five consistency checks between reports; ``passed`` is true when a check holds."""
    return quality.mart_reconciliation(load_retail(spark, folder))


def product_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with support, confidence and lift."""
    return baskets.product_pair_affinity(_fact(spark, folder))


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every product set found in at least ``min_support`` of all baskets, with its count and support."""
    return baskets.frequent_product_sets(_fact(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per calendar month (relative standard deviation ``rsd``)."""
    t = load_retail(spark, folder)
    return approx.approx_active_customers(t.orders, t.products)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order value per customer country."""
    return approx.approx_order_value_quantiles(_fact(spark, folder))


def sampled_kpi_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and gross profit estimated from a random sample of whole orders."""
    return approx.sampled_kpi_estimate(_fact(spark, folder))


def _stored_scores(spark: SparkSession, name: str, model: models.ScoredModel) -> DataFrame:
    """The model's scores, written to a fresh folder beside its ROC AUC on held-out rows."""
    path, scores = fresh_folder(spark, name), model.scores
    spark.createDataFrame([(model.holdout_auc,)], "holdout_auc double").write.json(f"{path}/quality")
    scores.write.parquet(f"{path}/scores")
    return spark.read.schema(scores.schema).parquet(f"{path}/scores").orderBy(scores.columns[0])


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each buyer places no order in the ``horizon`` days after a back-dated cutoff."""
    t = load_retail(spark, folder)
    return _stored_scores(spark, "churn_propensity", models.churn_propensity_model(t.orders, t.customers))


def late_delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that an order arrives after its promise, learned from orders before ``cutoff``."""
    t = load_retail(spark, folder)
    return _stored_scores(spark, "late_delivery_risk", models.late_delivery_risk_model(t.orders, t.customers, t.products))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behavioural buyer segments: k-means on recency, orders, revenue, discount and lateness."""
    t = load_retail(spark, folder)
    fact = _order_economics(t.orders, t.customers, t.products)
    return models.customer_kmeans_segments(retention.customer_features(t.orders, fact))


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic lines as the landed order table holds, keyed into its customers and products."""
    t = load_retail(spark, folder)
    n = t.orders.count()
    return generate.generate_orders(spark, t.customers, t.products, n, seed=43)


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many synthetic customers as the landed customer table holds."""
    customers = load_retail(spark, folder).customers
    return generate.generate_customers(spark, customers, customers.count(), seed=42)


def acquisition_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing spend per new buyer by channel and month, and the months until their profit repays it."""
    return acquisition.acquisition_payback(_fact(spark, folder), read_table(spark, folder, "marketing_spend"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Gross profit to expect from each buyer over the next year; its quality is stored beside the forecast."""
    t = load_retail(spark, folder)
    forecast = acquisition.customer_lifetime_value(t.orders, _order_economics(t.orders, t.customers, t.products))
    path = fresh_folder(spark, "customer_lifetime_value")
    quality_row = [(forecast.total_ratio, forecast.top_share)]
    spark.createDataFrame(quality_row, "expected_to_actual double, top_fifth_share double").write.json(f"{path}/quality")
    forecast.scores.write.parquet(f"{path}/scores")
    return spark.read.schema(forecast.scores.schema).parquet(f"{path}/scores").orderBy("customer_id")


def basket_margin_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Margin of orders holding both products of a pair against orders holding only one."""
    return baskets.basket_margin_uplift(_fact(spark, folder))


def profit_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's change in gross profit split into volume, discount, product cost and delivery."""
    return margins.profit_change_drivers(_fact(spark, folder))


def returns_margin_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: return rate, refunds, and what is left of revenue, profit and margin."""
    return margins.returns_margin_impact(_fact(spark, folder), read_table(spark, folder, "retail_returns"))


def nightly_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    """Clean landed and raw order lines, publish all marts from them or none, and return the monthly mart."""
    return publish.nightly_mart_build(load_retail(spark, folder), load_feed(spark, folder), fresh_folder(spark, "nightly"))


def repeat_purchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each segment's first-time buyers still without a second order, by days since the first."""
    t = load_retail(spark, folder)
    return repeat_buyers.repeat_purchase_survival(t.orders, t.customers)


def discount_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment, whether a deep discount on the first order brings buyers back, comparing like with like."""
    t = load_retail(spark, folder)
    return repeat_buyers.discount_effect(t.orders, _order_economics(t.orders, t.customers, t.products))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Products that buyers take one after another over time, with support and confidence."""
    return baskets.purchase_sequences(_fact(spark, folder))


def spend_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cost, new buyers and their profit per campaign, each buyer credited to the last booking before the first order."""
    return acquisition.spend_attribution(_fact(spark, folder), read_table(spark, folder, "marketing_spend"))


def sla_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady late-delivery rate per region."""
    t = load_retail(spark, folder)
    return delivery.sla_change_points(t.orders, t.customers, _order_economics(t.orders, t.customers, t.products))


def monthly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected revenue per category for three months; its error is stored beside the forecast."""
    t = load_retail(spark, folder)
    found = forecast.monthly_sales_forecast(t.orders, _order_economics(t.orders, t.customers, t.products))
    errors = spark.createDataFrame([(found.error_inr, found.last_year_error_inr)], "error_inr double, last_year_error_inr double")
    errors.write.json(f"{fresh_folder(spark, 'monthly_sales_forecast')}/quality")
    return found.forecast


def next_product_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for every win-back customer; how many customers took one is stored beside the offers."""
    t = load_retail(spark, folder)
    found = offers.next_product_offers(t.orders, t.products, _order_economics(t.orders, t.customers, t.products))
    rates = spark.createDataFrame([(found.hit_rate, found.best_seller_hit_rate)], "hit_rate double, best_seller_hit_rate double")
    rates.write.json(f"{fresh_folder(spark, 'next_product_offers')}/quality")
    return found.offers.orderBy("customer_id", "offer_rank")


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs for every single filter value, answered from a store that needs no order lines."""
    path = fresh_folder(spark, "dashboard_cube")
    cube.write_cube(_fact(spark, folder), path)
    return cube.read_cube(spark, path, by=cube.FIELDS)


def action_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts to reduce, channels to grow, products to review, buyers to win back and regions to deliver better."""
    t = load_retail(spark, folder)
    fact = materialize(_order_economics(t.orders, t.customers, t.products), "action_fact")
    return materialize(actions.action_plan(t.orders, t.customers, t.products, fact), "action_plan")
