"""Publishing jobs: write base tables, marts and dashboard tables to folders."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.operators.enrich import FACT_ORDER_COLUMNS, order_economics
from tillroll.sources.csv_io import read_csv, write_csv
from tillroll.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillroll.sources.tables import RetailTables
from tillroll.plans import delivery, profitability, quality, retention
from tillroll.plans.quality import check_dashboard, check_marts, require_consistent
from tillroll.storage import materialize, run_concurrently, short_lived_shuffles


# What the monthly and segment marts and their checks use of the enriched order lines.
MART_COLUMNS = ["order_date", "customer_id", "country", "segment", "revenue_inr", "gross_profit_inr", "is_late"]


def _row_counts(spark: SparkSession, counts: list[tuple[str, DataFrame]]) -> DataFrame:
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in counts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dataset_summary(tables: RetailTables) -> DataFrame:
    """Row count of each base table, repeats and NULL rows included."""
    spark = tables.orders.sparkSession
    return _row_counts(
        spark, [("customers", tables.customers), ("products", tables.products), ("orders", tables.orders)]
    )


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a header CSV folder at ``path`` and read it back with ``df``'s schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def publish_marts(tables: RetailTables, folder: str, days: int = 90, workers: int = 3, reconcile: bool = True) -> DataFrame:
    """Write the three base tables and the monthly, segment and churn marts as CSV folders.

    The marts are written to a fresh shared folder first and those files are
    checked against each other; if a check fails, nothing is published. What is
    published is copied from the checked files, so no mart is computed twice.
    ``reconcile=False`` skips the checks. Each folder's earlier contents are
    replaced, and independent writes run as concurrent jobs. Returns the number
    of data lines per folder, counted from the published files.
    """
    spark = tables.orders.sparkSession
    fact = materialize(order_economics(tables.orders, tables.customers, tables.products).select(*MART_COLUMNS), "marts_fact")
    reports = {
        "monthly_kpis": profitability.monthly_kpis(fact).coalesce(1),
        "segment_profitability": profitability.segment_profitability(fact).coalesce(1),
        "churn_risk": retention.churn_risk(tables.orders, tables.customers, days),
    }
    marts = _stage({name: lambda report=report: report for name, report in reports.items()}, workers)
    if reconcile:
        require_consistent(check_marts(marts, fact))

    def publish(name: str, table: DataFrame, schema: StructType) -> tuple[str, DataFrame]:
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(table, path)
        return name, read_csv(spark, path, schema)

    outputs = [("customers", tables.customers, CUSTOMERS), ("products", tables.products, PRODUCTS), ("orders", tables.orders, ORDERS)]
    outputs += [(name, mart, mart.schema) for name, mart in marts.items()]
    return _row_counts(spark, run_concurrently([lambda item=item: publish(*item) for item in outputs], workers))


def _stage(reports: dict[str, Callable[[], DataFrame]], workers: int) -> dict[str, DataFrame]:
    """Build each report, write it to a fresh shared folder and return what the written files hold."""
    staged = run_concurrently([lambda n=n, b=b: materialize(b(), f"staged_{n}") for n, b in reports.items()], workers)
    return dict(zip(reports, staged, strict=True))


def dashboard_tables(tables: RetailTables, fact: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """For every dashboard table, by name, a function that builds it with default parameters.

    Some reports run Spark jobs while they are built, so each is built only
    where it is needed.

    ``fact`` is the enriched order fact; pass a materialised copy to build
    many tables from one star join.
    """
    o, c, p = tables.orders, tables.customers, tables.products
    fact = fact if fact is not None else order_economics(o, c, p)
    return {
        "monthly_kpi_trend": lambda: profitability.monthly_kpi_trend(o, p),
        "region_profitability": lambda: profitability.region_profitability(fact),
        "weak_margin_products": lambda: profitability.weak_margin_products(o, p),
        "repeat_rate_by_channel": lambda: retention.repeat_rate_by_channel(o, c),
        "churn_risk_customers": lambda: retention.churn_risk_customers(o, c),
        "sla_breach_by_segment": lambda: delivery.sla_breach_by_segment(o, c),
        "discount_band_profitability": lambda: profitability.discount_band_profitability(o, p),
        "executive_kpis": lambda: profitability.executive_kpis(fact),
        "top_profit_drivers": lambda: profitability.top_profit_drivers(fact),
        "top_margin_leakages": lambda: profitability.top_margin_leakages(fact),
        "category_product_matrix": lambda: profitability.category_product_matrix(fact),
        "delivery_cost_share": lambda: delivery.delivery_cost_share(fact),
        "product_ranking": lambda: profitability.product_ranking(fact),
        "product_actions": lambda: profitability.product_actions(fact),
        "churn_by_segment": lambda: retention.churn_by_segment(o, c),
        "cohort_retention": lambda: retention.cohort_retention(fact),
        "sla_breach_by_city": lambda: delivery.sla_breach_by_city(fact),
        "delivery_cost_trend": lambda: delivery.delivery_cost_trend(fact),
        "late_delivery_repeat_impact": lambda: retention.late_delivery_repeat_impact(fact),
        "deep_discount_review": lambda: profitability.deep_discount_review(fact),
        "channel_quality": lambda: retention.channel_quality(fact),
        "winback_list": lambda: retention.winback_list(o, c, fact),
        "geo_drilldown": lambda: profitability.geo_drilldown(fact),
    }


def publish_dashboard_tables(
    tables: RetailTables, folder: str, workers: int = 4, reconcile: bool = True
) -> DataFrame:
    """Write each dashboard table to ``folder/<name>`` as Parquet, replacing earlier contents.

    The star join runs once: the enriched fact is written to the shared
    folder and every table scans only its columns from there. Each table is
    written to a fresh shared folder first; those files are checked against each
    other, and if a check fails, nothing is published. ``reconcile=False`` skips
    the checks. Returns one row per table with the number of rows written, read
    back from the published files.
    """
    spark = tables.orders.sparkSession
    with short_lived_shuffles(spark):
        fact = materialize(order_economics(tables.orders, tables.customers, tables.products), "dashboard_fact")
        staged = _stage(dashboard_tables(tables, fact), workers)
        if reconcile:
            require_consistent(check_dashboard(staged))

    def publish(name: str, table: DataFrame) -> tuple[str, DataFrame]:
        path = f"{folder.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(path)
        return name, spark.read.schema(table.schema).parquet(path)

    return _row_counts(spark, run_concurrently([lambda n=n, t=t: publish(n, t) for n, t in staged.items()], workers))


def store_orders_by_month(orders: DataFrame, folder: str) -> DataFrame:
    """Store every order line as Parquet partitioned by order month, replacing earlier contents.

    Lines land in loading order, so each input split holds few months and
    each task writes few files. Reading the folder with a month filter
    prunes to that month's files. Returns lines and distinct orders per
    stored month.
    """
    spark = orders.sparkSession
    with_month = orders.withColumn("month", F.trunc("order_date", "month"))
    with_month.write.mode("overwrite").partitionBy("month").parquet(folder)
    return read_orders_by_month(spark, folder).groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("order_id").alias("orders")
    ).orderBy("month")


def read_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by :func:`store_orders_by_month`; ``month`` is a date partition column."""
    return spark.read.schema(StructType([*ORDERS.fields, StructField("month", DateType())])).parquet(folder)


def nightly_mart_build(tables: RetailTables, feed: DataFrame, folder: str) -> DataFrame:
    """Clean landed orders and raw order files, then publish the monthly, segment and churn marts from both.

    Every run writes to its own folder under ``folder/runs``: accepted and
    quarantined lines of both sources, then the marts. Readers find the marts
    through ``folder/published``, to which a run adds its name once all of them
    are written. A run that fails, for instance on a line with an unknown
    customer or product, adds nothing, and the earlier marts stay in force.
    Returns the published monthly mart.
    """
    spark = tables.orders.sparkSession
    root = folder.rstrip("/")
    run = uuid.uuid4().hex
    path = f"{root}/runs/{run}"
    landed = quality.write_clean_orders(quality.clean_orders(tables.orders, tables.customers, tables.products), f"{path}/landed")
    parsed = quality.write_parsed_feed(quality.parse_order_feed(feed, tables.customers, tables.products), f"{path}/feed")
    accepted = [lines.where(F.col("reject_reason").isNull()).select(*FACT_ORDER_COLUMNS) for lines in (landed, parsed)]
    lines = accepted[0].unionByName(accepted[1])
    enriched = quality.strict_order_economics(lines, tables.customers, tables.products, f"{path}/unknown_keys")
    fact = materialize(enriched.select(*MART_COLUMNS), "nightly_fact")
    marts = {
        "monthly_kpis": profitability.monthly_kpis(fact),
        "segment_profitability": profitability.segment_profitability(fact),
        "churn_risk": retention.churn_risk(lines, tables.customers),
    }
    run_concurrently([lambda n=n, m=m: m.write.parquet(f"{path}/{n}") for n, m in marts.items()])
    entry = spark.createDataFrame([(run, time.time_ns())], PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return read_published_mart(spark, root, "monthly_kpis").orderBy("month")


PUBLISHED = "run string, published_ns bigint"


def read_published_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A mart of the latest completed run of :func:`nightly_mart_build` in ``folder``."""
    runs = spark.read.schema(PUBLISHED).parquet(f"{folder.rstrip('/')}/published")
    latest = runs.orderBy(F.desc("published_ns")).first()
    return spark.read.parquet(f"{folder.rstrip('/')}/runs/{latest['run']}/{name}")
