"""Data quality: rule checks, cleaning, deduplication and raw-feed parsing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.operators.combine import scalar_of
from tillroll.operators.enrich import unique_customers, unknown_key_lines
from tillroll.sources.schemas import CUSTOMER_COLUMNS, FEED_FIELDS, ORDER_COLUMNS


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark has no built-in normaliser); NULL stays NULL."""
    return text.str.normalize("NFC")


class StrictEnrichmentError(RuntimeError):
    """Raised when order lines reference customers or products that do not exist."""

    def __init__(self, count: int, sample: list):
        super().__init__(f"{count} order lines reference unknown customers or products, e.g. {sample}")
        self.count = count
        self.sample = sample


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Order lines with exact repeats (all twelve columns, NULLs equal) removed."""
    return orders.distinct()


def clean_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines, payment method trimmed, each tagged with the first reject reason.

    Reasons: ``out_of_range`` (quantity below 1, discount outside 0-99,
    negative price or delivery cost, promised or actual delivery before the
    order date), ``unknown_customer`` and ``unknown_product``; NULL accepts.
    """
    # Repeats share their buyer, so one shuffle serves both their removal and the join with customers.
    lines = deduplicate_orders(orders.repartition("customer_id")).withColumn("payment_method", F.trim("payment_method"))
    known_c = unique_customers(customers, "customer_id").select("customer_id", F.lit(True).alias("_c"))
    known_p = products.select("product_id", F.lit(True).alias("_p"))
    probed = lines.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    out_of_range = (
        (F.col("quantity") < 1)
        | ~F.col("discount_pct").between(0, 99)
        | (F.col("unit_price_inr") < 0)
        | (F.col("delivery_cost_inr") < 0)
        | (F.col("promised_delivery_date") < F.col("order_date"))
        | (F.col("actual_delivery_date") < F.col("order_date"))
    )
    reason = (
        F.when(F.coalesce(out_of_range, F.lit(False)), "out_of_range")
        .when(F.col("_c").isNull(), "unknown_customer")
        .when(F.col("_p").isNull(), "unknown_product")
    )
    return probed.select(*ORDER_COLUMNS, reason.alias("reject_reason"))


_SPACE_RUN = r"(?U)\s+"


def data_quality_report(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Violation counts for the twelve order and customer rules, all rules always present."""
    known_c = unique_customers(customers).select("customer_id", "signup_date", F.lit(True).alias("_c"))
    known_p = products.select("product_id", "list_price_inr", F.lit(True).alias("_p"))
    probed = orders.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    expected_price = F.round(
        F.col("list_price_inr") * (F.lit(100) - F.col("discount_pct")) / F.lit(100), 2
    ).cast("decimal(12,2)")
    mismatch = F.col("_p").isNotNull() & F.col("discount_pct").isNotNull() & (F.col("unit_price_inr") != expected_price)
    checks = probed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull() | F.col("customer_id").isNull() | F.col("product_id").isNull()).alias(
            "order_null_key"
        ),
        F.count_if(F.col("_c").isNull()).alias("order_unknown_customer"),
        F.count_if(F.col("_p").isNull()).alias("order_unknown_product"),
        F.count_if(F.col("quantity") < 1).alias("order_bad_quantity"),
        F.count_if(F.col("discount_pct").isNotNull() & ~F.col("discount_pct").between(0, 99)).alias("order_bad_discount"),
        F.count_if(F.col("discount_pct").isNull()).alias("order_null_discount"),
        F.count_if(F.col("delivery_cost_inr").isNull()).alias("order_null_delivery_cost"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("order_price_mismatch"),
        F.count_if(F.col("actual_delivery_date") < F.col("order_date")).alias("order_delivered_before_order"),
        F.count_if(F.col("order_date") < F.col("signup_date")).alias("order_before_signup"),
    )
    distinct_rows = orders.distinct().agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    cust_rows = customers.agg(F.count(F.lit(1))).scalar()
    cust_keys = customers.agg(F.countDistinct("customer_id")).scalar()
    rule_names = [
        "order_null_key",
        "order_repeated_row",
        "order_unknown_customer",
        "order_unknown_product",
        "order_bad_quantity",
        "order_bad_discount",
        "order_null_discount",
        "order_null_delivery_cost",
        "order_price_mismatch",
        "order_delivered_before_order",
        "order_before_signup",
    ]
    values = {name: F.col(name) for name in rule_names if name != "order_repeated_row"}
    values["order_repeated_row"] = F.col("rows") - distinct_rows
    stacked = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.lit("retail_orders").alias("table"),
                values[name].cast("bigint").alias("violations"),
                F.col("rows").cast("bigint").alias("rows_checked"),
            )
            for name in rule_names
        ],
        F.struct(
            F.lit("customer_duplicate_key").alias("rule"),
            F.lit("retail_customers").alias("table"),
            (cust_rows - cust_keys).cast("bigint").alias("violations"),
            cust_rows.cast("bigint").alias("rows_checked"),
        ),
    )
    return checks.select(F.inline(stacked)).orderBy("table", "rule")


def clean_customers(customers: DataFrame) -> DataFrame:
    """One record per customer with place names in NFC, trimmed, single-spaced and capitalised."""
    one = unique_customers(customers)
    return one.select(
        "customer_id",
        "signup_date",
        *[normalized_place(c).alias(c) for c in ["city", "country", "region"]],
        F.trim("segment").alias("segment"),
        F.trim("acquisition_channel").alias("acquisition_channel"),
    ).select(*CUSTOMER_COLUMNS)


def normalized_place(c: str) -> Column:
    """Place name trimmed, inner white space collapsed, words capitalised, in Unicode NFC."""
    collapsed = F.trim(F.regexp_replace(F.col(c), _SPACE_RUN, " "))
    return nfc(F.initcap(collapsed))


# --- raw order feed -------------------------------------------------------

# Accepted text forms: ISO day, plain signed integer, plain signed amount with up to 2 decimals.
_DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
_INT_RE = r"^[+-]?\d+\z"
_MONEY_RE = r"^[+-]?\d+(\.\d{1,2})?\z"
_REQUIRED = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price_inr",
    "promised_delivery_date",
]


def _parse_date(c: Column) -> Column:
    return F.when(c.rlike(_DATE_RE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def _parse_int(c: Column) -> Column:
    return F.when(c.rlike(_INT_RE), c.try_cast("int"))


def _parse_money(c: Column) -> Column:
    return F.when(c.rlike(_MONEY_RE), c.try_cast("decimal(12,2)"))


def parse_order_feed(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Typed order lines from raw file lines, each with a reject reason or NULL when accepted.

    One row per distinct (source_file, line_number); a line delivered twice
    is an identical copy and collapses. Fields are trimmed and an
    empty field is NULL; dates must be valid ISO days, integers plain digits
    and money plain digits with up to two decimals. Reasons, first that
    applies: ``unparsable``, ``out_of_range``, ``unknown_customer``,
    ``unknown_product``.
    """
    lines = feed.distinct()
    text = {f: F.when(F.trim(F.col(f)) != "", F.trim(F.col(f))) for f in FEED_FIELDS}
    parsed = {
        "order_id": text["order_id"],
        "order_date": _parse_date(text["order_date"]),
        "customer_id": text["customer_id"],
        "product_id": text["product_id"],
        "quantity": _parse_int(text["quantity"]),
        "discount_pct": _parse_int(text["discount_pct"]),
        "unit_price_inr": _parse_money(text["unit_price_inr"]),
        "delivery_cost_inr": _parse_money(text["delivery_cost_inr"]),
        "promised_delivery_date": _parse_date(text["promised_delivery_date"]),
        "actual_delivery_date": _parse_date(text["actual_delivery_date"]),
        "payment_method": text["payment_method"],
    }
    typed = lines.select(
        "source_file",
        "line_number",
        *[parsed[f].alias(f) for f in FEED_FIELDS],
        *[text[f].isNotNull().alias(f"_has_{f}") for f in FEED_FIELDS],
    )
    unparsable = None
    for f in FEED_FIELDS:
        bad = F.col(f"_has_{f}") & F.col(f).isNull()
        if f in _REQUIRED:
            bad = bad | ~F.col(f"_has_{f}")
        unparsable = bad if unparsable is None else unparsable | bad
    known_c = unique_customers(customers).select("customer_id", F.lit(True).alias("_c"))
    known_p = products.select("product_id", F.lit(True).alias("_p"))
    probed = typed.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    out_of_range = F.coalesce(
        (F.col("quantity") < 1)
        | ~F.col("discount_pct").between(0, 99)
        | (F.col("unit_price_inr") < 0)
        | (F.col("delivery_cost_inr") < 0)
        | (F.col("promised_delivery_date") < F.col("order_date"))
        | (F.col("actual_delivery_date") < F.col("order_date")),
        F.lit(False),
    )
    reason = (
        F.when(unparsable, "unparsable")
        .when(out_of_range, "out_of_range")
        .when(F.col("_c").isNull(), "unknown_customer")
        .when(F.col("_p").isNull(), "unknown_product")
    )
    return probed.select("source_file", "line_number", *FEED_FIELDS, reason.alias("reject_reason"))


def strict_enrichment(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose customer or product is unknown (exact text match)."""
    return unknown_key_lines(orders, customers, products)


def assert_no_unknown_keys(orders: DataFrame, customers: DataFrame, products: DataFrame, sample: int = 10) -> None:
    """Fail with :class:`StrictEnrichmentError` when any order line has an unknown key."""
    problems = unknown_key_lines(orders, customers, products)
    first = problems.limit(sample).collect()
    if first:
        raise StrictEnrichmentError(problems.count(), [tuple(r) for r in first])


def _split_write(tagged: DataFrame, folder: str, accepted_name: str) -> DataFrame:
    """Write accepted rows (reason NULL) and quarantined rows to sibling folders.

    The tagged rows are checkpointed first so the upstream joins run once;
    the returned frame reads both folders back.
    """
    from tillroll.storage import ensure_checkpoint_dir

    spark = tagged.sparkSession
    ensure_checkpoint_dir(spark)
    staged = tagged.checkpoint(eager=True)
    accepted_path = f"{folder.rstrip('/')}/{accepted_name}"
    quarantine_path = f"{folder.rstrip('/')}/quarantine"
    staged.filter(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("overwrite").parquet(accepted_path)
    staged.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    accepted_schema = staged.drop("reject_reason").schema
    accepted = spark.read.schema(accepted_schema).parquet(accepted_path).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    return accepted.unionByName(spark.read.schema(staged.schema).parquet(quarantine_path))


def write_clean_orders(tagged: DataFrame, folder: str) -> DataFrame:
    """Write accepted clean order lines to ``folder/orders`` and rejects to ``folder/quarantine``."""
    return _split_write(tagged, folder, "orders")


def read_if_present(spark, path: str, schema) -> DataFrame | None:
    """The Parquet folder ``path``, or None if nothing is stored there; any other error is raised."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_parsed_feed(tagged: DataFrame, folder: str) -> DataFrame:
    """Append parsed feed lines: accepted to ``folder/orders``, rejected with reason to ``folder/quarantine``.

    A (source_file, line_number) already stored in either folder is skipped,
    so a file that arrives again adds nothing. Returns everything stored.
    """
    from tillroll.storage import ensure_checkpoint_dir

    spark = tagged.sparkSession
    ensure_checkpoint_dir(spark)
    accepted_path = f"{folder.rstrip('/')}/orders"
    quarantine_path = f"{folder.rstrip('/')}/quarantine"
    accepted_schema = tagged.drop("reject_reason").schema
    keys = ["source_file", "line_number"]
    seen = [
        df.select(*keys)
        for df in (
            read_if_present(spark, accepted_path, accepted_schema),
            read_if_present(spark, quarantine_path, tagged.schema),
        )
        if df is not None
    ]
    new = tagged
    for done in seen:
        new = new.join(done, keys, "left_anti")
    staged = new.checkpoint(eager=True)
    staged.filter(F.col("reject_reason").isNull()).drop("reject_reason").write.mode("append").parquet(accepted_path)
    staged.filter(F.col("reject_reason").isNotNull()).write.mode("append").parquet(quarantine_path)
    accepted = spark.read.schema(accepted_schema).parquet(accepted_path).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    return accepted.unionByName(spark.read.schema(tagged.schema).parquet(quarantine_path))


class MartMismatchError(RuntimeError):
    """Raised when published reports disagree with each other."""


def _totals(report: DataFrame) -> Column:
    """Revenue and gross profit summed over a report, as one comparable value; NULL sums equal each other."""
    return scalar_of(report, F.struct(F.sum("revenue_inr").alias("revenue"), F.sum("gross_profit_inr").alias("profit")))


def _sum_of(report: DataFrame, column: str) -> Column:
    return scalar_of(report, F.coalesce(F.sum(column), F.lit(0)))


def _rows(report: DataFrame) -> Column:
    return scalar_of(report, F.count(F.lit(1)))


def _cohorts_start_full(cohorts: DataFrame) -> Column:
    """Every cohort keeps all its buyers in its first month."""
    starts = cohorts.where(F.col("month_offset") == 0)
    return scalar_of(starts, F.count_if(F.col("retention_pct") != 100)) == 0


def _check_rows(spark: SparkSession, checks: dict[str, Column]) -> DataFrame:
    """One row per check: its name and whether its condition holds (NULL does not)."""
    rows = [F.struct(F.lit(name).alias("check"), F.coalesce(held, F.lit(False)).alias("passed")) for name, held in checks.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def mart_reconciliation(tables) -> DataFrame:
    """Five consistency checks between reports; ``passed`` is true when a check holds."""
    from tillroll.operators.enrich import order_economics
    from tillroll.plans import profitability as P
    from tillroll.plans import retention as R

    o, c, p = tables.orders, tables.customers, tables.products
    fact = order_economics(o, c, p)
    trend = _totals(P.monthly_kpi_trend(o, p))
    monthly, segment = P.monthly_kpis(fact), P.segment_profitability(fact)
    high = R.churn_risk(o, c).where(F.col("churn_risk") == "High").select("customer_id", "last_order_date", "inactive_days")
    listed = R.churn_risk_customers(o, c).select("customer_id", "last_order_date", "inactive_days")
    checks = {
        "revenue_product_join": trend.eqNullSafe(_totals(P.discount_band_profitability(o, p)))
        & trend.eqNullSafe(_totals(P.weak_margin_products(o, p, min_revenue=None))),
        "revenue_star_join": _totals(monthly).eqNullSafe(_totals(segment))
        & _totals(monthly).eqNullSafe(_totals(P.region_profitability(fact))),
        "lines_star_join": _sum_of(monthly, "orders") == _sum_of(segment, "orders"),
        "churn_subset": (_rows(high.exceptAll(listed)) == 0) & (_rows(listed.exceptAll(high)) == 0),
        "cohort_start": _cohorts_start_full(R.cohort_retention(fact)),
    }
    return _check_rows(o.sparkSession, checks)


def check_marts(marts: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Checks of written marts, by name, against each other and the buyers of the written ``fact``."""
    monthly, segment, churn = marts["monthly_kpis"], marts["segment_profitability"], marts["churn_risk"]
    unlabelled = fact.select("customer_id").distinct().join(churn, "customer_id", "left_anti")
    checks = {
        "revenue": _totals(monthly).eqNullSafe(_totals(segment)),
        "lines": _sum_of(monthly, "orders") == _sum_of(segment, "orders"),
        "buyers_labelled": _rows(unlabelled) == 0,
    }
    return _check_rows(fact.sparkSession, checks)


def check_dashboard(reports: dict[str, DataFrame]) -> DataFrame:
    """Checks of written dashboard tables, by name, against each other."""
    whole = _totals(reports["executive_kpis"])
    places, products = reports["geo_drilldown"], reports["category_product_matrix"]
    checks = {
        "revenue_product_join": _totals(reports["monthly_kpi_trend"]).eqNullSafe(_totals(reports["discount_band_profitability"])),
        "revenue_by_place": whole.eqNullSafe(_totals(reports["region_profitability"]))
        & whole.eqNullSafe(_totals(places.where(F.col("level") == "city"))),
        "revenue_by_product": whole.eqNullSafe(_totals(products.where(F.col("level") == "product")))
        & whole.eqNullSafe(_totals(reports["product_actions"])),
        "churn_subset": _rows(reports["churn_risk_customers"]) == _sum_of(reports["churn_by_segment"], "high_risk_customers"),
        "cohort_start": _cohorts_start_full(reports["cohort_retention"]),
    }
    return _check_rows(places.sparkSession, checks)


def require_consistent(checks: DataFrame) -> None:
    """Raise :class:`MartMismatchError` unless every check has passed."""
    failed = [r["check"] for r in checks.collect() if not r["passed"]]
    if failed:
        raise MartMismatchError(f"inconsistent reports: {', '.join(failed)}")


def strict_order_economics(
    orders: DataFrame, customers: DataFrame, products: DataFrame, problems_folder: str
) -> DataFrame:
    """The star join, refusing unknown keys instead of dropping their lines.

    Lines with an unknown customer or product are written to
    ``problems_folder`` first; if there are any, the run fails with
    :class:`StrictEnrichmentError`. Otherwise the enriched lines are returned.
    """
    from tillroll.operators.enrich import order_economics

    spark = orders.sparkSession
    unknown_key_lines(orders, customers, products).write.mode("overwrite").parquet(problems_folder)
    listed = spark.read.parquet(problems_folder)
    count = listed.count()
    if count:
        raise StrictEnrichmentError(count, [tuple(r) for r in listed.limit(10).collect()])
    return order_economics(orders, customers, products)
