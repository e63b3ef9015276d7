"""Star joins that attach customer and product attributes to order lines.

Joins are equi-joins. Spark broadcasts the catalogue while it is small. Lines
meet their customers in shuffled partitions, as customers grow with the
business; adaptive execution splits skewed keys such as a heavy buyer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.sources.schemas import ORDER_COLUMNS

CUSTOMER_ATTRIBUTES = ["country", "region", "city", "segment", "acquisition_channel"]
PRODUCT_ATTRIBUTES = ["category", "product_name", "unit_cost_inr"]

# Order columns carried into the enriched fact (everything but the landing time).
FACT_ORDER_COLUMNS = [c for c in ORDER_COLUMNS if c != "loaded_at"]

ECONOMICS_COLUMNS = FACT_ORDER_COLUMNS + CUSTOMER_ATTRIBUTES + PRODUCT_ATTRIBUTES + [
    "revenue_inr",
    "cogs_inr",
    "gross_profit_inr",
    "discount_given_inr",
    "is_late",
    "discount_band",
]


# Further attributes kept on the enriched fact for reports that need them.
FACT_EXTRA_COLUMNS = ["list_price_inr", "supplier_country", "signup_date"]


def unique_customers(customers: DataFrame, *columns: str) -> DataFrame:
    """One record per customer_id with ``columns`` (default all); repeated CRM records are identical copies.

    Whole records are compared rather than keys: deduplicating on customer_id
    would put an aggregate between the shuffle and the join with order lines,
    and adaptive execution could then not split a heavy buyer's lines.

    A join with the result shuffles both sides. Spark would otherwise judge the
    customers by their compressed file size and send millions of them through
    the driver to every task.
    """
    return (customers.select(*columns) if columns else customers).distinct().hint("merge")


def with_line_metrics(lines: DataFrame) -> DataFrame:
    """Add revenue, cost, profit, discount given, lateness and discount band."""
    return (
        lines.withColumn("revenue_inr", M.line_revenue())
        .withColumn("cogs_inr", M.line_cogs())
        .withColumn("gross_profit_inr", M.line_gross_profit())
        .withColumn("discount_given_inr", M.line_discount_given())
        .withColumn("is_late", M.is_late())
        .withColumn("discount_band", M.discount_band())
    )


def order_economics(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with a known customer and product, enriched with both and with line metrics.

    Lines whose customer or product is unknown are dropped; repeated lines
    each stay. Columns that a report does not use are pruned by Catalyst.
    """
    product_side = products.select(
        "product_id", "category", "product_name", "unit_cost_inr", "list_price_inr", "supplier_country"
    )
    customer_side = unique_customers(customers, "customer_id", "signup_date", *CUSTOMER_ATTRIBUTES)
    joined = orders.join(product_side, "product_id").join(customer_side, "customer_id")
    return with_line_metrics(joined).select(*ECONOMICS_COLUMNS, *FACT_EXTRA_COLUMNS)


def product_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines joined to the catalogue only; unknown customers stay."""
    product_side = products.select("product_id", "category", "product_name", "unit_cost_inr", "list_price_inr")
    return with_line_metrics(orders.join(product_side, "product_id"))


def customer_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines joined to the customer dimension only; unknown products stay."""
    customer_side = unique_customers(customers, "customer_id", "signup_date", *CUSTOMER_ATTRIBUTES)
    return orders.join(customer_side, "customer_id").withColumn("is_late", M.is_late())


def unknown_key_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose customer_id or product_id has no exact match.

    Two left-anti-style probes via left joins against the key sets; each
    repeated line is listed. ``problem`` names which key is missing.
    """
    known_customers = unique_customers(customers).select("customer_id", F.lit(True).alias("_has_customer"))
    known_products = products.select("product_id", F.lit(True).alias("_has_product"))
    probed = (
        orders.select("order_id", "customer_id", "product_id")
        .join(known_customers, "customer_id", "left")
        .join(known_products, "product_id", "left")
    )
    no_customer = F.col("_has_customer").isNull()
    no_product = F.col("_has_product").isNull()
    problem = (
        F.when(no_customer & no_product, "unknown_customer_and_product")
        .when(no_customer, "unknown_customer")
        .otherwise("unknown_product")
    )
    return probed.filter(no_customer | no_product).select(
        "order_id", "customer_id", "product_id", problem.alias("problem")
    )
