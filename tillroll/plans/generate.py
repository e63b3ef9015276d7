"""Seeded synthetic order lines of any size, generated in parallel.

Every random draw is a pure function of (seed, field, row id): 53 bits of a
64-bit hash scaled to [0, 1), enough to reach every key of a very large
dimension. Rows are
therefore identical however the work is partitioned, and any row can be
regenerated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.enrich import unique_customers
from tillroll.operators.ranking import count_below
from tillroll.storage import materialize

# Quantity and discount weights (percent), and delivery slip weights.
QUANTITY_WEIGHTS = [(1, 62), (2, 25), (3, 9), (4, 4)]
DISCOUNT_WEIGHTS = [(0, 30), (5, 18), (10, 18), (15, 14), (20, 10), (25, 6), (30, 4)]
SLIP_WEIGHTS = [(-1, 10), (0, 48), (1, 24), (2, 12), (3, 6)]
PROMISE_DAYS = [2, 3, 4, 5, 7]
PAYMENT_METHODS = ["UPI", "Credit Card", "Debit Card", "Wallet", "PayPal"]
FIRST_DAY = "2024-01-01"
DAYS_IN_RANGE = 731  # 2024-01-01 .. 2025-12-31


def uniform(seed: int, field: str, row_id: Column) -> Column:
    """A reproducible uniform draw in [0, 1) for one field of one row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(field), row_id), 11).cast("double") / F.lit(float(1 << 53))


def weighted(u: Column, weights: list[tuple]) -> Column:
    """Pick a value by cumulative percentage weights from a uniform draw ``u``."""
    total = sum(w for _, w in weights)
    expr, cum = None, 0
    for value, w in weights:
        cum += w
        cond = u * total < cum
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def pick(u: Column, values: list) -> Column:
    """Uniform pick from a literal list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def _ordinals(df: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values numbered 0..k-1 in text order, without a single-task window."""
    return count_below(df.select(key).distinct(), key, "_ordinal")


def generate_orders(
    spark: SparkSession, customers: DataFrame, products: DataFrame, n: int, seed: int = 43
) -> DataFrame:
    """``n`` synthetic order lines whose keys point into ``customers`` and ``products``."""
    cust = _ordinals(customers, "customer_id")
    cust_country = unique_customers(customers).select("customer_id", "country")
    cust = cust.join(cust_country, "customer_id")
    prod = _ordinals(products, "product_id").join(products.select("product_id", "list_price_inr"), "product_id")
    n_cust = cust.agg(F.count(F.lit(1))).scalar()
    n_prod = prod.agg(F.count(F.lit(1))).scalar()

    rid = F.col("id")
    rows = spark.range(1, n + 1).select(
        rid,
        F.format_string("O%05d", rid).alias("order_id"),
        F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(uniform(seed, "date", rid) * DAYS_IN_RANGE).cast("int")).alias(
            "order_date"
        ),
        F.floor(uniform(seed, "customer", rid) * n_cust).cast("bigint").alias("_c"),
        F.floor(uniform(seed, "product", rid) * n_prod).cast("bigint").alias("_p"),
        weighted(uniform(seed, "quantity", rid), QUANTITY_WEIGHTS).cast("int").alias("quantity"),
        weighted(uniform(seed, "discount", rid), DISCOUNT_WEIGHTS).cast("int").alias("discount_pct"),
        F.floor(uniform(seed, "delivery", rid) * 221).cast("int").alias("_extra"),
        pick(uniform(seed, "promise", rid), PROMISE_DAYS).alias("_promise"),
        weighted(uniform(seed, "slip", rid), SLIP_WEIGHTS).cast("int").alias("_slip"),
        pick(uniform(seed, "payment", rid), PAYMENT_METHODS).alias("payment_method"),
    )
    c = cust.select(F.col("_ordinal").alias("_c"), "customer_id", "country").hint("merge")
    p = prod.select(F.col("_ordinal").alias("_p"), "product_id", "list_price_inr")
    joined = rows.join(c, "_c").join(p, "_p")
    net_price = F.round(F.col("list_price_inr") * (F.lit(100) - F.col("discount_pct")) / F.lit(100), 2).cast(
        "decimal(12,2)"
    )
    base = F.when(F.col("country") == "India", F.lit(90)).otherwise(F.lit(260))
    return joined.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "discount_pct",
        net_price.alias("unit_price_inr"),
        (base + F.col("_extra")).cast("decimal(12,2)").alias("delivery_cost_inr"),
        F.date_add("order_date", F.col("_promise")).alias("promised_delivery_date"),
        F.date_add("order_date", F.greatest(F.lit(1), F.col("_promise") + F.col("_slip"))).alias("actual_delivery_date"),
        "payment_method",
    )


def generate_customers(spark: SparkSession, customers: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``n`` synthetic customers ``C0001``.. distributed like the landed ``customers``.

    Place, segment, acquisition channel and signup date are each taken from a
    landed customer drawn for that field, so their frequencies carry over while
    their combinations are new. NULLs carry over too. The landed customers are
    numbered once; every draw then meets them in shuffled partitions.
    """
    numbered = _ordinals(customers, "customer_id").join(unique_customers(customers), "customer_id").drop("customer_id")
    people = materialize(numbered, "numbered_customers")
    count = people.agg(F.count(F.lit(1))).scalar()
    fields = {"place": ["city", "country", "region"], "segment": ["segment"], "channel": ["acquisition_channel"], "signup": ["signup_date"]}
    rows = spark.range(1, n + 1).select(
        F.format_string("C%04d", F.col("id")).alias("customer_id"),
        *[F.floor(uniform(seed, name, F.col("id")) * count).cast("bigint").alias(f"_{name}") for name in fields],
    )
    for name, columns in fields.items():
        rows = rows.join(people.select(F.col("_ordinal").alias(f"_{name}"), *columns).hint("merge"), f"_{name}")
    return rows.select("customer_id", "signup_date", "city", "country", "region", "segment", "acquisition_channel")
