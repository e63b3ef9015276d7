"""Declared schemas of the retail tables.

Tables are always read with these schemas, never inferred, so a malformed
file fails loudly instead of silently changing a column's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_LINE = DecimalType(12, 2)

ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("discount_pct", IntegerType()),
        StructField("unit_price_inr", MONEY_LINE),
        StructField("delivery_cost_inr", MONEY_LINE),
        StructField("promised_delivery_date", DateType()),
        StructField("actual_delivery_date", DateType()),
        StructField("payment_method", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("signup_date", DateType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("region", StringType()),
        StructField("segment", StringType()),
        StructField("acquisition_channel", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("unit_cost_inr", MONEY_LINE),
        StructField("list_price_inr", MONEY_LINE),
        StructField("supplier_country", StringType()),
    ]
)

RETURNS = StructType(
    [
        StructField("return_id", LongType()),
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("return_date", DateType()),
        StructField("quantity", IntegerType()),
        StructField("refund_inr", MONEY_LINE),
        StructField("reason", StringType()),
        StructField("resaleable", BooleanType()),
    ]
)

SPEND = StructType(
    [
        StructField("spend_id", LongType()),
        StructField("spend_date", DateType()),
        StructField("acquisition_channel", StringType()),
        StructField("campaign", StringType()),
        StructField("spend_inr", MONEY_LINE),
    ]
)

# The eleven order columns of a raw order file, in file order, all as text.
FEED_FIELDS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "discount_pct",
    "unit_price_inr",
    "delivery_cost_inr",
    "promised_delivery_date",
    "actual_delivery_date",
    "payment_method",
]

ORDER_FEED = StructType(
    [StructField("source_file", StringType()), StructField("line_number", IntegerType())]
    + [StructField(name, StringType()) for name in FEED_FIELDS]
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

SCHEMAS = {
    "retail_orders": ORDERS,
    "retail_customers": CUSTOMERS,
    "retail_products": PRODUCTS,
    "order_feed_raw": ORDER_FEED,
    "retail_returns": RETURNS,
    "marketing_spend": SPEND,
}
