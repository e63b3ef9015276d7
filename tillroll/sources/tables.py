"""Reading the retail tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import bound_tasks
from tillroll.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RetailTables:
    """The three base tables of the star: fact and two dimensions."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def load_retail(spark: SparkSession, folder: str) -> RetailTables:
    """Lazily read orders, customers and products from ``folder``; shuffles of ``spark`` then follow their size."""
    bound_tasks(spark)
    return RetailTables(
        orders=read_table(spark, folder, "retail_orders"),
        customers=read_table(spark, folder, "retail_customers"),
        products=read_table(spark, folder, "retail_products"),
    )


def load_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Lazily read the raw order-file lines from ``folder``."""
    return read_table(spark, folder, "order_feed_raw")


def register_views(tables: RetailTables, prefix: str = "") -> None:
    """Expose the three tables to ``spark.sql`` as temporary views ``{prefix}orders`` etc."""
    tables.orders.createOrReplaceTempView(f"{prefix}orders")
    tables.customers.createOrReplaceTempView(f"{prefix}customers")
    tables.products.createOrReplaceTempView(f"{prefix}products")
