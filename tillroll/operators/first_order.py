"""A buyer's first order, found by aggregation rather than a window.

``min(struct(order_date, order_id))`` per customer is a plain hash
aggregate with map-side partial aggregation, so a buyer holding a large
share of all lines never lands in one task the way a window partition
would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_orders(lines: DataFrame) -> DataFrame:
    """Per customer_id: the earliest order_date and, on ties, the smallest order_id."""
    first = F.min(F.struct("order_date", "order_id")).alias("_first")
    return lines.groupBy("customer_id").agg(first).select(
        "customer_id",
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.order_date").alias("first_order_date"),
    )


def flag_first_order_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_first_order``: the line belongs to its buyer's first order."""
    first = first_orders(lines).select("customer_id", "first_order_id")
    return lines.join(first, "customer_id").withColumn(
        "is_first_order", F.col("order_id") == F.col("first_order_id")
    )
