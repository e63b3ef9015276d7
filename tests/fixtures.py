"""A six-order star with hand-worked answers for the core reports.

Every row is made up for the tests. Each one exercises a boundary: an order
worth exactly the revenue threshold, a buyer inactive exactly 90 days, a
zero-revenue line, an undelivered line and an unknown customer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from tillroll.sources.schemas import CUSTOMERS, ORDERS, PRODUCTS
from tillroll.sources.tables import RetailTables


def _d(s):
    return dt.date.fromisoformat(s) if s else None


CUSTOMER_ROWS = [
    ("C0001", "2024-01-01", "Mumbai", "India", "West", "Family", "Organic"),
    ("C0002", "2024-02-01", "Toronto", "Canada", "Ontario", "Premium", "Organic"),
    ("C0003", "2025-11-01", "Delhi", "India", "North", "Student", "Social"),
    ("C0004", "2024-03-01", "Calgary", "Canada", "Alberta", "Family", "Referral"),
]

PRODUCT_ROWS = [
    ("P001", "Desk", "Furniture", "60000.00", "125000.00", "India"),
    ("P002", "Mat", "Fitness", "450.00", "1000.00", "India"),
    ("P003", "Chandelier", "Home", "100000.00", "500000.01", "China"),
]

ORDER_ROWS = [
    ("O00001", "2025-01-15", "C0001", "P001", 4, 0, "125000.00", "100.00", "2025-01-18", "2025-01-18", "UPI"),
    ("O00002", "2025-10-02", "C0001", "P002", 2, 10, "900.00", "90.00", "2025-10-04", "2025-10-05", "Wallet"),
    ("O00003", "2025-10-03", "C0002", "P002", 1, 11, "890.00", "480.00", "2025-10-08", "2025-10-07", "PayPal"),
    ("O00004", "2025-03-10", "C0003", "P002", 1, 100, "0.00", "90.00", "2025-03-12", "2025-03-15", "UPI"),
    ("O00005", "2025-01-31", "C0002", "P003", 1, 0, "500000.01", "260.00", "2025-02-02", None, "UPI"),
    ("O00006", "2025-12-31", "C9999", "P002", 1, 20, "800.00", "90.00", "2026-01-02", "2026-01-02", "UPI"),
]


def edge_tables(spark: SparkSession) -> RetailTables:
    customers = spark.createDataFrame([(r[0], _d(r[1]), *r[2:]) for r in CUSTOMER_ROWS], CUSTOMERS)
    products = spark.createDataFrame([(*r[:3], Decimal(r[3]), Decimal(r[4]), r[5]) for r in PRODUCT_ROWS], PRODUCTS)
    orders = spark.createDataFrame(
        [
            (
                r[0], _d(r[1]), r[2], r[3], r[4], r[5], Decimal(r[6]), Decimal(r[7]), _d(r[8]), _d(r[9]), r[10],
                dt.datetime.combine(_d(r[1]) + dt.timedelta(days=1), dt.time(6, 0)),
            )
            for r in ORDER_ROWS
        ],
        ORDERS,
    )
    return RetailTables(orders=orders, customers=customers, products=products)
