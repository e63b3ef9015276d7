"""Cleaning, feed parsing, strict enrichment and rule counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.plans import quality
from tillroll.sources.schemas import CUSTOMERS, ORDER_FEED
from tillroll.sources.tables import load_retail

# Made-up customer records that differ only in case, spacing and accent form.
VARIANTS = [
    ("C1", None, "  québec ", "CANADA", "quebec  city", None, " Referral "),
    ("C2", None, "Québec", "canada", "Quebec City", "Family", "Referral"),
    ("C3", None, "QUÉBEC", " Canada", "QUEBEC\tCITY", " Family", None),
]


def test_clean_customers_laws(spark):
    df = spark.createDataFrame(VARIANTS, CUSTOMERS)
    once = quality.clean_customers(df)
    places = {(r["city"], r["country"], r["region"]) for r in once.collect()}
    assert places == {("Québec", "Canada", "Quebec City")}
    twice = quality.clean_customers(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    segs = {r["customer_id"]: (r["segment"], r["acquisition_channel"]) for r in once.collect()}
    assert segs == {"C1": (None, "Referral"), "C2": ("Family", "Referral"), "C3": ("Family", None)}


def test_clean_customers_one_row_per_customer(spark):
    c = load_retail(spark, table_dir("odd")).customers
    out = quality.clean_customers(c)
    assert out.count() == c.select("customer_id").distinct().count()


def _feed_row(line, **over):
    base = dict(
        order_id="O1", order_date="2025-01-02", customer_id="C0001", product_id="P001", quantity="2",
        discount_pct="10", unit_price_inr="100.50", delivery_cost_inr="90", promised_delivery_date="2025-01-05",
        actual_delivery_date="", payment_method="UPI",
    )
    base.update(over)
    return ("shop00/orders_2025-01-02.csv", line, *base.values())


# Made-up raw file lines, each broken in one way.
FEED = [
    (_feed_row(2), None),
    (_feed_row(3, quantity=" two "), "unparsable"),
    (_feed_row(4, order_date="31/01/2025"), "unparsable"),
    (_feed_row(5, order_date="2025-02-30"), "unparsable"),
    (_feed_row(6, unit_price_inr="1,299.00"), "unparsable"),
    (_feed_row(7, unit_price_inr="₹100"), "unparsable"),
    (_feed_row(8, quantity="1e3"), "unparsable"),
    (_feed_row(9, quantity="-3"), "out_of_range"),
    (_feed_row(10, discount_pct="100"), "out_of_range"),
    (_feed_row(11, customer_id="c0001"), "unknown_customer"),
    (_feed_row(12, product_id="P999"), "unknown_product"),
    (_feed_row(13, order_id="  "), "unparsable"),
    (_feed_row(14, actual_delivery_date="2025-01-01"), "out_of_range"),
    (_feed_row(15, discount_pct=" ", delivery_cost_inr="", payment_method=""), None),
    (_feed_row(2), None),
]


def test_parse_order_feed_reasons(spark):
    from tests.fixtures import edge_tables

    t = edge_tables(spark)
    feed = spark.createDataFrame([r for r, _ in FEED], ORDER_FEED)
    got = {r["line_number"]: r for r in quality.parse_order_feed(feed, t.customers, t.products).collect()}
    assert len(got) == len({r[1] for r, _ in FEED})
    for row, reason in FEED:
        assert got[row[1]]["reject_reason"] == reason, row
    ok = got[2]
    assert (ok["quantity"], str(ok["unit_price_inr"]), ok["actual_delivery_date"]) == (2, "100.50", None)
    assert got[15]["discount_pct"] is None and got[15]["payment_method"] is None


def test_strict_enrichment_fails_on_unknown_keys(spark):
    t = load_retail(spark, table_dir("odd"))
    listed = quality.strict_enrichment(t.orders, t.customers, t.products)
    assert listed.count() > 0
    with pytest.raises(quality.StrictEnrichmentError):
        quality.assert_no_unknown_keys(t.orders, t.customers, t.products)
    known = t.orders.join(listed.select("order_id", "customer_id", "product_id").distinct(),
                          ["order_id", "customer_id", "product_id"], "left_anti")
    quality.assert_no_unknown_keys(known, t.customers, t.products)


def test_quality_report_has_all_rules(spark):
    t = load_retail(spark, table_dir("odd"))
    rows = quality.data_quality_report(t.orders, t.customers, t.products).collect()
    assert len(rows) == 12
    by = {r["rule"]: r for r in rows}
    assert by["order_repeated_row"]["violations"] == t.orders.count() - t.orders.distinct().count()
    assert by["customer_duplicate_key"]["table"] == "retail_customers"


def test_mart_reconciliation_passes(spark):
    rows = quality.mart_reconciliation(load_retail(spark, table_dir("odd"))).collect()
    assert [r["check"] for r in rows] == ["revenue_product_join", "revenue_star_join", "lines_star_join", "churn_subset", "cohort_start"]
    assert all(r["passed"] for r in rows)


def test_clean_orders_split_write(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    tagged = quality.clean_orders(t.orders, t.customers, t.products)
    back = quality.write_clean_orders(tagged, scratch_dir)
    assert back.count() == t.orders.distinct().count()
    assert back.filter(F.col("reject_reason").isNull()).count() == spark.read.parquet(f"{scratch_dir}/orders").count()


def test_strict_star_join_lists_then_fails(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    with pytest.raises(quality.StrictEnrichmentError):
        quality.strict_order_economics(t.orders, t.customers, t.products, f"{scratch_dir}/problems")
    assert spark.read.parquet(f"{scratch_dir}/problems").count() == quality.strict_enrichment(t.orders, t.customers, t.products).count()
    from tests.fixtures import edge_tables

    e = edge_tables(spark)
    clean = e.orders.filter(F.col("customer_id") != "C9999")
    assert quality.strict_order_economics(clean, e.customers, e.products, f"{scratch_dir}/none").count() == 5


def test_feed_ingest_appends_each_file_line_once(spark, scratch_dir):
    t = load_retail(spark, table_dir("odd"))
    from tillroll.sources.tables import load_feed

    feed = load_feed(spark, table_dir("odd"))
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    first = feed.filter(F.col("source_file").isin(files[: len(files) // 2]))
    parsed = quality.parse_order_feed(first, t.customers, t.products)
    quality.write_parsed_feed(parsed, scratch_dir)
    # the first half arrives again together with the rest
    everything = quality.parse_order_feed(feed, t.customers, t.products)
    stored = quality.write_parsed_feed(everything, scratch_dir)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, everything.collect()), key=str)
