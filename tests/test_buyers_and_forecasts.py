"""Purchase sequences, delivery shifts, repeat buyers and forecasts on small cases made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_dir
from tillroll.operators.enrich import order_economics
from tillroll.plans import baskets, forecast, offers, repeat_buyers
from tillroll.sources.tables import load_retail

START = dt.date(2025, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def fact_of(spark, folder):
    t = load_retail(spark, table_dir(folder))
    return t, order_economics(t.orders, t.customers, t.products)


@pytest.mark.parametrize("share", [0.2, 0.35])
def test_sequences_equal_trying_them_all(spark, share):
    rng = random.Random(int(share * 100))
    lines = [(f"C{rng.randrange(15)}", day(rng.randrange(6)), rng.choice("ABCD")) for _ in range(110)]
    bought = defaultdict(set)
    for buyer, date, item in lines:
        bought[buyer].add((date, item))

    def follows(history, items):
        last = dt.date.min
        for item in items:
            later = [d for d, i in history if i == item and d > last]
            if not later:
                return False
            last = min(later)
        return True

    counts = {(): len(bought)}
    for size in range(1, 7):
        for items in product("ABCD", repeat=size):
            if items[:-1] in counts:
                n = sum(follows(h, items) for h in bought.values())
                if n >= Fraction(str(share)) * len(bought):
                    counts[items] = n
    want = sorted((list(i), n, n / len(bought), n / counts[i[:-1]]) for i, n in counts.items() if len(i) > 1)
    found = baskets.purchase_sequences(spark.createDataFrame(lines + lines[:9], "customer_id string, order_date date, product_id string"), share)
    assert len(want) > 10 and sorted(map(list, found.collect())) == [list(w) for w in want]


def test_sequences_of_nobody(spark):
    nothing = spark.createDataFrame([], "customer_id string, order_date date, product_id string")
    assert baskets.purchase_sequences(nothing).collect() == []


def test_survival_counts_recent_buyers_only_while_watched(spark):
    orders = [("O1", 0, "A"), ("O2", 10, "A"), ("O3", 0, "B"), ("O4", 20, "B"), ("O5", 15, "C"), ("O6", 30, "Z"), ("O7", 5, "D"), ("O8", 5, "D")]
    lines = spark.createDataFrame([(o, day(n), c) for o, n, c in orders], "order_id string, order_date date, customer_id string")
    customers = spark.createDataFrame([(c, "Family") for c in "AABCD"], "customer_id string, segment string")
    found = [tuple(r) for r in repeat_buyers.repeat_purchase_survival(lines, customers).collect()]
    # Buyer C is watched for 15 days: at risk on days 0 and 10, gone on day 20.
    want = [("Family", 0, 4, 1, 3 / 4), ("Family", 10, 3, 1, 3 / 4 * 2 / 3), ("Family", 20, 1, 1, 0.0)]
    assert [f[:4] for f in found] == [w[:4] for w in want] and [f[4] for f in found] == pytest.approx([w[4] for w in want])


def test_adjusted_effect_sees_through_who_gets_the_discount(spark):
    """Discounts go mostly to a country whose buyers rarely return; within a country they add 20 points."""
    rows, buyer = [], 0
    for country, deep, count, returning in [("India", True, 80, 32), ("India", False, 20, 4), ("Canada", True, 20, 18), ("Canada", False, 80, 56)]:
        for n in range(count):
            buyer += 1
            rows.append((f"C{buyer}", f"O{buyer}", day(0), 30 if deep else None, country))
            if n < returning:
                rows.append((f"C{buyer}", f"P{buyer}", day(50), 30, country))
    schema = "customer_id string, order_id string, order_date date, discount_pct int, country string"
    fact = spark.createDataFrame(rows, schema).selectExpr("*", "'Family' AS segment", "'Email' AS acquisition_channel")
    orders = spark.createDataFrame([(day(400),)], "order_date date")
    (row,) = repeat_buyers.discount_effect(orders, fact).collect()
    assert (row["buyers"], row["deep_buyers"], row["compared_buyers"]) == (200, 100, 100)
    assert row["adjusted_effect"] == pytest.approx(0.2) and row["plain_effect"] == pytest.approx(-0.1)


def test_forecast_beats_last_year_and_ignores_later_rows(spark):
    t, fact = fact_of(spark, "sf0.01")
    found = forecast.monthly_sales_forecast(t.orders, fact)
    assert found.error_inr <= 0.9 * found.last_year_error_inr
    rows = found.forecast.collect()
    assert len(rows) == 3 * fact.select("category").distinct().count() and all(r["forecast_revenue_inr"] >= 0 for r in rows)
    last = min(r["month"] for r in rows) - dt.timedelta(days=1)
    again = forecast.monthly_sales_forecast(t.orders, fact.where(fact.order_date <= last), last_month=str(last))
    assert again.forecast.collect() == rows
    live = forecast.monthly_sales_forecast(t.orders, fact, last_month="2025-12-31")
    assert live.error_inr is None and live.forecast.count() == len(rows)
    assert forecast.monthly_sales_forecast(t.orders, fact.limit(0)).forecast.collect() == []


def test_offers_are_new_to_the_customer_and_as_good_as_best_sellers(spark):
    t, fact = fact_of(spark, "sf0.01")
    found = offers.next_product_offers(t.orders, t.products, fact)
    assert found.hit_rate >= 0.8 * found.best_seller_hit_rate > 0
    until = t.orders.selectExpr("date_sub(max(order_date), 180)").first()[0]
    past = fact.where(fact.order_date <= until)
    assert found.offers.join(past, ["customer_id", "product_id"], "left_semi").isEmpty()
    lapsed = past.groupBy("customer_id").agg({"order_date": "max"}).toDF("customer_id", "last").where(f"last <= date_sub('{until}', 90)")
    per_customer = found.offers.groupBy("customer_id").agg(F.sum("offer_rank").alias("ranks"), F.count("*").alias("n"))
    assert per_customer.where("ranks = 15 AND n = 5").count() == per_customer.count() == lapsed.count() >= 1000
    again = offers.next_product_offers(t.orders, t.products, past, as_of=str(until))
    assert again.offers.exceptAll(found.offers).isEmpty()


def test_offers_rank_by_taste_and_run_out_with_the_catalogue(spark):
    catalogue = spark.createDataFrame([("A1", "a", 9), ("A2", "a", 6), ("B1", "b", 9), ("B2", "b", 5), ("B3", "b", 0)], "product_id string, category string, lines bigint")
    bought = spark.createDataFrame([("X", "B1", "b", 3), ("Y", "A1", "a", 1), ("Y", "A2", "a", 1), ("Y", "B1", "b", 1), ("Y", "B2", "b", 1)], "customer_id string, product_id string, category string, lines bigint")
    found = offers.likeliest_unbought(bought.select("customer_id").distinct(), bought, catalogue, 3, prior=1.0).collect()
    assert sorted(map(tuple, found)) == [("X", 1, "B2"), ("X", 2, "A1"), ("X", 3, "A2"), ("Y", 1, "B3")]
