"""Core reports on the hand-made six-order star, against hand-worked rows in output order."""

from __future__ import annotations

import pytest

from tests.fixtures import edge_tables
from tillroll.operators.enrich import order_economics
from tillroll.plans import profitability, retention

EXPECTED = {
    "monthly_kpi_trend": [
        "2025-01-01,2,2,1000000.01,659640.01,65.96",
        "2025-03-01,1,1,0.00,-540.00,None",
        "2025-10-01,2,2,2690.00,770.00,28.62",
        "2025-12-01,1,1,800.00,260.00,32.50",
    ],
    "region_profitability": [
        "Canada,Ontario,2,500890.01,399700.01,79.80",
        "India,West,2,501800.00,260710.00,51.95",
        "India,North,1,0.00,-540.00,None",
    ],
    "weak_margin_products": ["Home,Chandelier,1,500000.01,399740.01,0.00"],
    "repeat_rate_by_channel": ["Organic,2,2,100.00", "Social,1,0,0.00"],
    "churn_risk_customers": ["C0003,India,Student,2025-03-10,296", "C0001,India,Family,2025-10-02,90"],
    "sla_breach_by_segment": ["India,Student,1,1,100.00", "India,Family,2,1,50.00", "Canada,Premium,2,0,0.00"],
    "discount_band_profitability": [
        "21%+,1,0.00,-540.00,None",
        "0%,2,1000000.01,659640.01,65.96",
        "1-10%,1,1800.00,810.00,45.00",
        "11-20%,2,1690.00,220.00,13.02",
    ],
    "monthly_kpis": [
        "2025-01,2,1000000.01,659640.01,65.96,0.00",
        "2025-03,1,0.00,-540.00,0.00,100.00",
        "2025-10,2,2690.00,770.00,28.62,50.00",
    ],
    "segment_profitability": [
        "Canada,Premium,2,500890.01,399700.01,79.80",
        "India,Family,2,501800.00,260710.00,51.95",
        "India,Student,1,0.00,-540.00,0.00",
    ],
    "churn_risk": [
        "C0001,India,Family,2025-10-02,90,High",
        "C0002,Canada,Premium,2025-10-03,89,Low",
        "C0003,India,Student,2025-03-10,296,High",
    ],
}


def test_zero_revenue_margin_is_null_in_reports_and_zero_in_marts(spark):
    t = edge_tables(spark)
    fact = order_economics(t.orders, t.customers, t.products)
    trend = {str(r["month"]): r["gross_margin_pct"] for r in profitability.monthly_kpi_trend(t.orders, t.products).collect()}
    mart = {r["month"]: r["gross_margin_pct"] for r in profitability.monthly_kpis(fact).collect()}
    assert trend["2025-03-01"] is None
    assert str(mart["2025-03"]) == "0.00"


def test_totals_reconcile_across_reports(spark):
    t = edge_tables(spark)
    fact = order_economics(t.orders, t.customers, t.products)

    def total(df):
        r = df.groupBy().sum("revenue_inr", "gross_profit_inr").collect()[0]
        return (r[0], r[1])

    star = total(profitability.region_profitability(fact))
    assert star == total(profitability.monthly_kpis(fact)) == total(profitability.segment_profitability(fact))
    assert total(profitability.monthly_kpi_trend(t.orders, t.products)) == total(
        profitability.discount_band_profitability(t.orders, t.products)
    )


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"country": ["Canada"]}, (2, "500890.01", "399700.01", "79.80", 1, "100.00", "0.00")),
        ({"month": ["2025-10"]}, (2, "2690.00", "770.00", "28.62", 2, "0.00", "50.00")),
        ({"segment": ["Student"], "category": ["Fitness"]}, (1, "0.00", "-540.00", None, 1, "0.00", "100.00")),
        ({"region": ["West"], "acquisition_channel": []}, (2, "501800.00", "260710.00", "51.95", 1, "100.00", "50.00")),
    ],
)
def test_kpis_of_a_slice(spark, filters, expected):
    t = edge_tables(spark)
    row = profitability.filtered_kpis(order_economics(t.orders, t.customers, t.products), **filters).collect()[0]
    assert tuple(v if v is None or isinstance(v, int) else str(v) for v in row) == expected


def test_churn_of_a_slice_on_a_past_day(spark):
    t = edge_tables(spark)
    rows = retention.filtered_churn_risk(t.orders, t.customers, as_of="2025-10-02", country=["India"]).collect()
    assert [(r["customer_id"], r["inactive_days"], r["churn_risk"]) for r in rows] == [("C0001", 0, "Low"), ("C0003", 206, "High")]
