"""Business metrics as Spark column expressions.

All money is exact decimal arithmetic. Ratios are rounded half up (ties away
from zero) by integer division on the exact operands, because a decimal
quotient is cut to a fixed scale first and would then be rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(24, 2)
RATE = DecimalType(18, 2)

# Discount band labels, lowest band first.
BAND_NONE = "0%"
BAND_LOW = "1-10%"
BAND_MID = "11-20%"
BAND_DEEP = "21%+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, factor: int = 1, places: int = 2) -> Column:
    """``round_half_up(factor * num / den, places)`` as ``decimal(38, places)``.

    Exact for decimal and integer operands; NULL when ``den`` is 0 or either
    side is NULL.
    """
    n, d = _col(num), _col(den)
    scale = factor * 10**places
    quotient = F.call_function(
        "div", F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2)
    ).cast(DecimalType(38, 0))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    scaled = (signed / F.lit(10**places)).cast(DecimalType(38, places))
    return F.when(d == 0, F.lit(None)).otherwise(scaled)


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half up to 2 places; NULL when ``den`` is 0."""
    return half_up_ratio(num, den, 100).cast(RATE)


def money_quotient(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to cents, e.g. revenue per order."""
    return half_up_ratio(num, den, 1).cast(MONEY)


def mean_half_up(total: Column | str, count: Column | str) -> Column:
    """Mean ``total / count`` rounded half up to 2 places; NULL when count is 0."""
    return half_up_ratio(total, count, 1).cast(RATE)


def line_revenue() -> Column:
    """Revenue of a line: the unit price is already net of discount."""
    return (F.col("quantity") * F.col("unit_price_inr")).cast(MONEY)


def line_cogs() -> Column:
    return (F.col("quantity") * F.col("unit_cost_inr")).cast(MONEY)


def line_gross_profit() -> Column:
    """Revenue less cost of goods less delivery; NULL when delivery cost is NULL."""
    return (
        F.col("quantity") * F.col("unit_price_inr")
        - F.col("quantity") * F.col("unit_cost_inr")
        - F.col("delivery_cost_inr")
    ).cast(MONEY)


def line_discount_given() -> Column:
    """Money given away by the discount: quantity times (list price less net price)."""
    return (F.col("quantity") * (F.col("list_price_inr") - F.col("unit_price_inr"))).cast(MONEY)


def is_late() -> Column:
    """Delivered strictly after the promise; an undelivered line is not late."""
    return F.coalesce(F.col("actual_delivery_date") > F.col("promised_delivery_date"), F.lit(False))


def discount_band(discount: Column | str = "discount_pct") -> Column:
    """Band of a whole-percent discount; NULL and negatives fall into the top band."""
    d = _col(discount)
    return (
        F.when(d == 0, BAND_NONE)
        .when(d.between(1, 10), BAND_LOW)
        .when(d.between(11, 20), BAND_MID)
        .otherwise(BAND_DEEP)
    )


def sum_money(c: Column | str) -> Column:
    """Exact decimal sum as ``decimal(24,2)``; NULLs skipped."""
    return F.sum(_col(c)).cast(MONEY)


def money_aggs(rev: str = "revenue_inr", gp: str = "gross_profit_inr") -> list[Column]:
    """Revenue and gross profit sums of a group, named as in every report."""
    return [sum_money(rev).alias("revenue_inr"), sum_money(gp).alias("gross_profit_inr")]


def margin_pct(rev: str = "revenue_inr", gp: str = "gross_profit_inr") -> Column:
    """Gross margin of aggregated columns: ``pct(gross profit, revenue)``."""
    return pct(gp, rev).alias("gross_margin_pct")


def month_start(d: Column | str = "order_date") -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(_col(d), "month")


def month_label(d: Column | str = "order_date") -> Column:
    """Month of a date as text ``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def money_aggs_names() -> list[str]:
    """Names of the two summed money columns, for selects after :func:`money_aggs`."""
    return ["revenue_inr", "gross_profit_inr"]
