"""Sales forecasts per category."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.storage import materialize

#: How fast the level and the trend of a series follow new months; each category takes the pair that foretold its past best.
LEVEL_RATES = (0.1, 0.2, 0.3, 0.5, 0.8)
TREND_RATES = (0.02, 0.1, 0.3)
#: Part of the trend that lasts from one month to the next.
DAMPING = 0.95


@dataclass
class SalesForecast:
    """Expected revenue per category and month and, where the outcome is known, its summed errors.

    ``error_inr`` is the forecast's, ``last_year_error_inr`` that of repeating
    the same month of the year before.
    """

    forecast: DataFrame
    error_inr: float | None
    last_year_error_inr: float | None


def smoothed(series: Column, level_rate: Column, trend_rate: Column) -> Column:
    """Exponential smoothing with a damped trend, as one fold over ``series``: ``level``, ``trend`` and summed ``error``.

    ``error`` adds up how far each value was from what those before it foretold.
    """

    def state(level: Column, trend: Column, error: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"), error.alias("error"))

    def step(so_far: Column, value: Column) -> Column:
        foretold = so_far["level"] + DAMPING * so_far["trend"]
        level = level_rate * value + (1 - level_rate) * foretold
        trend = trend_rate * (level - so_far["level"]) + (1 - trend_rate) * DAMPING * so_far["trend"]
        return state(level, trend, so_far["error"] + F.abs(value - foretold))

    return F.aggregate(F.slice(series, 2, F.size(series)), state(series[0], F.lit(0.0), F.lit(0.0)), step)


def monthly_sales_forecast(orders: DataFrame, fact: DataFrame, last_month: str | None = None, months: int = 3) -> SalesForecast:
    """Expected revenue of every category in each of the ``months`` after ``last_month`` (a date in it).

    By default the latest months of the data are forecast from those before
    them, so that the errors are known. Only rows up to the end of
    ``last_month`` are learned from; months without rows count as 0.
    """
    monthly = materialize(
        fact.groupBy("category", M.month_start().alias("month")).agg(F.sum("revenue_inr").cast("double").alias("revenue")), "monthly_revenue"
    )
    latest = M.month_start(F.lit(orders.agg(F.max("order_date")).first()[0]).cast("date"))
    last = F.add_months(latest, -months) if last_month is None else M.month_start(F.lit(str(last_month)).cast("date"))

    known = monthly.where(F.col("month") <= last).groupBy("category").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("by_month")
    )
    calendar = F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))
    series = F.transform(calendar, lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0.0)))
    rates = F.array(*[F.struct(F.lit(a).alias("level"), F.lit(b).alias("trend")) for a, b in product(LEVEL_RATES, TREND_RATES)])
    tried = known.select("category", series.alias("series"), F.explode(rates).alias("rate"))
    tried = tried.select("category", "rate", smoothed(F.col("series"), F.col("rate.level"), F.col("rate.trend")).alias("end"))
    best = tried.groupBy("category").agg(F.min(F.struct("end.error", "rate", "end.level", "end.trend")).alias("best"))

    ahead = [sum(DAMPING**k for k in range(1, n + 1)) for n in range(1, months + 1)]
    expected = F.array(*[
        F.struct(F.add_months(last, n).alias("month"), F.greatest(F.lit(0.0), F.col("best.level") + steps * F.col("best.trend")).alias("revenue"))
        for n, steps in enumerate(ahead, 1)
    ])
    forecast = best.select("category", F.explode(expected).alias("at")).select(
        "category", "at.month", F.col("at.revenue").alias("forecast_revenue_inr")
    )
    forecast = materialize(forecast, "sales_forecast")

    year_before = monthly.select("category", F.add_months("month", 12).alias("month"), F.col("revenue").alias("before"))
    compared = forecast.join(monthly, ["category", "month"], "left").join(year_before, ["category", "month"], "left")
    actual = F.coalesce("revenue", F.lit(0.0))
    errors = compared.agg(
        F.sum(F.abs(F.col("forecast_revenue_inr") - actual)).alias("own"),
        F.sum(F.abs(F.coalesce("before", F.lit(0.0)) - actual)).alias("last_year"),
        (F.max("month") <= latest).alias("known"),
    ).first()
    known_outcome = bool(errors["known"])
    return SalesForecast(
        forecast.orderBy("category", "month"), errors["own"] if known_outcome else None, errors["last_year"] if known_outcome else None
    )
