"""What new customers cost and what they bring in.

Acquisition cost comes from marketing spend per channel and month; payback
follows the profit of each month's new buyers. Lifetime value forecasts a
buyer's profit from how many more orders such buyers place and what an order
of theirs earns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.operators.ranking import row_number_within
from tillroll.storage import materialize


def _channel() -> Column:
    """The acquisition channel without regard to case and surrounding spaces."""
    return F.lower(F.trim("acquisition_channel")).alias("acquisition_channel")


def new_buyer_profit(fact: DataFrame) -> DataFrame:
    """Per channel and month of first order: the new buyers and their cumulative gross profit by month.

    ``curve`` holds ``(months, profit)`` for every month in which those buyers
    ordered; it is as long as the calendar at most.
    """
    per_month = fact.groupBy("customer_id", _channel(), M.month_start().alias("_month")).agg(
        F.coalesce(M.sum_money("gross_profit_inr"), F.lit(0)).alias("_gp")
    )
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    cohorts = (
        per_month.withColumn("month", first)
        .withColumn("_months", F.months_between("_month", "month").cast("int"))
        .groupBy("acquisition_channel", "month", "_months")
        .agg(M.sum_money("_gp").alias("_gp"), F.count(F.lit(1)).alias("_buyers"))
    )
    so_far = Window.partitionBy("acquisition_channel", "month").orderBy("_months")
    return (
        cohorts.withColumn("_profit", F.sum("_gp").over(so_far))
        .groupBy("acquisition_channel", "month")
        .agg(
            F.sum(F.when(F.col("_months") == 0, F.col("_buyers"))).alias("new_buyers"),
            F.array_sort(F.collect_list(F.struct(F.col("_months").alias("months"), F.col("_profit").alias("profit")))).alias("curve"),
        )
    )


def acquisition_payback(fact: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend, new buyers, cost per new buyer and months until their profit repays the spend.

    One row per channel and month with spend or new buyers. ``payback_months``
    is NULL where the profit never reaches the spend or nobody was won.
    """
    spent = (
        spend.distinct()
        .groupBy(_channel(), M.month_start("spend_date").alias("month"))
        .agg(M.sum_money("spend_inr").alias("_spend"))
    )
    both = spent.unionByName(new_buyer_profit(fact), allowMissingColumns=True)
    merged = both.groupBy("acquisition_channel", "month").agg(
        F.coalesce(F.max("_spend"), F.lit(0)).cast(M.MONEY).alias("spend_inr"),
        F.coalesce(F.max("new_buyers"), F.lit(0)).alias("new_buyers"),
        F.max("curve").alias("_curve"),
    )
    repaid = F.filter("_curve", lambda point: point["profit"] >= F.col("spend_inr"))
    return merged.select(
        "acquisition_channel",
        "month",
        "spend_inr",
        "new_buyers",
        M.money_quotient("spend_inr", "new_buyers").alias("cac_inr"),
        F.array_min(F.transform(repaid, lambda point: point["months"])).alias("payback_months"),
    ).orderBy("acquisition_channel", "month")


def spend_attribution(fact: DataFrame, spend: DataFrame) -> DataFrame:
    """Per channel and campaign: its cost, the new buyers it won, the cost of each and the profit they brought.

    A buyer is won by the latest booking in their channel up to the day of the
    first order; credit notes win nobody. A channel's other buyers form one row
    that is not ``attributed``. Buyers and bookings are summed by day before
    they meet, so even a channel that holds most buyers is matched over no more
    rows than there are days.
    """
    buyers = fact.groupBy("customer_id", _channel()).agg(
        F.min("order_date").alias("_day"), F.coalesce(M.sum_money("gross_profit_inr"), F.lit(0)).alias("_profit")
    )
    won = buyers.groupBy("acquisition_channel", "_day").agg(F.count(F.lit(1)).alias("_buyers"), F.sum("_profit").alias("_profit"))
    bookings = spend.distinct().select(_channel(), "campaign", "spend_id", "spend_inr", F.col("spend_date").alias("_day"))
    last = bookings.where("spend_inr IS NULL OR spend_inr >= 0").groupBy("acquisition_channel", "_day").agg(
        F.max(F.struct("spend_id", "campaign")).alias("_booking")
    )
    days = won.unionByName(last, allowMissingColumns=True).groupBy("acquisition_channel", "_day").agg(
        *[F.max(c).alias(c) for c in ("_buyers", "_profit", "_booking")]
    )
    so_far = Window.partitionBy("acquisition_channel").orderBy("_day")
    credited = days.withColumn("_booking", F.last("_booking", ignorenulls=True).over(so_far)).where("_buyers IS NOT NULL")
    credited = credited.select(
        "acquisition_channel", "_booking.campaign", F.col("_booking").isNotNull().alias("attributed"), "_buyers", "_profit"
    )
    cost = bookings.select("acquisition_channel", "campaign", F.lit(True).alias("attributed"), "spend_inr")
    totals = credited.unionByName(cost, allowMissingColumns=True).groupBy("acquisition_channel", "campaign", "attributed").agg(
        F.coalesce(M.sum_money("spend_inr"), F.lit(0)).cast(M.MONEY).alias("spend_inr"),
        F.coalesce(F.sum("_buyers"), F.lit(0)).alias("new_buyers"),
        F.coalesce(M.sum_money("_profit"), F.lit(0)).cast(M.MONEY).alias("profit_inr"),
    )
    return totals.select(
        "acquisition_channel", "campaign", "attributed", "spend_inr", "new_buyers",
        M.money_quotient("spend_inr", "new_buyers").alias("cac_inr"), "profit_inr",
    ).orderBy("acquisition_channel", F.desc("attributed"), "campaign")


@dataclass
class ValueForecast:
    """Expected profit per buyer and, where the outcome is known, how the forecast compares with it.

    ``total_ratio`` is the expected total over the actual one; ``top_share`` is
    the part of the actual total earned by the fifth of buyers ranked highest.
    """

    scores: DataFrame
    total_ratio: float | None
    top_share: float | None


def _band(days: Column) -> Column:
    """Days without an order, in bands that double in width."""
    return F.floor(F.log2(days + 1))


def expected_profit(fact: DataFrame, as_of: Column, days: int = 365, step: int = 91, value_prior: int = 20) -> DataFrame:
    """Gross profit to expect from each buyer in the ``days`` after ``as_of``, from rows up to that date only.

    How many orders a buyer will place depends most on how long ago the last
    one was: the orders of the latest ``step`` days give the rate for each band
    of that time, and ``value_prior`` average buyers steady small bands. Buyers
    drop out, so each further step counts less, by the share of orders that
    older buyers kept from one step to the next. Profit per order is the
    buyer's mean with ``value_prior`` average orders added. All sums are of
    integers or decimals, so equal inputs give equal forecasts.
    """
    orders = (
        fact.where(F.col("order_date") <= as_of)
        .groupBy("customer_id", "order_id")
        .agg(F.date_diff(as_of, F.min("order_date")).alias("_age"), F.coalesce(M.sum_money("gross_profit_inr"), F.lit(0)).alias("_gp"))
    )
    age = F.col("_age")
    buyers = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_gp").alias("_profit"),
        _band(F.min("_age")).alias("_band"),
        _band(F.min(F.when(age >= step, age)) - step).alias("_band_before"),
        F.count_if(age < step).alias("_latest"),
        F.count_if((age >= step) & (age < 2 * step)).alias("_previous"),
        (F.max("_age") >= 2 * step).alias("_old"),
    )
    known = buyers.where(F.col("_band_before").isNotNull())
    total = buyers.agg(
        (F.sum("_profit").cast("double") / F.sum("_orders")).alias("value"),
        F.avg(F.when(F.col("_band_before").isNotNull(), F.col("_latest"))).alias("rate"),
        F.avg("_latest").alias("any_rate"),
        F.sum(F.when(F.col("_old"), F.col("_latest"))).alias("kept"),
        F.sum(F.when(F.col("_old"), F.col("_previous"))).alias("before"),
    ).first()
    if total["value"] is None:
        return buyers.select("customer_id", F.lit(0.0).alias("expected_profit_inr"))
    mean_rate = total["any_rate"] if total["rate"] is None else total["rate"]
    kept = min(total["kept"] / total["before"], 1.0) if total["before"] else 1.0
    steps = days / step
    horizon = steps if kept == 1.0 else (1 - kept**steps) / (1 - kept)

    rates = known.groupBy(F.col("_band_before").alias("_band")).agg(
        ((F.sum("_latest") + value_prior * mean_rate) / (F.count(F.lit(1)) + value_prior)).alias("_rate")
    )
    value = (F.col("_profit").cast("double") + value_prior * total["value"]) / (F.col("_orders") + value_prior)
    expected = horizon * F.coalesce("_rate", F.lit(mean_rate)) * value
    return buyers.join(rates, "_band", "left").select("customer_id", expected.alias("expected_profit_inr"))


def customer_lifetime_value(orders: DataFrame, fact: DataFrame, as_of: str | None = None, days: int = 365) -> ValueForecast:
    """Expected gross profit per buyer over the ``days`` after ``as_of``, checked against the outcome if it is known.

    ``as_of`` defaults to the latest order date less ``days``, the last date
    whose outcome is complete. A later one gives a live forecast.
    """
    latest = F.lit(orders.agg(F.max("order_date")).first()[0]).cast("date")
    since = F.date_sub(latest, days) if as_of is None else F.lit(str(as_of)).cast("date")
    lines = materialize(fact.select("customer_id", "order_id", "order_date", "gross_profit_inr"), "buyer_profit")
    scores = materialize(expected_profit(lines, since, days), "lifetime_value")

    outcome = lines.where((F.col("order_date") > since) & (F.col("order_date") <= F.date_add(since, days)))
    earned = outcome.groupBy("customer_id").agg(F.sum("gross_profit_inr").cast("double").alias("_earned"))
    ranked = row_number_within(scores, [], [F.desc("expected_profit_inr"), F.asc("customer_id")], "_rank")
    fifth = scores.count() // 5
    figures = (
        ranked.join(earned, "customer_id", "left")
        .agg(
            F.sum("expected_profit_inr").alias("expected"),
            F.sum("_earned").alias("actual"),
            F.sum(F.when(F.col("_rank") <= fifth, F.col("_earned"))).alias("top"),
            F.first(F.date_add(since, days) <= latest).alias("known"),
        )
        .first()
    )
    if not figures["known"] or not figures["actual"]:
        return ValueForecast(scores, None, None)
    return ValueForecast(scores, figures["expected"] / figures["actual"], (figures["top"] or 0.0) / figures["actual"])
