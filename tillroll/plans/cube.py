"""A store of precomputed figures behind the dashboard's filters.

Money, line counts and late lines add up over any mix of filter values.
Orders and buyers do not, because one of them can appear under several values,
so the store keeps what can be merged without counting anyone twice: a sketch
of the orders, and a sample of the buyers chosen by a hash of their id. A buyer
is thus sampled under all filter values or none, and comes with the smallest
and largest order hash, which differ exactly if there are several orders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.operators.combine import null_safe_join
from tillroll.storage import materialize

FIELDS = ["country", "region", "segment", "category", "month", "acquisition_channel"]
#: Expected number of buyers sampled per combination of filter values; smaller ones keep all. Counts are then within about 1 %.
SAMPLED_BUYERS = 8192
#: Size of an order sketch as a power of two; estimates are within about 1 %.
_SKETCH = 14


def _place(buyer: str) -> Column:
    """A buyer's hash as a number from 0 to below 1."""
    return F.shiftrightunsigned(buyer, 11) / F.lit(float(1 << 53))


def write_cube(fact: DataFrame, path: str, sampled: int = SAMPLED_BUYERS) -> None:
    """Write the store for enriched order lines to ``path``: ``totals`` and ``buyers`` per combination of filter values."""
    orders = fact.withColumn("month", M.month_label()).groupBy(*FIELDS, "customer_id", "order_id").agg(
        *M.money_aggs(), F.count(F.lit(1)).alias("lines"), F.count_if("is_late").alias("late")
    )
    # The lines of a buyer are together after the star join. Their first order here carries the buyer's row, so that
    # buyers need no shuffle of their own.
    of_buyer = Window.partitionBy(*FIELDS, "customer_id").orderBy("_order")
    whole = of_buyer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = orders.withColumn("_order", F.xxhash64("order_id")).select(
        "*", F.row_number().over(of_buyer).alias("_nth"), F.max("_order").over(whole).alias("_last")
    )
    buyer = F.struct(F.xxhash64("customer_id").alias("buyer"), F.col("_order").alias("first"), F.col("_last").alias("last"))
    orders = marked.withColumn("_buyer", F.when(F.col("_nth") == 1, buyer)).drop("customer_id", "_order", "_nth", "_last")
    orders = materialize(orders, "cube_orders")
    buyers = orders.where(F.col("_buyer").isNotNull()).select(*FIELDS, "_buyer.*")
    shares = buyers.groupBy(*FIELDS).agg(F.least(F.lit(1.0), F.lit(float(sampled)) / F.count(F.lit(1))).alias("share"))
    totals = orders.groupBy(*FIELDS).agg(
        *M.money_aggs(), F.sum("lines").alias("lines"), F.sum("late").alias("late"), F.hll_sketch_agg("order_id", _SKETCH).alias("orders")
    )
    null_safe_join(totals, shares, FIELDS).write.parquet(f"{path}/totals")
    # One row per combination of filter values, however many buyers there are.
    null_safe_join(buyers, F.broadcast(shares), FIELDS).where(_place("buyer") < F.col("share")).drop("share").write.parquet(f"{path}/buyers")


def read_cube(spark: SparkSession, path: str, by: Iterable[str] = (), **filters: Iterable[str]) -> DataFrame:
    """Headline KPIs from the store at ``path`` alone.

    ``filters`` gives a list of values for any of :data:`FIELDS`; an empty list
    does not filter, and NULL never matches. One row (``field`` 'all') covers
    everything that passes, and every value of the fields in ``by`` has a row of
    its own. Money, margin and late rate are exact; orders, buyers and the rate
    of buyers with several orders are estimates. Without any line there is no row.
    """
    tags = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in by], F.struct(F.lit("all").alias("field"), F.lit(None).cast("string").alias("value")))

    def tagged(name: str) -> DataFrame:
        table = spark.read.parquet(f"{path}/{name}")
        if name == "buyers":
            table = table.repartition("buyer")  # before each row is copied per field
        for field, values in filters.items():
            if values:
                table = table.where(F.col(field).isin(list(values)))
        some = table.select(*[c for c in table.columns if c not in FIELDS], F.explode(tags).alias("tag")).select("*", "tag.*").drop("tag")
        return some.where((F.col("field") == "all") | F.col("value").isNotNull())

    sums = tagged("totals").groupBy("field", "value").agg(
        *M.money_aggs(), F.sum("lines").alias("lines"), F.sum("late").alias("late"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("double").alias("approx_orders"), F.min("share").alias("share"),
    )
    # The smallest share is the part of all hashes for which every combination still holds its buyers.
    sample = null_safe_join(tagged("buyers"), F.broadcast(sums.select("field", "value", "share")), ["field", "value"]).where(_place("buyer") < F.col("share"))
    per_buyer = sample.groupBy("field", "value", "buyer").agg((F.min("first") != F.max("last")).alias("repeat"))
    counts = per_buyer.groupBy("field", "value").agg(F.count(F.lit(1)).alias("found"), F.count_if("repeat").alias("repeats"))
    return null_safe_join(sums, counts, ["field", "value"], "left").select(
        "field", "value", "revenue_inr", "gross_profit_inr", M.margin_pct(), M.pct("late", "lines").alias("sla_breach_rate_pct"), "approx_orders",
        (F.coalesce("found", F.lit(0)) / F.col("share")).alias("approx_buyers"), (F.lit(100.0) * F.col("repeats") / F.col("found")).alias("approx_repeat_rate_pct"),
    )
