"""Market-basket analysis: which products sell together.

A basket is the set of distinct products of one order. Pair counts come
from joining each basket's products with themselves on order_id; the
pair rows are combined map-side before the shuffle, so only distinct
(product, product) pairs per task travel, and adaptive execution splits
an oversized basket across tasks. Larger sets come from Spark ML's
parallel FP-growth, which mines exact frequent itemsets without listing
candidate sets per basket.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import metrics as M
from tillroll.operators.combine import scalar_of
from tillroll.storage import materialize


def basket_items(fact: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the enriched fact."""
    return fact.select("order_id", "product_id").distinct()


def product_pair_affinity(fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` baskets, with support, confidence and lift."""
    items = basket_items(fact)
    n_baskets = scalar_of(items, F.countDistinct("order_id"))
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_orders"))
        .filter(F.col("pair_orders") >= min_orders)
    )
    na = item_counts.select(F.col("product_id").alias("product_a"), F.col("n").alias("_na"))
    nb = item_counts.select(F.col("product_id").alias("product_b"), F.col("n").alias("_nb"))
    support = F.col("pair_orders") / n_baskets
    return (
        pairs.join(na, "product_a")
        .join(nb, "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            support.cast("double").alias("support"),
            (F.col("pair_orders") / F.col("_na")).cast("double").alias("confidence_a_to_b"),
            (F.col("pair_orders") / F.col("_nb")).cast("double").alias("confidence_b_to_a"),
            (support / ((F.col("_na") / n_baskets) * (F.col("_nb") / n_baskets))).cast("double").alias("lift"),
        )
        .orderBy("product_a", "product_b")
    )


def frequent_product_sets(fact: DataFrame, min_support: float = 0.002, partitions: int | None = None) -> DataFrame:
    """Every product set found in at least ``min_support`` of all baskets, with its count and support.

    FP-growth runs with a hair-lower threshold so floating-point rounding of
    ``min_support * baskets`` can never drop a set; the exact threshold is
    applied afterwards.
    """
    baskets = basket_items(fact).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    n_baskets = scalar_of(baskets, F.count(F.lit(1)))
    fp = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    sets = fp.fit(baskets).freqItemsets
    return (
        sets.filter(F.col("freq") >= F.lit(min_support) * n_baskets)
        .select(
            F.array_sort("items").alias("items"),
            F.size("items").cast("int").alias("size"),
            F.col("freq").cast("bigint").alias("orders"),
            (F.col("freq") / n_baskets).cast("double").alias("support"),
        )
        .orderBy("size", "items")
    )


def basket_margin_uplift(fact: DataFrame) -> DataFrame:
    """Per product pair, the margin of whole orders holding both against those holding exactly one.

    Orders with exactly one of a pair are those of either product less twice
    those with both, so only pairs that do meet in a basket are ever listed.
    """
    lines = fact.groupBy("order_id", "product_id").agg(*M.money_aggs())
    orders = lines.groupBy("order_id").agg(*M.money_aggs())
    items = materialize(lines.select("order_id", "product_id").join(orders, "order_id"), "basket_items")

    sums = {
        "n": F.count(F.lit(1)),
        "rev": F.sum("revenue_inr"),
        "gp": F.coalesce(F.sum("gross_profit_inr"), F.lit(0)),
        "known": F.count("gross_profit_inr"),
    }
    a = items.withColumnRenamed("product_id", "product_a")
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(*[value.alias(name) for name, value in sums.items()])
    )
    for side in "ab":
        alone = items.groupBy(F.col("product_id").alias(f"product_{side}")).agg(*[v.alias(f"{n}_{side}") for n, v in sums.items()])
        pairs = pairs.join(alone, f"product_{side}")

    def single(name):
        return F.col(f"{name}_a") + F.col(f"{name}_b") - 2 * F.col(name)

    def margin(gp, rev, known):
        return F.when(known > 0, M.pct(gp.cast(M.MONEY), rev.cast(M.MONEY)))

    return (
        pairs.select(
            "product_a",
            "product_b",
            F.col("n").alias("both_orders"),
            single("n").alias("single_orders"),
            margin(F.col("gp"), F.col("rev"), F.col("known")).alias("both_margin_pct"),
            margin(single("gp"), single("rev"), single("known")).alias("single_margin_pct"),
        )
        .withColumn("margin_uplift_pct", (F.col("both_margin_pct") - F.col("single_margin_pct")).cast(M.RATE))
        .orderBy("product_a", "product_b")
    )


def purchase_sequences(fact: DataFrame, min_share: float | str = 0.01) -> DataFrame:
    """Products that at least ``min_share`` of all buyers take one after another, on later and later days.

    ``items`` is a sequence of two or more products, of any length; a product
    may repeat and other purchases may lie between. ``confidence`` is the share
    of buyers who go on to the last product after taking those before it. Spark
    ML's PrefixSpan mines the histories; products of one day do not follow each
    other, so only its patterns with a single product a day are kept.
    """
    days = fact.groupBy("customer_id", "order_date").agg(F.collect_set("product_id").alias("products"))
    history = F.array_sort(F.collect_list(F.struct("order_date", "products")))
    histories = days.groupBy("customer_id").agg(history.alias("days")).select(F.col("days.products").alias("sequence"))
    histories = materialize(histories, "purchase_histories")
    buyers = histories.count()
    if not buyers:
        return histories.selectExpr("array('') AS items", "0L AS buyers", "0D AS support", "0D AS confidence").limit(0)
    least = max(1, int((Decimal(str(min_share)) * buyers).to_integral_value(ROUND_CEILING)))
    # Half a buyer below the exact count, so that rounding of the share cannot drop a sequence.
    miner = PrefixSpan(minSupport=(least - 0.5) / buyers, maxPatternLength=2**31 - 1, maxLocalProjDBSize=32_000_000)
    found = miner.findFrequentSequentialPatterns(histories)
    one_a_day = found.where(F.forall("sequence", lambda day: F.size(day) == 1))
    followed = materialize(one_a_day.select(F.flatten("sequence").alias("items"), F.col("freq").alias("buyers")), "sequences")
    before = followed.select(F.col("items").alias("_start"), F.col("buyers").alias("_started"))
    start = F.slice("items", 1, F.size("items") - 1)
    return (
        followed.where(F.size("items") > 1)
        .withColumn("_start", start)
        .join(before, "_start")
        .select("items", "buyers", (F.col("buyers") / buyers).alias("support"), (F.col("buyers") / F.col("_started")).alias("confidence"))
        .orderBy(F.desc("buyers"), "items")
    )
