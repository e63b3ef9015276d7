"""Which products to offer to customers who stopped buying."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.combine import scalar_of
from tillroll.storage import materialize


@dataclass
class ProductOffers:
    """Offers per customer and, where the outcome is known, the share of customers who later bought one.

    ``best_seller_hit_rate`` is the same share for offering everyone the
    best-selling products that they have not bought.
    """

    offers: DataFrame
    hit_rate: float | None
    best_seller_hit_rate: float | None


def likeliest_unbought(buyers: DataFrame, bought: DataFrame, catalogue: DataFrame, count: int, prior: float) -> DataFrame:
    """The ``count`` products each buyer does not have and is most likely to buy, with ``offer_rank`` from 1.

    A buyer's chance of taking a product is their taste for its ``category``,
    steadied by ``prior`` lines spread as everyone's are, times the product's
    share of the category. Within a category all buyers rank products alike, so
    its first ``count`` products beyond those they own hold their best ones, and
    nobody is matched with the whole catalogue.

    ``bought`` and ``catalogue`` hold the ``lines`` per product, of each buyer
    and of everyone.
    """
    best_first = Window.partitionBy("category").orderBy(F.desc("lines"), "product_id")
    ranked = catalogue.select("category", "product_id", "lines", F.row_number().over(best_first).alias("place"))
    sizes = catalogue.groupBy("category").agg(F.sum("lines").alias("lines"))
    categories, all_lines = scalar_of(sizes, F.collect_list(F.struct("category", "lines"))), scalar_of(sizes, F.sum("lines"))
    tastes = bought.groupBy("customer_id", "category").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("products"))
    tastes = tastes.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", F.struct("lines", "products")))).alias("own")
    )
    each = buyers.join(tastes, "customer_id").select("customer_id", "own", F.explode(categories).alias("all"))
    own = F.try_element_at("own", F.col("all.category"))
    taste = F.coalesce(own["lines"], F.lit(0)) + prior * F.col("all.lines") / all_lines
    places = F.sequence(F.lit(1), (F.coalesce(own["products"], F.lit(0)) + count).cast("int"))
    likely = each.select(
        "customer_id", F.col("all.category").alias("category"), (taste / F.greatest(F.col("all.lines"), F.lit(1))).alias("taste"), F.explode(places).alias("place")
    )
    open_offers = likely.join(ranked, ["category", "place"]).join(bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.col("taste") * F.col("lines")), F.desc("lines"), "product_id")
    return open_offers.select("customer_id", F.row_number().over(best).alias("offer_rank"), "product_id").where(F.col("offer_rank") <= count)


def next_product_offers(
    orders: DataFrame,
    products: DataFrame,
    fact: DataFrame,
    as_of: str | None = None,
    offers: int = 5,
    inactive_days: int = 90,
    outcome_days: int = 180,
    prior: float = 100.0,
) -> ProductOffers:
    """Offers for every customer whose last order lies ``inactive_days`` or more before ``as_of``.

    Only lines up to ``as_of`` are learned from. It defaults to ``outcome_days``
    before the latest order date, so that the offers can be compared with what
    the customers went on to buy; a later date gives a live campaign.
    """
    latest = F.lit(orders.agg(F.max("order_date")).first()[0]).cast("date")
    until = F.date_sub(latest, outcome_days) if as_of is None else F.lit(str(as_of)).cast("date")
    known = F.col("order_date") <= until
    pairs = materialize(
        fact.groupBy("customer_id", "product_id", "category").agg(
            F.count_if(known).alias("lines"), F.max(F.when(known, F.col("order_date"))).alias("last"), F.count_if(~known).alias("later")
        ),
        "customer_products",
    )
    bought = pairs.where("lines > 0").select("customer_id", "product_id", "category", "lines")
    buyers = materialize(
        pairs.groupBy("customer_id").agg(F.max("last").alias("last")).where(F.col("last") <= F.date_sub(until, inactive_days)).select("customer_id"),
        "lapsed_customers",
    )
    bought_of_lapsed = bought.join(buyers, "customer_id", "left_semi")
    sold = bought.groupBy("product_id").agg(F.sum("lines").alias("lines"))
    catalogue = products.select("product_id", "category").join(sold, "product_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
    catalogue = materialize(catalogue, "product_sales")

    def offer(category: Column, name: str) -> DataFrame:
        own, everyone = (frame.withColumn("category", category) for frame in (bought_of_lapsed, catalogue))
        return materialize(likeliest_unbought(buyers, own, everyone, offers, prior), name)

    def hit_rate(offered: DataFrame) -> float:
        taken = pairs.where("later > 0").join(offered, ["customer_id", "product_id"], "left_semi")
        return taken.select("customer_id").distinct().count() / asked

    chosen = offer(F.col("category"), "product_offers")
    asked = buyers.count()
    if not asked or not buyers.select(until < latest).first()[0]:
        return ProductOffers(chosen, None, None)
    return ProductOffers(chosen, hit_rate(chosen), hit_rate(offer(F.lit("any"), "best_sellers")))
