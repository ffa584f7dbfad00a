"""Products for each buyer that they have not bought yet.

What was bought in the same order tells which products go together.  A buyer's
candidates are the closest companions of what they bought and, so that every
list fills up, the most-bought products.  No buyer is paired with all products.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipledger.functions.sizing import bounded_frames, broadcast_if
from zipledger.operators.dimensions import BUYER_SOURCES
from zipledger.plans.lines import FACTS
from zipledger.sources.storage import cut_lineage, write_table
from zipledger.sources.tables import TableSet, as_tables

RECOMMENDATION_TABLES = ("fact_internet_sales", "fact_reseller_sales", "dim_product", "dim_customer", "dim_reseller")
DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
PRODUCTS_EACH = 10
# Companions kept for each product.
COMPANIONS = 20
# Different products bought, over all its buyers, that one task compares with their companions.
PURCHASES_AT_ONCE = 50_000
# Purchases or rows of lists that one task brings together.
LINES_AT_ONCE = 400_000
# Companions of all products together that are sent to every task.
MOST_BROADCAST = 100_000


def purchases(tables: TableSet) -> DataFrame:
    """``buyer, product, sales_order_number, order_date`` of both channels, by alternate keys."""
    products = tables["dim_product"].select("product_key", F.col("product_alternate_key").alias("product"))
    parts = []
    for channel, (fact, buyer_key) in FACTS.items():
        table, key, alternate = BUYER_SOURCES[channel]
        buyers = tables[table].select(F.col(key).alias(buyer_key), F.col(alternate).alias("buyer"))
        lines = tables[fact].select(buyer_key, "product_key", "sales_order_number", "order_date")
        known = lines.join(products, "product_key").join(buyers.where("buyer is not null"), buyer_key)
        parts.append(known.select("buyer", "product", "sales_order_number", "order_date"))
    return parts[0].unionByName(parts[1]).where("product is not null")


def popular_products(bought: DataFrame) -> DataFrame:
    """``product, share, place``: the share of buyers who have each product, most first."""
    counts = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    everyone = bought.select("buyer").distinct().count()
    # One row per product, so a single sort is enough.
    order = Window.orderBy(F.desc("buyers"), "product")
    return counts.select("product", (F.col("buyers") / everyone).alias("share"), F.row_number().over(order).alias("place"))


def dealt_by(rows: DataFrame, key: str, rows_at_once: int = LINES_AT_ONCE) -> DataFrame:
    """Rows with one ``key`` together, in as many tasks as keep each at about ``rows_at_once`` rows.

    Counts the rows first, so they should be stored or cheap to read.
    """
    return rows.repartition(rows.count() // rows_at_once + 1, key)


def companions(past: DataFrame, count: int = COMPANIONS) -> DataFrame:
    """``product, companion, chance``: what orders with a product most often hold besides."""
    lines = dealt_by(past.select("sales_order_number", "product"), "sales_order_number")
    baskets = lines.groupBy("sales_order_number").agg(F.collect_set("product").alias("products"))
    pairs = baskets.select("products", F.explode("products").alias("product")).select(
        "product", F.explode("products").alias("companion")
    )
    together = cut_lineage(pairs.groupBy("product", "companion").agg(F.count("*").alias("orders")))
    # A product is beside itself in every order that holds it.
    orders = together.where("product = companion").select("product", F.col("orders").alias("all_orders"))
    closest = Window.partitionBy("product").orderBy(F.desc("orders"), "companion")
    ranked = together.where("product != companion").withColumn("place", F.row_number().over(closest))
    return (
        ranked.where(F.col("place") <= count)
        .join(orders, "product")
        .select("product", "companion", (F.col("orders") / F.col("all_orders")).alias("chance"))
    )


def known_to_buyers(companion_rows: DataFrame, popular: DataFrame) -> DataFrame:
    """``product, companion, chance, share``: companions with their share of buyers, and each product as its own.

    A product beside itself has no chance; it tells that a buyer has it already.
    """
    themselves = popular.select("product", F.col("product").alias("companion"), F.lit(None).cast("double").alias("chance"))
    shares = popular.select(F.col("product").alias("companion"), "share")
    return companion_rows.unionByName(themselves).join(shares, "companion")


def most_bought_lists(bought: DataFrame, popular: DataFrame, count: int, parts: int, small: bool) -> DataFrame:
    """``buyer, rank, product, share``: the first ``count`` popular products that each buyer has not bought.

    Of the first ``count`` places plus as many as a buyer has, at least
    ``count`` are new to them.
    """
    places = bought.join(broadcast_if(popular.select("product", "place"), small), "product").repartition(parts, "buyer")
    taken = places.groupBy("buyer").agg(F.collect_list("place").alias("taken"))
    free = F.array_except(F.sequence(F.lit(1), F.size("taken") + count), "taken")
    ranked = taken.select("buyer", F.posexplode(F.slice(free, 1, count)).alias("before", "place"))
    return ranked.join(broadcast_if(popular, small), "place").select(
        "buyer", (F.col("before") + 1).alias("rank"), "product", "share"
    )


def first_of_each(scored: DataFrame, count: int) -> DataFrame:
    """``buyer, rank, product, score``: the ``count`` products of each buyer with the highest score."""
    best = Window.partitionBy("buyer").orderBy(F.desc("score"), "product")
    ranked = scored.withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= count).select("buyer", "rank", "product", "score")


def companion_lists(bought: DataFrame, known: DataFrame, count: int, parts: int, small: bool) -> DataFrame:
    """``buyer, rank, product, score``: the best new companions of what each buyer has.

    Each product a buyer has speaks for its companions; the average keeps long
    histories comparable.
    """
    own = F.count("*").over(Window.partitionBy("buyer")).alias("own")
    spoken_for = bought.repartition(parts, "buyer").select("*", own).join(broadcast_if(known, small), "product")
    if not small:  # joined by product, so buyers have to be brought together again
        spoken_for = spoken_for.repartition(parts, "buyer")
    scored = (
        spoken_for.groupBy("buyer", F.col("companion").alias("product"))
        .agg(
            (F.max("share") + F.sum("chance") / F.max("own")).alias("score"),
            F.max(F.col("chance").isNull()).alias("has_it"),
        )
        .where("not has_it")
    )
    return first_of_each(scored, count)


def recommend(
    past: DataFrame,
    count: int = PRODUCTS_EACH,
    purchases_at_once: int = PURCHASES_AT_ONCE,
    most_broadcast: int = MOST_BROADCAST,
) -> tuple[DataFrame, DataFrame]:
    """The recommended lists learned from ``past`` purchases, and the lists of most-bought products.

    Buyers are dealt to tasks of about ``purchases_at_once`` products bought,
    so more sales give more tasks, not larger ones.  A list of ``count`` out of
    the best companions and the most-bought products needs no more than the
    first ``count`` of either.
    """
    bought = cut_lineage(dealt_by(past.select("buyer", "product"), "buyer").distinct())
    popular = cut_lineage(popular_products(bought))
    known = cut_lineage(known_to_buyers(companions(past), popular))
    parts = bought.count() // purchases_at_once + 1
    small = bounded_frames({"known": known}, most_broadcast)["known"]
    most_bought = cut_lineage(most_bought_lists(bought, popular, count, parts, small))
    suggested = companion_lists(bought, known, count, parts, small).select("buyer", "product", "score")
    candidates = suggested.unionByName(most_bought.select("buyer", "product", F.col("share").alias("score")))
    scored = candidates.repartition(parts, "buyer").groupBy("buyer", "product").agg(F.max("score").alias("score"))
    return tuple(
        lists.select("buyer", "rank", F.col("product").alias("product_alternate_key"))
        for lists in (first_of_each(scored, count), most_bought)
    )


def buyers_reached(lists: DataFrame, later: DataFrame) -> DataFrame:
    """One row: ``buyers`` with a list, and how many of them went on to buy one of its products."""
    listed = lists.select("buyer", F.col("product_alternate_key").alias("product"), F.lit(True).alias("listed"))
    both = listed.unionByName(later.select("buyer", "product", F.lit(False).alias("listed")))
    either = F.max("listed").alias("listed"), F.max(~F.col("listed")).alias("bought")
    products = dealt_by(both, "buyer").groupBy("buyer", "product").agg(*either)
    hit = F.max((F.col("listed") & F.col("bought")).cast("int")).alias("hit")
    per_buyer = products.groupBy("buyer").agg(F.max("listed").alias("listed"), hit).where("listed")
    return per_buyer.agg(F.count("*").alias("buyers"), F.coalesce(F.sum("hit"), F.lit(0)).alias("reached"))


def product_recommendations(
    spark: SparkSession,
    source,
    cutoff: dt.datetime = DEFAULT_CUTOFF,
    count: int = PRODUCTS_EACH,
    folder: str | None = None,
) -> DataFrame:
    """``count`` new products for each buyer, learned from purchases before ``cutoff``.

    Also writes the table ``recommendation_reach``: how many buyers went on to
    buy something from these lists, beside lists of the most-bought products.
    """
    sales = cut_lineage(purchases(as_tables(spark, source, RECOMMENDATION_TABLES)))
    past, later = (sales.where(when) for when in (F.col("order_date") < cutoff, F.col("order_date") >= cutoff))
    lists, most_bought = recommend(past, count)
    lists = cut_lineage(lists)
    reach = [
        buyers_reached(rows, later).select(F.lit(name).alias("lists"), "*")
        for name, rows in (("recommended", lists), ("most bought", most_bought))
    ]
    write_table(reach[0].unionByName(reach[1]), spark, "recommendation_reach", folder)
    return lists
