"""Products that orders often hold together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.plans.lines import FACTS
from zipledger.sources.storage import cut_lineage
from zipledger.sources.tables import as_tables

LEAST_SUPPORT = 0.002


def frequent_sets(baskets: DataFrame, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """``products, set_orders, support`` of every set of two or more products in enough baskets.

    ``baskets`` has one array of distinct ``products`` per order.  The sets
    are grown from a tree of frequent patterns, so no basket is taken apart
    into all its subsets.
    """
    everything, several = baskets.agg(F.count("*"), F.count_if(F.size("products") > 1)).first()
    fewest = max(1, math.ceil(Fraction(str(least_support)) * everything))
    if several < fewest:
        found = baskets.select(F.col("products").alias("items"), F.lit(0).cast("long").alias("freq")).limit(0)
    else:
        # Baskets of one product hold no set.  Half an order less keeps the bound clear of rounding.
        growth = FPGrowth(itemsCol="products", minSupport=(fewest - 0.5) / several)
        found = growth.fit(baskets.where(F.size("products") > 1)).freqItemsets.where(F.size("items") > 1)
    return found.select(
        F.sort_array("items").alias("products"),
        F.col("freq").alias("set_orders"),
        (F.col("freq") / F.lit(max(everything, 1))).alias("support"),
    )


def products_bought_together(spark: SparkSession, source, least_support: float = LEAST_SUPPORT) -> DataFrame:
    """Sets of products, of any size, that at least one order in 500 holds.

    Versions of one product are the same product, and copies of a line change
    nothing.  Orders of both channels count.
    """
    tables = as_tables(spark, source, ("fact_internet_sales", "fact_reseller_sales", "dim_product"))
    internet, reseller = (tables[fact].select("sales_order_number", "product_key") for fact, _ in FACTS.values())
    products = tables["dim_product"].select("product_key", "product_alternate_key")
    bought = internet.unionByName(reseller).join(products, "product_key")
    orders = bought.groupBy("sales_order_number").agg(F.collect_set("product_alternate_key").alias("products"))
    return frequent_sets(cut_lineage(orders.select("products")), least_support)
