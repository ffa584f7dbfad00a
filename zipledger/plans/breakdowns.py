"""Per-ZIP, per-category, per-product and per-buyer breakdowns of US sales.

Every breakdown starts from the same US sales lines as the combined report.
Those that count buyers start from *cells* (partial sums per ZIP, buyer and
category), the others from sums at the grain they return; both are combined
map-side right after the joins, so the shuffles carry sums rather than lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipledger.functions.columns import DELTA_TYPE, TOTAL_TYPE, half_up_average, utc_date
from zipledger.functions.sizing import broadcast_if
from zipledger.operators.dimensions import (
    TERRITORY_TABLES,
    places_are_small,
    product_lookup,
    product_sizes,
    territory_lookup,
)
from zipledger.operators.summary import category_rank, summarize
from zipledger.plans.details import combined_detail
from zipledger.plans.lines import FACTS, channel_cells, combined_cells, combined_lines, zip_sums
from zipledger.sources.schemas import WAREHOUSE_TABLES
from zipledger.sources.tables import as_tables

# Product category names as the catalogue spells them, in catalogue order,
# with the column each gets in the pivoted view.
CATEGORY_COLUMNS = [
    ("Cycles", "cycles"),
    ("Components", "components"),
    ("Apparel", "apparel"),
    ("Gear", "gear"),
    ("Trail & Camp", "trail_camp"),
    ("Nutrition", "nutrition"),
    ("Clearance", "clearance"),
]


def _tables(spark, source):
    return as_tables(spark, source, WAREHOUSE_TABLES)


def _zip_categories(tables) -> DataFrame:
    """Units (TotalOrders) per ZIP and product category."""
    return zip_sums(tables, "EnglishProductCategoryName").withColumnsRenamed(
        {"EnglishProductCategoryName": "category", "units": "TotalOrders"}
    )


def zip_distinct_buyers(spark: SparkSession, source) -> DataFrame:
    """Distinct buyers per ZIP, by business key across both channels.

    Lines without a ZIP form their own (null) group here.
    """
    lines = combined_lines(_tables(spark, source))
    return lines.groupBy("ZipCode").agg(F.count_distinct("BuyerAlternateKey").alias("NumberofBuyers"))


def zip_category_units(spark: SparkSession, source) -> DataFrame:
    """Units per ZIP and product category (units, not lines or orders)."""
    units = _zip_categories(_tables(spark, source))
    return units.select(
        "ZipCode",
        F.col("category").alias("EnglishProductCategoryName"),
        "TotalOrders",
    )


def zip_category_rank(spark: SparkSession, source) -> DataFrame:
    """Every category's position within its ZIP by units (1 = the report's pick)."""
    ranked = category_rank(_zip_categories(_tables(spark, source)))
    return ranked.select(
        "ZipCode",
        F.col("category").alias("EnglishProductCategoryName"),
        "TotalOrders",
        "Row",
    )


def zip_revenue_totals(spark: SparkSession, source) -> DataFrame:
    """Line counts, total and average line revenue per ZIP."""
    return zip_sums(_tables(spark, source)).select(
        "ZipCode",
        F.col("lines").alias("Lines"),
        F.col("revenue_lines").alias("RevenueLines"),
        F.col("revenue").cast(TOTAL_TYPE).alias("TotalRevenue"),
        half_up_average("revenue", "revenue_lines").alias("AverageAmountofTransactions"),
    )


def detail_with_zip_stats(spark: SparkSession, source) -> DataFrame:
    """Each combined line with its ZIP's buyer count and top category attached.

    The per-ZIP statistics are computed at ZIP grain and broadcast to the
    lines while the places are few; beyond that the join is on ZIP, whose hot
    values adaptive execution splits.
    """
    tables = _tables(spark, source)
    lines = combined_detail(tables).where(F.col("ZipCode").isNotNull())
    stats = summarize(combined_cells(tables)).select(
        "ZipCode",
        F.col("DistinctBuyers").alias("NumberofBuyers"),
        "MostPopularProductCategory",
    )
    return lines.join(broadcast_if(stats, places_are_small(tables)), "ZipCode").select(
        "ZipCode",
        "CustomerAlternateKey",
        "EnglishProductCategoryName",
        "OrderQuantity",
        "Revenue",
        "NumberofBuyers",
        "MostPopularProductCategory",
    )


def channel_revenue_split(spark: SparkSession, source) -> DataFrame:
    """Internet and reseller revenue, units and lines side by side per ZIP."""
    sums = zip_sums(_tables(spark, source), "Channel")
    internet = F.col("Channel") == "internet"
    reseller = F.col("Channel") == "reseller"
    split = sums.groupBy("ZipCode").agg(
        F.sum(F.when(internet, F.col("revenue"))).alias("internet_revenue"),
        F.sum(F.when(reseller, F.col("revenue"))).alias("reseller_revenue"),
        F.sum(F.when(internet, F.col("units"))).alias("internet_units"),
        F.sum(F.when(reseller, F.col("units"))).alias("reseller_units"),
        F.coalesce(F.sum(F.when(internet, F.col("lines"))), F.lit(0)).alias("internet_lines"),
        F.coalesce(F.sum(F.when(reseller, F.col("lines"))), F.lit(0)).alias("reseller_lines"),
    )
    return split.select(
        "ZipCode",
        F.col("internet_revenue").cast(TOTAL_TYPE).alias("internet_revenue"),
        F.col("reseller_revenue").cast(TOTAL_TYPE).alias("reseller_revenue"),
        F.col("internet_units").cast("bigint").alias("internet_units"),
        F.col("reseller_units").cast("bigint").alias("reseller_units"),
        F.col("internet_lines").cast("bigint").alias("internet_lines"),
        F.col("reseller_lines").cast("bigint").alias("reseller_lines"),
    )


def cross_channel_buyers(spark: SparkSession, source) -> DataFrame:
    """Business keys buying both online and as a reseller within one ZIP."""
    cells = channel_cells(_tables(spark, source)).where(
        F.col("ZipCode").isNotNull() & F.col("buyer").isNotNull()
    )
    per_buyer = cells.groupBy("ZipCode", "buyer").agg(
        F.sum(F.when(F.col("channel") == "internet", F.col("lines"))).alias("internet_lines"),
        F.sum(F.when(F.col("channel") == "reseller", F.col("lines"))).alias("reseller_lines"),
    )
    return per_buyer.where(
        (F.col("internet_lines") > 0) & (F.col("reseller_lines") > 0)
    ).select(
        "ZipCode",
        "buyer",
        F.col("internet_lines").cast("bigint").alias("internet_lines"),
        F.col("reseller_lines").cast("bigint").alias("reseller_lines"),
    )


def zip_category_ties(spark: SparkSession, source) -> DataFrame:
    """ZIPs where two or more categories tie for most units, and the tie's winner."""
    units = _zip_categories(_tables(spark, source))
    # At most one row per category in each ZIP, so this window sorts tiny groups.
    top = units.withColumn("top_units", F.max("TotalOrders").over(Window.partitionBy("ZipCode")))
    tied = (
        top.where(F.col("TotalOrders") == F.col("top_units"))
        .groupBy("ZipCode", "top_units")
        .agg(F.array_sort(F.collect_list("category")).alias("tied_categories"))
        .where(F.size("tied_categories") >= 2)
    )
    return tied.select(
        "ZipCode",
        "top_units",
        "tied_categories",
        F.col("tied_categories")[0].alias("winner"),
    )


def top_product_per_zip(spark: SparkSession, source) -> DataFrame:
    """Best-selling product (all versions together) per ZIP, with its main category."""
    lines = combined_lines(_tables(spark, source)).where(F.col("ZipCode").isNotNull())
    per_category = lines.groupBy(
        "ZipCode", "ProductAlternateKey", "EnglishProductCategoryName"
    ).agg(F.sum("OrderQuantity").alias("units"))
    per_product = per_category.groupBy("ZipCode", "ProductAlternateKey").agg(
        F.sum("units").alias("units"),
        F.min(
            F.struct(
                F.col("units").isNull().alias("no_units"),
                (-F.col("units")).alias("neg_units"),
                F.col("EnglishProductCategoryName").alias("name"),
            )
        )["name"].alias("category"),
    )
    best = per_product.groupBy("ZipCode").agg(
        F.min(
            F.struct(
                F.col("units").isNull().alias("no_units"),
                (-F.col("units")).alias("neg_units"),
                F.col("ProductAlternateKey").isNull().alias("no_key"),
                F.col("ProductAlternateKey").alias("key"),
                F.col("units").alias("units"),
                F.col("category").alias("category"),
            )
        ).alias("best")
    )
    return best.select(
        "ZipCode",
        F.col("best.key").alias("product_alternate_key"),
        F.col("best.units").alias("units"),
        F.col("best.category").alias("category"),
    )


def state_zip_rollup(spark: SparkSession, source) -> DataFrame:
    """Lines, units, revenue and distinct buyers per ZIP, per state and overall."""
    cells = combined_cells(_tables(spark, source)).where(F.col("ZipCode").isNotNull())
    rolled = cells.rollup("StateProvinceCode", "ZipCode").agg(
        F.grouping_id().alias("_gid"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("buyer").alias("buyers"),
    )
    level = (
        F.when(F.col("_gid") == 0, "zip").when(F.col("_gid") == 1, "state").otherwise("total")
    )
    return rolled.select(
        level.alias("level"),
        "StateProvinceCode",
        "ZipCode",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        "buyers",
    )


def top_zips_by_revenue(spark: SparkSession, source, top: int = 10) -> DataFrame:
    """The ``top`` US ZIPs with the highest combined revenue.

    A distributed top-k (take-ordered) over the report; only ``top`` rows
    are ranked.
    """
    report = summarize(combined_cells(_tables(spark, source)))
    best = (
        report.where(F.col("TotalRevenue").isNotNull())
        .orderBy(F.col("TotalRevenue").desc(), F.col("ZipCode").asc())
        .limit(top)
    )
    order = Window.orderBy(F.col("TotalRevenue").desc(), F.col("ZipCode").asc())
    return best.select(F.row_number().over(order).alias("rank"), "ZipCode", "TotalRevenue")


def zip_category_pivot(spark: SparkSession, source) -> DataFrame:
    """One row per ZIP with units per product category as columns (0 if none)."""
    units = _zip_categories(_tables(spark, source))
    columns = [
        F.coalesce(
            F.sum(F.when(F.col("category") == F.lit(name), F.col("TotalOrders"))), F.lit(0)
        )
        .cast("bigint")
        .alias(column)
        for name, column in CATEGORY_COLUMNS
    ]
    return units.groupBy("ZipCode").agg(*columns)


def sales_by_product_version(spark: SparkSession, source) -> DataFrame:
    """Units, revenue and lines per product version, with its start date and price."""
    tables = _tables(spark, source)
    lines = combined_lines(tables)
    per_version = lines.groupBy("ProductKey").agg(
        F.sum("OrderQuantity").alias("units"),
        F.sum("Revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    versions = broadcast_if(
        tables["dim_product"].select(
            F.col("product_key").alias("ProductKey"),
            "product_alternate_key",
            "start_date",
            "list_price",
        ),
        product_sizes(tables)["hierarchy"],
    )
    return per_version.join(versions, "ProductKey").select(
        "ProductKey",
        "product_alternate_key",
        "start_date",
        "list_price",
        "units",
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        "lines",
    )


def product_ranking(spark: SparkSession, source) -> DataFrame:
    """National ranking of products (versions together) by units sold.

    Products are a fixed catalogue, so ranking them in one window is bounded
    by the catalogue's size, not by the sales volume.
    """
    lines = combined_lines(_tables(spark, source))
    per_product = lines.groupBy(F.col("ProductAlternateKey").alias("product_alternate_key")).agg(
        F.sum("OrderQuantity").alias("units"),
        F.sum("Revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )
    order = Window.orderBy(F.col("units").desc_nulls_last())
    return per_product.select(
        "product_alternate_key",
        "units",
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        "lines",
        F.rank().over(order).cast("bigint").alias("rank"),
    )


def buyer_summary(spark: SparkSession, source) -> DataFrame:
    """Per business key: lines, units, revenue, ZIPs and channels used."""
    cells = channel_cells(_tables(spark, source)).where(F.col("buyer").isNotNull())
    per_buyer = cells.groupBy("buyer").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct("ZipCode").alias("zip_codes"),
        F.max((F.col("channel") == "internet").cast("int")).alias("_internet"),
        F.max((F.col("channel") == "reseller").cast("int")).alias("_reseller"),
    )
    channels = (
        F.when((F.col("_internet") == 1) & (F.col("_reseller") == 1), "both")
        .when(F.col("_internet") == 1, "internet")
        .otherwise("reseller")
    )
    return per_buyer.select(
        "buyer",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        "zip_codes",
        channels.alias("channels"),
    )


def territory_channel_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue, units and lines per sales territory and channel, all countries."""
    tables = as_tables(spark, source, (*(fact for fact, _ in FACTS.values()), *TERRITORY_TABLES))
    parts = []
    for channel, (fact_name, _) in FACTS.items():
        per_territory = tables[fact_name].groupBy("sales_territory_key").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("order_quantity").alias("units"),
            F.sum("sales_amount").alias("revenue"),
        )
        parts.append(per_territory.withColumn("channel", F.lit(channel)))
    territories = territory_lookup(tables, None).select("sales_territory_key", "sales_territory_region")
    return (
        parts[0].unionByName(parts[1])
        .join(territories, "sales_territory_key")
        .select(
            "sales_territory_key",
            "channel",
            "sales_territory_region",
            "lines",
            "units",
            F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
    )


def repeat_buyer_rate_by_zip(spark: SparkSession, source) -> DataFrame:
    """Share of each ZIP's buyers who placed two or more distinct orders.

    A buyer has several orders if the smallest and the largest order number differ.
    """
    lines = combined_lines(_tables(spark, source), ["sales_order_number"]).where(F.col("ZipCode").isNotNull())
    # Lines without a buyer form a group too, so that their ZIP stays in the result.
    buyers = lines.groupBy("ZipCode", F.col("BuyerAlternateKey").alias("buyer")).agg(
        (F.min("sales_order_number") < F.max("sales_order_number")).alias("repeats")
    )
    per_zip = buyers.groupBy("ZipCode").agg(
        F.count("buyer").alias("buyers"), F.count(F.when(F.col("repeats"), F.col("buyer"))).alias("repeat_buyers")
    )
    return per_zip.select(
        "ZipCode",
        "buyers",
        "repeat_buyers",
        F.when(
            F.col("buyers") > 0, F.col("repeat_buyers").cast("double") / F.col("buyers")
        ).alias("repeat_rate"),
    )


def zip_average_order_value(spark: SparkSession, source) -> DataFrame:
    """Average revenue per order (not per line) in each ZIP."""
    lines = combined_lines(_tables(spark, source), ["sales_order_number"]).where(F.col("ZipCode").isNotNull())
    orders = lines.groupBy("ZipCode", "sales_order_number").agg(F.sum("Revenue").alias("revenue"))
    per_zip = orders.groupBy("ZipCode").agg(
        F.count("sales_order_number").alias("orders"), F.sum("revenue").alias("revenue")
    )
    return per_zip.select(
        "ZipCode",
        "orders",
        F.col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        half_up_average("revenue", "orders").alias("average_order_value"),
    )


def category_pair_support(spark: SparkSession, source, min_support: float = 0.01) -> DataFrame:
    """Pairs of product categories bought in the same order, with their support.

    All warehouse orders count (no country filter); an order is a sales
    order number.  Orders are first reduced to their set of categories and
    then grouped by that set, so pairs are expanded once per distinct set
    (at most 2^k sets for k categories, weighted by how many orders have
    it) rather than once per order.
    """
    tables = as_tables(
        spark,
        source,
        ("fact_internet_sales", "fact_reseller_sales", "dim_product", "dim_product_subcategory", "dim_product_category"),
    )
    categories = product_lookup(tables).select("product_key", "english_product_category_name")
    lines = None
    for fact_name, _ in FACTS.values():
        part = tables[fact_name].select("sales_order_number", "product_key").join(categories, "product_key")
        lines = part if lines is None else lines.unionByName(part)
    per_order = (
        lines.where(F.col("sales_order_number").isNotNull())
        .groupBy("sales_order_number")
        .agg(F.array_sort(F.collect_set("english_product_category_name")).alias("basket"))
    )
    per_basket = per_order.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))
    total = per_basket.select(F.sum("orders")).scalar()
    basket = F.col("basket")
    size = F.size(basket)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda i: F.transform(
                F.slice(basket, i + 1, size),
                lambda other: F.struct(F.element_at(basket, i).alias("a"), other.alias("b")),
            ),
        )
    )
    counted = (
        per_basket.where(size >= 2)
        .select(F.explode(pairs).alias("pair"), "orders")
        .groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b"))
        .agg(F.sum("orders").alias("pair_orders"))
    )
    return counted.where(F.col("pair_orders") >= F.lit(min_support) * total).select(
        "category_a",
        "category_b",
        "pair_orders",
        (F.col("pair_orders").cast("double") / total).alias("support"),
    )


def zip_year_over_year(spark: SparkSession, source) -> DataFrame:
    """Revenue, units and distinct buyers per US ZIP and order year, with the
    change from the ZIP's previous year of sales.

    Lines without an order date are left out.  The previous year is the
    ZIP's preceding row by year (a window over at most one row per year).
    """
    tables = _tables(spark, source)
    dated = F.col("order_date").isNotNull()
    restricted = tables.with_tables(
        fact_internet_sales=tables["fact_internet_sales"].where(dated),
        fact_reseller_sales=tables["fact_reseller_sales"].where(dated),
    )
    year = {"order_year": F.year(utc_date("order_date"))}
    cells = combined_cells(restricted, extra=year).where(F.col("ZipCode").isNotNull())
    yearly = cells.groupBy("ZipCode", "order_year").agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        F.sum("units").alias("units"),
        F.count_distinct("buyer").alias("buyers"),
    )
    previous = Window.partitionBy("ZipCode").orderBy("order_year")
    prior_year = F.lag("order_year").over(previous)
    prior_revenue = F.lag("revenue").over(previous)
    return yearly.select(
        "ZipCode",
        "order_year",
        "revenue",
        "units",
        "buyers",
        prior_year.alias("previous_year"),
        (F.col("revenue") - prior_revenue).cast(DELTA_TYPE).alias("revenue_change"),
        (F.col("units") - F.lag("units").over(previous)).alias("units_change"),
        (F.col("buyers") - F.lag("buyers").over(previous)).alias("buyers_change"),
    )
