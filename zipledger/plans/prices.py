"""What sold lines cost against the price list of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.sizing import SMALL_DIMENSION_ROWS, bounded_frames, broadcast_if
from zipledger.plans.lines import FACTS
from zipledger.sources.tables import as_tables


def price_history(products: DataFrame) -> DataFrame:
    """``product_key, product_alternate_key, versions``: each product version with all versions of its product.

    Versions stand in the order in which they apply where periods overlap:
    the one that ends first, open ones last, then the larger key.
    """
    version = F.struct(
        F.col("end_date").isNull().alias("is_open"),
        "end_date",
        (-F.col("product_key")).alias("order"),
        "start_date",
        "product_key",
        "list_price",
    )
    histories = products.groupBy("product_alternate_key").agg(F.sort_array(F.collect_list(version)).alias("versions"))
    return products.select("product_key", "product_alternate_key").join(histories, "product_alternate_key", "left")


def price_in_force(spark: SparkSession, source) -> DataFrame:
    """Every sold line's unit price beside the list price in force on its order date.

    The version in force need not be the one that the line points at.  Lines
    without any keep null prices.  Each line looks its product's few versions
    up in one joined row, so lines are neither multiplied nor grouped again.
    """
    tables = as_tables(spark, source, ("fact_internet_sales", "fact_reseller_sales", "dim_product"))
    history = price_history(tables["dim_product"])
    history = broadcast_if(history, bounded_frames({"history": history}, SMALL_DIMENSION_ROWS)["history"])
    columns = ("sales_order_number", "sales_order_line_number", "product_key", "order_date", "unit_price")
    # A line's copies agree in every column.
    internet, reseller = (
        tables[fact].select(F.lit(channel).alias("channel"), *columns).distinct() for channel, (fact, _) in FACTS.items()
    )
    in_force = F.filter(
        "versions",
        lambda version: (version["start_date"] <= F.col("order_date"))
        & (version["is_open"] | (version["end_date"] > F.col("order_date"))),
    )
    lines = internet.unionByName(reseller).join(history, "product_key").withColumn("version", F.get(in_force, F.lit(0)))
    return lines.select(
        "channel",
        "sales_order_number",
        "sales_order_line_number",
        "product_alternate_key",
        F.col("version.product_key").alias("version_key"),
        F.col("version.list_price").alias("list_price"),
        "unit_price",
        (F.col("unit_price") - F.col("version.list_price")).cast("decimal(20,4)").alias("price_difference"),
    )
