"""Reference lookups: products, buyers and orders as the reports see them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.columns import zip_prefix
from zipledger.operators.dimensions import order_accounts, product_hierarchy, territory_code_lookup
from zipledger.sources.schemas import ORDER_REPORT_TABLES, WAREHOUSE_TABLES
from zipledger.sources.tables import as_tables, table_inventory


def product_hierarchy_table(spark: SparkSession, source) -> DataFrame:
    """Every product version with a complete subcategory and category path."""
    tables = as_tables(
        spark, source, ("dim_product", "dim_product_subcategory", "dim_product_category")
    )
    return product_hierarchy(tables)


def buyer_directory(spark: SparkSession, source) -> DataFrame:
    """Every online customer and reseller with business key and home place."""
    tables = as_tables(spark, source, ("dim_customer", "dim_reseller", "dim_geography"))
    geography = tables["dim_geography"].select(
        "geography_key",
        zip_prefix("postal_code").alias("zip_code"),
        "state_province_code",
        "country_region_code",
        "sales_territory_key",
    )
    customers = tables["dim_customer"].select(
        F.lit("internet").alias("channel"),
        F.col("customer_key").alias("buyer_key"),
        F.col("customer_alternate_key").alias("alternate_key"),
        "geography_key",
    )
    resellers = tables["dim_reseller"].select(
        F.lit("reseller").alias("channel"),
        F.col("reseller_key").alias("buyer_key"),
        F.col("reseller_alternate_key").alias("alternate_key"),
        "geography_key",
    )
    return (
        customers.unionByName(resellers)
        .join(geography, "geography_key")
        .select(
            "channel",
            "buyer_key",
            "alternate_key",
            "zip_code",
            "state_province_code",
            "country_region_code",
            "sales_territory_key",
        )
    )


def order_bill_to(spark: SparkSession, source) -> DataFrame:
    """Every order with account, territory code and bill-to ZIP and country.

    Lookups that find nothing give nulls; no order is dropped.
    """
    tables = as_tables(
        spark, source, ("order_header", "dim_customer", "dim_reseller", "dim_sales_territory", "postal_address")
    )
    header = tables["order_header"].select(
        "sales_order_id", "online_order_flag", "customer_id", "territory_id", "bill_to_address_id"
    )
    address = tables["postal_address"].select(
        F.col("address_id").alias("bill_to_address_id"),
        zip_prefix("postal_code").alias("bill_to_zip"),
        F.col("country_region_code").alias("bill_to_country"),
    )
    territory = territory_code_lookup(tables, None).withColumnRenamed(
        "SalesTerritoryCountry", "territory_code"
    )
    return (
        header.join(order_accounts(tables).drop("account_channel"), "customer_id", "left")
        .join(territory, "territory_id", "left")
        .join(address, "bill_to_address_id", "left")
        .select(
            "sales_order_id",
            "online_order_flag",
            "account_number",
            "territory_code",
            "bill_to_zip",
            "bill_to_country",
        )
    )


def bill_to_vs_home_zip(spark: SparkSession, source) -> DataFrame:
    """Orders billed to a ZIP other than the buyer's home ZIP in the warehouse."""
    tables = as_tables(
        spark, source, ("order_header", "dim_customer", "dim_reseller", "dim_geography", "postal_address")
    )
    customers = tables["dim_customer"].select(
        F.col("customer_key").alias("customer_id"), "geography_key"
    ).where(F.col("customer_id").isNotNull())
    resellers = tables["dim_reseller"].select(
        F.col("reseller_key").alias("customer_id"), "geography_key"
    ).join(customers.select("customer_id"), "customer_id", "left_anti")
    homes = customers.unionByName(resellers).join(
        tables["dim_geography"].select("geography_key", zip_prefix("postal_code").alias("home_zip")),
        "geography_key",
    )
    address = tables["postal_address"].select(
        F.col("address_id").alias("bill_to_address_id"), zip_prefix("postal_code").alias("bill_zip")
    )
    return (
        tables["order_header"]
        .select("sales_order_id", "customer_id", "bill_to_address_id")
        .join(homes, "customer_id")
        .join(address, "bill_to_address_id")
        .where(F.col("home_zip") != F.col("bill_zip"))
        .select("sales_order_id", "customer_id", "home_zip", "bill_zip")
    )


def buyer_order_history(spark: SparkSession, source) -> DataFrame:
    """First and last order dates and order counts by channel per account."""
    tables = as_tables(spark, source, ("order_header", "dim_customer", "dim_reseller"))
    orders = (
        tables["order_header"]
        .select("sales_order_id", "customer_id", "order_date", "online_order_flag")
        .join(order_accounts(tables), "customer_id")
        .where(F.col("account_number").isNotNull())
    )
    # Two plain aggregations (per order, then per account) instead of three
    # distinct counts, which Spark would evaluate by tripling the rows.
    per_order = orders.groupBy("account_number", "sales_order_id").agg(
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
        F.max(F.col("online_order_flag").cast("int")).alias("online"),
        F.max((~F.col("online_order_flag")).cast("int")).alias("reseller"),
    )
    return per_order.groupBy(F.col("account_number").alias("account")).agg(
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("online"), F.lit(0)).cast("bigint").alias("online_orders"),
        F.coalesce(F.sum("reseller"), F.lit(0)).cast("bigint").alias("reseller_orders"),
    )


def scan_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Read and check the nine warehouse tables; rows and columns per table."""
    return table_inventory(spark, source, WAREHOUSE_TABLES)


def scan_oltp(spark: SparkSession, source: str) -> DataFrame:
    """Read and check the tables the order-entry report uses; rows and columns per table."""
    return table_inventory(spark, source, ORDER_REPORT_TABLES)
