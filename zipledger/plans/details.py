"""Denormalized sales detail tables, one wide row per qualifying line.

These are the line-grain tables the reports summarize: a data team writes
them once and explores or re-aggregates them without repeating the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipledger.functions.columns import padded_order_line_id
from zipledger.plans.lines import order_lines, warehouse_lines
from zipledger.sources.storage import write_table
from zipledger.sources.tables import as_tables

DETAIL_INTERNET_COLUMNS = [
    "OrderQuantity",
    "Uorders",
    "Revenue",
    "ProductKey",
    "EnglishProductName",
    "ProductSubcategoryKey",
    "EnglishProductSubcategoryName",
    "EnglishProductCategoryName",
    "ZipCode",
    "StateProvinceCode",
    "CustomerKey",
    "CustomerAlternateKey",
    "SalesTerritoryCountry",
]

DETAIL_COMBINED_COLUMNS = [c for c in DETAIL_INTERNET_COLUMNS if c != "Uorders"]

DETAIL_RESELLER_COLUMNS = [
    {"CustomerKey": "ResellerKey", "CustomerAlternateKey": "ResellerAlternateKey"}.get(c, c)
    for c in DETAIL_COMBINED_COLUMNS
]


def internet_detail(tables) -> DataFrame:
    """US internet lines with the padded order-line identifier ``Uorders``."""
    lines = warehouse_lines(
        tables,
        "internet",
        extra={"Uorders": padded_order_line_id("sales_order_number", "sales_order_line_number")},
    )
    return lines.withColumnsRenamed(
        {"BuyerKey": "CustomerKey", "BuyerAlternateKey": "CustomerAlternateKey"}
    ).select(*DETAIL_INTERNET_COLUMNS)


def reseller_detail(tables) -> DataFrame:
    lines = warehouse_lines(tables, "reseller")
    return lines.withColumnsRenamed(
        {"BuyerKey": "ResellerKey", "BuyerAlternateKey": "ResellerAlternateKey"}
    ).select(*DETAIL_RESELLER_COLUMNS)


def combined_detail(tables) -> DataFrame:
    """Both channels under the internet column names; a bag union, no channel tag."""
    internet = internet_detail(tables).drop("Uorders")
    reseller = reseller_detail(tables).withColumnsRenamed(
        {"ResellerKey": "CustomerKey", "ResellerAlternateKey": "CustomerAlternateKey"}
    )
    return internet.unionByName(reseller)


def oltp_detail(tables) -> DataFrame:
    return order_lines(tables)


def detail_internet(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Write the US internet detail table and return it."""
    return write_table(internet_detail(as_tables(spark, source)), spark, "detail_internet", folder)


def detail_reseller(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Write the US reseller detail table and return it."""
    return write_table(reseller_detail(as_tables(spark, source)), spark, "detail_reseller", folder)


def detail_combined(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Write the combined US detail table and return it."""
    return write_table(combined_detail(as_tables(spark, source)), spark, "detail_combined", folder)


def detail_oltp(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Write the US order-entry detail table and return it."""
    return write_table(oltp_detail(as_tables(spark, source)), spark, "detail_oltp", folder)

