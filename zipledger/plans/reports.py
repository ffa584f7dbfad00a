"""The four ZIP reports and their close variants.

Each report answers, per US ZIP code: how many distinct buyers (counted by
business key), the average line revenue, the total revenue and the product
category that sold the most units.  Reports take a folder of Parquet tables
(or a :class:`TableSet`) and return a lazily planned DataFrame sorted by
ZIP; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.columns import utc_month
from zipledger.operators.summary import summarize
from zipledger.plans.lines import (
    CountryRule,
    US_ONLY,
    channel_tables,
    combined_cells,
    order_cells,
    warehouse_cells,
)
from zipledger.plans.upserts import current_line_values
from zipledger.sources.schemas import ORDER_REPORT_TABLES, WAREHOUSE_TABLES
from zipledger.sources.tables import as_tables


def report_internet(spark: SparkSession, source, rule: CountryRule = US_ONLY) -> DataFrame:
    """ZIP report of internet sales; buyers are online customers."""
    return summarize(warehouse_cells(as_tables(spark, source, channel_tables("internet")), "internet", rule))


def report_reseller(spark: SparkSession, source, rule: CountryRule = US_ONLY) -> DataFrame:
    """ZIP report of reseller sales; buyers are reseller shops."""
    return summarize(warehouse_cells(as_tables(spark, source, channel_tables("reseller")), "reseller", rule))


def report_combined(spark: SparkSession, source, rule: CountryRule = US_ONLY) -> DataFrame:
    """ZIP report over internet and reseller sales together.

    The channels are combined before aggregation, so a business key that
    buys in both channels counts once per ZIP.  ``rule`` sets the country
    tests (US buyers in US territories, compared in binary, by default).
    """
    return summarize(combined_cells(as_tables(spark, source, WAREHOUSE_TABLES), rule))


def report_oltp(spark: SparkSession, source) -> DataFrame:
    """ZIP report from the order-entry tables, ZIP taken from the bill-to address."""
    return summarize(order_cells(as_tables(spark, source, ORDER_REPORT_TABLES)))


def report_oltp_current(spark: SparkSession, source) -> DataFrame:
    """Order-entry ZIP report over current order lines only.

    Superseded versions and re-sent copies of a line no longer inflate it.
    """
    tables = as_tables(spark, source, ORDER_REPORT_TABLES)
    return summarize(order_cells(tables, detail=current_line_values(tables["order_detail"], "sales_order_id", "product_id", "order_qty", "line_total")))


def report_oltp_by_channel(spark: SparkSession, source) -> DataFrame:
    """Order-entry ZIP report split by the online order flag."""
    tables = as_tables(spark, source, ORDER_REPORT_TABLES)
    cells = order_cells(tables, extra=["online_order_flag"]).withColumnRenamed(
        "online_order_flag", "OnlineOrderFlag"
    )
    return summarize(cells, keys=("OnlineOrderFlag", "ZipCode"))


def report_by_country(spark: SparkSession, source) -> DataFrame:
    """The combined report for every country.

    Instead of fixing the US, a line is kept when the buyer's country code
    equals the sale territory's code; one row per (country, ZIP).
    """
    cells = combined_cells(as_tables(spark, source, WAREHOUSE_TABLES), CountryRule("paired"))
    return summarize(cells, keys=("CountryRegionCode", "ZipCode"))


def report_zip_prefix(spark: SparkSession, source, length: int = 3) -> DataFrame:
    """The combined report at a shorter ZIP prefix (3 = sectional center)."""
    return summarize(combined_cells(as_tables(spark, source, WAREHOUSE_TABLES), US_ONLY, zip_length=length))


def report_zip3(spark: SparkSession, source) -> DataFrame:
    """The combined report per three-character ZIP prefix."""
    return report_zip_prefix(spark, source, 3)


def zip_monthly_report(spark: SparkSession, source) -> DataFrame:
    """The combined report per ZIP and calendar month of the order date (UTC).

    Lines without an order date are left out.
    """
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    dated = F.col("order_date").isNotNull()
    restricted = tables.with_tables(
        fact_internet_sales=tables["fact_internet_sales"].where(dated),
        fact_reseller_sales=tables["fact_reseller_sales"].where(dated),
    )
    month = {"OrderMonth": utc_month("order_date")}
    return summarize(combined_cells(restricted, extra=month), keys=("ZipCode", "OrderMonth"))


DEFAULT_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def zip_report_as_of(spark: SparkSession, source, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The combined report over lines ordered before ``cutoff``.

    Lines without an order date are left out.  The cutoff filter is pushed
    into the fact scans.
    """
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    before = F.col("order_date") < F.lit(cutoff)
    restricted = tables.with_tables(
        fact_internet_sales=tables["fact_internet_sales"].where(before),
        fact_reseller_sales=tables["fact_reseller_sales"].where(before),
    )
    return summarize(combined_cells(restricted))
