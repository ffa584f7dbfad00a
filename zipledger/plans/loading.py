"""From order entry to published figures: load the facts, repair the places, report.

Every table written here is a :class:`KeptTable`: a run that stops midway
leaves the last complete one in place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipledger.functions.columns import utc_date, zip_prefix
from zipledger.operators.dimensions import US_CODE, US_NAME
from zipledger.operators.ranking import position_within
from zipledger.plans.lines import FACTS
from zipledger.plans.reports import report_combined
from zipledger.plans.upserts import upsert_into_table
from zipledger.sources.kept_tables import KeptTable
from zipledger.sources.schemas import SCHEMAS, WAREHOUSE_TABLES
from zipledger.sources.storage import folder_tag, join_path, table_location
from zipledger.sources.tables import TableSet, as_tables


def target_folder(spark: SparkSession, tables: TableSet, name: str, folder: str | None) -> str:
    """``folder``, or one of the session's own for each folder of tables."""
    if folder is not None:
        return folder
    if tables.root is None:
        raise ValueError("name a folder for the results of tables that come from no folder")
    return table_location(spark, f"{name}-{folder_tag(tables.root)}")


def sales_facts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Warehouse fact rows of both channels from current order lines and their headers.

    A line's number is its position by line id among the order's current
    lines.  A line whose order has no header is left out.
    """
    orders = headers.select(
        "sales_order_id",
        "online_order_flag",
        "customer_id",
        "sales_person_id",
        "territory_id",
        "order_date",
        "due_date",
        "ship_date",
    )
    numbered = position_within(lines, "sales_order_id", "sales_order_detail_id", "line_number")
    return numbered.join(orders, "sales_order_id").select(
        F.when(F.col("online_order_flag"), "internet").otherwise("reseller").alias("channel"),
        F.concat(F.lit("SO"), F.col("sales_order_id").cast("string")).alias("sales_order_number"),
        F.col("line_number").alias("sales_order_line_number"),
        F.col("product_id").alias("product_key"),
        F.col("customer_id").alias("buyer_key"),
        F.col("sales_person_id").alias("employee_key"),
        F.col("special_offer_id").alias("promotion_key"),
        F.col("territory_id").alias("sales_territory_key"),
        F.date_format(utc_date("order_date"), "yyyyMMdd").cast("int").alias("order_date_key"),
        F.col("order_qty").alias("order_quantity"),
        "unit_price",
        F.col("unit_price_discount").cast("double").alias("unit_price_discount_pct"),
        F.col("line_total").alias("sales_amount"),
        "carrier_tracking_number",
        "order_date",
        "due_date",
        "ship_date",
    )


def load_sales_facts(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Load both sales fact tables from order entry; returns their rows.

    The change extract is first merged into the folder's current order lines,
    so deliveries in any split or order end in the same facts.  The facts are
    kept on the executors' disks until both tables are written from them.
    """
    tables = as_tables(spark, source, ("order_detail", "order_header"))
    target = target_folder(spark, tables, "sales_facts", folder)
    lines = upsert_into_table(spark, tables["order_detail"], join_path(target, "current_order_lines"))
    facts = sales_facts(lines, tables["order_header"]).persist(StorageLevel.DISK_ONLY)
    stored = [
        KeptTable(spark, join_path(target, table)).write(facts.where(F.col("channel") == channel))
        for channel, (table, _) in FACTS.items()
    ]
    facts.unpersist()
    return stored[0].unionByName(stored[1])


def repaired_country(code: str, country_name: str | None = None) -> Column:
    """``US`` for its other spellings, or where only the name tells; else the code as stored."""
    stored = F.col(code)
    is_us = F.trim(stored).isin("US", "us", "Us", "uS")
    if country_name is not None:
        is_us = is_us | (stored.isNull() & (F.col(country_name) == US_NAME))
    return F.when(is_us, US_CODE).otherwise(stored)


def repaired_us_zip(code: str) -> Column:
    """Five digits: without ZIP+4 digits, with lost leading zeros; null for anything else."""
    trimmed = F.trim(code)
    return F.when(trimmed.rlike(r"\A([0-9]{5}|[0-9]{9}|[0-9]{5}-[0-9]{4})\z"), F.substring(trimmed, 1, 5)).when(
        trimmed.rlike(r"\A[0-9]{1,4}\z"), F.lpad(trimmed, 5, "0")
    )


def repaired_places(table: DataFrame, country_name: str | None = None) -> DataFrame:
    """``table`` with repaired country and postal codes; other columns as stored."""
    repaired = table.withColumn("country_region_code", repaired_country("country_region_code", country_name))
    us = F.col("country_region_code") == US_CODE
    return repaired.withColumn("postal_code", F.when(us, repaired_us_zip("postal_code")).otherwise(F.col("postal_code")))


# Places, the column that identifies them and the one that names their country.
PLACES = {
    "dim_geography": ("geography_key", "english_country_region_name"),
    "postal_address": ("address_id", None),
}


def repair_postal_codes(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Write both tables of places with repaired codes; returns the codes and what changed.

    Repairing repaired codes changes nothing.
    """
    tables = as_tables(spark, source, PLACES)
    target = target_folder(spark, tables, "repaired_places", folder)
    results = []
    for name, (key, country_name) in PLACES.items():
        stored = KeptTable(spark, join_path(target, name)).write(repaired_places(tables[name], country_name))
        before = tables[name].select(
            key, F.col("country_region_code").alias("old_country"), zip_prefix("postal_code").alias("old_zip")
        )
        same = F.col("country_region_code").eqNullSafe(F.col("old_country")) & zip_prefix("postal_code").eqNullSafe(
            F.col("old_zip")
        )
        results.append(
            stored.join(before, key).select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("row_key"),
                "country_region_code",
                "postal_code",
                (~same).alias("changed"),
            )
        )
    return results[0].unionByName(results[1])


def as_warehouse_fact(facts: DataFrame, channel: str) -> DataFrame:
    """Loaded rows of one channel in the columns of its fact table; those not loaded are null."""
    table, buyer_key = FACTS[channel]
    own = facts.where(F.col("channel") == channel).withColumnRenamed("buyer_key", buyer_key)

    def column(field: T.StructField) -> Column:
        value = F.col(field.name) if field.name in own.columns else F.lit(None)
        return value.cast(field.dataType).alias(field.name)

    return own.select(*map(column, SCHEMAS[table].fields))


def refresh_zip_mart(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Load the facts, repair the places' codes and publish the combined ZIP report on both."""
    dimensions = [name for name in WAREHOUSE_TABLES if not name.startswith("fact_")]
    tables = as_tables(spark, source, ("order_detail", "order_header", *dimensions))
    target = target_folder(spark, tables, "zip_mart", folder)
    facts = load_sales_facts(spark, tables, target)
    places = repaired_places(tables["dim_geography"], PLACES["dim_geography"][1])
    mart = tables.with_tables(
        fact_internet_sales=as_warehouse_fact(facts, "internet"),
        fact_reseller_sales=as_warehouse_fact(facts, "reseller"),
        dim_geography=KeptTable(spark, join_path(target, "dim_geography")).write(places),
    )
    report = report_combined(spark, mart)
    return KeptTable(spark, join_path(target, "zip_report")).write(report).orderBy("ZipCode")
