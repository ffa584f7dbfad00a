"""Audits that explain where report numbers come from and where data is dirty.

Each audit is an aggregation over the tables; the joins they need go to
pre-aggregated facts wherever the answer allows, so fact lines are shuffled
at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zipledger.functions.columns import DELTA_TYPE, TOTAL_TYPE, plain_order_line_id
from zipledger.functions.sizing import broadcast_if
from zipledger.operators.dimensions import (
    US_CODE,
    US_NAME,
    product_sizes,
    territory_is_small,
    product_lookup,
    territory_lookup,
    warehouse_buyers,
)
from zipledger.operators.ranking import position_within
from zipledger.plans.lines import FACTS
from zipledger.plans.upserts import current_line_values
from zipledger.sources.schemas import FACT_LINE_KEYS, WAREHOUSE_TABLES
from zipledger.sources.tables import as_tables

BUYER_TABLES = {"internet": ("dim_customer", "customer_key"), "reseller": ("dim_reseller", "reseller_key")}


def _facts(tables):
    for channel, (fact_name, buyer_fk) in FACTS.items():
        yield channel, tables[fact_name], buyer_fk


def order_line_id_collisions(spark: SparkSession, source) -> DataFrame:
    """Separator-less order-line identifiers produced by two or more (order, line) pairs."""
    tables = as_tables(spark, source, ("fact_internet_sales", "fact_reseller_sales"))
    pairs = None
    for _, fact, _ in _facts(tables):
        part = fact.select("sales_order_number", "sales_order_line_number").where(
            F.col("sales_order_number").isNotNull() & F.col("sales_order_line_number").isNotNull()
        )
        pairs = part if pairs is None else pairs.unionByName(part)
    per_pair = pairs.groupBy("sales_order_number", "sales_order_line_number").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_id = per_pair.groupBy(
        plain_order_line_id("sales_order_number", "sales_order_line_number").alias("line_id")
    ).agg(F.count(F.lit(1)).alias("pairs"), F.sum("rows").alias("fact_rows"))
    return per_id.where(F.col("pairs") >= 2)


def country_filter_audit(spark: SparkSession, source) -> DataFrame:
    """Lines passing every join but exactly one of the two country tests."""
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    territory = territory_lookup(tables, None).select("sales_territory_key", "SalesTerritoryCountry")
    parts = []
    for channel, fact, buyer_fk in _facts(tables):
        per_key = (
            fact.select("product_key", F.col(buyer_fk).alias("buyer_key"), "sales_territory_key", "sales_amount")
            .join(territory, "sales_territory_key")
            .join(product_lookup(tables).select("product_key"), "product_key")
            .groupBy("buyer_key", "SalesTerritoryCountry")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("revenue"))
        )
        buyers = warehouse_buyers(tables, channel, country_code=None).select(
            "buyer_key", "buyer_country_code"
        )
        joined = per_key.join(buyers, "buyer_key")
        buyer_fails = ~F.coalesce(F.col("buyer_country_code") == F.lit(US_CODE), F.lit(False))
        territory_fails = ~F.coalesce(F.col("SalesTerritoryCountry") == F.lit(US_NAME), F.lit(False))
        failed = (
            F.when(buyer_fails & ~territory_fails, "buyer_country")
            .when(territory_fails & ~buyer_fails, "territory_country")
        )
        parts.append(
            joined.select(F.lit(channel).alias("channel"), failed.alias("failed_test"), "lines", "revenue")
            .where(F.col("failed_test").isNotNull())
        )
    return (
        parts[0].unionByName(parts[1])
        .groupBy("channel", "failed_test")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"))
    )


DROP_STAGES = [
    "product",
    "subcategory",
    "category",
    "buyer",
    "geography",
    "territory",
    "buyer_country",
    "territory_country",
    "zip",
]


def dropped_line_audit(spark: SparkSession, source) -> DataFrame:
    """Fact rows lost at each join and filter of the combined report, per channel.

    Lines meet the small product and territory lookups as they are read and
    are then counted per buyer and outcome; only those counts are shuffled to
    meet the buyers.  Each row is charged to the first step it fails.
    """
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    sizes = {**product_sizes(tables), "territory": territory_is_small(tables)}
    products = broadcast_if(
        tables["dim_product"].select("product_key", "product_subcategory_key").withColumn("_p", F.lit(True)),
        sizes["hierarchy"],
    )
    subcategories = broadcast_if(
        tables["dim_product_subcategory"]
        .select("product_subcategory_key", "product_category_key")
        .withColumn("_s", F.lit(True)),
        sizes["subcategory"],
    )
    categories = broadcast_if(
        tables["dim_product_category"].select("product_category_key").withColumn("_c", F.lit(True)),
        sizes["category"],
    )
    territories = territory_lookup(tables, None).select(
        "sales_territory_key", "SalesTerritoryCountry"
    ).withColumn("_t", F.lit(True))
    in_country = F.coalesce(F.col("SalesTerritoryCountry") == F.lit(US_NAME), F.lit(False))
    parts = []
    for channel, fact, buyer_fk in _facts(tables):
        table, key = BUYER_TABLES[channel]
        buyers = tables[table].select(F.col(key).alias("buyer_key"), "geography_key").withColumn("_b", F.lit(True))
        geography = tables["dim_geography"].select(
            "geography_key",
            F.col("country_region_code").alias("geo_country"),
            F.col("postal_code").isNotNull().alias("_has_zip"),
        ).withColumn("_g", F.lit(True))
        outcomes = (
            fact.join(products, "product_key", "left")
            .join(subcategories, "product_subcategory_key", "left")
            .join(categories, "product_category_key", "left")
            .join(territories, "sales_territory_key", "left")
            .groupBy(F.col(buyer_fk).alias("buyer_key"), "_p", "_s", "_c", "_t", in_country.alias("_in_country"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        looked_up = outcomes.join(buyers, "buyer_key", "left").join(geography, "geography_key", "left")
        checks = [
            F.col("_p").isNull(),
            F.col("_s").isNull(),
            F.col("_c").isNull(),
            F.col("_b").isNull(),
            F.col("_g").isNull(),
            F.col("_t").isNull(),
            ~F.coalesce(F.col("geo_country") == F.lit(US_CODE), F.lit(False)),
            ~F.col("_in_country"),
            ~F.col("_has_zip"),
        ]
        stage = F.lit(None).cast("int")
        for number in range(len(checks), 0, -1):
            stage = F.when(checks[number - 1], F.lit(number)).otherwise(stage)
        per_stage = looked_up.groupBy(stage.alias("stage_no")).agg(F.sum("rows").alias("dropped"))
        stages = spark.createDataFrame(
            [(channel, name, number) for number, name in enumerate(DROP_STAGES, start=1)],
            "channel string, stage string, stage_no int",
        )
        parts.append(
            stages.join(per_stage, "stage_no", "left").select(
                "channel",
                "stage",
                "stage_no",
                F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
            )
        )
    return parts[0].unionByName(parts[1])


def duplicate_fact_rows(spark: SparkSession, source) -> DataFrame:
    """Fact rows loaded more than once, with their number of copies.

    Rows with equal order and line numbers are copies, so only those are read.
    """
    tables = as_tables(spark, source, ("fact_internet_sales", "fact_reseller_sales"))
    parts = []
    for channel, fact, _ in _facts(tables):
        copies = fact.groupBy(*FACT_LINE_KEYS).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(
            copies.where(F.col("copies") >= 2).select(
                F.lit(channel).alias("channel"), *FACT_LINE_KEYS, "copies"
            )
        )
    return parts[0].unionByName(parts[1])


def late_line_changes(spark: SparkSession, source, days: int = 30) -> DataFrame:
    """Order lines changed more than ``days`` days after their order date."""
    tables = as_tables(spark, source, ("order_detail", "order_header"))
    lines = tables["order_detail"].select("sales_order_detail_id", "sales_order_id", "modified_date").distinct()
    header = tables["order_header"].select("sales_order_id", "order_date")
    lag = F.unix_micros("modified_date") - F.unix_micros("order_date")
    return (
        lines.join(header, "sales_order_id")
        .where(lag > F.lit(days * 86_400 * 1_000_000))
        .select(
            "sales_order_detail_id",
            "sales_order_id",
            "order_date",
            "modified_date",
            F.floor(lag / F.lit(86_400 * 1_000_000)).cast("int").alias("days_late"),
        )
    )


def price_check(spark: SparkSession, source, tolerance: float = 0.01) -> DataFrame:
    """Fact lines whose amount disagrees with quantity x price x (1 - discount)."""
    tables = as_tables(spark, source, ("fact_internet_sales", "fact_reseller_sales"))
    parts = []
    for channel, fact, _ in _facts(tables):
        rows = fact.distinct().where(
            F.col("order_quantity").isNotNull()
            & F.col("unit_price").isNotNull()
            & F.col("unit_price_discount_pct").isNotNull()
            & F.col("sales_amount").isNotNull()
        )
        expected = (
            F.col("order_quantity").cast("double")
            * F.col("unit_price").cast("double")
            * (F.lit(1.0) - F.col("unit_price_discount_pct"))
        )
        parts.append(
            rows.select(
                F.lit(channel).alias("channel"),
                "sales_order_number",
                "sales_order_line_number",
                expected.alias("expected"),
                "sales_amount",
            ).where(F.abs(F.col("sales_amount").cast("double") - F.col("expected")) > F.lit(tolerance))
        )
    return parts[0].unionByName(parts[1])


def postal_code_pattern(column: str) -> F.Column:
    """Format class of a postal code; the first that applies wins."""
    code = F.col(column)
    return (
        F.when(code.isNull(), "null")
        .when(code == "", "empty")
        .when(code.rlike(r"^\s|\s$"), "padded")
        .when(code.rlike(r"^[0-9]{5}$"), "zip5")
        .when(code.rlike(r"^[0-9]{5}-[0-9]{4}$"), "zip9_dash")
        .when(code.rlike(r"^[0-9]{9}$"), "zip9")
        .when(code.rlike(r"^[0-9]{1,4}$"), "short")
        .otherwise("other")
    )


def postal_code_audit(spark: SparkSession, source) -> DataFrame:
    """Postal code formats per table and country code."""
    tables = as_tables(spark, source, ("dim_geography", "postal_address"))
    parts = [
        tables[name].select(
            F.lit(name).alias("table_name"),
            "country_region_code",
            postal_code_pattern("postal_code").alias("pattern"),
        )
        for name in ("dim_geography", "postal_address")
    ]
    return (
        parts[0].unionByName(parts[1])
        .groupBy("table_name", "country_region_code", "pattern")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


ACCOUNT_FORMAT = r"^AC[0-9]{12}\z"


def account_key_audit(spark: SparkSession, source) -> DataFrame:
    """Buyer business keys that are missing, malformed or shared."""
    tables = as_tables(spark, source, ("dim_customer", "dim_reseller"))
    keys = tables["dim_customer"].select(
        F.lit("dim_customer").alias("table_name"), F.col("customer_alternate_key").alias("alternate_key")
    ).unionByName(
        tables["dim_reseller"].select(
            F.lit("dim_reseller").alias("table_name"), F.col("reseller_alternate_key").alias("alternate_key")
        )
    )
    per_table = keys.groupBy("table_name", "alternate_key").agg(F.count(F.lit(1)).alias("rows"))
    across = F.sum("rows").over(Window.partitionBy("alternate_key"))
    problem = (
        F.when(F.col("alternate_key").isNull(), "null")
        .when(~F.col("alternate_key").rlike(ACCOUNT_FORMAT), "bad_format")
        .when(F.col("total_rows") > 1, "shared")
    )
    return (
        per_table.withColumn("total_rows", across)
        .select("table_name", "alternate_key", problem.alias("problem"), "rows")
        .where(F.col("problem").isNotNull())
    )


def order_total_check(spark: SparkSession, source) -> DataFrame:
    """Orders whose subtotal disagrees with the sum of their current lines."""
    tables = as_tables(spark, source, ("order_header", "order_detail"))
    lines = current_line_values(tables["order_detail"], "sales_order_id", "line_total")
    totals = lines.groupBy("sales_order_id").agg(
        F.sum("line_total").alias("lines_total")
    )
    return (
        tables["order_header"]
        .select("sales_order_id", "sub_total")
        .join(totals, "sales_order_id", "left")
        .where(F.col("lines_total").isNull() | (F.col("lines_total") != F.col("sub_total")))
        .select(
            "sales_order_id",
            "sub_total",
            F.col("lines_total").cast(TOTAL_TYPE).alias("lines_total"),
            (F.col("sub_total") - F.col("lines_total")).cast(DELTA_TYPE).alias("difference"),
        )
    )


def reconcile_order_lines(spark: SparkSession, source) -> DataFrame:
    """Warehouse fact lines matched one by one to current order-entry lines."""
    tables = as_tables(spark, source, ("fact_internet_sales", "fact_reseller_sales", "order_detail"))
    warehouse = None
    for _, fact, _ in _facts(tables):
        part = fact.select(
            "sales_order_number",
            F.col("sales_order_line_number").alias("line_number"),
            F.col("order_quantity").alias("dw_quantity"),
            F.col("sales_amount").alias("dw_amount"),
            F.col("product_key").alias("dw_product"),
        ).distinct()
        warehouse = part if warehouse is None else warehouse.unionByName(part)
    current = position_within(
        current_line_values(
            tables["order_detail"], "sales_order_id", "order_qty", "line_total", "product_id"
        ).where(F.col("sales_order_id").isNotNull()),
        "sales_order_id",
        "sales_order_detail_id",
        "line_number",
    )
    order_side = current.select(
        F.concat(F.lit("SO"), F.col("sales_order_id").cast("string")).alias("sales_order_number"),
        "line_number",
        F.col("order_qty").alias("oltp_quantity"),
        F.col("line_total").alias("oltp_amount"),
        F.col("product_id").alias("oltp_product"),
    )
    joined = warehouse.withColumn("_dw", F.lit(True)).join(
        order_side.withColumn("_oltp", F.lit(True)), ["sales_order_number", "line_number"], "full"
    )
    equal = (
        F.col("dw_quantity").eqNullSafe(F.col("oltp_quantity"))
        & F.col("dw_amount").eqNullSafe(F.col("oltp_amount"))
        & F.col("dw_product").eqNullSafe(F.col("oltp_product"))
    )
    status = (
        F.when(F.col("_oltp").isNull(), "dw_only")
        .when(F.col("_dw").isNull(), "oltp_only")
        .when(equal, "equal")
        .otherwise("differ")
    )
    return joined.select(
        "sales_order_number",
        "line_number",
        "dw_quantity",
        "dw_amount",
        "dw_product",
        "oltp_quantity",
        "oltp_amount",
        "oltp_product",
        status.alias("status"),
    )

