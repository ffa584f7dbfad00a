"""Data-quality checks and quarantine for the sales tables.

Checks count offending rows per table and check, zero included, so a run
can be compared with the previous one.  Every count is an aggregation; key
look-ups are left joins against the distinct keys of the target table,
which Spark broadcasts while small and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.sizing import SMALL_DIMENSION_ROWS, bounded_frames, broadcast_if
from zipledger.operators.dimensions import BUYER_SOURCES, product_hierarchy, product_sizes
from zipledger.operators.repeat import repeat_rows
from zipledger.plans.lines import FACTS
from zipledger.plans.upserts import current_line_values
from zipledger.sources.schemas import FACT_LINE_KEYS, LINE_VERSION_KEYS, WAREHOUSE_TABLES
from zipledger.sources.storage import cut_lineage, write_table
from zipledger.sources.tables import as_tables

def _count_when(condition) -> F.Column:
    return F.count(F.when(condition, True))


def _flag_keys(df: DataFrame, column: str, target: DataFrame, target_key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is non-null and not among the target's keys."""
    keys = target.select(F.col(target_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    keys = keys.withColumn(f"_found_{flag}", F.lit(True))
    joined = df.join(keys, df[column] == keys["_key"], "left").drop("_key")
    return joined.withColumn(
        flag, F.col(column).isNotNull() & F.col(f"_found_{flag}").isNull()
    ).drop(f"_found_{flag}")


def _as_rows(table_name: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (table_name, check_name, bad_rows) rows."""
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("bad_rows"))
                    for name in checks
                ]
            )
        ).alias("_check"),
    ).select("table_name", "_check.check_name", "_check.bad_rows")


def _duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows minus distinct rows, as a one-row frame with column duplicate_rows.

    Rows that are equal in ``keys`` are copies of each other.
    """
    per_row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows"))


def _shared_keys(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-null key occurs on another row of the same table."""
    per_key = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("shared_alternate_key")
    )


def warehouse_checks(tables) -> DataFrame:
    rows = []
    for channel, (fact_name, buyer_fk) in FACTS.items():
        fact = tables[fact_name]
        buyer_table, buyer_key = {"internet": ("dim_customer", "customer_key"), "reseller": ("dim_reseller", "reseller_key")}[channel]
        flagged = _flag_keys(fact, "product_key", tables["dim_product"], "product_key", "orphan_product")
        flagged = _flag_keys(flagged, buyer_fk, tables[buyer_table], buyer_key, "orphan_buyer")
        flagged = _flag_keys(
            flagged, "sales_territory_key", tables["dim_sales_territory"], "sales_territory_key", "orphan_territory"
        )
        counts = flagged.agg(
            _count_when(F.col("order_quantity").isNull()).alias("null_order_quantity"),
            _count_when(F.col("sales_amount").isNull()).alias("null_sales_amount"),
            _count_when(F.col("orphan_product")).alias("orphan_product"),
            _count_when(F.col("orphan_buyer")).alias("orphan_buyer"),
            _count_when(F.col("orphan_territory")).alias("orphan_territory"),
        )
        rows.append(_as_rows(fact_name, _duplicate_rows(fact, FACT_LINE_KEYS), ["duplicate_rows"]))
        rows.append(
            _as_rows(
                fact_name,
                counts,
                ["null_order_quantity", "null_sales_amount", "orphan_product", "orphan_buyer", "orphan_territory"],
            )
        )
    product = _flag_keys(
        tables["dim_product"], "product_subcategory_key", tables["dim_product_subcategory"],
        "product_subcategory_key", "orphan_subcategory",
    )
    rows.append(
        _as_rows(
            "dim_product",
            product.agg(
                _count_when(F.col("product_subcategory_key").isNull()).alias("null_subcategory"),
                _count_when(F.col("orphan_subcategory")).alias("orphan_subcategory"),
            ),
            ["null_subcategory", "orphan_subcategory"],
        )
    )
    subcategory = _flag_keys(
        tables["dim_product_subcategory"], "product_category_key", tables["dim_product_category"],
        "product_category_key", "orphan_category",
    )
    rows.append(
        _as_rows(
            "dim_product_subcategory",
            subcategory.agg(
                _count_when(F.col("product_category_key").isNull()).alias("null_category"),
                _count_when(F.col("orphan_category")).alias("orphan_category"),
            ),
            ["null_category", "orphan_category"],
        )
    )
    for table, alternate in (("dim_customer", "customer_alternate_key"), ("dim_reseller", "reseller_alternate_key")):
        buyers = _flag_keys(tables[table], "geography_key", tables["dim_geography"], "geography_key", "orphan_geography")
        counts = buyers.agg(
            _count_when(F.col(alternate).isNull()).alias("null_alternate_key"),
            _count_when(F.col("geography_key").isNull()).alias("null_geography"),
            _count_when(F.col("orphan_geography")).alias("orphan_geography"),
        )
        rows.append(_as_rows(table, counts, ["null_alternate_key", "null_geography", "orphan_geography"]))
        rows.append(_as_rows(table, _shared_keys(tables[table], alternate), ["shared_alternate_key"]))
    geography = _flag_keys(
        tables["dim_geography"], "sales_territory_key", tables["dim_sales_territory"],
        "sales_territory_key", "orphan_territory",
    )
    rows.append(
        _as_rows(
            "dim_geography",
            geography.agg(
                _count_when(F.col("postal_code").isNull()).alias("null_postal_code"),
                _count_when(F.col("orphan_territory")).alias("orphan_territory"),
            ),
            ["null_postal_code", "orphan_territory"],
        )
    )
    return reduce(DataFrame.unionByName, rows)


def validate_warehouse(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Check warehouse keys, links and required values; write and return the counts."""
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    return write_table(warehouse_checks(tables), spark, "validate_warehouse", folder)


ORDER_CHECK_TABLES = (
    "order_detail",
    "order_header",
    "postal_address",
    "dim_product",
    "dim_customer",
    "dim_reseller",
    "dim_sales_territory",
)


def order_entry_checks(tables) -> DataFrame:
    detail = tables["order_detail"]
    header = tables["order_header"]
    rows = [_as_rows("order_detail", _duplicate_rows(detail, LINE_VERSION_KEYS), ["duplicate_rows"])]

    # Superseded rows: per line id, every row older than its newest version.
    # Counting per (id, version) first keeps a much-revised line from
    # gathering its rows in one place.
    per_version = detail.where(F.col("sales_order_detail_id").isNotNull()).groupBy(
        "sales_order_detail_id", "modified_date"
    ).agg(F.count(F.lit(1)).alias("_n"))
    per_line = per_version.groupBy("sales_order_detail_id").agg(
        F.sum("_n").alias("_rows"),
        F.max_by("_n", "modified_date").alias("_newest"),
    )
    rows.append(
        _as_rows(
            "order_detail",
            per_line.agg(F.coalesce(F.sum(F.col("_rows") - F.col("_newest")), F.lit(0)).alias("superseded_rows")),
            ["superseded_rows"],
        )
    )
    flagged = _flag_keys(detail, "sales_order_id", header, "sales_order_id", "orphan_order")
    flagged = _flag_keys(flagged, "product_id", tables["dim_product"], "product_key", "orphan_product")
    rows.append(
        _as_rows(
            "order_detail",
            flagged.agg(
                _count_when(F.col("orphan_order")).alias("orphan_order"),
                _count_when(F.col("orphan_product")).alias("orphan_product"),
            ),
            ["orphan_order", "orphan_product"],
        )
    )

    buyers = tables["dim_customer"].select(F.col("customer_key").alias("buyer_id")).unionByName(
        tables["dim_reseller"].select(F.col("reseller_key").alias("buyer_id"))
    )
    totals = current_line_values(detail, "sales_order_id", "line_total").groupBy("sales_order_id").agg(F.sum("line_total").alias("_lines_total"))
    checked = _flag_keys(header, "customer_id", buyers, "buyer_id", "orphan_buyer")
    checked = _flag_keys(checked, "territory_id", tables["dim_sales_territory"], "sales_territory_key", "orphan_territory")
    checked = _flag_keys(checked, "bill_to_address_id", tables["postal_address"], "address_id", "orphan_bill_to")
    checked = _flag_keys(checked, "ship_to_address_id", tables["postal_address"], "address_id", "orphan_ship_to")
    checked = checked.join(totals, "sales_order_id", "left")
    mismatch = F.col("_lines_total").isNull() | ~F.col("_lines_total").eqNullSafe(F.col("sub_total"))
    rows.append(
        _as_rows(
            "order_header",
            checked.agg(
                _count_when(F.col("orphan_buyer")).alias("orphan_buyer"),
                _count_when(F.col("territory_id").isNull()).alias("null_territory"),
                _count_when(F.col("orphan_territory")).alias("orphan_territory"),
                _count_when(F.col("orphan_bill_to")).alias("orphan_bill_to"),
                _count_when(F.col("orphan_ship_to")).alias("orphan_ship_to"),
                _count_when(mismatch).alias("subtotal_mismatch"),
            ),
            ["orphan_buyer", "null_territory", "orphan_territory", "orphan_bill_to", "orphan_ship_to", "subtotal_mismatch"],
        )
    )
    address = tables["postal_address"]
    rows.append(
        _as_rows(
            "postal_address",
            address.agg(
                _count_when(F.col("postal_code").isNull()).alias("null_postal_code"),
                _count_when(F.col("country_region_code").isNull()).alias("null_country"),
            ),
            ["null_postal_code", "null_country"],
        )
    )
    return reduce(DataFrame.unionByName, rows)


def validate_oltp(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Check order-entry keys, versions and totals; write and return the counts."""
    tables = as_tables(spark, source, ORDER_CHECK_TABLES)
    return write_table(order_entry_checks(tables), spark, "validate_oltp", folder)


# ------------------------------------------------------------------ quarantine

QUARANTINE_COLUMNS = [
    "channel",
    "sales_order_number",
    "sales_order_line_number",
    "product_key",
    "buyer_key",
    "reason",
]

QUARANTINE_TABLES = (
    "fact_internet_sales",
    "fact_reseller_sales",
    "dim_product",
    "dim_product_subcategory",
    "dim_product_category",
    "dim_customer",
    "dim_reseller",
    "dim_sales_territory",
)


def missing_buyers(tables, rows: DataFrame, channel: str) -> DataFrame:
    """The buyer keys of ``rows`` that the buyer table lacks, as column ``missing_buyer``.

    Found from the distinct keys alone.  They are few as a rule, and then
    broadcast, so that marking the rows does not shuffle them.
    """
    table, key, _ = BUYER_SOURCES[channel]
    keys = rows.select(F.col(FACTS[channel][1]).alias("missing_buyer")).where("missing_buyer is not null").distinct()
    known = tables[table].select(F.col(key).alias("missing_buyer"))
    missing = cut_lineage(keys.join(known, "missing_buyer", "left_anti"))
    return broadcast_if(missing, bounded_frames({"missing": missing}, SMALL_DIMENSION_ROWS)["missing"])


def first_failing_reason(tables, rows: DataFrame, channel: str, missing: DataFrame) -> DataFrame:
    """Add ``reason``: the first check a (deduplicated) fact row fails, or null.

    Order: null_quantity, null_amount, orphan_product, no_category,
    orphan_buyer, orphan_territory.  ``missing`` comes from :func:`missing_buyers`.
    Complete products are broadcast while proven few: joins make Spark's own
    estimate of their size too large, and it would shuffle all rows instead.
    """
    _, buyer_fk = FACTS[channel]
    complete = product_hierarchy(tables).select(F.col("product_key").alias("_complete_key")).distinct()
    complete = broadcast_if(complete.withColumn("_complete", F.lit(True)), product_sizes(tables)["hierarchy"])
    flagged = _flag_keys(rows, "product_key", tables["dim_product"], "product_key", "_orphan_product")
    flagged = flagged.join(complete, flagged["product_key"] == F.col("_complete_key"), "left").drop("_complete_key")
    flagged = flagged.join(missing, flagged[buyer_fk] == missing["missing_buyer"], "left")
    flagged = _flag_keys(
        flagged, "sales_territory_key", tables["dim_sales_territory"], "sales_territory_key", "_orphan_territory"
    )
    reason = (
        F.when(F.col("order_quantity").isNull(), "null_quantity")
        .when(F.col("sales_amount").isNull(), "null_amount")
        .when(F.col("product_key").isNull() | F.col("_orphan_product"), "orphan_product")
        .when(F.col("_complete").isNull(), "no_category")
        .when(F.col(buyer_fk).isNull() | F.col("missing_buyer").isNotNull(), "orphan_buyer")
        .when(F.col("sales_territory_key").isNull() | F.col("_orphan_territory"), "orphan_territory")
    )
    return flagged.withColumn("reason", reason).drop(
        "_orphan_product", "_complete", "missing_buyer", "_orphan_territory"
    )


def split_fact_lines(tables, channel: str) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of one fact table.

    The checked rows are kept once in the checkpoint folder and read for both.
    Identical rows are counted once with their number of copies (map-side,
    so even a row copied a huge number of times collapses early); the first
    copy is checked, the others are quarantined as 'duplicate' and expanded
    in chunks spread over tasks.  Clean plus quarantined rows equal the
    input rows.
    """
    fact_name, buyer_fk = FACTS[channel]
    fact = tables[fact_name]
    columns = fact.columns
    distinct = fact.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    checked = cut_lineage(first_failing_reason(tables, distinct, channel, missing_buyers(tables, fact, channel)))
    clean = checked.where(F.col("reason").isNull()).select(*columns)
    failed = checked.where(F.col("reason").isNotNull())
    copies = repeat_rows(
        checked.select(*columns, (F.col("_copies") - 1).alias("_later")), "_later"
    ).withColumn("reason", F.lit("duplicate"))

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(channel).alias("channel"),
            "sales_order_number",
            "sales_order_line_number",
            "product_key",
            F.col(buyer_fk).alias("buyer_key"),
            "reason",
        )

    return clean, shape(failed).unionByName(shape(copies))


def quarantine_fact_lines(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Split both fact tables into clean and quarantined rows; write both, return the quarantine."""
    tables = as_tables(spark, source, QUARANTINE_TABLES)
    quarantined = []
    for channel, (fact_name, _) in FACTS.items():
        clean, bad = split_fact_lines(tables, channel)
        write_table(clean, spark, f"clean_{fact_name}", folder)
        quarantined.append(bad)
    return write_table(quarantined[0].unionByName(quarantined[1]), spark, "quarantined_fact_lines", folder)

