"""Current versions out of change histories.

``order_detail`` is a change extract: a line can appear in several versions
(the later ``modified_date`` wins) and a version can be re-sent as an exact
copy.  ``dim_product`` keeps a type-2 history, one row per product version.

The reductions are aggregations, not windows: the newest row per key is the
maximum of a struct that leads with the version date, which Spark computes
with map-side partial aggregation, so even a key holding a large share of
all rows never gathers into one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.sources.schemas import SCHEMAS
from zipledger.sources.kept_tables import KeptTable
from zipledger.sources.storage import cut_lineage, folder_tag, table_location
from zipledger.sources.tables import as_tables

ORDER_DETAIL_COLUMNS = [f.name for f in SCHEMAS["order_detail"].fields]


def newest_per_key(df: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Ties on the version are broken by the remaining columns, so the result
    is deterministic; rows equal in key and version that are exact copies
    collapse to one.  Rows with a null key are dropped.
    """
    others = [c for c in columns if c not in (key, version)]
    newest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_row")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest)
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in [version, *others]])
        .select(*columns)
    )


def current_order_lines(order_detail: DataFrame) -> DataFrame:
    """Newest version of each order line (one row per sales_order_detail_id)."""
    return newest_per_key(order_detail, "sales_order_detail_id", "modified_date", ORDER_DETAIL_COLUMNS)


def current_line_values(order_detail: DataFrame, *values: str) -> DataFrame:
    """``sales_order_detail_id`` and a few columns of each line's newest version.

    Reads only the columns asked for and sums up in hash tables, unlike
    :func:`current_order_lines`.  It relies on lines of equal id and
    ``modified_date`` being copies.
    """
    never = F.lit("0001-01-01 00:00:00").cast("timestamp")
    version = F.coalesce(F.col("modified_date"), never)
    return (
        order_detail.where(F.col("sales_order_detail_id").isNotNull())
        .groupBy("sales_order_detail_id")
        .agg(*[F.max_by(value, version).alias(value) for value in values])
    )


def upsert_into_table(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Merge ``changes`` into the kept current-lines table at ``path``.

    A kept row is replaced only by a later ``modified_date``, so applying the
    same batch again, or the batches in any split or order, gives the same
    table.  Nothing is written when no line is newer than its kept row.
    """
    table = KeptTable(spark, path)
    current, newest = table.read(), current_order_lines(changes)
    if current is None:
        return table.write(newest)
    kept = current.select("sales_order_detail_id", F.col("modified_date").alias("kept_date"))
    later = F.col("kept_date").isNull() | (F.col("modified_date") > F.col("kept_date"))
    newer = cut_lineage(newest.join(kept, "sales_order_detail_id", "left").where(later).select(*newest.columns))
    return current if newer.isEmpty() else table.upsert(newer, ["sales_order_detail_id"])


def upsert_order_lines(spark: SparkSession, source, path: str | None = None) -> DataFrame:
    """Merge the whole order_detail extract into the current-lines table.

    Each input folder has a table of its own unless ``path`` names one.  Lines
    that a later extract no longer holds stay in it; to start afresh, name a
    new ``path``.
    """
    tables = as_tables(spark, source)
    if path is None:
        if tables.root is None:
            raise ValueError("name a path for the current lines of tables that come from no folder")
        path = table_location(spark, f"current_order_lines-{folder_tag(tables.root)}")
    return upsert_into_table(spark, tables["order_detail"], path)


CURRENT_PRODUCT_COLUMNS = [
    "product_key",
    "product_alternate_key",
    "product_subcategory_key",
    "english_product_name",
    "list_price",
    "start_date",
    "status",
]


def current_products(spark: SparkSession, source) -> DataFrame:
    """Current version of each product business key.

    The version with a null end date wins; if there is none or several, the
    latest start date, then the larger product key.
    """
    product = as_tables(spark, source)["dim_product"]
    ranked = F.max(
        F.struct(
            F.col("end_date").isNull().alias("open"),
            F.col("start_date"),
            F.col("product_key"),
            *[F.col(c) for c in CURRENT_PRODUCT_COLUMNS if c not in ("product_key", "start_date", "product_alternate_key")],
        )
    ).alias("_row")
    return (
        product.where(F.col("product_alternate_key").isNotNull())
        .groupBy("product_alternate_key")
        .agg(ranked)
        .select(
            F.col("_row.product_key").alias("product_key"),
            "product_alternate_key",
            F.col("_row.product_subcategory_key").alias("product_subcategory_key"),
            F.col("_row.english_product_name").alias("english_product_name"),
            F.col("_row.list_price").alias("list_price"),
            F.col("_row.start_date").alias("start_date"),
            F.col("_row.status").alias("status"),
        )
    )
