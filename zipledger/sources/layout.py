"""Store the sales tables bucketed by their large join keys.

The joins that cannot be broadcast at scale are fact to buyer (on the
customer or reseller key) and order line to order header (on the order
id).  Writing both sides of each into the same number of buckets on that
key lets Spark join them without shuffling either side; the small fixed
dimensions are stored plainly and broadcast.

``bucket_tables`` writes managed tables into a catalog database;
``TableSet.from_catalog`` reads them back for any job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from zipledger.sources.schemas import ALL_TABLES
from zipledger.sources.tables import TableSet, as_tables

# Join key each large table is bucketed (and sorted) by.
BUCKET_KEYS = {
    "fact_internet_sales": "customer_key",
    "dim_customer": "customer_key",
    "fact_reseller_sales": "reseller_key",
    "dim_reseller": "reseller_key",
    "order_detail": "sales_order_id",
    "order_header": "sales_order_id",
}


def bucket_tables(
    spark: SparkSession,
    source,
    database: str = "zipledger",
    buckets: int | None = None,
    names=ALL_TABLES,
) -> TableSet:
    """Write the tables of ``source`` into ``database``, large ones bucketed.

    ``buckets`` defaults to the session's shuffle partitions, so bucketed
    joins line up with the partitioning Spark would otherwise shuffle to.
    """
    tables = as_tables(spark, source, names)
    count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in names:
        writer = tables[name].write.mode("overwrite").format("parquet")
        key = BUCKET_KEYS.get(name)
        if key is not None:
            writer = writer.bucketBy(count, key).sortBy(key)
        writer.saveAsTable(f"{database}.{name}")
    return TableSet.from_catalog(spark, database, names)
