"""Buyer records that belong to one party.

Online customers and reseller shops are linked when they carry the same
business key (across both tables) or, for customers, the same e-mail
address after trimming and lower-casing.  Linked records form clusters,
closed transitively, so re-registrations and shared accounts show up as one
party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.operators.components import connected_components, group_edges
from zipledger.sources.tables import as_tables


def buyer_identity_clusters(spark: SparkSession, source) -> DataFrame:
    """One row per buyer record: its cluster (smallest key) and cluster size."""
    tables = as_tables(spark, source, ("dim_customer", "dim_reseller"))
    customers = tables["dim_customer"]
    resellers = tables["dim_reseller"]
    nodes = customers.select(F.col("customer_key").alias("node")).unionByName(
        resellers.select(F.col("reseller_key").alias("node"))
    ).where(F.col("node").isNotNull())
    by_key = customers.select(
        F.col("customer_key").alias("node"), F.col("customer_alternate_key").alias("group")
    ).unionByName(
        resellers.select(F.col("reseller_key").alias("node"), F.col("reseller_alternate_key").alias("group"))
    )
    by_email = customers.select(
        F.col("customer_key").alias("node"),
        F.lower(F.trim(F.col("email_address"))).alias("group"),
    )
    edges = group_edges(by_key).unionByName(group_edges(by_email))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("buyer_key"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )
