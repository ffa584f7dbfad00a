"""Table reading: declared schemas are enforced before any job runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from zipledger.plans.reports import report_internet
from zipledger.sources.tables import SchemaMismatch, TableSet, read_table

from .conftest import sample


def test_a_missing_column_fails_loudly(spark, scratch_dir):
    source = sample("sf0.001")
    root = os.path.join(scratch_dir, "tables")
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            df = spark.read.parquet(os.path.join(source, name))
            if name == "dim_customer.parquet":
                df = df.drop("customer_alternate_key")
            df.write.parquet(os.path.join(root, name))
    with pytest.raises(SchemaMismatch, match="customer_alternate_key"):
        report_internet(spark, root)


def test_a_wrong_type_fails_loudly(spark, scratch_dir):
    path = os.path.join(scratch_dir, "dim_geography.parquet")
    df = spark.read.parquet(os.path.join(sample("sf0.001"), "dim_geography.parquet"))
    df.withColumn("geography_key", F.col("geography_key").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="geography_key"):
        read_table(spark, scratch_dir, "dim_geography")


def test_extra_columns_are_ignored_and_order_does_not_matter(spark, scratch_dir):
    df = spark.read.parquet(os.path.join(sample("sf0.001"), "dim_product_category.parquet"))
    reordered = df.select(*reversed(df.columns)).withColumn("note", F.lit("x"))
    reordered.write.parquet(os.path.join(scratch_dir, "dim_product_category.parquet"))
    table = TableSet(spark, scratch_dir)["dim_product_category"]
    assert table.columns == df.columns


def test_inventories_count_every_table(spark):
    from zipledger.plans.lookups import scan_oltp, scan_warehouse

    root = sample("sf0.001")
    for job in (scan_warehouse, scan_oltp):
        for name, rows, columns in job(spark, root).collect():
            assert rows == spark.read.parquet(os.path.join(root, f"{name}.parquet")).count()
            assert columns > 0
