"""Kept tables: safe replacement, one table per input, and jobs that read only their own tables."""

from __future__ import annotations

import os

import pytest

from zipledger.operators.dimensions import PRODUCT_TABLES
from zipledger.plans import breakdowns, lookups, reports, upserts
from zipledger.plans.lines import channel_tables
from zipledger.sources.kept_tables import KeptTable

from .conftest import as_bag, rows_of, sample


def test_upsert_matches_null_keys_and_keeps_the_rest(spark, scratch_dir):
    table = KeptTable(spark, scratch_dir)
    frame = lambda rows: spark.createDataFrame(rows, "a string, b string, n int")
    assert table.read() is None
    table.upsert(frame([("x", None, 1), ("x", "k", 2), (None, None, 3), ("y", "k", 4)]), ["a", "b"])
    table.upsert(frame([("x", None, 10), (None, None, 30), ("z", "k", 5)]), ["a", "b"])
    expected = [("x", None, 10), ("x", "k", 2), (None, None, 30), ("y", "k", 4), ("z", "k", 5)]
    assert as_bag(rows_of(table.read())) == as_bag(expected)


def test_a_batch_that_never_completed_is_ignored(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    KeptTable(spark, scratch_dir).write(rows, 4)
    stopped = KeptTable(spark, scratch_dir)
    stopped.write(rows.where("k = 1"), 5)
    os.remove(os.path.join(scratch_dir, stopped.written[0], "_SUCCESS"))
    assert as_bag(rows_of(KeptTable(spark, scratch_dir).read())) == [(1, "old"), (2, "old")]


def test_a_repeated_batch_starts_from_the_rows_before_it(spark, scratch_dir):
    table = KeptTable(spark, scratch_dir)
    frame = lambda *rows: spark.createDataFrame(rows, "k int, v string")
    table.upsert(frame((1, "a"), (2, "a")), ["k"], 0)
    table.upsert(frame((2, "half of the batch")), ["k"], 1)
    table.upsert(frame((3, "b")), ["k"], 1)
    assert as_bag(rows_of(table.read(1))) == [(1, "a"), (2, "a")]
    assert as_bag(rows_of(table.read())) == [(1, "a"), (2, "a"), (3, "b")]


def test_only_folders_of_the_run_itself_are_removed(spark, scratch_dir):
    rows = spark.createDataFrame([(1,)], "k int")
    KeptTable(spark, scratch_dir).write(rows)
    table = KeptTable(spark, scratch_dir)
    for _ in range(4):
        table.write(rows)
    assert [int(name[:12]) for name in table.complete()] == [0, 3, 4]


def test_each_input_has_its_own_current_lines(spark):
    for name in ("sf0.01", "sf0.001", "sf0.001"):
        stored = upserts.upsert_order_lines(spark, sample(name))
        lines = spark.read.parquet(os.path.join(sample(name), "order_detail.parquet"))
        assert stored.count() == lines.select("sales_order_detail_id").distinct().count()


@pytest.mark.parametrize(
    "job, names",
    [
        (reports.report_internet, channel_tables("internet")),
        (reports.report_reseller, channel_tables("reseller")),
        (lookups.product_hierarchy_table, PRODUCT_TABLES),
        (
            breakdowns.territory_channel_revenue,
            ("fact_internet_sales", "fact_reseller_sales", "dim_sales_territory"),
        ),
    ],
)
def test_jobs_need_only_their_own_tables(spark, scratch_dir, job, names):
    for name in names:
        os.symlink(os.path.join(sample("sf0.001"), f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    assert job(spark, scratch_dir).count() > 0
