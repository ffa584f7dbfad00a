"""Streaming and incremental jobs: results equal the batch jobs, across restarts.

Each test copies a small sample into a fresh folder, lets the facts arrive
in two parts (earlier orders first, then the rest), runs the job after each
part and compares with the batch answer over the rows present.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from zipledger.plans import quality, reports, upserts
from zipledger.plans.sql import oracle_statements
from zipledger.sources.schemas import ALL_TABLES
from zipledger.streaming import jobs

from .conftest import as_bag, duckdb_over, rows_of, sample

CUTOFF = "2024-01-01"
GROWING = ("fact_internet_sales", "fact_reseller_sales", "order_detail")


def _write(df, path, mode="overwrite"):
    df.write.mode(mode).parquet(path)


@pytest.fixture
def arriving(spark, scratch_dir):
    """A folder whose fact tables receive their rows in two parts."""
    source = sample("sf0.001")
    root = os.path.join(scratch_dir, "tables")
    early = {}
    for name in ALL_TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        target = os.path.join(root, f"{name}.parquet")
        if name in GROWING:
            date = "order_date" if name != "order_detail" else "modified_date"
            first = F.col(date) < F.lit(CUTOFF)
            _write(df.where(first), target)
            early[name] = df.where(~first | F.col(date).isNull())
        else:
            _write(df, target)

    def deliver_rest():
        for name, rest in early.items():
            _write(rest, os.path.join(root, f"{name}.parquet"), mode="append")

    return root, deliver_rest


def test_stream_combined_report_resumes_without_loss_or_double_count(spark, arriving):
    root, deliver_rest = arriving
    assert rows_of(jobs.stream_combined_report(spark, root)) == rows_of(reports.report_combined(spark, root))
    deliver_rest()
    assert rows_of(jobs.stream_combined_report(spark, root)) == rows_of(reports.report_combined(spark, root))


def test_incremental_report_rerun_without_new_rows_changes_nothing(spark, arriving):
    root, deliver_rest = arriving
    deliver_rest()
    first = rows_of(jobs.incremental_combined_report(spark, root))
    again = rows_of(jobs.incremental_combined_report(spark, root))
    assert first == again == rows_of(reports.report_combined(spark, root))


def test_stream_order_upsert_matches_batch_merge(spark, arriving):
    root, deliver_rest = arriving
    jobs.stream_order_upsert(spark, root)
    deliver_rest()
    streamed = rows_of(jobs.stream_order_upsert(spark, root))
    batch = rows_of(upserts.current_order_lines(spark.read.parquet(os.path.join(root, "order_detail.parquet"))))
    assert as_bag(streamed) == as_bag(batch)


def test_stream_daily_revenue_matches_sql(spark, arriving):
    root, deliver_rest = arriving
    jobs.stream_zip_daily_revenue(spark, root)
    deliver_rest()
    streamed = rows_of(jobs.stream_zip_daily_revenue(spark, root))
    expected = duckdb_over(root).sql(oracle_statements()["stream_zip_daily_revenue"]).fetchall()
    assert as_bag(streamed) == as_bag(expected)


def test_stream_quarantine_matches_batch_split(spark, arriving):
    root, deliver_rest = arriving
    jobs.stream_quarantine_lines(spark, root)
    deliver_rest()
    streamed = rows_of(jobs.stream_quarantine_lines(spark, root))
    batch_folder = os.path.join(os.path.dirname(root), "batch")
    batch = rows_of(quality.quarantine_fact_lines(spark, root, batch_folder))
    assert as_bag(streamed) == as_bag(batch)


def test_copies_arriving_in_a_later_batch_are_duplicates(spark, arriving):
    root, deliver_rest = arriving
    deliver_rest()
    jobs.stream_quarantine_lines(spark, root)
    fact = os.path.join(root, "fact_internet_sales.parquet")
    resent = spark.read.parquet(fact).orderBy("sales_order_number", "sales_order_line_number").limit(5)
    _write(resent, fact, mode="append")
    streamed = rows_of(jobs.stream_quarantine_lines(spark, root))
    batch_folder = os.path.join(os.path.dirname(root), "batch")
    batch = rows_of(quality.quarantine_fact_lines(spark, root, batch_folder))
    assert as_bag(streamed) == as_bag(batch)
    assert sum(1 for r in streamed if r[5] == "duplicate") >= 5


def test_stream_state_lives_in_the_configured_folder(spark, arriving):
    from zipledger.streaming.sources import stream_checkpoint

    root, _ = arriving
    location = stream_checkpoint(spark, "stream_combined_report", root)
    assert location.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
