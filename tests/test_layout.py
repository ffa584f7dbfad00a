"""Bucketed storage: same answers, and the large joins stop shuffling."""

from __future__ import annotations

import pytest

from zipledger.plans import reports
from zipledger.sources.layout import bucket_tables

from .conftest import rows_of, sample


def exchanges(spark, df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture(scope="module")
def bucketed(spark):
    return bucket_tables(spark, sample("sf0.01"), database="zipledger_bucketed_test", buckets=8)


@pytest.mark.parametrize("name", ["report_internet", "report_combined", "report_oltp"])
def test_bucketed_tables_give_the_same_reports(spark, bucketed, name):
    job = getattr(reports, name)
    assert rows_of(job(spark, bucketed)) == rows_of(job(spark, sample("sf0.01")))


def test_bucketed_joins_need_fewer_shuffles(spark, bucketed):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        plain = exchanges(spark, reports.report_oltp(spark, sample("sf0.01")))
        laid_out = exchanges(spark, reports.report_oltp(spark, bucketed))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert laid_out < plain
