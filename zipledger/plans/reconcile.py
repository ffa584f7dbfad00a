"""Cross-checks between reports: models, channels and points in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from zipledger.operators.compare import compare_reports
from zipledger.plans.reports import (
    report_combined,
    report_internet,
    report_oltp,
    report_reseller,
    zip_report_as_of,
)
from zipledger.sources.schemas import ALL_TABLES, WAREHOUSE_TABLES
from zipledger.sources.storage import write_table
from zipledger.sources.tables import as_tables


def reconcile_report_frames(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two ZIP reports; see :func:`compare_reports`."""
    return compare_reports(left, right).orderBy("ZipCode")


def reconcile_reports(spark: SparkSession, source, folder: str | None = None) -> DataFrame:
    """Combined warehouse report against the order-entry report, ZIP by ZIP.

    Both reports are computed from their own models; the comparison is
    written as a table and returned.
    """
    tables = as_tables(spark, source, ALL_TABLES)
    comparison = reconcile_report_frames(report_combined(spark, tables), report_oltp(spark, tables))
    return write_table(comparison, spark, "reconcile_reports", folder)


def reconcile_channel_reports(spark: SparkSession, source) -> DataFrame:
    """Internet report against reseller report, ZIP by ZIP."""
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    return reconcile_report_frames(report_internet(spark, tables), report_reseller(spark, tables))


FIRST_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SECOND_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def zip_report_change(
    spark: SparkSession,
    source,
    first: dt.datetime = FIRST_CUTOFF,
    second: dt.datetime = SECOND_CUTOFF,
) -> DataFrame:
    """The combined report as of two cutoffs, compared ZIP by ZIP."""
    if not first < second:
        raise ValueError("the first cutoff must be earlier than the second")
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    return reconcile_report_frames(
        zip_report_as_of(spark, tables, first), zip_report_as_of(spark, tables, second)
    )
