"""The four ZIP reports against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from zipledger.plans import reports
from zipledger.plans.sql import (
    report_combined_sql,
    report_internet_sql,
    report_oltp_sql,
    report_reseller_sql,
)

from .conftest import duckdb_over, rows_of, sample

CASES = [
    ("report_internet", report_internet_sql),
    ("report_reseller", report_reseller_sql),
    ("report_combined", report_combined_sql),
    ("report_oltp", report_oltp_sql),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, folder, name, sql):
    root = sample(folder)
    expected = [tuple(r) for r in duckdb_over(root).sql(sql()).fetchall()]
    got = rows_of(getattr(reports, name)(spark, root))
    assert got == expected
    assert len(got) > 0


def test_report_rows_are_sorted_by_zip(spark):
    got = [r[0] for r in rows_of(reports.report_combined(spark, sample("sf0.01")))]
    assert got == sorted(got)


def test_combined_revenue_is_the_sum_of_the_channels(spark):
    root = sample("sf0.01")

    def total(df):
        return sum((r.TotalRevenue or 0) for r in df.collect())

    assert total(reports.report_combined(spark, root)) == total(
        reports.report_internet(spark, root)
    ) + total(reports.report_reseller(spark, root))
