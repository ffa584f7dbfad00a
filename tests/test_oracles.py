"""Jobs against the DuckDB statements of their results, on sf0.01 and the odd tables."""

from __future__ import annotations

import tempfile

import pytest

from zipledger.plans import audits, breakdowns, details, loading, lookups, prices, publish, quality, reconcile, reports, upserts
from zipledger.plans.sql import oracle_statements
from zipledger.sources.tables import TableSet

from .conftest import as_bag, duckdb_over, rows_of, sample

JOBS = {
    "zip_distinct_buyers": breakdowns.zip_distinct_buyers,
    "zip_category_units": breakdowns.zip_category_units,
    "zip_category_rank": breakdowns.zip_category_rank,
    "zip_revenue_totals": breakdowns.zip_revenue_totals,
    "channel_revenue_split": breakdowns.channel_revenue_split,
    "buyer_summary": breakdowns.buyer_summary,
    "state_zip_rollup": breakdowns.state_zip_rollup,
    "product_ranking": breakdowns.product_ranking,
    "zip_average_order_value": breakdowns.zip_average_order_value,
    "repeat_buyer_rate_by_zip": breakdowns.repeat_buyer_rate_by_zip,
    "territory_channel_revenue": breakdowns.territory_channel_revenue,
    "order_line_id_collisions": audits.order_line_id_collisions,
    "duplicate_fact_rows": audits.duplicate_fact_rows,
    "order_total_check": audits.order_total_check,
    "late_line_changes": audits.late_line_changes,
    "postal_code_audit": audits.postal_code_audit,
    "account_key_audit": audits.account_key_audit,
    "buyer_order_history": lookups.buyer_order_history,
    "detail_internet": lambda spark, root: details.internet_detail(TableSet(spark, root)),
    "detail_reseller": lambda spark, root: details.reseller_detail(TableSet(spark, root)),
    "detail_combined": lambda spark, root: details.combined_detail(TableSet(spark, root)),
    "detail_oltp": lambda spark, root: details.oltp_detail(TableSet(spark, root)),
    "product_hierarchy": lookups.product_hierarchy_table,
    "buyer_directory": lookups.buyer_directory,
    "order_bill_to": lookups.order_bill_to,
    "bill_to_vs_home_zip": lookups.bill_to_vs_home_zip,
    "current_products": upserts.current_products,
    "price_check": audits.price_check,
    "price_in_force": prices.price_in_force,
    "reconcile_order_lines": audits.reconcile_order_lines,
    "country_filter_audit": audits.country_filter_audit,
    "category_pair_support": breakdowns.category_pair_support,
    "report_oltp_current": reports.report_oltp_current,
    "report_oltp_by_channel": reports.report_oltp_by_channel,
    "report_by_country": reports.report_by_country,
    "report_zip3": reports.report_zip3,
    "zip_monthly_report": reports.zip_monthly_report,
    "zip_report_as_of": reports.zip_report_as_of,
    "sales_by_product_version": breakdowns.sales_by_product_version,
    "zip_category_pivot": breakdowns.zip_category_pivot,
    "cross_channel_buyers": breakdowns.cross_channel_buyers,
    "top_zips_by_revenue": breakdowns.top_zips_by_revenue,
    "zip_year_over_year": breakdowns.zip_year_over_year,
    "reconcile_channel_reports": reconcile.reconcile_channel_reports,
    "top_product_per_zip": breakdowns.top_product_per_zip,
    "zip_category_ties": breakdowns.zip_category_ties,
    "detail_with_zip_stats": breakdowns.detail_with_zip_stats,
    "dropped_line_audit": audits.dropped_line_audit,
    "scan_warehouse": lookups.scan_warehouse,
    "scan_oltp": lookups.scan_oltp,
    "quarantine_fact_lines": lambda spark, root: quality.quarantine_fact_lines(spark, root, tempfile.mkdtemp()),
    "validate_warehouse": lambda spark, root: quality.validate_warehouse(spark, root, tempfile.mkdtemp()),
    "validate_oltp": lambda spark, root: quality.validate_oltp(spark, root, tempfile.mkdtemp()),
    "export_report": lambda spark, root: publish.export_report(spark, root, tempfile.mkdtemp()),
    "all_reports": lambda spark, root: publish.all_reports(spark, root, tempfile.mkdtemp()),
    "zip_report_change": reconcile.zip_report_change,
    "reconcile_reports": lambda spark, root: reconcile.reconcile_report_frames(
        reports.report_combined(spark, root), reports.report_oltp(spark, root)
    ),
    "load_sales_facts": lambda spark, root: loading.load_sales_facts(spark, root, tempfile.mkdtemp()),
    "repair_postal_codes": lambda spark, root: loading.repair_postal_codes(spark, root, tempfile.mkdtemp()),
    "upsert_order_lines": lambda spark, root: upserts.current_order_lines(
        spark.read.parquet(f"{root}/order_detail.parquet")
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, folder, name):
    root = sample(folder)
    con = duckdb_over(root)
    expected = [tuple(r) for r in con.sql(oracle_statements()[name]).fetchall()]
    got = rows_of(JOBS[name](spark, root))
    assert as_bag(got) == as_bag(expected)
