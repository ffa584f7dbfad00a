"""Physical plans: pushed filters, pruned scans, bounded broadcasts, no slow paths."""

from __future__ import annotations

import os
import re

import pytest

from zipledger.operators import dimensions
from zipledger.plans import approximate, audits, breakdowns, loading, lookups, quality, reconcile, reports, upserts
from zipledger.sources.kept_tables import KeptTable
from zipledger.sources.tables import TableSet

from .conftest import sample


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(spark, df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PLANNED_JOBS = [
    reports.report_internet, reports.report_reseller, reports.report_combined, reports.report_oltp,
    reports.report_oltp_current, reports.report_oltp_by_channel, reports.report_by_country,
    reports.report_zip3, reports.zip_monthly_report, reports.zip_report_as_of,
    breakdowns.zip_distinct_buyers, breakdowns.zip_category_units, breakdowns.zip_category_rank,
    breakdowns.zip_revenue_totals, breakdowns.detail_with_zip_stats, breakdowns.channel_revenue_split,
    breakdowns.cross_channel_buyers, breakdowns.zip_category_ties, breakdowns.top_product_per_zip,
    breakdowns.state_zip_rollup, breakdowns.top_zips_by_revenue, breakdowns.zip_category_pivot,
    breakdowns.sales_by_product_version, breakdowns.product_ranking, breakdowns.buyer_summary,
    breakdowns.territory_channel_revenue, breakdowns.repeat_buyer_rate_by_zip,
    breakdowns.zip_average_order_value, breakdowns.category_pair_support, breakdowns.zip_year_over_year,
    lookups.buyer_directory, lookups.order_bill_to, lookups.bill_to_vs_home_zip, lookups.buyer_order_history,
    reconcile.reconcile_channel_reports, reconcile.zip_report_change, upserts.current_products,
    audits.order_line_id_collisions, audits.country_filter_audit, audits.dropped_line_audit,
    audits.duplicate_fact_rows, audits.late_line_changes, audits.price_check, audits.postal_code_audit,
    audits.account_key_audit, audits.order_total_check, audits.reconcile_order_lines,
    approximate.approx_distinct_buyers_per_zip, approximate.approx_revenue_quantiles_per_zip,
    approximate.approx_top_zips_by_units, approximate.sample_lines_by_zip,
]


@pytest.mark.parametrize("job", PLANNED_JOBS, ids=lambda f: f.__name__)
def test_report_plans_avoid_cartesian_products_and_python(spark, job):
    plan = plan_text(job(spark, sample("sf0.01")))
    for slow in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert slow not in plan


def test_country_filters_reach_the_scans(spark):
    df = reports.report_combined(spark, sample("sf0.01"))
    formatted = formatted_plan(spark, df)
    assert "EqualTo(country_region_code,US)" in formatted
    assert "EqualTo(sales_territory_country,United States)" in formatted


def test_fact_scans_read_only_the_columns_they_use(spark):
    df = reports.report_internet(spark, sample("sf0.01"))
    formatted = formatted_plan(spark, df)
    fact_schemas = [line for line in formatted.splitlines() if "ReadSchema" in line and "customer_key" in line
                    and "order_quantity" in line]
    assert fact_schemas
    for line in fact_schemas:
        assert "tax_amt" not in line and "freight" not in line and "ship_date" not in line


def test_product_hierarchy_is_broadcast(spark):
    plan = plan_text(reports.report_combined(spark, sample("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def exchange_keys(df) -> list[str]:
    """What each hash shuffle of the plan is dealt by."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan_text(df))


def test_lines_are_shuffled_once_when_buyers_are_too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(dimensions, "buyers_are_small", lambda tables, channel: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by = exchange_keys(reports.report_internet(spark, sample("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Lines and buyers meet by buyer key; buyers and places by place.
    assert sum("buyer_key" in key for key in by) == 2
    assert sum("geography_key" in key for key in by) == 2


@pytest.mark.parametrize(
    "job",
    [
        breakdowns.zip_category_units, breakdowns.zip_category_rank, breakdowns.zip_revenue_totals,
        breakdowns.channel_revenue_split, breakdowns.zip_category_ties, breakdowns.zip_category_pivot,
        approximate.approx_top_zips_by_units, approximate.approx_distinct_buyers_per_zip,
    ],
    ids=lambda f: f.__name__,
)
def test_sums_without_buyers_are_not_shuffled_by_buyer(spark, job):
    assert not any("buyer" in key.lower() for key in exchange_keys(job(spark, sample("sf0.01"))))


@pytest.mark.parametrize(
    "job", [breakdowns.zip_distinct_buyers, breakdowns.repeat_buyer_rate_by_zip, breakdowns.zip_average_order_value]
)
def test_buyers_and_orders_are_counted_without_categories(spark, job):
    keys = exchange_keys(job(spark, sample("sf0.01")))
    assert keys and not any("category" in key.lower() or "state" in key.lower() for key in keys)


def test_order_totals_read_only_the_columns_they_use(spark):
    formatted = formatted_plan(spark, audits.order_total_check(spark, sample("sf0.01")))
    schemas = [line for line in formatted.splitlines() if "ReadSchema" in line and "line_total" in line]
    assert schemas and not any("unit_price" in line or "product_id" in line for line in schemas)


@pytest.mark.parametrize("channel, fact", [("internet", "fact_internet_sales"), ("reseller", "fact_reseller_sales")])
def test_checked_fact_rows_are_not_shuffled_to_their_products(spark, channel, fact):
    tables = TableSet(spark, sample("sf0.01"))
    missing = quality.missing_buyers(tables, tables[fact], channel)
    checked = quality.first_failing_reason(tables, tables[fact], channel, missing)
    assert "SortMergeJoin" not in plan_text(checked)


def test_order_lines_are_shuffled_once_to_be_numbered_and_meet_their_headers(spark):
    tables = TableSet(spark, sample("sf0.01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        by = exchange_keys(loading.sales_facts(tables["order_detail"], tables["order_header"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [key.split("#")[0] for key in by] == ["sales_order_id"] * 2  # the lines and the headers


def test_both_fact_tables_are_written_from_facts_computed_once(spark, scratch_dir, monkeypatch):
    written, write = {}, KeptTable.write

    def noted(table, rows, batch=None):
        written[os.path.basename(table.path)] = "InMemoryTableScan" in plan_text(rows)
        return write(table, rows, batch)

    monkeypatch.setattr(KeptTable, "write", noted)
    facts = loading.load_sales_facts(spark, sample("sf0.001"), scratch_dir)
    assert written == {"current_order_lines": False, "fact_internet_sales": True, "fact_reseller_sales": True}
    assert "InMemoryTableScan" not in plan_text(facts)
