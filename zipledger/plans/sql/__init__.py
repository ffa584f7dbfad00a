"""Reference SQL (DuckDB dialect) stating what the jobs return.

The statements read the tables as views under their own names.  Tests run
them with DuckDB and compare the results with the Spark jobs; they are a
second, independent statement of each job's rules, written the plain
relational way (line-grain joins and distinct counts).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Country rules of the reports.
US_WAREHOUSE = "buyer_code = 'US' AND territory_country = 'United States'"
US_ORDER_ENTRY = "territory_code = 'US' AND address_code = 'US'"


def statement(name: str) -> str:
    """A statement without its comment lines."""
    text = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_views(body: str, **views: str) -> str:
    """Prefix ``body`` with common table expressions named after ``views``."""
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in views.items())
    body = body.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _where(sql: str, condition: str) -> str:
    return f"SELECT * FROM (\n{sql}\n) WHERE {condition}"


def warehouse_lines(channel: str, condition: str = US_WAREHOUSE) -> str:
    return _where(statement(f"{channel}_lines"), condition)


def combined_lines(condition: str = US_WAREHOUSE) -> str:
    both = statement("internet_lines") + "\nUNION ALL\n" + statement("reseller_lines")
    return _where(both, condition)


def order_entry_lines(current: bool = False, condition: str = US_ORDER_ENTRY) -> str:
    detail = f"({statement('current_order_lines')})" if current else "order_detail"
    return _where(statement("order_entry_lines").replace("{order_detail}", detail), condition)


def zip_report(lines: str, keys: dict[str, str] | None = None) -> str:
    """The report over ``lines`` grouped by ``keys`` (line column -> output name)."""
    keys = keys or {"zip": "ZipCode"}
    filled = statement("zip_report").format(
        keys=", ".join(keys), outputs=", ".join(f"{key} AS {output}" for key, output in keys.items())
    )
    return with_views(filled, lines=lines)


def report_internet_sql() -> str:
    return zip_report(warehouse_lines("internet"))


def report_reseller_sql() -> str:
    return zip_report(warehouse_lines("reseller"))


def report_combined_sql() -> str:
    return zip_report(combined_lines())


def report_oltp_sql() -> str:
    return zip_report(order_entry_lines())


def compare_reports_sql(left: str, right: str) -> str:
    return with_views(statement("compare_reports"), left_report=left, right_report=right)


def _before(cutoff: str) -> str:
    return _where(combined_lines(), f"epoch_us(order_date) < epoch_us(TIMESTAMPTZ '{cutoff} 00:00:00+00')")


def _variants() -> dict[str, str]:
    every_country = combined_lines("buyer_code = territory_code")
    dated = "SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(order_date))) AS DATE) AS month FROM (" + combined_lines() + ")"
    return {
        "report_oltp_current": zip_report(order_entry_lines(current=True)),
        "report_oltp_by_channel": zip_report(
            order_entry_lines(), {"online": "OnlineOrderFlag", "zip": "ZipCode"}
        ),
        "report_by_country": zip_report(
            f"SELECT *, buyer_code AS country FROM ({every_country})",
            {"country": "CountryRegionCode", "zip": "ZipCode"},
        ),
        "report_zip3": zip_report(
            "SELECT * REPLACE (substring(postal_code, 1, 3) AS zip) FROM (" + combined_lines() + ")"
        ),
        "zip_monthly_report": zip_report(
            _where(dated, "order_date IS NOT NULL"), {"zip": "ZipCode", "month": "OrderMonth"}
        ),
        "zip_report_as_of": zip_report(_before("2025-01-01")),
        "reconcile_reports": compare_reports_sql(report_combined_sql(), report_oltp_sql()),
        "reconcile_channel_reports": compare_reports_sql(report_internet_sql(), report_reseller_sql()),
        "zip_report_change": compare_reports_sql(
            zip_report(_before("2024-01-01")), zip_report(_before("2025-01-01"))
        ),
    }


def over_combined_lines(name: str) -> str:
    return with_views(statement(name), combined_lines=combined_lines())


_OVER_COMBINED_LINES = [
    "zip_distinct_buyers",
    "zip_category_units",
    "zip_category_rank",
    "zip_revenue_totals",
    "channel_revenue_split",
    "buyer_summary",
    "state_zip_rollup",
    "product_ranking",
    "zip_average_order_value",
    "repeat_buyer_rate_by_zip",
    "zip_daily_revenue",
    "sales_by_product_version",
    "zip_category_pivot",
    "cross_channel_buyers",
    "zip_year_over_year",
    "top_product_per_zip",
    "zip_category_ties",
]

_PLAIN = [
    "detail_internet",
    "detail_reseller",
    "detail_oltp",
    "product_hierarchy",
    "buyer_directory",
    "order_bill_to",
    "bill_to_vs_home_zip",
    "current_products",
    "price_check",
    "reconcile_order_lines",
    "country_filter_audit",
    "category_pair_support",
    "order_line_id_collisions",
    "duplicate_fact_rows",
    "order_total_check",
    "late_line_changes",
    "postal_code_audit",
    "account_key_audit",
    "territory_channel_revenue",
    "buyer_order_history",
    "dropped_line_audit",
    "scan_warehouse",
    "scan_oltp",
    "quarantine_fact_lines",
    "validate_warehouse",
    "validate_oltp",
    "load_sales_facts",
    "repair_postal_codes",
    "price_in_force",
    "late_shipment_alerts",
]


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB statement of its result (row order not implied)."""
    found = {
        "report_internet": report_internet_sql(),
        "report_reseller": report_reseller_sql(),
        "report_combined": report_combined_sql(),
        "report_oltp": report_oltp_sql(),
        "upsert_order_lines": statement("current_order_lines"),
    }
    found.update(_variants())
    found.update({name: over_combined_lines(name) for name in _OVER_COMBINED_LINES})
    found["stream_zip_daily_revenue"] = found.pop("zip_daily_revenue")
    found["stream_combined_report"] = found["report_combined"]
    found["incremental_combined_report"] = found["report_combined"]
    found["stream_order_upsert"] = found["upsert_order_lines"]
    found.update({name: statement(name) for name in _PLAIN})
    found["detail_combined"] = (
        "SELECT * EXCLUDE (Uorders) FROM (" + statement("detail_internet") + ")\nUNION ALL\n"
        + statement("detail_reseller")
    )
    found["export_report"] = found["report_combined"]
    found["stream_quarantine_lines"] = found["quarantine_fact_lines"]
    found["all_reports"] = "\nUNION ALL\n".join(
        f"SELECT '{tag}' AS Report, * FROM ({found['report_' + tag]})"
        for tag in ("internet", "reseller", "combined", "oltp")
    )
    found["detail_with_zip_stats"] = with_views(
        statement("detail_with_zip_stats"), combined_lines=combined_lines(), report=report_combined_sql()
    )
    found["top_zips_by_revenue"] = with_views(
        statement("top_zips_by_revenue"), report=report_combined_sql().replace("ORDER BY l.zip", "")
    )
    return found
