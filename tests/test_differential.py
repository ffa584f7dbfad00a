"""The two models agree on consistent data, and reconciliation finds drift.

Order-entry tables are derived here from the hand-built warehouse lines of
the golden cases, so both models describe the same (made-up) sales.
"""

from __future__ import annotations

from zipledger.plans import reconcile, reports

from .builders import table
from .conftest import rows_of
from .test_golden import golden_tables


def with_order_entry(spark, tables, billed_elsewhere=None):
    """Add order_header, order_detail and postal_address matching the warehouse."""
    billed_elsewhere = billed_elsewhere or {}
    places = [r.asDict() for r in tables["dim_geography"].collect()]
    addresses = [
        {"address_id": p["geography_key"], "postal_code": p["postal_code"],
         "country_region_code": p["country_region_code"], "address_line1": "1 Main St", "city": "Town",
         "state_province_code": "ST"}
        for p in places
    ]
    homes = {r["customer_key"]: r["geography_key"] for r in tables["dim_customer"].collect()}
    homes.update({r["reseller_key"]: r["geography_key"] for r in tables["dim_reseller"].collect()})
    headers, details = [], []
    order = 0
    for channel, fact, buyer in (("internet", "fact_internet_sales", "customer_key"),
                                 ("reseller", "fact_reseller_sales", "reseller_key")):
        for row in tables[fact].collect():
            order += 1
            buyer_key = row[buyer]
            headers.append({
                "sales_order_id": order, "customer_id": buyer_key, "territory_id": row["sales_territory_key"],
                "bill_to_address_id": billed_elsewhere.get(order, homes[buyer_key]),
                "ship_to_address_id": homes[buyer_key], "online_order_flag": channel == "internet",
                "sales_order_number": f"SO{order}",
            })
            details.append({
                "sales_order_id": order, "sales_order_detail_id": order, "product_id": row["product_key"],
                "order_qty": row["order_quantity"], "line_total": row["sales_amount"],
            })
    return tables.with_tables(
        order_header=table(spark, "order_header", headers),
        order_detail=table(spark, "order_detail", details),
        postal_address=table(spark, "postal_address", addresses),
    )


def test_both_models_agree_on_consistent_data(spark):
    tables = with_order_entry(spark, golden_tables(spark))
    assert rows_of(reports.report_oltp(spark, tables)) == rows_of(reports.report_combined(spark, tables))
    statuses = {r.status for r in reconcile.reconcile_report_frames(
        reports.report_combined(spark, tables), reports.report_oltp(spark, tables)).collect()}
    assert statuses == {"match"}


def test_reconciliation_finds_an_order_billed_elsewhere(spark):
    golden = golden_tables(spark)
    consistent = with_order_entry(spark, golden)
    homes = {r["geography_key"]: r["postal_code"] for r in golden["dim_geography"].collect()}
    header = {r["sales_order_id"]: r for r in consistent["order_header"].collect()}
    first = header[1]
    other = next(g for g, code in homes.items()
                 if code not in (None, homes[first["bill_to_address_id"]]) and code[:5] == "10001")
    drifted = with_order_entry(spark, golden, billed_elsewhere={1: other})
    comparison = {r.ZipCode: r for r in reconcile.reconcile_report_frames(
        reports.report_combined(spark, drifted), reports.report_oltp(spark, drifted)).collect()}
    changed = {z for z, r in comparison.items() if r.status != "match"}
    assert changed == {"02134", "10001"}
    assert comparison["02134"].revenue_delta == -comparison["10001"].revenue_delta
