"""Randomized warehouses: the reports agree with the SQL statements and keep
their laws whatever the data looks like.

All tables are generated for the test; keys, codes and names are made up.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zipledger.plans import reports
from zipledger.plans.sql import oracle_statements

from .builders import table
from .conftest import duckdb_over, rows_of

POSTAL = st.sampled_from(["02134", "02134-0001", "021349999", "10001", " 1804", "123", "", None])
COUNTRY = st.sampled_from(["US", "US", "US", "us", "CA", None])
ALTERNATE = st.sampled_from(["AC1", "AC2", "AC3", "AC4", None])
AMOUNT = st.one_of(st.none(), st.integers(0, 10_000).map(lambda c: Decimal(c) / 100))
QUANTITY = st.one_of(st.none(), st.integers(1, 20))


@st.composite
def warehouses(draw):
    places = draw(st.lists(st.tuples(POSTAL, COUNTRY), min_size=1, max_size=6))
    geography = [
        {"geography_key": i, "postal_code": p, "country_region_code": c, "state_province_code": "S",
         "city": "C", "english_country_region_name": "N", "sales_territory_key": 1}
        for i, (p, c) in enumerate(places)
    ]
    buyer = st.tuples(ALTERNATE, st.integers(0, len(places)))
    customers = [
        {"customer_key": 100 + i, "customer_alternate_key": a, "geography_key": g}
        for i, (a, g) in enumerate(draw(st.lists(buyer, min_size=1, max_size=6)))
    ]
    resellers = [
        {"reseller_key": 200 + i, "reseller_alternate_key": a, "geography_key": g}
        for i, (a, g) in enumerate(draw(st.lists(buyer, min_size=1, max_size=4)))
    ]
    categories = [{"product_category_key": c, "english_product_category_name": n}
                  for c, n in ((1, "Bikes"), (2, "Apparel"), (3, "Gear"))]
    subcategories = [{"product_subcategory_key": s, "english_product_subcategory_name": f"s{s}",
                      "product_category_key": c} for s, c in ((10, 1), (20, 2), (30, 3), (40, 9))]
    products = [{"product_key": p, "product_alternate_key": f"P{p}", "english_product_name": f"p{p}",
                 "product_subcategory_key": s} for p, s in ((1, 10), (2, 20), (3, 30), (4, 40), (5, None))]
    territories = [{"sales_territory_key": 1, "sales_territory_country": "United States"},
                   {"sales_territory_key": 2, "sales_territory_country": "Canada"}]
    line = st.tuples(st.integers(1, 6), st.integers(0, 7), st.integers(1, 3), QUANTITY, AMOUNT)
    internet = [
        {"sales_order_number": f"SO{i}", "sales_order_line_number": 1, "product_key": p,
         "customer_key": 100 + b, "sales_territory_key": t, "order_quantity": q, "sales_amount": a}
        for i, (p, b, t, q, a) in enumerate(draw(st.lists(line, max_size=25)))
    ]
    reseller = [
        {"sales_order_number": f"SR{i}", "sales_order_line_number": 1, "product_key": p,
         "reseller_key": 200 + b, "sales_territory_key": t, "order_quantity": q, "sales_amount": a}
        for i, (p, b, t, q, a) in enumerate(draw(st.lists(line, max_size=25)))
    ]
    return {
        "fact_internet_sales": internet, "fact_reseller_sales": reseller, "dim_product": products,
        "dim_product_subcategory": subcategories, "dim_product_category": categories,
        "dim_customer": customers, "dim_reseller": resellers, "dim_geography": geography,
        "dim_sales_territory": territories,
    }


def write_tables(spark, rows_by_table) -> str:
    root = tempfile.mkdtemp(prefix="zipledger-random-")
    from zipledger.sources.schemas import ALL_TABLES

    for name in ALL_TABLES:
        df = table(spark, name, rows_by_table.get(name, []))
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=warehouses())
def test_random_warehouses_match_sql_and_keep_the_laws(spark, data):
    root = write_tables(spark, data)
    con = duckdb_over(root)
    got = {}
    for name in ("report_internet", "report_reseller", "report_combined"):
        got[name] = rows_of(getattr(reports, name)(spark, root))
        assert got[name] == [tuple(r) for r in con.sql(oracle_statements()[name]).fetchall()]

    def revenue(rows):
        return sum((r[3] or 0) for r in rows)

    assert revenue(got["report_combined"]) == revenue(got["report_internet"]) + revenue(got["report_reseller"])
    internet = {r[0]: r[1] for r in got["report_internet"]}
    reseller = {r[0]: r[1] for r in got["report_reseller"]}
    for zip_code, buyers, *_ in got["report_combined"]:
        low = max(internet.get(zip_code, 0), reseller.get(zip_code, 0))
        assert low <= buyers <= internet.get(zip_code, 0) + reseller.get(zip_code, 0)

    shuffled = dict(data)
    shuffled["fact_internet_sales"] = list(reversed(data["fact_internet_sales"]))
    shuffled["fact_reseller_sales"] = list(reversed(data["fact_reseller_sales"]))
    assert rows_of(reports.report_combined(spark, write_tables(spark, shuffled))) == got["report_combined"]
