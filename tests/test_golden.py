"""Hand-built sales lines that pin down every rule of the ZIP report.

Each line below is one order line, shown already joined; the fixture splits
them into the warehouse tables.  Buyers, products and places are invented
for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from zipledger.plans import breakdowns, reports
from zipledger.plans.lines import CountryRule

from .builders import table_set
from .conftest import rows_of

D = Decimal

# (channel, buyer, postal code, buyer country, territory key, product, qty, revenue)
LINES = [
    ("internet", "A", "US", 1, "p1", 5, D(100)),
    ("internet", "A", "US", 1, "p2", 3, D(10)),
    ("internet", "B", "US", 1, "p3", 3, D(20)),
    ("reseller", "G", "US", 1, "p1", 2, D(70)),
    ("internet", "C", "US", 1, "p1", 2, D(1)),
    ("internet", "C", "US", 1, "p4", 2, D(1)),
    ("internet", "C", "US", 1, "p2", 1, D(0)),
    ("internet", "X", "US", 1, "p1", 9, None),
    ("reseller", "X", "US", 1, "p2", 1, D(8)),
    ("reseller", "N", "US", 1, "p2", 1, D(4)),
    ("internet", "D", "US", 1, "p1", 1, D(999)),
    ("internet", "E", "CA", 1, "p1", 1, D(999)),
    ("internet", "B", "US", 2, "p1", 1, D(999)),
    ("internet", "F", "US", 1, "p5", 1, D(999)),
    ("reseller", "H", "US", 1, "p1", 1, D(5)),
    ("reseller", "H", "US", 1, "p1", 1, D(5)),
]

# Home postal code of each buyer; N is a reseller without a business key.
POSTAL = {
    "A": "02134-0001",
    "B": "02134",
    "C": "10001",
    "X": "30301",
    "N": "30301",
    "D": None,
    "E": "02134",
    "F": "02134",
    "G": "02134",
    "H": "123",
}

PRODUCTS = {"p1": (1, 10), "p2": (2, 20), "p3": (3, 20), "p4": (4, 30), "p5": (5, None)}
SUBCATEGORIES = [(10, 100), (20, 200), (30, 300)]
CATEGORIES = [(100, "Bikes"), (200, "Clothing"), (300, "Accessories")]


def golden_tables(spark):
    buyers = {}
    for channel, buyer, country, *_ in LINES:
        buyers.setdefault((channel, buyer), country)
    geography, customers, resellers = [], [], []
    for number, ((channel, buyer), country) in enumerate(sorted(buyers.items()), start=1):
        geography.append(
            {"geography_key": number, "postal_code": POSTAL[buyer], "country_region_code": country,
             "state_province_code": "ST", "city": "Town", "english_country_region_name": country,
             "sales_territory_key": 1}
        )
        alternate = None if buyer == "N" else buyer
        if channel == "internet":
            customers.append({"customer_key": number, "geography_key": number, "customer_alternate_key": alternate})
        else:
            resellers.append({"reseller_key": number, "geography_key": number, "reseller_alternate_key": alternate})
    key_of = {("internet", c["customer_alternate_key"]): c["customer_key"] for c in customers}
    key_of.update({("reseller", r["reseller_alternate_key"] or "N"): r["reseller_key"] for r in resellers})
    internet, reseller = [], []
    for number, (channel, buyer, _, territory, product, qty, revenue) in enumerate(LINES, start=1):
        row = {
            "sales_order_number": f"SO{number}",
            "sales_order_line_number": 1,
            "product_key": PRODUCTS[product][0],
            "sales_territory_key": territory,
            "order_quantity": qty,
            "sales_amount": revenue,
        }
        if channel == "internet":
            internet.append({**row, "customer_key": key_of[(channel, buyer)]})
        else:
            reseller.append({**row, "reseller_key": key_of[(channel, buyer)]})
    return table_set(
        spark,
        {
            "fact_internet_sales": internet,
            "fact_reseller_sales": reseller,
            "dim_product": [
                {"product_key": key, "product_alternate_key": name, "english_product_name": name,
                 "product_subcategory_key": sub}
                for name, (key, sub) in PRODUCTS.items()
            ],
            "dim_product_subcategory": [
                {"product_subcategory_key": s, "english_product_subcategory_name": f"sub{s}",
                 "product_category_key": c}
                for s, c in SUBCATEGORIES
            ],
            "dim_product_category": [
                {"product_category_key": c, "english_product_category_name": n} for c, n in CATEGORIES
            ],
            "dim_customer": customers,
            "dim_reseller": resellers,
            "dim_geography": geography,
            "dim_sales_territory": [
                {"sales_territory_key": 1, "sales_territory_country": "United States", "country_region_code": "US"},
                {"sales_territory_key": 2, "sales_territory_country": "Canada", "country_region_code": "CA"},
            ],
        },
    )


EXPECTED = {
    "report_internet": [
        ("02134", 2, D("43.3333"), D("130.0000"), "Clothing"),
        ("10001", 1, D("0.6667"), D("2.0000"), "Accessories"),
        ("30301", 1, None, None, "Bikes"),
    ],
    "report_reseller": [
        ("02134", 1, D("70.0000"), D("70.0000"), "Bikes"),
        ("123", 1, D("5.0000"), D("10.0000"), "Bikes"),
        ("30301", 1, D("6.0000"), D("12.0000"), "Clothing"),
    ],
    "report_combined": [
        ("02134", 3, D("50.0000"), D("200.0000"), "Bikes"),
        ("10001", 1, D("0.6667"), D("2.0000"), "Accessories"),
        ("123", 1, D("5.0000"), D("10.0000"), "Bikes"),
        ("30301", 1, D("6.0000"), D("12.0000"), "Bikes"),
    ],
}


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(spark)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_golden_report(spark, golden, name):
    assert rows_of(getattr(reports, name)(spark, golden)) == EXPECTED[name]


def test_null_zip_lines_count_as_their_own_buyer_group(spark, golden):
    buyers = dict(rows_of(breakdowns.zip_distinct_buyers(spark, golden)))
    assert buyers[None] == 1
    assert buyers["02134"] == 3


def test_tied_categories_go_to_the_smallest_name(spark, golden):
    ties = rows_of(breakdowns.zip_category_ties(spark, golden))
    assert ties == [("10001", 2, ["Accessories", "Bikes"], "Accessories")]


def test_a_collation_accepts_dirty_country_codes(spark):
    tables = golden_tables(spark)
    geography = tables["dim_geography"]
    dirty = tables.with_tables(
        dim_geography=geography.withColumn(
            "country_region_code",
            F.when(F.col("country_region_code") == "US", F.lit("us ")).otherwise(F.col("country_region_code")),
        )
    )
    assert rows_of(reports.report_combined(spark, dirty)) == []
    lenient = CountryRule(collation="UTF8_LCASE_RTRIM")
    assert rows_of(reports.report_combined(spark, dirty, lenient)) == EXPECTED["report_combined"]
