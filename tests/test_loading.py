"""Loading facts from order entry, repairing places and the report on both."""

from __future__ import annotations

import os

import pytest

from zipledger.plans import loading
from zipledger.plans.sql import oracle_statements, report_combined_sql
from zipledger.sources.kept_tables import KeptTable
from zipledger.sources.tables import TableSet

from .builders import table_set
from .conftest import as_bag, duckdb_over, rows_of, sample


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_matches_the_report_over_loaded_facts_and_repaired_places(spark, scratch_dir, folder):
    root = sample(folder)
    con = duckdb_over(root)
    con.execute(f"CREATE TABLE facts AS {oracle_statements()['load_sales_facts']}")
    con.execute(f"CREATE TABLE places AS {oracle_statements()['repair_postal_codes']}")
    con.execute(
        "CREATE TABLE repaired AS SELECT g.* REPLACE (p.country_region_code AS country_region_code, p.postal_code AS"
        " postal_code) FROM dim_geography g JOIN places p ON p.table_name = 'dim_geography' AND p.row_key = geography_key"
    )
    con.execute("CREATE OR REPLACE VIEW dim_geography AS FROM repaired")
    for channel, key in (("internet", "customer_key"), ("reseller", "reseller_key")):
        con.execute(
            f"CREATE OR REPLACE VIEW fact_{channel}_sales AS"
            f" SELECT *, buyer_key AS {key} FROM facts WHERE channel = '{channel}'"
        )
    expected = con.sql(report_combined_sql()).fetchall()
    report = rows_of(loading.refresh_zip_mart(spark, root, scratch_dir))
    assert as_bag(report) == as_bag(expected)
    assert [row[0] for row in report] == sorted(row[0] for row in report)


def test_facts_do_not_depend_on_how_the_extract_arrives(spark, scratch_dir):
    tables = TableSet(spark, sample("odd"))
    whole = as_bag(rows_of(loading.load_sales_facts(spark, tables, os.path.join(scratch_dir, "whole"))))
    parts = tables["order_detail"].randomSplit([1.0, 1.0], seed=3)
    for name, order in (("forth", (0, 1)), ("back", (1, 0, 1))):
        for at in order:
            delivered = tables.with_tables(order_detail=parts[at])
            facts = loading.load_sales_facts(spark, delivered, os.path.join(scratch_dir, name))
        assert as_bag(rows_of(facts)) == whole


def test_repairing_twice_equals_repairing_once(spark, scratch_dir):
    tables = TableSet(spark, sample("odd"))
    once = rows_of(loading.repair_postal_codes(spark, tables, scratch_dir))
    stored = {name: KeptTable(spark, os.path.join(scratch_dir, name)).read() for name in loading.PLACES}
    again = rows_of(loading.repair_postal_codes(spark, tables.with_tables(**stored), os.path.join(scratch_dir, "again")))
    assert as_bag([row[:4] for row in once]) == as_bag([row[:4] for row in again])
    assert any(row[4] for row in once) and not any(row[4] for row in again)


def test_spellings_of_codes(spark, scratch_dir):
    # Spellings made up for the test, with the codes that they stand for.
    spellings = {
        ("US", "02134"): ("US", "02134"), (" us ", " 02134-0001 "): ("US", "02134"), ("uS", "021340001"): ("US", "02134"),
        ("Us", "501"): ("US", "00501"), ("US", "02134\n"): ("US", None), ("US", "02134-"): ("US", None),
        ("US", ""): ("US", None), ("US", "٠٢١٣٤"): ("US", None), ("USA", " 1"): ("USA", " 1"), ("CA", "K1A 0B1"): ("CA", "K1A 0B1"),
        (None, "123"): (None, "123"),
    }
    rows = [{"address_id": at, "country_region_code": c, "postal_code": p} for at, (c, p) in enumerate(spellings)]
    found = loading.repair_postal_codes(spark, table_set(spark, {"postal_address": rows}), scratch_dir)
    assert [tuple(row) for row in found.orderBy("row_key").select("country_region_code", "postal_code").collect()] == list(
        spellings.values()
    )


def test_a_failed_run_leaves_the_published_report(spark, scratch_dir, monkeypatch):
    report = rows_of(loading.refresh_zip_mart(spark, sample("sf0.001"), scratch_dir))
    monkeypatch.setattr(loading, "report_combined", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loading.refresh_zip_mart(spark, sample("sf0.001"), scratch_dir)
    kept = KeptTable(spark, os.path.join(scratch_dir, "zip_report")).read()
    assert as_bag(rows_of(kept)) == as_bag(report)
