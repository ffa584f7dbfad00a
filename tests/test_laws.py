"""Properties the jobs must keep: nothing lost, nothing counted twice, symmetry."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from zipledger.operators.compare import compare_reports
from zipledger.plans import audits, details, publish, quality, reconcile, reports
from zipledger.sources.export import REPORT_SCHEMA, read_report_csv, write_report_csv
from zipledger.sources.tables import TableSet

from .builders import table, table_set
from .conftest import as_bag, rows_of, sample


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sample(request.param)


def test_dropped_lines_account_for_every_fact_row(spark, root):
    dropped = {}
    for channel, _, _, count in rows_of(audits.dropped_line_audit(spark, root)):
        dropped[channel] = dropped.get(channel, 0) + count
    tables = TableSet(spark, root)
    kept = {
        "internet": details.internet_detail(tables).where(F.col("ZipCode").isNotNull()).count(),
        "reseller": details.reseller_detail(tables).where(F.col("ZipCode").isNotNull()).count(),
    }
    for channel, fact in (("internet", "fact_internet_sales"), ("reseller", "fact_reseller_sales")):
        assert tables[fact].count() - dropped[channel] == kept[channel]


def test_quarantine_and_clean_rows_add_up_to_the_input(spark, root, scratch_dir):
    quarantined = quality.quarantine_fact_lines(spark, root, scratch_dir)
    tables = TableSet(spark, root)
    for channel, fact in (("internet", "fact_internet_sales"), ("reseller", "fact_reseller_sales")):
        clean = spark.read.parquet(os.path.join(scratch_dir, f"clean_{fact}"))
        bad = quarantined.where(F.col("channel") == channel).count()
        assert clean.count() + bad == tables[fact].count()
        assert clean.count() == clean.distinct().count()


@pytest.mark.parametrize("few_products", [True, False])
def test_first_failing_reason_with_null_missing_and_repeated_keys(spark, monkeypatch, few_products):
    monkeypatch.setattr(quality, "product_sizes", lambda _: {"hierarchy": few_products})
    products = [(1, 10), (1, 10), (2, None), (3, 99), (4, 11)]
    tables = table_set(spark, {
        "dim_product": [{"product_key": key, "product_subcategory_key": sub} for key, sub in products],
        "dim_product_subcategory": [
            {"product_subcategory_key": 10, "product_category_key": 5}, {"product_subcategory_key": 11}
        ],
        "dim_product_category": [{"product_category_key": 5}],
        "dim_customer": [{"customer_key": 7}, {"customer_key": 7}],
        "dim_sales_territory": [{"sales_territory_key": 3}],
    })
    expected = {
        (1, 7, 3): None, (None, 7, 3): "orphan_product", (8, None, None): "orphan_product", (2, 7, 3): "no_category",
        (3, 7, 3): "no_category", (4, 8, 3): "no_category", (1, None, 3): "orphan_buyer", (1, 8, None): "orphan_buyer",
        (1, 7, None): "orphan_territory", (1, 7, 4): "orphan_territory",
    }
    names = ("product_key", "customer_key", "sales_territory_key")
    rows = table(spark, "fact_internet_sales", [
        {**dict(zip(names, keys)), "order_quantity": 1, "sales_amount": Decimal(1)} for keys in expected
    ])
    checked = quality.first_failing_reason(tables, rows, "internet", quality.missing_buyers(tables, rows, "internet"))
    assert as_bag(rows_of(checked.select(*names, "reason"))) == as_bag([(*keys, why) for keys, why in expected.items()])


def test_swapping_report_sides_swaps_columns_and_negates_deltas(spark, root):
    left = reports.report_internet(spark, root)
    right = reports.report_reseller(spark, root)
    forward = {r.ZipCode: r for r in compare_reports(left, right).collect()}
    backward = {r.ZipCode: r for r in compare_reports(right, left).collect()}
    assert forward.keys() == backward.keys()
    swap = {"left_only": "right_only", "right_only": "left_only", "match": "match", "mismatch": "mismatch"}
    for zip_code, row in forward.items():
        other = backward[zip_code]
        assert row.left_revenue == other.right_revenue and row.left_category == other.right_category
        assert (row.revenue_delta is None and other.revenue_delta is None) or row.revenue_delta == -other.revenue_delta
        assert (row.buyers_delta is None and other.buyers_delta is None) or row.buyers_delta == -other.buyers_delta
        assert swap[row.status] == other.status


def test_report_compared_with_itself_matches_everywhere(spark, root):
    report = reports.report_combined(spark, root)
    statuses = {r.status for r in compare_reports(report, report).collect()}
    assert statuses == {"match"}


def test_reconcile_reports_covers_both_models(spark, root, scratch_dir):
    result = rows_of(reconcile.reconcile_reports(spark, root, scratch_dir))
    combined = {r[0] for r in rows_of(reports.report_combined(spark, root))}
    oltp = {r[0] for r in rows_of(reports.report_oltp(spark, root))}
    assert {r[0] for r in result} == combined | oltp


def test_export_reads_back_the_report_row_for_row(spark, root, scratch_dir):
    target = os.path.join(scratch_dir, "export")
    exported = rows_of(publish.export_report(spark, root, target))
    assert exported == rows_of(reports.report_combined(spark, root))
    again = rows_of(publish.export_report(spark, root, target))
    assert again == exported


@pytest.mark.parametrize("codes", [["1234\n", " 0\r\n1", 'a"b', "", "x,y", "\r", "00501"], []])
def test_export_survives_any_postal_code(spark, scratch_dir, codes):
    # Postal codes made up for the test.
    rows = [(code, 1, None, None, "Line\nbreak") for code in codes]
    report = spark.createDataFrame(rows, REPORT_SCHEMA).repartition(2)
    write_report_csv(report, scratch_dir)
    assert as_bag(rows_of(read_report_csv(spark, scratch_dir))) == as_bag(rows)
    assert ",".join(REPORT_SCHEMA.names) in [row[0] for row in spark.read.text(scratch_dir).collect()]


def test_all_reports_tags_the_four_reports(spark, root, scratch_dir):
    together = rows_of(publish.all_reports(spark, root, scratch_dir))
    for name, build in publish.REPORTS.items():
        assert as_bag([r[1:] for r in together if r[0] == name]) == as_bag(rows_of(build(spark, root)))
        assert os.path.isdir(os.path.join(scratch_dir, f"report_{name}"))


def _brute_force_warehouse_checks(root):
    def read(name):
        return pd.read_parquet(os.path.join(root, f"{name}.parquet"))

    out = {}
    for fact, key, dim, dim_key in (
        ("fact_internet_sales", "customer_key", "dim_customer", "customer_key"),
        ("fact_reseller_sales", "reseller_key", "dim_reseller", "reseller_key"),
    ):
        df = read(fact)
        out[(fact, "duplicate_rows")] = len(df) - len(df.drop_duplicates())
        out[(fact, "null_order_quantity")] = int(df["order_quantity"].isna().sum())
        products = set(read("dim_product")["product_key"].dropna())
        out[(fact, "orphan_product")] = int((df["product_key"].notna() & ~df["product_key"].isin(products)).sum())
        buyers = set(read(dim)[dim_key].dropna())
        out[(fact, "orphan_buyer")] = int((df[key].notna() & ~df[key].isin(buyers)).sum())
    customers = read("dim_customer")
    keys = customers["customer_alternate_key"].dropna()
    counts = keys.value_counts()
    out[("dim_customer", "shared_alternate_key")] = int(counts[counts > 1].sum())
    out[("dim_geography", "null_postal_code")] = int(read("dim_geography")["postal_code"].isna().sum())
    return out


def test_warehouse_checks_match_a_brute_force_count(spark, root, scratch_dir):
    got = {(t, c): n for t, c, n in rows_of(quality.validate_warehouse(spark, root, scratch_dir))}
    assert len(got) == 26
    for key, expected in _brute_force_warehouse_checks(root).items():
        assert got[key] == expected, key


def test_order_entry_checks_match_a_brute_force_count(spark, root, scratch_dir):
    got = {(t, c): n for t, c, n in rows_of(quality.validate_oltp(spark, root, scratch_dir))}
    assert len(got) == 12
    detail = pd.read_parquet(os.path.join(root, "order_detail.parquet"))
    newest = detail.groupby("sales_order_detail_id")["modified_date"].transform("max")
    assert got[("order_detail", "superseded_rows")] == int((detail["modified_date"] < newest).sum())
    assert got[("order_detail", "duplicate_rows")] == len(detail) - len(detail.drop_duplicates())
    header = pd.read_parquet(os.path.join(root, "order_header.parquet"))
    assert got[("order_header", "null_territory")] == int(header["territory_id"].isna().sum())


def test_repeat_rows_expands_hot_rows_in_chunks(spark):
    from zipledger.operators.repeat import repeat_rows

    df = spark.createDataFrame([("hot", 2500), ("cold", 1), ("none", 0), (None, 3)], "k string, n long")
    counts = {k: c for k, c in repeat_rows(df, "n", chunk=1000).groupBy("k").count().collect()}
    assert counts == {"hot": 2500, "cold": 1, None: 3}


@pytest.mark.parametrize("large_group", [1, 1000, 100_000])
def test_positions_within_a_hot_group_are_one_to_n(spark, large_group):
    from zipledger.operators.ranking import position_within

    rows = [(1, i) for i in range(5000)] + [(2, 7), (2, 3), (None, 1), (None, 5), (3, 10)]
    df = spark.createDataFrame(rows, "g long, k long").repartition(7)
    got = position_within(df, "g", "k", large_group=large_group).collect()
    by_group: dict = {}
    for g, k, p in got:
        by_group.setdefault(g, []).append((k, p))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(1, len(pairs) + 1)), g
    assert len(got) == len(rows)


def test_upserts_in_any_split_or_order_give_the_same_table(spark, scratch_dir):
    from zipledger.plans.upserts import current_order_lines, upsert_into_table

    changes = spark.read.parquet(os.path.join(sample("odd"), "order_detail.parquet"))
    expected = as_bag(rows_of(current_order_lines(changes)))
    parts = changes.randomSplit([1.0, 1.0, 1.0], seed=11)
    for attempt, order in enumerate(([0, 1, 2], [2, 0, 1], [1, 2, 0, 1])):
        path = os.path.join(scratch_dir, f"current_{attempt}")
        for index in order:
            table = upsert_into_table(spark, parts[index], path)
        assert as_bag(rows_of(table)) == expected
    again = upsert_into_table(spark, changes, path)
    assert as_bag(rows_of(again)) == expected
