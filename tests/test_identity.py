"""Buyer identity clusters against a plain union-find over the same links.

Names, keys and e-mail addresses below are made up for the test.
"""

from __future__ import annotations

from zipledger.operators.components import connected_components, group_edges
from zipledger.plans.identity import buyer_identity_clusters

from .builders import table_set
from .conftest import rows_of, sample


def union_find_clusters(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members: dict = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    return {n: (min(group), len(group)) for group in members.values() for n in group}


def expected_clusters(customers, resellers):
    nodes = [c[0] for c in customers] + [r[0] for r in resellers]
    by_key: dict = {}
    for key, alternate, *_ in customers + resellers:
        if alternate is not None:
            by_key.setdefault(alternate, []).append(key)
    by_mail: dict = {}
    for key, _, mail in customers:
        if mail is not None:
            by_mail.setdefault(mail.strip().lower(), []).append(key)
    links = [(g[0], other) for g in list(by_key.values()) + list(by_mail.values()) for other in g[1:]]
    return union_find_clusters(nodes, links)


def test_clusters_follow_keys_and_mails_transitively(spark):
    customers = [
        (1, "AC1", "a@example.test"),
        (2, "AC2", " A@Example.test "),
        (3, "AC3", "c@example.test"),
        (4, "AC3", None),
        (5, None, None),
        (6, "AC6", "f@example.test"),
        (7, "ac6", "g@example.test"),
        (8, "AC8", "g@example.test"),
    ]
    resellers = [(10, "AC8"), (11, "AC2"), (12, None), (13, "AC13")]
    tables = table_set(
        spark,
        {
            "dim_customer": [
                {"customer_key": k, "customer_alternate_key": a, "email_address": m} for k, a, m in customers
            ],
            "dim_reseller": [{"reseller_key": k, "reseller_alternate_key": a} for k, a in resellers],
        },
    )
    got = {k: (c, s) for k, c, s in rows_of(buyer_identity_clusters(spark, tables))}
    assert got == expected_clusters(customers, [(k, a) for k, a in resellers])
    assert got[11] == (1, 3)
    assert got[10] == (7, 3)


def test_long_chains_settle(spark):
    chain = 200
    members = spark.createDataFrame(
        [(i, f"k{i}") for i in range(chain)] + [(i + 1, f"k{i}") for i in range(chain)],
        "node long, group string",
    )
    nodes = spark.range(chain + 1).withColumnRenamed("id", "node")
    labels = {n: c for n, c in rows_of(connected_components(nodes, group_edges(members)))}
    assert set(labels.values()) == {0}


def test_sample_tables_match_union_find(spark):
    root = sample("sf0.01")
    customer = spark.read.parquet(f"{root}/dim_customer.parquet").select(
        "customer_key", "customer_alternate_key", "email_address"
    )
    reseller = spark.read.parquet(f"{root}/dim_reseller.parquet").select("reseller_key", "reseller_alternate_key")
    expected = expected_clusters([tuple(r) for r in customer.collect()], [tuple(r) for r in reseller.collect()])
    got = {k: (c, s) for k, c, s in rows_of(buyer_identity_clusters(spark, root))}
    assert got == expected
