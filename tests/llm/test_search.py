"""Nearest vectors against a full search, and verdicts on web addresses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sample
from zipledger.llm.nearest_vectors import nearest_vectors, usable_vectors
from zipledger.llm.url_filter import (
    UrlRule,
    accuracy_on_unseen_rules,
    judge_urls,
    url_verdicts,
    with_host_and_path,
    with_rule,
)


def vector_rows(count: int) -> list[tuple]:
    chosen = np.random.default_rng(6)
    centres = chosen.normal(size=(12, 16))
    vectors = (centres[chosen.integers(0, 12, count)] + 0.05 * chosen.normal(size=(count, 16))).astype(np.float32)
    vectors[40:60] = vectors[0]  # equal distances, decided by the id
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0], [1.0, 3.0]]
    return rows + [(count + at, vector) for at, vector in enumerate(odd)] + [(None, [1.0] * 16), (7, [1.0] * 16)]


@pytest.mark.parametrize("block_values", [3_200_000, 2400])
def test_nearest_vectors_equal_a_full_search(spark, block_values):
    rows = vector_rows(600)
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    found = nearest_vectors(table, table.where("id % 100 = 0 or id > 600"), 5, block_values).collect()
    candidates = [(at, np.array(v, np.float32).astype(float)) for at, v in rows[:600] + [rows[-1]]]
    for query in range(0, 600, 100):
        distances = sorted(
            (float(np.sqrt(((rows_vector - candidates[query][1]) ** 2).sum())), at)
            for at, rows_vector in candidates
            if at != query
        )[:5]
        own = sorted((row for row in found if row["query_id"] == query), key=lambda row: row["rank"])
        assert [row["vec_id"] for row in own] == [at for _, at in distances]
        assert [row["score"] for row in own] == pytest.approx([distance for distance, _ in distances], rel=1e-12)
    short = {(row["query_id"], row["vec_id"], row["score"]) for row in found if row["query_id"] > 600}
    assert short == {(605, 606, 1.0), (606, 605, 1.0)}


def test_long_vectors_go_in_smaller_blocks(spark):
    vectors = np.random.default_rng(8).normal(size=(500, 768)).astype(np.float32)
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert table.schema["vector"].dataType.simpleString() == "array<float>"
    found = nearest_vectors(table, table.where("id < 5"), 3, 100 * 768).orderBy("query_id", "rank").collect()
    for query in range(5):
        distances = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        nearest = [at for at in np.argsort(distances).tolist() if at != query][:3]
        assert [row["vec_id"] for row in found if row["query_id"] == query] == nearest


def test_no_vectors(spark):
    table = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert nearest_vectors(table, table).count() == 0


ADDRESSES = {
    "https://WWW.Example.NET/en/a?x=1": ("www.example.net", "/en/a", "example.net/en/"),
    "http://other.net/en/": ("other.net", "/en/", "net/"),
    "http://net": ("net", "", None),
    "http://internet/": ("internet", "/", None),
    "ftp://a.example.com/de/#x": ("a.example.com", "/de/", "example.com/de/"),
    "http://example.org/fr/?q=http://x.net/": ("example.org", "/fr/", "org/fr/"),
    "http://example.org?/fr/": ("example.org", "", None),
    "no address": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_hosts_paths_and_longest_rules(spark):
    pages = spark.createDataFrame(list(enumerate(ADDRESSES)), "page_id long, url string")
    rows = with_rule(with_host_and_path(pages)).orderBy("page_id").collect()
    assert [(row["host"], row["path"], row["rule"]) for row in rows] == list(ADDRESSES.values())


def test_unmatched_addresses_are_judged_like_similar_ones(spark):
    judged = url_verdicts(spark, sample("sf0.1"))
    verdicts = {
        (row["rule"], row["verdict"]) for row in judged.select("rule", "verdict").distinct().collect()
    }
    assert {verdict for rule, verdict in verdicts if rule is None} == {"allow", "block"}
    assert {verdict for rule, verdict in verdicts if rule == "net/"} == {"block"}
    assert judged.count() == spark.read.parquet(f"{sample('sf0.1')}/pages.parquet").count()


def test_suffixes_outside_the_training_sample_are_known(spark):
    # Invented suffixes of the same letters, so that only other rules' verdicts on them tell them apart.
    verdicts = {"abcd": "allow", "dcba": "block", "bdac": "block"}
    rules = tuple(UrlRule(f"{site}.{suffix}", "/", verdicts[suffix]) for suffix in verdicts for site in "xyz")
    copies = {"abcd": 700, "dcba": 350, "bdac": 10}
    hosts = [rule.host for rule in rules for _ in range(copies[rule.host[2:]])] + ["b.bdac", "b.abcd"]
    pages = [(at, f"http://{host}/{at % 1000:04}") for at, host in enumerate(hosts)]
    judged = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules, 30)
    found = {row["host"]: row["verdict"] for row in judged.where("rule is null").collect()}
    assert found == {"b.bdac": "block", "b.abcd": "allow"}


def test_one_rule_does_not_decide_for_its_whole_suffix(spark):
    judged = url_verdicts(spark, sample("sf0.1")).where("rule is null")
    suffix = F.substring_index("host", ".", -1)
    kinds = judged.groupBy(suffix.alias("suffix")).agg(F.count_distinct("verdict").alias("verdicts")).collect()
    assert {row["suffix"]: row["verdicts"] for row in kinds} == {"com": 2, "org": 2}


def test_trees_carry_over_to_rules_they_have_not_seen(spark):
    # Invented addresses: what is blocked has long hosts with hyphens under every suffix.
    rules = [UrlRule(f"{site}.{suffix}", "/", "allow") for suffix in ("aa", "bb") for site in ("news", "shop")]
    rules += [UrlRule(f"win-free-{site}.{suffix}", "/", "block") for suffix in ("aa", "bb") for site in ("bets", "cash")]
    pages = [(at, f"http://{rules[at % 8].host}/{at}") for at in range(800)]
    shares = accuracy_on_unseen_rules(spark.createDataFrame(pages, "page_id long, url string"), tuple(rules))
    assert min(shares.values()) > 0.9


def test_addresses_without_both_verdicts(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://b.de/"), (3, None)], "page_id long, url string")
    assert {row["page_id"]: row["verdict"] for row in judge_urls(pages).collect()} == dict.fromkeys((1, 2, 3), "block")
    assert judge_urls(pages.limit(0)).count() == 0
