"""Frequent product sets against a count of all subsets."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from zipledger.plans.baskets import frequent_sets, products_bought_together

from .conftest import rows_of, sample


@pytest.mark.parametrize("least_support", [0.05, 0.1, 1.0])
def test_sets_equal_a_count_of_all_subsets(spark, least_support):
    chosen = random.Random(3)
    baskets = [chosen.sample("abcdefgé", chosen.randint(1, 5)) for _ in range(200)]
    counts = Counter(
        subset for basket in baskets for size in range(2, 6) for subset in combinations(sorted(basket), size)
    )
    expected = {(subset, orders) for subset, orders in counts.items() if orders >= 200 * least_support}
    table = spark.createDataFrame([(basket,) for basket in baskets], "products array<string>")
    found = frequent_sets(table, least_support).collect()
    assert {(tuple(row["products"]), row["set_orders"]) for row in found} == expected
    assert all(row["support"] == row["set_orders"] / 200 for row in found)


def test_no_baskets(spark):
    assert frequent_sets(spark.createDataFrame([], "products array<string>")).count() == 0


def test_every_smaller_set_is_found_too(spark):
    found = {tuple(products): orders for products, orders, _ in rows_of(products_bought_together(spark, sample("sf0.01")))}
    assert found
    for products, orders in found.items():
        for subset in combinations(products, len(products) - 1):
            assert len(subset) < 2 or found[subset] >= orders
