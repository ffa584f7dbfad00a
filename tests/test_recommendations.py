"""Recommended products: full lists of new products, and how many buyers they reach."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from zipledger.plans.recommendations import (
    DEFAULT_CUTOFF,
    RECOMMENDATION_TABLES,
    buyers_reached,
    companion_lists,
    companions,
    dealt_by,
    known_to_buyers,
    popular_products,
    product_recommendations,
    purchases,
    recommend,
)
from zipledger.sources.tables import as_tables

from .conftest import rows_of, sample


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_hold_new_products_and_reach_buyers(spark, scratch_dir, folder):
    lists = rows_of(product_recommendations(spark, sample(folder), folder=scratch_dir))
    sales = purchases(as_tables(spark, sample(folder), RECOMMENDATION_TABLES)).where(F.col("order_date") < DEFAULT_CUTOFF)
    bought: dict[str, set] = {}
    for buyer, product in sales.select("buyer", "product").distinct().collect():
        bought.setdefault(buyer, set()).add(product)
    candidates = set().union(*bought.values())
    given: dict[str, list] = {}
    for buyer, rank, product in sorted(lists):
        given.setdefault(buyer, []).append((rank, product))
    assert given.keys() == bought.keys()
    for buyer, own in given.items():
        left = candidates - bought[buyer]
        assert [rank for rank, _ in own] == list(range(1, min(10, len(left)) + 1))
        products = {product for _, product in own}
        assert len(products) == len(own) and products <= left
    reach = {row["lists"]: row for row in spark.read.parquet(f"{scratch_dir}/recommendation_reach").collect()}
    assert reach["recommended"]["buyers"] == reach["most bought"]["buyers"] == len(bought)
    assert reach["recommended"]["reached"] >= 0.8 * reach["most bought"]["reached"] > 0


# Purchases made up for the test: a and b go together, everyone has c.
ORDERS = {"1": ("x", "ab"), "2": ("y", "ab"), "3": ("z", "a"), "4": ("x", "c"), "5": ("y", "c"), "6": ("z", "c"), "7": ("w", "cde")}


def made_up_sales(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [(buyer, product, order, day) for order, (buyer, products) in ORDERS.items() for product in products * 2]
    return spark.createDataFrame(rows, "buyer string, product string, sales_order_number string, order_date timestamp")


@pytest.mark.parametrize("dealing", [{}, {"purchases_at_once": 2}, {"purchases_at_once": 2, "most_broadcast": 0}])
def test_companions_lead_and_every_new_product_follows(spark, dealing):
    sales = made_up_sales(spark)
    assert ("a", "b", pytest.approx(2 / 3)) in rows_of(companions(sales))
    lists, most_bought = recommend(sales, 10, **dealing)
    given: dict[str, str] = {}
    for buyer, _, product in sorted(rows_of(lists)):
        given[buyer] = given.get(buyer, "") + product
    assert given == {"x": "de", "y": "de", "z": "bde", "w": "ab"}
    assert sorted(rows_of(most_bought)) == sorted(rows_of(lists))


def test_a_product_that_everyone_has_is_spread_over_tasks(spark):
    # Buyers made up for the test: all have c, every other one also has d.
    bought = spark.range(2000).selectExpr("string(id) AS buyer", "explode(IF(id % 2 = 0, array('c', 'd'), array('c'))) AS product")
    near = spark.createDataFrame([("c", "d", 0.5), ("d", "c", 1.0)], "product string, companion string, chance double")
    lists = companion_lists(bought, known_to_buyers(near, popular_products(bought)), 10, 16, True)
    tasks = rows_of(lists.groupBy(F.spark_partition_id()).count())
    assert sum(rows for _, rows in tasks) == 1000
    assert len(tasks) == 16 and max(rows for _, rows in tasks) < 200


def test_tasks_grow_in_number_not_in_size(spark):
    for rows in (100, 1000):
        dealt = dealt_by(spark.range(rows).selectExpr("id % 500 AS buyer"), "buyer", 50)
        assert dealt.rdd.getNumPartitions() == rows // 50 + 1
        places = dealt.withColumn("task", F.spark_partition_id()).distinct()
        assert places.count() == places.select("buyer").distinct().count()


def test_reach_counts_buyers_once(spark):
    lists = spark.createDataFrame([("x", 1, "d"), ("x", 2, "e"), ("y", 1, "d")], "buyer string, rank int, product_alternate_key string")
    later = spark.createDataFrame([("x", "d"), ("x", "e"), ("y", "e"), ("q", "d")], "buyer string, product string")
    assert rows_of(buyers_reached(lists, later)) == [(2, 1)]
    assert rows_of(buyers_reached(lists, later.limit(0))) == [(2, 0)]


def test_no_sales(spark):
    lists, most_bought = recommend(made_up_sales(spark).limit(0))
    assert rows_of(lists) == rows_of(most_bought) == []
