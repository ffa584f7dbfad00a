"""Connected components of graphs whose parts are known."""

from __future__ import annotations

import random

from zipledger.operators.components import connected_components


def test_long_chains_settle_in_few_rounds(spark):
    order = list(range(3000))
    random.Random(5).shuffle(order)
    chains = [order[:2000], order[2000:2999], order[2999:]]
    links = [pair for chain in chains for pair in zip(chain, chain[1:])]
    nodes = spark.createDataFrame([(node,) for node in order], "node long")
    found = connected_components(nodes, spark.createDataFrame(links, "src long, dst long"), max_rounds=15)
    assert dict(map(tuple, found.collect())) == {node: min(chain) for chain in chains for node in chain}


def test_no_nodes(spark):
    nothing = spark.createDataFrame([], "node long")
    assert connected_components(nothing, spark.createDataFrame([], "src long, dst long")).count() == 0
