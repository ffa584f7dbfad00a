"""Hard negatives against a full search, and exact products against integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from zipledger.llm import hard_negatives as mining
from zipledger.llm.residue_products import LARGEST_RESULT, ResidueMatrix, moduli_for

SCHEMA = "vec_id long, embedding array<float>, label int, id string, size string"


def vector_rows(count: int, length: int) -> list[tuple]:
    chosen = np.random.default_rng(5)
    centres = chosen.normal(size=(6, length))
    vectors = (centres[chosen.integers(0, 6, count)] + 0.6 * chosen.normal(size=(count, length))).astype(np.float32)
    vectors[30:60] = vectors[0]  # equal scores, decided by the id
    labels = chosen.integers(0, 3, count).tolist()
    rows = [(at, vector.tolist(), label, "x", "y") for at, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [None] * length, [float("nan")] * length, [float("inf")] * length]
    rows += [(1000 + at, vector, 1, "x", "y") for at, vector in enumerate(odd)]
    ones = [1.0] * length
    return rows + [(None, ones, 1, "x", "y"), (2000, ones, None, "x", "y"), (2100, [0.5, 0.5], 1, "x", "y"), (3, ones, 1, "x", "y")]


def expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = [
        (row[0], [math.floor(256 * x) for x in row[1]], row[2])
        for row in rows
        if row[0] is not None and row[2] is not None and row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    result = []
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), found, other_label)
            for found, other, other_label in usable
            if found != anchor and len(other) == len(vector)
        )
        for negated, positive, _ in [row for row in scored if row[2] == label][:5]:
            near = [(f, -s) for s, f, other in scored if other != label and 30 * -negated <= 100 * -s <= 90 * -negated]
            result += [(anchor, positive, at, f, -negated, s) for at, (f, s) in enumerate(near[:10], 1)]
    return sorted(result)


@pytest.mark.parametrize("length, block_numbers", [(16, 3_200_000), (16, 2000), (768, 100_000)])
def test_negatives_equal_a_full_search(spark, monkeypatch, length, block_numbers):
    monkeypatch.setattr(mining, "BLOCK_NUMBERS", block_numbers)
    rows = vector_rows(400, length)
    vectors = mining.integer_vectors(spark.createDataFrame(rows, SCHEMA))
    found = mining.hard_negatives(vectors, vectors.where("id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == expected(rows, 50)


def test_no_rows(spark):
    vectors = mining.integer_vectors(spark.createDataFrame([], SCHEMA))
    assert mining.hard_negatives(vectors, vectors).count() == 0


@pytest.mark.parametrize("largest", [1, 1000, 10**6, 10**8])
def test_products_are_exact(largest):
    chosen = np.random.default_rng(largest)
    left, right = chosen.integers(-largest, largest + 1, (7, 150)), chosen.integers(-largest, largest + 1, (9, 150))
    moduli = moduli_for(150 * largest**2)
    products = ResidueMatrix(left, moduli).times(ResidueMatrix(right, moduli), 2, 9)
    assert np.array_equal(products, left @ right[2:].T)


def test_too_large_products_are_refused():
    with pytest.raises(OverflowError):
        moduli_for(LARGEST_RESULT + 1)
