"""Sketch-based and sampled answers checked against exact brute-force ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zipledger.plans import approximate, breakdowns
from zipledger.plans.details import combined_detail
from zipledger.sources.tables import TableSet

from .conftest import rows_of, sample


@pytest.fixture(scope="module")
def root():
    return sample("sf0.01")


def test_distinct_buyer_estimates_are_within_bounds(spark, root):
    exact = {z: n for z, n in rows_of(breakdowns.zip_distinct_buyers(spark, root)) if z is not None}
    estimates = dict(rows_of(approximate.approx_distinct_buyers_per_zip(spark, root)))
    assert set(estimates) == set(exact)
    for zip_code, count in exact.items():
        assert abs(estimates[zip_code] - count) <= max(5, 0.10 * count)
    close = sum(abs(estimates[z] - n) <= max(2, 0.05 * n) for z, n in exact.items())
    assert close >= 0.99 * len(exact)


def test_revenue_quantiles_are_amounts_of_the_right_rank(spark, root):
    lines = combined_detail(TableSet(spark, root)).where(
        F.col("ZipCode").isNotNull() & F.col("Revenue").isNotNull()
    )
    amounts: dict[str, list] = {}
    for zip_code, revenue in lines.select("ZipCode", "Revenue").collect():
        amounts.setdefault(zip_code, []).append(revenue)
    result = rows_of(approximate.approx_revenue_quantiles_per_zip(spark, root))
    assert {r[0] for r in result} == set(amounts)
    for zip_code, *values in result:
        ordered = sorted(amounts[zip_code])
        n = len(ordered)
        for q, value in zip((0.5, 0.9, 0.99), values):
            positions = [i + 1 for i, v in enumerate(ordered) if v == value]
            nearest = ordered[max(0, math.ceil(q * n) - 1)]
            assert positions, f"{value} is not an amount of {zip_code}"
            assert value == nearest or any(abs(p / n - q) <= 0.01 for p in positions)


def test_top_zips_hold_every_heavy_hitter_and_no_light_one(spark, root):
    units = {}
    for zip_code, _, total in rows_of(breakdowns.zip_category_units(spark, root)):
        units[zip_code] = units.get(zip_code, 0) + (total or 0)
    grand = sum(units.values())
    found = dict(rows_of(approximate.approx_top_zips_by_units(spark, root)))
    for zip_code, count in units.items():
        if count >= 0.01 * grand:
            assert zip_code in found
        if count < 0.005 * grand:
            assert zip_code not in found
    for zip_code, estimate in found.items():
        assert abs(estimate - units[zip_code]) <= 0.001 * grand


def test_sample_is_repeatable_keeps_small_zips_whole_and_is_a_sub_bag(spark, root):
    first = rows_of(approximate.sample_lines_by_zip(spark, root, fraction=0.2, seed=3))
    again = rows_of(approximate.sample_lines_by_zip(spark, root, fraction=0.2, seed=3))
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    population = rows_of(combined_detail(TableSet(spark, root)).where(F.col("ZipCode").isNotNull()))
    counts: dict = {}
    for row in population:
        counts[row] = counts.get(row, 0) + 1
    per_zip: dict = {}
    for row in population:
        per_zip[row[7]] = per_zip.get(row[7], 0) + 1
    kept: dict = {}
    for row in first:
        kept[row] = kept.get(row, 0) + 1
        assert kept[row] <= counts[row]
    kept_per_zip: dict = {}
    for row in first:
        kept_per_zip[row[7]] = kept_per_zip.get(row[7], 0) + 1
    for zip_code, n in per_zip.items():
        if n < 100:
            assert kept_per_zip.get(zip_code, 0) == n
    other = rows_of(approximate.sample_lines_by_zip(spark, root, fraction=0.2, seed=4))
    assert sorted(map(repr, other)) != sorted(map(repr, first))
