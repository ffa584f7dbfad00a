"""Approximate answers and samples for fast exploration of large histories.

Sketches run inside Spark's aggregation framework, so they combine
map-side like any other aggregate: HyperLogLog++ for distinct buyers and
Greenwald-Khanna quantile summaries for revenue percentiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.functions.sizing import broadcast_if
from zipledger.operators.dimensions import places_are_small
from zipledger.plans.details import DETAIL_COMBINED_COLUMNS
from zipledger.plans.lines import combined_lines, zip_sums
from zipledger.sources.schemas import WAREHOUSE_TABLES
from zipledger.sources.tables import as_tables

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.02
# Accuracy of the quantile summaries: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_per_zip(spark: SparkSession, source, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers per US ZIP (the set of ZIPs is exact).

    The lines are sketched as they are read, so one sketch per ZIP and task is shuffled.
    """
    lines = combined_lines(as_tables(spark, source, WAREHOUSE_TABLES)).where(F.col("ZipCode").isNotNull())
    return lines.groupBy("ZipCode").agg(F.approx_count_distinct("BuyerAlternateKey", rsd).alias("approx_buyers"))


def approx_revenue_quantiles_per_zip(
    spark: SparkSession, source, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per US ZIP.

    Each returned value is an actual line amount of the ZIP whose rank is
    within 1/accuracy of the requested quantile.
    """
    lines = combined_lines(as_tables(spark, source, WAREHOUSE_TABLES)).where(
        F.col("ZipCode").isNotNull() & F.col("Revenue").isNotNull()
    )
    quantiles = lines.groupBy("ZipCode").agg(
        F.percentile_approx("Revenue", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return quantiles.select(
        "ZipCode",
        F.col("q")[0].alias("q50"),
        F.col("q")[1].alias("q90"),
        F.col("q")[2].alias("q99"),
    )


def approx_top_zips_by_units(spark: SparkSession, source, share: float = 0.01) -> DataFrame:
    """US ZIPs selling at least ``share`` of all units.

    Units per ZIP are summed exactly in one aggregation with map-side
    combining (ZIPs are few compared with lines), so the reported counts
    carry no error at all; the total is a scalar subquery over those sums.
    """
    per_zip = zip_sums(as_tables(spark, source, WAREHOUSE_TABLES)).select("ZipCode", F.col("units").alias("approx_units"))
    total = per_zip.select(F.sum("approx_units")).scalar()
    return per_zip.where(F.col("approx_units") >= F.lit(share) * total).select(
        "ZipCode", F.col("approx_units").cast("bigint").alias("approx_units")
    )


def uniform_draw(seed: int, *identity: Column) -> Column:
    """A number in [0, 1) drawn from the row's identity and a seed.

    The draw does not depend on the row's content, partitioning or task
    order, so the same seed and input always select the same rows.
    """
    bits = F.xxhash64(F.lit(seed), *identity)
    return (F.pmod(bits, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def sample_lines_by_zip(
    spark: SparkSession,
    source,
    fraction: float = 0.01,
    seed: int = 42,
    keep_whole_below: int = 100,
) -> DataFrame:
    """Stratified sample of combined US lines: small ZIPs whole, others by ``fraction``.

    Lines are identified by their source file and row position, so copies
    of a line are drawn independently.  ZIP sizes come from one aggregation
    joined back at ZIP grain.
    """
    tables = as_tables(spark, source, WAREHOUSE_TABLES)
    identity = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    lines = (
        combined_lines(tables, extra=identity)
        .where(F.col("ZipCode").isNotNull())
        .withColumnsRenamed({"BuyerKey": "CustomerKey", "BuyerAlternateKey": "CustomerAlternateKey"})
    )
    sizes = lines.groupBy("ZipCode").agg(F.count(F.lit(1)).alias("_zip_lines"))
    keep = (F.col("_zip_lines") < keep_whole_below) | (
        uniform_draw(seed, F.col("_file"), F.col("_row")) < F.lit(fraction)
    )
    return lines.join(broadcast_if(sizes, places_are_small(tables)), "ZipCode").where(keep).select(*DETAIL_COMBINED_COLUMNS)
