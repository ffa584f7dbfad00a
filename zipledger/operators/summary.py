"""The ZIP report summary: distinct buyers, average and total line revenue,
and the category with the most units.

The summary works on *cells*: partial sums per (group keys, buyer,
category).  Cells can come straight from sales lines
(:func:`cells_from_lines`) or from the pre-aggregated model readers in
``plans.lines``; either way the large shuffles carry sums, not lines.  All measures are decomposable, so cells need not
be unique and channels can be combined simply by a bag union of their cells.

Plan shape: the cells are read once.  A grouping-sets aggregation shuffles
them by (keys, category) and by (keys, buyer), which spreads a hot ZIP over
many tasks; a small aggregation then folds both kinds of rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zipledger.functions.columns import TOTAL_TYPE, half_up_average

def cells_from_lines(
    lines: DataFrame,
    keys: Sequence[str] = ("ZipCode",),
    buyer: str = "CustomerAlternateKey",
    category: str = "EnglishProductCategoryName",
    quantity: str = "OrderQuantity",
    revenue: str = "Revenue",
) -> DataFrame:
    """Partial sums of sales lines per (keys, buyer, category)."""
    return (
        lines.groupBy(*keys, F.col(buyer).alias("buyer"), F.col(category).alias("category"))
        .agg(
            F.sum(quantity).alias("units"),
            F.sum(revenue).alias("revenue"),
            F.count(revenue).alias("revenue_lines"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def best_category(
    units_col: str = "TotalOrders", category_col: str = "category", where: Column | None = None
) -> Column:
    """Aggregate picking the category with most units (among rows ``where`` holds).

    Null unit sums rank last; ties go to the smallest name (binary), null
    names last.  A min over a struct replaces a sort-based window, so the
    pick is a plain aggregate over the grouped rows.
    """
    units = F.col(units_col)
    category = F.col(category_col)
    pick = F.struct(
        units.isNull().alias("no_units"),
        (-units).alias("neg_units"),
        category.isNull().alias("no_name"),
        category.alias("name"),
    )
    return F.min(pick if where is None else F.when(where, pick))["name"]


def category_rank(units: DataFrame, keys: Sequence[str] = ("ZipCode",)) -> DataFrame:
    """Position of each category within its group by units (1 = most).

    The window runs over the aggregated (keys, category) rows only, at most
    one row per category for each group, so the per-group sort is tiny.
    """
    order = Window.partitionBy(*keys).orderBy(
        F.col("TotalOrders").desc_nulls_last(), F.col("category").asc_nulls_last()
    )
    return units.withColumn("Row", F.row_number().over(order))


def summarize(cells: DataFrame, keys: Sequence[str] = ("ZipCode",)) -> DataFrame:
    """The ZIP report over cells, one row per group, sorted by the keys.

    Rows whose group keys hold a null drop out, as lines with a null ZIP do
    in the original report, where the ZIP is only ever matched by equality.

    One pass over the cells: a grouping-sets aggregation produces both the
    (keys, category) rows that carry units and revenue and the (keys, buyer)
    rows whose count is the number of distinct buyers; a second aggregation
    folds them to one row per group.  There is no join back to the lines.
    """
    keys = list(keys)
    present = _keys_present(cells, keys)
    sets = present.groupingSets(
        [[*keys, "category"], [*keys, "buyer"]], *keys, "category", "buyer"
    ).agg(
        F.grouping("buyer").alias("_category_row"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("revenue_lines").alias("revenue_lines"),
    )
    category_row = F.col("_category_row") == 1
    folded = sets.groupBy(*keys).agg(
        F.count(F.when(~category_row, F.col("buyer"))).alias("DistinctBuyers"),
        F.sum(F.when(category_row, F.col("revenue"))).alias("total_revenue"),
        F.sum(F.when(category_row, F.col("revenue_lines"))).alias("revenue_lines"),
        best_category("units", "category", category_row).alias("MostPopularProductCategory"),
    )
    return folded.select(
        *keys,
        "DistinctBuyers",
        half_up_average("total_revenue", "revenue_lines").alias("AverageAmountofTransactions"),
        F.col("total_revenue").cast(TOTAL_TYPE).alias("TotalRevenue"),
        "MostPopularProductCategory",
    ).orderBy(*keys)


def _keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    condition = None
    for key in keys:
        part = F.col(key).isNotNull()
        condition = part if condition is None else condition & part
    return df if condition is None else df.where(condition)
