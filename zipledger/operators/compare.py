"""Side-by-side comparison of two ZIP reports.

One row per ZIP found in either report, both sides' measures, right-minus-
left deltas and a status.  Differences are data, never errors: the
warehouse takes a buyer's home ZIP while order entry takes the order's
bill-to ZIP, so the two models can rightly disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zipledger.functions.columns import AVERAGE_TYPE, DELTA_TYPE, TOTAL_TYPE

MEASURES = {
    "buyers": ("DistinctBuyers", T.LongType()),
    "revenue": ("TotalRevenue", TOTAL_TYPE),
    "average": ("AverageAmountofTransactions", AVERAGE_TYPE),
    "category": ("MostPopularProductCategory", T.StringType()),
}


def compare_reports(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("ZipCode",)) -> DataFrame:
    """Full outer join of two reports at key grain with deltas and a status.

    status: 'left_only' / 'right_only' for one-sided keys, 'match' when all
    four measures are equal (null equals null, strings in binary), else
    'mismatch'.  Swapping the sides swaps the columns, negates the deltas and
    swaps the one-sided labels.
    """
    keys = list(keys)

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *keys,
            F.lit(True).alias(f"_{prefix}_present"),
            *[
                F.col(column).cast(dtype).alias(f"{prefix}_{name}")
                for name, (column, dtype) in MEASURES.items()
            ],
        )

    joined = side(left, "left").join(side(right, "right"), keys, "full")
    left_present = F.col("_left_present").isNotNull()
    right_present = F.col("_right_present").isNotNull()
    all_equal = None
    for name in MEASURES:
        same = F.col(f"left_{name}").eqNullSafe(F.col(f"right_{name}"))
        all_equal = same if all_equal is None else all_equal & same
    status = (
        F.when(~right_present, "left_only")
        .when(~left_present, "right_only")
        .when(all_equal, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        *keys,
        "left_buyers",
        "right_buyers",
        "left_revenue",
        "right_revenue",
        "left_average",
        "right_average",
        "left_category",
        "right_category",
        (F.col("right_revenue") - F.col("left_revenue")).cast(DELTA_TYPE).alias("revenue_delta"),
        (F.col("right_buyers") - F.col("left_buyers")).alias("buyers_delta"),
        status.alias("status"),
    )
