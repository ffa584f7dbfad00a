"""Column expressions shared by the reports.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVERAGE_TYPE = T.DecimalType(23, 4)
TOTAL_TYPE = T.DecimalType(29, 4)
DELTA_TYPE = T.DecimalType(30, 4)

# Width a fixed-length character cast pads to when no length is given.
DEFAULT_CHAR_WIDTH = 30


def zip_prefix(postal_code, length: int = 5) -> Column:
    """First ``length`` characters of a postal code as stored.

    ZIP+4 codes fold onto their five-digit ZIP; shorter codes stay whole and
    nothing is trimmed, padded or validated.  Null stays null.
    """
    col = F.col(postal_code) if isinstance(postal_code, str) else postal_code
    return F.substring(col, 1, length)


def fixed_char(value, width: int = DEFAULT_CHAR_WIDTH) -> Column:
    """Decimal text of ``value`` right-padded with blanks to ``width``."""
    col = F.col(value) if isinstance(value, str) else value
    text = col.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.rpad(text, width, " "))


def padded_order_line_id(order_number, line_number, width: int = DEFAULT_CHAR_WIDTH) -> Column:
    """Order number immediately followed by the blank-padded line number.

    There is no separator, so the value is not a safe key: order ``SO1``
    line ``11`` and order ``SO11`` line ``1`` only differ in padding here and
    collide outright in :func:`plain_order_line_id`.  Null if either part is.
    """
    order = F.col(order_number) if isinstance(order_number, str) else order_number
    return F.concat(order, fixed_char(line_number, width))


def plain_order_line_id(order_number, line_number) -> Column:
    """Order number followed by the line number's decimal text, no padding."""
    order = F.col(order_number) if isinstance(order_number, str) else order_number
    line = F.col(line_number) if isinstance(line_number, str) else line_number
    return F.concat(order, line.cast("string"))


def half_up_average(total, count) -> Column:
    """``total / count`` rounded half-up to 4 places; null when ``count`` is 0.

    The division runs on exact decimals with 17 fractional digits, so the
    single HALF_UP rounding to 4 places is exact for any count below 10^13
    (the remainder of an integer quotient is at least 1/(2*count) away from a
    tie).  Totals are bounded by 10^21 currency units per group.
    """
    total_col = F.col(total) if isinstance(total, str) else total
    count_col = F.col(count) if isinstance(count, str) else count
    quotient = total_col.cast(T.DecimalType(25, 4)) / count_col.cast(T.DecimalType(20, 0))
    return (
        F.when(count_col > 0, F.round(quotient, 4)).otherwise(F.lit(None)).cast(AVERAGE_TYPE)
    )


def utc_date(timestamp) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def utc_month(timestamp) -> Column:
    """First day of the timestamp's calendar month in UTC."""
    return F.trunc(utc_date(timestamp), "month")
