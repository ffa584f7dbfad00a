"""Column expressions: ZIP prefix, padded identifiers, exact half-up averages, UTC dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from zipledger.functions.columns import (
    half_up_average,
    padded_order_line_id,
    plain_order_line_id,
    utc_date,
    utc_month,
    zip_prefix,
)


def test_zip_prefix_keeps_codes_as_stored(spark):
    codes = ["02134-0001", "02134", " 1804", "123", "", None, "A1B 2C3"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(zip_prefix("code")).collect()]
    assert got == ["02134", "02134", " 1804", "123", "", None, "A1B 2"]


def test_order_line_ids(spark):
    df = spark.createDataFrame([("SO1", 11), ("SO11", 1), (None, 1), ("SO2", None)], "o string, n int")
    padded = [r[0] for r in df.select(padded_order_line_id("o", "n")).collect()]
    assert padded[0] == "SO1" + "11" + " " * 28
    assert padded[1] == "SO11" + "1" + " " * 29
    assert padded[2] is None and padded[3] is None
    plain = [r[0] for r in df.select(plain_order_line_id("o", "n")).collect()]
    assert plain[:2] == ["SO111", "SO111"]


def test_half_up_average_is_exact(spark):
    rows = [
        (Decimal("2.0000"), 3, Decimal("0.6667")),
        (Decimal("0.0001"), 2, Decimal("0.0001")),
        (Decimal("0.0003"), 2, Decimal("0.0002")),
        (Decimal("0.0001"), 3, Decimal("0.0000")),
        (Decimal("100.0000"), 0, None),
        (None, 0, None),
        (Decimal("99999999999999.9999"), 7, Decimal("14285714285714.2857")),
    ]
    df = spark.createDataFrame([(s, n) for s, n, _ in rows], "s decimal(29,4), n long")
    got = [r[0] for r in df.select(half_up_average("s", "n")).collect()]
    assert got == [expected for _, _, expected in rows]


def test_utc_dates_ignore_the_session_time_zone(spark):
    moment = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(moment,)], "t timestamp")
        day, month = df.select(utc_date("t"), utc_month(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2024, 1, 31)
    assert month == dt.date(2024, 1, 1)
