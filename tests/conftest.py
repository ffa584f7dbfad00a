"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from zipledger.sources.schemas import ALL_TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sample(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="zipledger-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("zipledger-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="zipledger-case-")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every sales table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Los_Angeles'")
    for table in ALL_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def _plain(value):
    """Time-zone-aware UTC datetimes (DuckDB) compare as naive UTC (Spark)."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def as_bag(rows) -> list[tuple]:
    """Rows sorted with nulls first, for order-insensitive comparison."""
    plain = [tuple(_plain(v) for v in row) for row in rows]
    return sorted(plain, key=lambda r: tuple((v is not None, str(v) if v is not None else "") for v in r))
