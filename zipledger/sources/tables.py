"""Schema-checked access to the sales tables stored as Parquet.

A :class:`TableSet` names a folder that holds one Parquet dataset per table
(``<root>/<table>.parquet``).  Each table is read once per set, checked
against its declared schema and narrowed to the declared columns, so every
job downstream sees exactly the columns and types it was written for.
Column pruning and filter pushdown still reach the Parquet scan, because the
check only compares the footer schema and the projection stays lazy.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.sources.schemas import SCHEMAS


_FACT_TABLES = {"fact_internet_sales", "fact_reseller_sales", "order_detail", "order_header"}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, df: DataFrame) -> DataFrame:
    """Fail on a missing column or a wrong type; return the declared columns."""
    declared = SCHEMAS[name]
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared table from ``root`` and check its schema."""
    return check_schema(name, spark.read.parquet(table_path(root, name)))


class TableSet:
    """Lazily read, schema-checked tables under one folder.

    Tables can also be supplied directly (``overrides``), which is how tests
    and incremental runs feed hand-built or partial inputs through the same
    jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._memo: dict[str, object] = {}
        self._supplied: set[str] = set()
        for name, df in (overrides or {}).items():
            self._frames[name] = check_schema(name, df)
            self._supplied.add(name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, names=None) -> "TableSet":
        """Tables registered in a catalog database (for example bucketed ones)."""
        from zipledger.sources.schemas import ALL_TABLES

        frames = {name: spark.table(f"{database}.{name}") for name in (names or ALL_TABLES)}
        return cls(spark, None, frames)

    def load(self, *names: str) -> "TableSet":
        """Read and check several tables at once.

        Each read lists files and reads a Parquet footer on the driver; doing
        them concurrently keeps job start-up short when a job needs many.
        """
        missing = [n for n in names if n not in self._frames]
        if missing and self.root is not None:
            with ThreadPoolExecutor(max_workers=min(8, len(missing))) as pool:
                frames = list(pool.map(lambda n: read_table(self.spark, self.root, n), missing))
            for name, df in zip(missing, frames):
                self._frames.setdefault(name, df)
        return self

    def with_tables(self, **frames: DataFrame) -> "TableSet":
        """A copy of this set with some tables replaced."""
        copy = TableSet(self.spark, self.root)
        copy._frames = dict(self._frames)
        copy._supplied = set(self._supplied) | set(frames)
        if set(frames) <= _FACT_TABLES:
            copy._memo = dict(self._memo)
        for name, df in frames.items():
            copy._frames[name] = check_schema(name, df)
        return copy

    def fingerprint(self, name: str):
        """Size and modification time of a local table's files, else None.

        Identifies an unchanged table across jobs; tables supplied as
        DataFrames or stored remotely have no fingerprint.
        """
        if self.root is None or name in self._supplied:
            return None
        path = table_path(self.root, name)
        if not os.path.exists(path):
            return None
        files = [path] if os.path.isfile(path) else sorted(
            os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names
        )
        return tuple((f, os.stat(f).st_size, os.stat(f).st_mtime_ns) for f in files)

    def remember(self, key: str, compute):
        """Cache a per-set planning decision such as a broadcast size check."""
        if key not in self._memo:
            self._memo[key] = compute()
        return self._memo[key]


def as_tables(spark: SparkSession, source, needs=()) -> TableSet:
    """Accept either a folder path or an existing :class:`TableSet`.

    ``needs`` names the tables the job reads; they are loaded up front.
    """
    tables = source if isinstance(source, TableSet) else TableSet(spark, source)
    return tables.load(*needs)


def table_inventory(spark: SparkSession, root: str, names) -> DataFrame:
    """Load and check each named table; one row per table with its row count.

    Fails (before any counting) if a table lacks a declared column or stores
    one with another type.  Counting runs as one Spark job over all tables.
    """
    tables = TableSet(spark, root).load(*names)
    parts = [
        tables[name].groupBy().count().select(
            F.lit(name).alias("table_name"),
            F.col("count").alias("rows"),
            F.lit(len(SCHEMAS[name].fields)).alias("columns"),
        )
        for name in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
