"""Build small sales tables by hand, with every declared column present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zipledger.sources.schemas import SCHEMAS
from zipledger.sources.tables import TableSet


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``name``'s declared schema; missing columns are null."""
    schema = SCHEMAS[name]
    unknown = {key for row in rows for key in row} - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"{name} has no columns {sorted(unknown)}")
    data = [tuple(row.get(field) for field in schema.fieldNames()) for row in rows]
    return spark.createDataFrame(data, schema)


def table_set(spark: SparkSession, rows_by_table: dict[str, list[dict]]) -> TableSet:
    frames = {name: table(spark, name, rows) for name, rows in rows_by_table.items()}
    for name in SCHEMAS:
        frames.setdefault(name, table(spark, name, []))
    return TableSet(spark, None, frames)
