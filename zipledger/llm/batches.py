"""Running a Python function over the rows of a table in Arrow batches."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Rows handed to Python at a time; whole texts can be long, so few.
ROWS_AT_ONCE = 256


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_rows(docs: DataFrame, *extra) -> DataFrame:
    """``doc_id`` and the whole ``text`` as UTF-8 bytes, a null text as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
        *extra,
    )


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with an iterator of row tuples in and row tuples out.

    ``function`` sees every row of a partition once, in order, and may yield
    any number of rows; neither side is ever held whole.
    """
    parsed = schema if isinstance(schema, StructType) else _parse_datatype_string(schema)
    target = to_arrow_schema(parsed)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield from zip(*(column.to_pylist() for column in part.columns))

    def packed(buffer: list[tuple]) -> pa.RecordBatch:
        columns = zip(*buffer)
        return pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(columns, target)], schema=target
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[tuple] = []
        for row in function(rows(batches)):
            buffer.append(row)
            if len(buffer) >= 4 * ROWS_AT_ONCE:
                yield packed(buffer)
                buffer = []
        if buffer:
            yield packed(buffer)
        release_memory()

    return df.mapInArrow(run, parsed)


def release_memory() -> None:
    """Return what a finished task no longer uses to the system.

    Spark keeps its Python processes for later tasks, and without this each of
    them would go on holding as much as its largest task needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def ship_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Give every executor its own copy of a small file; returns its name.

    The file is staged in the folder that Spark keeps for added files, from
    where Spark's own file server hands it to executors, also to those that
    join later.  Tasks find it with ``SparkFiles.get``.
    """
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    with open(path, "wb") as file:
        file.write(content)
    spark.sparkContext.addFile(path)
    return name
