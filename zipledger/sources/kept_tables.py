"""Tables that a job keeps from run to run, one folder of Parquet files per batch.

Every batch writes the whole table into a folder of its own.  The table is the
newest folder that Spark has marked as complete, so a run that stops midway
leaves the earlier rows in place, and running it again gives the same table.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipledger.sources.storage import join_path


def batch_of(name: str) -> int:
    return int(name.split("-")[0])


class KeptTable:
    """The rows under ``path``.  Batches count up, as those of a stream do."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.written: list[str] = []

    def _files(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(join_path(self.path, *parts))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def complete(self) -> list[str]:
        """Names of the complete batches' folders, oldest first."""
        marks, storage = self._files("[0-9]*-*", "_SUCCESS")
        return sorted(status.getPath().getParent().getName() for status in storage.globStatus(marks) or ())

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current rows, or those before a batch; None if there are none yet."""
        names = [name for name in self.complete() if before is None or batch_of(name) < before]
        return self.spark.read.parquet(join_path(self.path, names[-1])) if names else None

    def write(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Make ``rows`` the table as of ``batch``, by default the next one; returns them as stored."""
        if batch is None:
            batch = 1 + max(map(batch_of, self.complete()), default=-1)
        name = f"{batch:012}-{time.time_ns():020}"
        rows.write.parquet(join_path(self.path, name))
        # Of this run's own folders, those of the last two batches stay: readers may still use the earlier one.
        self.written.append(name)
        recent = sorted({batch_of(own) for own in self.written})[-2:]
        for own in [own for own in self.written if batch_of(own) < recent[0]]:
            path, storage = self._files(own)
            storage.delete(path, True)
            self.written.remove(own)
        return self.spark.read.parquet(join_path(self.path, name))

    def upsert(self, changed: DataFrame, keys: Sequence[str], batch: int | None = None) -> DataFrame:
        """Put ``changed`` in place of the rows with equal ``keys``, null equal to null.

        A batch that is repeated after a stop starts from the rows before it.
        """
        rows, existing = changed, self.read(batch)
        if existing is not None:
            new = changed.select(*(F.col(key).alias(f"new_{key}") for key in keys)).distinct()
            same = reduce(and_, (F.col(key).eqNullSafe(F.col(f"new_{key}")) for key in keys))
            rows = existing.join(new, same, "left_anti").select(*changed.columns).unionByName(changed)
        return self.write(rows, batch)


class KeptLog(KeptTable):
    """A table to which batches only add.  Each has its own rows; a repeated batch replaces them."""

    def read(self, before: int | None = None) -> DataFrame | None:
        newest = {batch_of(name): name for name in self.complete() if before is None or batch_of(name) < before}
        return self.spark.read.parquet(*(join_path(self.path, name) for name in newest.values())) if newest else None

    def write(self, rows: DataFrame, batch: int) -> None:
        rows.write.parquet(join_path(self.path, f"{batch:012}-{time.time_ns():020}"))
