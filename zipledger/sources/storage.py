"""Where jobs write their tables and checkpoints.

Output tables go under the session's table location
(``spark.sql.warehouse.dir``) unless a job is given a folder.  Lineage is cut
with ``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``; only when a session has none (a laptop or a test)
is a fresh private folder set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "zipledger"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key)
    except Exception:
        return None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be named (``spark.checkpoint.dir`` on shared
    storage): a folder on the driver's disk is not visible to executors.
    Only a local-mode session without one gets a private temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        configured = tempfile.mkdtemp(prefix="zipledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def stable_checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, stable across applications.

    ``SparkContext`` puts reliable RDD checkpoints in a fresh per-application
    subfolder; a streaming query must find its checkpoint again after a
    restart, so it uses the configured folder directly.
    """
    configured = _conf(spark, "spark.checkpoint.dir")
    return configured if configured is not None else checkpoint_root(spark)


def output_root(spark: SparkSession) -> str:
    """Folder under the session's table location that holds this library's tables."""
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return join_path(warehouse, PACKAGE_FOLDER)


def join_path(root: str, *parts: str) -> str:
    root = root.rstrip("/")
    return "/".join([root, *parts]) if "://" in root or root.startswith("file:") else os.path.join(root, *parts)


def folder_tag(folder: str) -> str:
    """A short name for an input folder, the same in every application."""
    return hashlib.sha1((folder if "://" in folder else os.path.abspath(folder)).encode()).hexdigest()[:12]


def table_location(spark: SparkSession, name: str, folder: str | None = None) -> str:
    return join_path(folder or output_root(spark), name)


def write_table(df: DataFrame, spark: SparkSession, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing an earlier one) and read it back.

    The returned frame reads the written files, so callers see exactly what
    was stored and later actions do not recompute the job.
    """
    path = table_location(spark, name, folder)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint folder and drop its lineage.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
