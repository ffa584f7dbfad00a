"""Growing tables read as streams, and where stream state is kept.

A fact table is a folder of Parquet files that grows by new files; the
file-stream source records which files each micro-batch consumed in its
checkpoint, so a restarted query continues exactly where it stopped.  A
table stored as a single Parquet file (as small samples are) is streamed by
watching its folder for that one file name.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zipledger.sources.schemas import SCHEMAS
from zipledger.sources.storage import folder_tag, join_path, stable_checkpoint_root
from zipledger.sources.tables import check_schema, table_path


# New files taken per micro-batch; a large backlog is worked off in several
# batches (an available-now run honours the same limit).
MAX_FILES_PER_TRIGGER = 1000


def read_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the rows of table ``name`` under ``root`` with its declared schema."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return check_schema(name, reader.parquet(path))


def stream_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A sibling session (shared SparkContext) configured for a streaming query.

    Stateful operators keep as many state partitions as the shuffle had when
    the query first started, whatever cluster later continues it.  The count
    is ``state_partitions`` or else the caller's shuffle partitions, so it
    follows the expected data and not the machine that happens to start the
    query.  The caller's session is not changed.
    """
    session = spark.newSession()
    state_partitions = state_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    session.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    for key in INHERITED_SETTINGS:
        value = spark.conf.get(key, None)
        if value is not None:
            session.conf.set(key, value)
    return session


# Runtime settings of the caller's session that a streaming query keeps.
INHERITED_SETTINGS = (
    "spark.sql.session.timeZone",
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.streaming.stateStore.providerClass",
    "spark.sql.adaptive.enabled",
)


# Bumped whenever a streaming query's state or output layout changes, so a
# new layout never picks up state written by an incompatible earlier one.
STATE_LAYOUT = 4


def _job_folder(spark: SparkSession, job: str, root: str) -> str:
    folder = f"{job}-v{STATE_LAYOUT}-{folder_tag(root)}"
    return join_path(stable_checkpoint_root(spark), "zipledger-streams", folder)


def stream_checkpoint(spark: SparkSession, job: str, root: str) -> str:
    """Checkpoint folder of ``job`` reading ``root`` (one per input folder)."""
    return join_path(_job_folder(spark, job, root), "checkpoint")


def stream_output(spark: SparkSession, job: str, root: str, table: str) -> str:
    """Output folder of ``job`` reading ``root``, kept beside its checkpoint.

    Progress and output share one folder in the cluster's checkpoint
    storage, so they are kept or dropped together.
    """
    return join_path(_job_folder(spark, job, root), "output", table)
