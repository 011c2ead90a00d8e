"""Stored intermediate tables.

Multi-step studies store each intermediate result so that later steps read a table
instead of re-running the whole lineage, and so that a rerun replaces what an earlier
run wrote.  Tables live under the shared folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a private
scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def workspace_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from the session's ``spark.checkpoint.dir``.  A local-mode session without
    that setting gets a fresh private folder; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    scratch = tempfile.mkdtemp(prefix="footfall-")
    spark.conf.set(_CHECKPOINT_KEY, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def is_folder(spark: SparkSession, location: str) -> bool:
    """Whether a table is a folder of part files, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def source_key(source: str) -> str:
    """A short folder name for what is derived from the tables at ``source``."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]


def table_location(spark: SparkSession, name: str, source: str, workspace: str | None = None) -> str:
    base = workspace.rstrip("/") if workspace else workspace_dir(spark) + "/footfall-tables"
    return f"{base}/{source_key(source)}/{name}"


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``location``, replacing an earlier version,
    and return a DataFrame that reads the stored table back.

    Reading the stored copy cuts the lineage: later steps never recompute the inputs,
    and an executor lost afterwards costs one re-read, not the whole chain.
    """
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location)


def materialize_table(df: DataFrame, name: str, source: str, workspace: str | None = None) -> DataFrame:
    """Store ``df`` as the named table of the study over ``source`` and read it back.
    Studies over other inputs keep their own tables."""
    return replace_table(df, table_location(df.sparkSession, name, source, workspace))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return the stored copy.

    Used where one result feeds several outputs or an iteration: the copy survives
    the loss of the executors that computed it, unlike a local checkpoint.
    """
    workspace_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class ScratchTable:
    """A stored table that a job made for itself and may drop when it has read it."""

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._folder = f"{workspace_dir(self._spark)}/footfall-scratch/{name}-{uuid.uuid4().hex}"
        df.write.parquet(self._folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder)

    def drop(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def scratch_table(df: DataFrame, name: str) -> ScratchTable:
    """Store ``df`` in a new folder of the shared workspace, for steps that read it again."""
    return ScratchTable(df, name)
