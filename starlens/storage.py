"""The folder that Spark's driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoSharedFolder(RuntimeError):
    """The cluster names no folder that all of its machines can read."""


def shared_root(spark: SparkSession) -> str:
    """Folder for data that outlives a task: checkpoints, state and working tables.

    The cluster names it in ``spark.checkpoint.dir`` or as the context's
    checkpoint folder. Only a local session, whose tasks all run on this
    machine, may lack both; it gets a new temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise NoSharedFolder("set spark.checkpoint.dir to a folder that all executors can reach")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starlens-"))
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path, not used before, of a folder for ``purpose`` under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the shared root, with its lineage cut."""
    shared_root(df.sparkSession)
    return df.checkpoint()
