"""Where a run keeps its layers: a folder on storage every executor shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which a cluster places on shared storage.

    When the session has none and runs in local mode, a fresh local folder is
    made and registered as the checkpoint folder; on a cluster a missing
    setting is an error, because a machine-local folder would not be visible
    to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgelake-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared folder for one run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str) -> str:
    """The folder below the shared one where a job keeps its layers, the same for every run of a session."""
    return f"{shared_folder(spark)}/layers/{name}"
