"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Trip times are wall-clock UTC instants; every text form and date part is in UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A repeated key in a JSON message keeps its last value instead of voiding the message.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on, also on a session made elsewhere."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach, and it must be set. Only a local-mode session without one (a local
    run or a test) gets a fresh temporary folder, registered as its
    checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="tripflow-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """``df`` materialized in the shared checkpoint folder, its lineage cut.

    Reliable checkpoints survive the loss of executors; the folder is the
    session's own (see :func:`work_dir`).
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written once to the shared work folder and read back, which its further uses share."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
