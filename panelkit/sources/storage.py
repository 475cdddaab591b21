"""Where jobs put their outputs when the caller names no destination.

On a cluster the checkpoint folder names storage every executor can reach
(HDFS, object store).  It is the folder given to ``setCheckpointDir``, or else
the ``spark.checkpoint.dir`` setting.  Jobs write their default outputs and
lineage-cutting tables under it, never to a machine-local temporary folder.
Only a local-mode session without either gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (one is set only for a local session without it)."""
    context = spark.sparkContext
    folder = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="panelkit-"))
        folder = context.getCheckpointDir()
    elif not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job under the shared folder."""
    return f"{shared_folder(spark)}/panelkit/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write the rows once to the shared folder and read them back, which cuts their lineage."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
