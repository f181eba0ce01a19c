"""Session settings the jobs read (never change)."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Jobs that keep state between runs or cut long lineages need it;
    on a cluster a machine-local folder would be lost with its executor, so
    an unset value is an error there. Only a local-mode session, which runs
    on one machine, falls back to a new scratch folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (e.g. on HDFS or S3)"
            )
        # A local session runs on one machine, so a fresh folder there is shared
        # by every task of the session.
        path = tempfile.mkdtemp(prefix="skein-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for the tables that one run of a job writes."""
    return f"{checkpoint_dir(spark)}/{name}/{uuid.uuid4().hex}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """Writes what several later steps start from to a folder of its own, and reads it back."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
