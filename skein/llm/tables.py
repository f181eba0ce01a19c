"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.session import checkpoint_dir
from skein.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table under the shared checkpoint folder and reads it back.

    What is built on it starts from the written files, so a lost executor
    does not repeat the work before it. The files stay until the folder is
    cleaned, as the caller may still read from them.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(key: str, folds: int) -> Column:
    """A row's fold, from 0 to ``folds`` - 1, by the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
