"""An idempotent micro-batch log sink and a runner for Structured Streaming jobs.

Each micro-batch is written to ``<log>/batch_id=<n>`` with overwrite. The
stream's checkpoint records which source files each batch read, so after a
stop Spark replays an unfinished batch with the same id and the same input;
the overwrite then replaces any partial output. No row is lost or written
twice, without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Input of one micro-batch: many small files go into few batches.
BATCH_BYTES = 10 << 30


def stream_path(table: str) -> str:
    """A file-source path for a stored table, whether it is one file or a folder of parts.

    The file source wants a folder or a glob; a glob on the table name
    matches both forms.
    """
    return table.rstrip("/") + "*"


class BatchLog:
    """A folder of per-batch Parquet outputs, read back as one table."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def writer(self, transform: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        def write(batch: DataFrame, batch_id: int) -> None:
            out = transform(batch).select(*[f.name for f in self.schema.fields])
            out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

        return write

    def read(self, spark: SparkSession) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            return spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], full)

    @property
    def compacted_path(self) -> str:
        return f"{self.path}_compacted"

    def compacted_upto(self, spark: SparkSession) -> int:
        """Last batch folded into a compaction, or -1."""
        return max(self.marked(spark, f"{self.compacted_path}/_done"), default=-1)

    @staticmethod
    def marked(spark: SparkSession, path: str) -> set[int]:
        """The batches up to which a derived table is complete, by the markers in ``path``."""
        try:
            rows = spark.read.schema("upto long").json(path).collect()
        except AnalysisException:
            return set()
        return {r.upto for r in rows if r.upto is not None}

    @staticmethod
    def mark(spark: SparkSession, path: str, upto: int) -> None:
        spark.createDataFrame([(upto,)], "upto long").write.mode("append").json(path)

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch in the log, or -1."""
        last = self.read(spark).agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def current(self, spark: SparkSession, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``reduce`` over the newest compaction plus the batches logged after it.

        Only folders of later batches are read (partition pruning on
        ``batch_id``), so reading stays cheap however long the stream runs.
        """
        upto = self.compacted_upto(spark)
        tail = self.read(spark).where(F.col("batch_id") > upto).drop("batch_id")
        if upto >= 0:
            base = spark.read.schema(self.schema).parquet(f"{self.compacted_path}/upto={upto}")
            tail = base.unionByName(tail)
        return reduce(tail)

    def compact(self, spark: SparkSession, last_batch: int, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Write the reduced table up to ``last_batch`` as a new compaction.

        Nothing is deleted; a compaction is used only after its marker is
        written, so a stop part-way leaves the previous one in force.
        """
        if last_batch <= self.compacted_upto(spark):
            return
        table = self.current(spark, reduce).select(*[f.name for f in self.schema.fields])
        table.write.mode("overwrite").parquet(f"{self.compacted_path}/upto={last_batch}")
        self.mark(spark, f"{self.compacted_path}/_done", last_batch)


def run_available(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> int:
    """Process everything the source holds now, in micro-batches, then stop.

    Calling it again resumes from the checkpoint and only reads new input.
    Returns the id of the last batch this run processed, or -1.
    """
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    batches = [p.get("batchId", -1) for p in query.recentProgress if p.get("numInputRows", 0) > 0]
    return max(batches, default=-1)
