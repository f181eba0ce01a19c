"""Comment ingest: monthly batches into a clean table and a quarantine table.

Layout under the store folder:

* ``lines/<load>/`` - the received lines that no earlier load had. A line is
  known by its comment id and the time it was retrieved, so lines added to a
  month later on are found, whether the month comes again as a whole or only the
  new lines do.
* ``_ledger/`` - one small record per load and month, written after the lines.
  Lines of a load that was cut off are not in the ledger and count for
  nothing; the next load brings them again.
* ``snapshots/<id>/repeated`` - the ids that several of these lines have.
* ``snapshots/<id>/versions`` - the current line per comment id (newest
  ``retrieved_on``), with its parsed time and a rejection reason; written
  once, so the clean and quarantine tables below are plain scans of it.
* ``snapshots/<id>/clean`` - good comments, partitioned by month.
* ``snapshots/<id>/quarantine`` - rejected comments with the reason.

A snapshot id is derived from the set of loads. What is published depends only
on which lines were loaded, never on their order.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.time import epoch_seconds, month_start, to_timestamp, utc_date
from skein.operators.versions import latest_comments
from skein.session import checkpoint_dir
from skein.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA, read_comments

CLEAN_COLUMNS = [
    "id",
    "subreddit",
    "created_at",
    "month",
    "gilded",
    "body",
    "author",
    "score",
    "retrieved_on",
    "batch_month",
]

LEDGER_SCHEMA = T.StructType([T.StructField("load", T.StringType()), T.StructField("batch_month", T.StringType())])


def rejection_reason(epoch: str = "epoch", community: str = "subreddit"):
    """'bad_time' without a usable time, else 'no_community' without a community, else null."""
    return F.when(F.col(epoch).isNull(), F.lit("bad_time")).when(
        F.col(community).isNull(), F.lit("no_community")
    )


def classify_versions(latest: DataFrame) -> DataFrame:
    """Current versions with parsed time, month and rejection reason."""
    with_time = latest.withColumn("epoch", epoch_seconds("created_utc"))
    return with_time.select(
        *latest.columns,
        to_timestamp("epoch").alias("created_at"),
        month_start(utc_date("epoch")).alias("month"),
        rejection_reason().alias("reason"),
    )


class CommentStore:
    """A folder of ingested comment batches and the tables published from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def loads(self) -> list[str]:
        try:
            rows = self.spark.read.schema(LEDGER_SCHEMA).json(self.ledger_path).select("load").distinct().collect()
        except AnalysisException:
            return []
        return sorted(r.load for r in rows if r.load)

    def lines(self) -> DataFrame:
        """All lines of finished loads."""
        paths = [f"{self.lines_path}/{load}" for load in self.loads()]
        parts = [self.spark.read.schema(COMMENT_SCHEMA).parquet(path) for path in paths]
        empty = self.spark.createDataFrame([], COMMENT_SCHEMA)
        return reduce(DataFrame.unionByName, parts, empty) if parts else empty

    def load(self, lines: DataFrame, batches: Sequence[str] | None = None) -> list[str]:
        """Write the lines that aren't stored yet; return the months they belong to.

        Only the names of these months are brought to the driver.
        """
        new = lines.select(*COMMENT_COLUMNS)
        if batches is not None:
            new = new.where(F.col("batch_month").isin(list(batches)))
        if self.loads():
            new = new.join(self.lines().select("id", "retrieved_on"), ["id", "retrieved_on"], "left_anti").select(*COMMENT_COLUMNS)
        load = uuid.uuid4().hex
        path = f"{self.lines_path}/{load}"
        new.write.parquet(path)
        written = self.spark.read.schema(COMMENT_SCHEMA).parquet(path)
        months = sorted(r.batch_month for r in written.select("batch_month").distinct().collect())
        if months:
            self.spark.createDataFrame([(load, m) for m in months], LEDGER_SCHEMA).write.mode("append").json(self.ledger_path)
        return months

    @property
    def published_path(self) -> str:
        return f"{self.root}/_published"

    def snapshot_id(self) -> str:
        return hashlib.sha1(",".join(self.loads()).encode()).hexdigest()[:16]

    def snapshot_path(self) -> str:
        return f"{self.root}/snapshots/{self.snapshot_id()}"

    def is_published(self) -> bool:
        """Whether the snapshot for the finished loads was completely written."""
        try:
            rows = self.spark.read.schema("snapshot string").json(self.published_path).collect()
        except AnalysisException:
            return False
        return self.snapshot_id() in {r.snapshot for r in rows}

    def current_lines(self, folder: str) -> DataFrame:
        """The newest line of each comment; ``folder`` takes the ids that came more than once.

        Only lines with such an id are compared. The others are current as they
        are, so their texts are neither shuffled nor sorted.
        """
        lines = self.lines()
        lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id").write.mode("overwrite").parquet(folder)
        repeated = self.spark.read.schema("id string").parquet(folder).withColumnRenamed("id", "_id")
        same = F.col("id").eqNullSafe(F.col("_id"))
        newest = latest_comments(lines.join(repeated, same, "left_semi"))
        return lines.join(repeated, same, "left_anti").unionByName(newest)

    def publish(self) -> str:
        """Rebuild current versions, clean and quarantine tables for all stored lines."""
        path = self.snapshot_path()
        versions = classify_versions(self.current_lines(f"{path}/repeated"))
        versions.write.mode("overwrite").parquet(f"{path}/versions")
        written = self.spark.read.parquet(f"{path}/versions")
        (
            written.where(F.col("reason").isNull())
            .select(*CLEAN_COLUMNS)
            # Range partitioning on (month, id) splits a very large month over
            # many tasks while each task still writes to few month folders.
            .repartitionByRange("month", "id")
            .write.partitionBy("month")
            .mode("overwrite")
            .parquet(f"{path}/clean")
        )
        (
            written.where(F.col("reason").isNotNull())
            .select("id", "batch_month", "created_utc", "reason")
            .write.mode("overwrite")
            .parquet(f"{path}/quarantine")
        )
        self.spark.createDataFrame([(self.snapshot_id(),)], "snapshot string").write.mode("append").json(
            self.published_path
        )
        return path

    def clean(self) -> DataFrame:
        schema = self.versions().select(*CLEAN_COLUMNS).schema  # as there are no files if every comment is bad
        clean = self.spark.read.schema(schema).parquet(f"{self.snapshot_path()}/clean")
        return clean.withColumn("month", F.col("month").cast("date")).select(*CLEAN_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.snapshot_path()}/quarantine")

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.snapshot_path()}/versions")


def store_for(spark: SparkSession, data_dir: str) -> CommentStore:
    """The store for one source folder, under the session's shared checkpoint folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return CommentStore(spark, f"{checkpoint_dir(spark)}/comment_store/{key}")


def ingest(spark: SparkSession, data_dir: str) -> CommentStore:
    """Load any new monthly batches of ``data_dir`` and publish the tables."""
    store = store_for(spark, data_dir)
    store.load(read_comments(spark, data_dir))
    if not store.is_published():
        store.publish()
    return store


def comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean comments table: one current row per good comment, with parsed time and month."""
    return ingest(spark, data_dir).clean()


def comment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments set aside by the ingest, with the reason each was rejected."""
    return ingest(spark, data_dir).quarantine().select("id", "batch_month", "created_utc", "reason")


COMMENT_INGEST_SQL = r"""
WITH latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
parsed AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(created_utc, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS e FROM latest
),
timed AS (SELECT *, CASE WHEN e <= 9223372036854 THEN e END AS epoch FROM parsed)
SELECT id, subreddit, to_timestamp(epoch) AS created_at,
    CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch / 86400) AS INTEGER)) AS DATE) AS month,
    gilded, body, author, score, retrieved_on, batch_month
FROM timed WHERE epoch IS NOT NULL AND subreddit IS NOT NULL
"""

COMMENT_QUARANTINE_SQL = r"""
WITH latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
parsed AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(created_utc, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS e FROM latest
),
timed AS (SELECT *, CASE WHEN e <= 9223372036854 THEN e END AS epoch FROM parsed)
SELECT id, batch_month, created_utc, CASE WHEN epoch IS NULL THEN 'bad_time' ELSE 'no_community' END AS reason
FROM timed WHERE epoch IS NULL OR subreddit IS NULL
"""
