"""Streaming comment jobs: current versions, running counts and word counts.

One stream reads arriving comment lines (files, in arrival order) and logs,
per micro-batch, the newest line of every id it saw. The running tables are
views over that log: the current version of each id is the newest logged
line, so a later re-fetch replaces an earlier one even when it arrives much
later, and no line is ever too late to count. Because views start from the
current version, a re-fetch that makes a comment unusable also removes it
from every count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.text import clean_words
from skein.functions.time import utc_date
from skein.operators.versions import latest_by_key, latest_comments
from skein.plans.common_sql import CLEAN_WORDS_EXPR, LATEST_TIMED_COMMENTS_CTE, STOP_WORDS_CTE
from skein.plans.ingest import COMMENT_QUARANTINE_SQL, classify_versions
from skein.plans.vocabulary import remove_stop_words, stop_words
from skein.session import checkpoint_dir
from skein.sources.tables import COMMENT_SCHEMA, read_table, table_path
from skein.streaming.sink import BATCH_BYTES, BatchLog, run_available, stream_path

# Fields kept for every comment version in the stream's log.
VERSION_FIELDS = ["id", "subreddit", "created_utc", "gilded", "body", "retrieved_on", "batch_month"]

VERSION_SCHEMA = T.StructType([f for f in COMMENT_SCHEMA.fields if f.name in VERSION_FIELDS])


def comment_line_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Comment lines as a stream, read with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(COMMENT_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )


# Batches logged between compactions of the version log.
COMPACT_EVERY = 20


def _newest_per_id(batch: DataFrame) -> DataFrame:
    return latest_comments(batch, [c for c in VERSION_FIELDS if c != "id"])


def _latest_versions(logged: DataFrame, columns: Sequence[str] = VERSION_FIELDS) -> DataFrame:
    return latest_by_key(logged, ["id"], "retrieved_on", [c for c in columns if c != "id"]).select(*columns)


class CommentVersionStream:
    """The comment version log of one source, under a state folder."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str):
        self.spark = spark
        self.source = source
        self.state_dir = state_dir.rstrip("/")
        self.log = BatchLog(f"{self.state_dir}/versions", VERSION_SCHEMA)

    def run(self, batch_bytes: int = BATCH_BYTES, compact_every: int = COMPACT_EVERY) -> CommentVersionStream:
        stream = comment_line_stream(self.spark, self.source, batch_bytes)
        last = run_available(stream, self.log.writer(_newest_per_id), f"{self.state_dir}/checkpoint")
        if last >= 0 and last - self.log.compacted_upto(self.spark) >= compact_every:
            self.log.compact(self.spark, last, _latest_versions)
        return self

    def current(self, columns: Sequence[str] = VERSION_FIELDS) -> DataFrame:
        """Current version of each id seen so far, with parsed time and rejection reason.

        Of the logged fields, only ``columns`` and those that these results need
        are read and shuffled.
        """
        needed = [c for c in VERSION_FIELDS if c in {"id", "subreddit", "created_utc", *columns}]
        return classify_versions(self.log.current(self.spark, lambda logged: _latest_versions(logged, needed)))


    def rejects(self) -> DataFrame:
        """The rejected comments as a table of their own, written once for each state of the log.

        A table counts only when its marker is there, so one that was cut off is
        written anew. It follows from the current versions alone, so no comment
        is lost or listed twice, however often the stream stops.
        """
        last = self.log.last_batch(self.spark)
        path = f"{self.state_dir}/rejected/upto={last}"
        fields = ["id", "retrieved_on", "batch_month", "created_utc", "reason"]
        if last not in self.log.marked(self.spark, f"{self.state_dir}/rejected_done"):
            table = self.current(["retrieved_on", "batch_month"]).where(F.col("reason").isNotNull()).select(*fields)
            table.write.mode("overwrite").parquet(path)
            self.log.mark(self.spark, f"{self.state_dir}/rejected_done", last)
        types = {f.name: f.dataType for f in VERSION_SCHEMA.fields}
        return self.spark.read.schema(T.StructType([T.StructField(f, types.get(f, T.StringType())) for f in fields])).parquet(path)


def version_stream(spark: SparkSession, data_dir: str) -> CommentVersionStream:
    """Run (or resume) the version stream over the comments of ``data_dir``."""
    source = stream_path(table_path(data_dir, "comments"))
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    state = f"{checkpoint_dir(spark)}/streams/comment_versions/{key}"
    return CommentVersionStream(spark, source, state).run()


def ingested(current: DataFrame) -> DataFrame:
    return current.where(F.col("reason").isNull()).select(
        "id", "subreddit", "created_at", "gilded", "body", "retrieved_on", "batch_month"
    )


def rejected(current: DataFrame) -> DataFrame:
    return current.where(F.col("reason").isNotNull()).select("id", "batch_month", "created_utc", "reason")


def word_counts(current: DataFrame, stops: DataFrame) -> DataFrame:
    dated = current.where(F.col("created_at").isNotNull() & F.col("body").isNotNull())
    bodies = dated.groupBy(utc_date(F.unix_seconds("created_at")).alias("day"), "body").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    words = bodies.select("day", "_copies", F.explode(clean_words("body")).alias("word"))
    freqs = words.groupBy("day", "word").agg(F.sum("_copies").cast("long").alias("freq"))
    return remove_stop_words(freqs, stops)


def streaming_comment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean comments table kept current by the comment stream (upserts by id)."""
    return ingested(version_stream(spark, data_dir).current())


def streaming_comment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that the stream sets aside, with the reason, until a better version of them arrives."""
    return rejected(version_stream(spark, data_dir).current(["batch_month"]))


def comment_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of the streamed comments: those without a usable time or a community, and why."""
    return version_stream(spark, data_dir).rejects()


def streaming_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running non-stop word counts per UTC day from the comment stream, every comment counting."""
    stops = stop_words(read_table(spark, data_dir, "stop_terms"))
    return word_counts(version_stream(spark, data_dir).current(["body"]), stops).select("day", "word", "freq")


# Once the whole table has arrived, the streamed tables equal these batch
# definitions.
STREAMING_COMMENT_INGEST_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + """
SELECT id, subreddit, to_timestamp(epoch) AS created_at, gilded, body, retrieved_on, batch_month
FROM dated WHERE subreddit IS NOT NULL
"""
)

STREAMING_COMMENT_QUARANTINE_SQL = COMMENT_QUARANTINE_SQL

COMMENT_QUARANTINE_STREAM_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + """
SELECT id, retrieved_on, batch_month, created_utc, CASE WHEN epoch IS NULL THEN 'bad_time' ELSE 'no_community' END AS reason
FROM timed WHERE epoch IS NULL OR subreddit IS NULL
"""
)

STREAMING_DAILY_WORD_COUNTS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + """,
words AS (SELECT day, unnest("""
    + CLEAN_WORDS_EXPR
    + """) AS word FROM dated WHERE body IS NOT NULL),
"""
    + STOP_WORDS_CTE
    + """
SELECT day, word, CAST(count(*) AS BIGINT) AS freq FROM words
WHERE word NOT IN (SELECT word FROM stop) GROUP BY day, word
"""
)
