"""Running comment counts that each micro-batch brings up to date.

The current version of every comment is kept in a table by id. A batch is compared
with the versions that it replaces: what they counted for is taken away, what the
new ones count for is added. Only these differences are stored, so an update reads
the ranges of ids that the batch touches and neither the log nor the history. The
counts are the sums of all differences.

A batch that is repeated after a stop starts from the table as it was before it and
writes the same differences in the same place, so nothing counts twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.time import epoch_seconds, month_start, utc_date, utc_hour
from skein.operators.keyed_table import KeyedTable, key_range
from skein.operators.versions import latest_by_key
from skein.plans.activity import is_gilded_once
from skein.plans.common_sql import LATEST_TIMED_COMMENTS_CTE
from skein.plans.communities import COMMUNITY_MONTH_COUNTS_SQL
from skein.session import checkpoint_dir
from skein.sources.tables import COMMENT_SCHEMA, table_path
from skein.streaming.comments import comment_line_stream
from skein.streaming.sink import BATCH_BYTES, BatchLog, run_available, stream_path

COUNTED = T.StructType([f for f in COMMENT_SCHEMA.fields if f.name in ("id", "subreddit", "created_utc", "gilded", "retrieved_on")])

# One row for each hour, community and batch; month and hour counts are sums over them.
DIFFERENCES = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("gilded", T.LongType()),
    ]
)


class RunningCounts:
    """Counts of one comment stream, under a state folder."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str) -> None:
        self.spark, self.source, self.state_dir = spark, source, state_dir.rstrip("/")
        self.versions = KeyedTable(spark, f"{self.state_dir}/versions", COUNTED, "id", "retrieved_on", key_range("id"))
        self.log = BatchLog(f"{self.state_dir}/differences", DIFFERENCES)

    def differences(self, new: DataFrame, batch_id: int) -> DataFrame:
        """What a batch, one row per comment, adds to each hour and community, and takes away where it replaces a version."""
        old = self.versions.read(self.versions.parts_of(new), batch_id).select(F.col("id").alias("_id"), F.struct(*COUNTED.names).alias("_old"))
        newer = new.join(old, F.col("id") == F.col("_id"), "left").where("_old IS NULL OR retrieved_on > _old.retrieved_on")
        sides = F.array(F.struct(F.lit(1).alias("sign"), F.struct(*COUNTED.names).alias("c")), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("c")))
        both = newer.select(F.inline(sides)).where("c IS NOT NULL").select("sign", "c.*").withColumn("_e", epoch_seconds("created_utc"))
        counted = both.where(F.col("_e").isNotNull()).groupBy(utc_date("_e").alias("day"), utc_hour("_e").alias("hour"), "subreddit")
        return counted.agg(F.sum("sign").alias("total"), F.sum(F.when(is_gilded_once(), F.col("sign")).otherwise(0)).alias("gilded"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        new = latest_by_key(batch.select(*COUNTED.names), ["id"], "retrieved_on").persist()  # read by every step below
        self.log.writer(lambda rows: self.differences(rows, batch_id))(new, batch_id)
        self.versions.upsert(new, batch_id)
        new.unpersist()

    def run(self, batch_bytes: int = BATCH_BYTES) -> RunningCounts:
        run_available(comment_line_stream(self.spark, self.source, batch_bytes), self.update, f"{self.state_dir}/checkpoint")
        return self

    def by(self, *keys: Column | str) -> DataFrame:
        """The counts summed by ``keys``, without those that fell to nothing."""
        sums = self.log.read(self.spark).groupBy(*keys).agg(F.sum("total").alias("total_count"), F.sum("gilded").alias("gilded_count"))
        return sums.where(F.col("total_count") > 0)


def running_counts(spark: SparkSession, data_dir: str) -> RunningCounts:
    """Runs (or resumes) the counts over the comments of ``data_dir``."""
    source = stream_path(table_path(data_dir, "comments"))
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return RunningCounts(spark, source, f"{checkpoint_dir(spark)}/streams/comment_counts/{key}").run()


def streaming_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment counts per UTC hour from the comment stream, all and gilded-once."""
    return running_counts(spark, data_dir).by("day", "hour")


def streaming_community_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running comment counts per community and UTC month from the comment stream."""
    known = running_counts(spark, data_dir).by(month_start("day").alias("month"), "subreddit").where(F.col("subreddit").isNotNull())
    return known.select("month", "subreddit", F.col("total_count").alias("count"))


# Once the whole table has arrived, the counts equal these batch definitions.
STREAMING_HOURLY_COUNTS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + """
SELECT day, hour, CAST(count(*) AS BIGINT) AS total_count,
    CAST(count(*) FILTER (WHERE gilded = 1) AS BIGINT) AS gilded_count
FROM dated GROUP BY day, hour
"""
)

STREAMING_COMMUNITY_MONTH_COUNTS_SQL = COMMUNITY_MONTH_COUNTS_SQL
