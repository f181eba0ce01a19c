"""Notices to commenters about answers to their comments, kept up to date as comments arrive.

An answer may come long before or after the comment that it answers, and a newer
version of either can add, change or take back the notice. Three tables are kept
under a state folder: the current comments by id, the ids of answers by the comment
that they answer, and the notices by the answer's id. A batch looks only at its own
comments and at the answers to them, and rewrites the ranges of ids that these lie in.

A batch that is repeated after a stop writes the same rows in the same places, so
no notice is lost or listed twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.keyed_table import KeyedTable, key_range
from skein.operators.versions import latest_by_key
from skein.session import checkpoint_dir
from skein.sources.tables import COMMENT_SCHEMA, table_path
from skein.streaming.comments import comment_line_stream
from skein.streaming.sink import BATCH_BYTES, run_available, stream_path

KEPT = T.StructType([f for f in COMMENT_SCHEMA.fields if f.name in ("id", "author", "parent_id", "link_id", "body", "retrieved_on")])
ANSWERS = T.StructType([T.StructField(c, T.StringType()) for c in ("link", "answered", "id")] + [T.StructField("batch", T.LongType())])
NOTICES = T.StructType([T.StructField(c, T.StringType()) for c in ("id", "parent", "recipient", "sender", "link_id", "body")] + [T.StructField("batch", T.LongType())])


class ReplyNotices:
    """The notices of one comment stream, under a state folder."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str) -> None:
        self.spark, self.source, self.state_dir = spark, source, state_dir.rstrip("/")
        self.comments = KeyedTable(spark, f"{self.state_dir}/comments", KEPT, "id", "retrieved_on", key_range("id"))
        # An answer that has moved to another comment stays listed under both; its current version decides.
        self.answers = KeyedTable(spark, f"{self.state_dir}/answers", ANSWERS, "link", "batch", key_range("answered"))
        self.notices = KeyedTable(spark, f"{self.state_dir}/notices", NOTICES, "id", "batch", key_range("id"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("batch")
        new = latest_by_key(batch.select(*KEPT.names), ["id"], "retrieved_on").persist()  # read by every step below
        self.comments.upsert(new, batch_id, single=True)
        answered = F.substring("parent_id", F.lit(4), F.length("parent_id"))
        answers = new.where(F.col("parent_id").startswith("t1_")).withColumn("answered", answered)
        self.answers.upsert(answers.select(F.concat_ws("/", "answered", "id").alias("link"), "answered", "id", number), batch_id, single=True)
        arrived = new.select(F.col("id").alias("answered"), F.col("id").alias("link"))
        waiting = self.answers.read(self.answers.parts_of(arrived)).join(arrived.select("answered"), "answered", "left_semi")
        touched = new.select("id").unionByName(waiting.select("id")).distinct().persist()
        stored = self.comments.read(self.comments.parts_of(touched))
        changed = stored.select("id", "author", "parent_id").join(touched, "id", "left_semi")
        changed = changed.withColumn("parent", F.when(F.col("parent_id").startswith("t1_"), answered)).persist()
        above = self.comments.read(self.comments.parts_of(changed.select(F.col("parent").alias("id")))).select(F.col("id").alias("parent"), F.col("author").alias("_to"))
        # One without a recipient takes an earlier notice back.
        told = F.when((F.col("_to") != "[deleted]") & (F.col("author") != "[deleted]") & (F.col("_to") != F.col("author")), F.col("_to"))
        found = changed.join(above, "parent", "left").select("id", "parent", told.alias("recipient"), F.col("author").alias("sender"))
        # Texts join last, and only those of answers.
        texts = stored.where(F.col("parent_id").startswith("t1_") & (F.col("author") != "[deleted]")).select("id", "link_id", "body")
        self.notices.upsert(found.join(texts, "id", "left").select("id", "parent", "recipient", "sender", "link_id", "body", number), batch_id, single=True)
        for kept in (new, touched, changed):
            kept.unpersist()

    def run(self, batch_bytes: int = BATCH_BYTES) -> ReplyNotices:
        run_available(comment_line_stream(self.spark, self.source, batch_bytes), self.update, f"{self.state_dir}/checkpoint")
        return self

    def current(self) -> DataFrame:
        return self.notices.read().where(F.col("recipient").isNotNull()).drop("batch")


def streaming_reply_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is to be told about which answer to a comment of theirs, from the comment stream."""
    source = stream_path(table_path(data_dir, "comments"))
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return ReplyNotices(spark, source, f"{checkpoint_dir(spark)}/streams/reply_notices/{key}").run().current()


# Once the whole table has arrived, the notices equal this batch definition.
STREAMING_REPLY_NOTICES_SQL = r"""
WITH latest AS (
    SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
)
SELECT r.id, p.id AS parent, p.author AS recipient, r.author AS sender, r.link_id, r.body
FROM latest r JOIN latest p ON r.parent_id = 't1_' || p.id
WHERE r.author <> '[deleted]' AND p.author <> '[deleted]' AND r.author <> p.author
"""
