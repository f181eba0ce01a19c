"""Who talks to whom: comment threads, influence, communities with the same commenters, and whether commenters stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.time import month_start, utc_date
from skein.operators.forest import tree_positions
from skein.operators.link_rank import link_rank
from skein.operators.versions import dated_comments, latest_comments
from skein.plans.common_sql import LATEST_TIMED_COMMENTS_CTE
from skein.session import checkpoint_dir, kept, new_folder
from skein.sources.tables import read_comments

STRIPE = 500  # communities that meet as many others in one task
MOST_PARTS = 2000
MEMBERSHIPS = 40_000  # whose recommendations one task adds up; each brings as many rows as there are neighbours
NEIGHBOURS = 50  # related communities that a community speaks for


def known_author(author: str = "author") -> Column:
    return F.coalesce(F.col(author) != "[deleted]", F.lit(False))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each comment stands in its thread: depth, top-level comment, replies and all comments below it.

    Comments whose thread is incomplete, or whose parents run in a circle, have nulls.
    """
    latest = latest_comments(read_comments(spark, data_dir), ["parent_id"])
    # A parent that is neither a post nor a comment has a name that no comment has.
    parent = F.when(F.col("parent_id").startswith("t3_"), None).when(F.col("parent_id").startswith("t1_"), F.substring("parent_id", F.lit(4), F.length("parent_id"))).otherwise(F.lit("\0"))
    found = tree_positions(latest.select("id", parent.alias("parent")))
    return found.select("id", F.col("depth").cast("int").alias("depth"), F.col("root").alias("top_id"), F.col("children").alias("replies"), "below")


def shared_members(members: DataFrame, stripe: int = STRIPE) -> DataFrame:
    """For each two groups (``a`` before ``b``) that share a member, how many they share.

    ``members`` has distinct rows (group, member). One who is in very many groups
    makes a pair for each two of them. So the groups are dealt into stripes, and a
    member's groups of any two stripes go as two lists to where these stripes
    meet. The pairs are made and added up there: what is shuffled grows with the
    lists and with the number of different pairs, not with all pairs of all members.
    """
    stripes = max(1, -(-members.select("group").distinct().count() // stripe))
    stripe_of = F.pmod(F.xxhash64("group"), F.lit(stripes)).alias("stripe")
    lists = members.repartition("member").groupBy("member", stripe_of).agg(F.collect_list("group").alias("groups"))
    left, right = lists.select("member", F.col("stripe").alias("x"), F.col("groups").alias("left")), lists.select("member", F.col("stripe").alias("y"), F.col("groups").alias("right"))
    # Who is in one group only makes no pair.
    met = left.join(right, "member").where("x < y OR x = y AND size(left) > 1").select("x", "y", "left", "right")
    # A number of partitions of its own, as short lists make many pairs.
    met = met.repartition(min(stripes * (stripes + 1), MOST_PARTS) + 11, "x", "y")
    pairs = met.select("x", "y", "right", F.explode("left").alias("one")).select("x", "y", "one", F.explode("right").alias("other")).where("x < y OR one < other")
    return pairs.groupBy(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).agg(F.count("*").alias("shared"))


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who comments where, once each: (group, member), with communities in lower case."""
    latest = latest_comments(read_comments(spark, data_dir), ["subreddit", "author"])
    return latest.where(known_author() & F.col("subreddit").isNotNull()).select(F.lower("subreddit").alias("group"), F.col("author").alias("member")).distinct()


def related_communities(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each community the ``n`` others that have most of their commenters in common with it."""
    checkpoint_dir(spark)
    return most_related(community_members(spark, data_dir).checkpoint(), n)


def most_related(members: DataFrame, n: int) -> DataFrame:
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    pairs = shared_members(members).join(sizes.select(F.col("group").alias("a"), F.col("size").alias("na")), "a").join(sizes.select(F.col("group").alias("b"), F.col("size").alias("nb")), "b")
    overlap = (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("overlap")
    both = F.inline(F.array(F.struct(F.col("a").alias("community"), F.col("b").alias("related")), F.struct(F.col("b").alias("community"), F.col("a").alias("related"))))
    best = Window.partitionBy("community").orderBy(F.desc("overlap"), F.desc("shared"), "related")
    ranked = pairs.select("shared", overlap, both).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n).select("community", "rank", "related", "shared", "overlap")


def community_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each commenter the ``n`` communities that suit them best among those they have not commented in."""
    checkpoint_dir(spark)
    return recommended(community_members(spark, data_dir).checkpoint(), n)


def recommended(members: DataFrame, n: int, neighbours: int = NEIGHBOURS) -> DataFrame:
    """What the groups of each member have in common with other groups, added up: (author, rank, community, score).

    A group speaks for the ``neighbours`` others that share most of its members.
    What it says counts for less the more groups the member is in, so scores of
    different members can be compared: 1 would mean the very same members. Ties
    go by name. A member whose groups share no one with others gets nothing.
    """
    folder = new_folder(members.sparkSession, "related_groups")
    most_related(members, neighbours).select(F.col("community").alias("group"), "related", "overlap").write.parquet(folder)
    # Read back, its size is known: it is small, so it comes to the members and what is said to them isn't shuffled.
    related = members.sparkSession.read.schema("group string, related string, overlap double").parquet(folder)
    itself = related.select("group", F.col("group").alias("related"), F.lit(None).cast("double").alias("overlap")).distinct()
    parts = max(1, -(-members.count() // MEMBERSHIPS))
    known = members.repartition(parts, "member").groupBy("member").agg(F.collect_list("group").alias("known"))
    heard = known.select("member", F.size("known").alias("groups"), F.explode("known").alias("group")).join(related.unionByName(itself), "group")
    said = heard.groupBy("member", F.col("related").alias("group")).agg(F.sum("overlap").alias("said"), F.max("groups").alias("groups"), F.max(F.col("overlap").isNull()).alias("is_known"))
    new = said.where("NOT is_known").withColumn("score", F.round(F.col("said") / F.col("groups"), 12))
    ranked = new.withColumn("rank", F.row_number().over(Window.partitionBy("member").orderBy(F.desc("score"), "group")))
    return ranked.where(F.col("rank") <= n).select(F.col("member").alias("author"), "rank", F.col("group").alias("community"), "score")


def influential_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commenter's replies received and influence: replies from influential commenters count for more.

    Answers to oneself don't count. All influence adds up to 1.
    """
    latest = kept(latest_comments(read_comments(spark, data_dir), ["author", "parent_id"]).where(known_author()), "commenters")
    answered = latest.select(F.concat(F.lit("t1_"), "id").alias("parent_id"), F.col("author").alias("target"))
    # Top-level comments name a post, which no comment answers to.
    replies = latest.where(F.col("parent_id").startswith("t1_")).select("parent_id", F.col("author").alias("source")).join(answered, "parent_id").where("source <> target")
    links = kept(replies.groupBy("source", "target").agg(F.count("*").alias("weight")), "replies")
    received = links.groupBy(F.col("target").alias("id")).agg(F.sum("weight").alias("received"))
    ranks = link_rank(kept(latest.select(F.col("author").alias("id")).distinct(), "authors"), links)
    return ranks.join(received, "id", "left").select(F.col("id").alias("author"), F.coalesce("received", F.lit(0)).alias("replies_received"), F.col("rank").alias("influence"))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the commenters who first appear in a month, how many comment in each month from then on."""
    dated = dated_comments(read_comments(spark, data_dir), ["author"]).where(known_author())
    months = dated.groupBy("author").agg(F.collect_set(month_start(utc_date("epoch"))).alias("months"))
    seen = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = seen.groupBy("cohort", "month").agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("size", size).select("cohort", "month", "size", "active", (F.col("active") / F.col("size")).alias("share"))


COMMENT_THREADS_SQL = r"""
WITH RECURSIVE latest AS (
    SELECT id, parent_id FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
tree AS (
    SELECT id, 1 AS depth, id AS top_id FROM latest WHERE starts_with(parent_id, 't3_')
    UNION ALL SELECT c.id, t.depth + 1, t.top_id FROM tree t JOIN latest c ON c.parent_id = 't1_' || t.id
),
under AS (
    SELECT id AS above, id FROM tree
    UNION ALL SELECT u.above, c.id FROM under u JOIN latest c ON c.parent_id = 't1_' || u.id
),
belows AS (SELECT above AS id, count(*) - 1 AS below FROM under GROUP BY above),
answers AS (SELECT substr(parent_id, 4) AS id, count(*) AS replies FROM latest WHERE starts_with(parent_id, 't1_') GROUP BY ALL)
SELECT id, depth, top_id, CASE WHEN depth IS NOT NULL THEN coalesce(replies, 0) END AS replies, below
FROM latest LEFT JOIN tree USING (id) LEFT JOIN belows USING (id) LEFT JOIN answers USING (id)
"""

RELATED_COMMUNITIES_SQL = r"""
WITH latest AS (
    SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
members AS (SELECT DISTINCT lower(subreddit) AS community, author FROM latest WHERE subreddit IS NOT NULL AND author <> '[deleted]'),
sizes AS (SELECT community, count(*) AS n FROM members GROUP BY ALL),
pairs AS (
    SELECT a.community, b.community AS related, count(*) AS shared
    FROM members a JOIN members b ON a.author = b.author AND a.community <> b.community GROUP BY ALL
),
scored AS (
    SELECT p.*, shared / (a.n + b.n - shared) AS overlap
    FROM pairs p JOIN sizes a ON a.community = p.community JOIN sizes b ON b.community = p.related
)
SELECT community, CAST(row_number() OVER (PARTITION BY community ORDER BY overlap DESC, shared DESC, related) AS INTEGER) AS rank, related, shared, overlap
FROM scored QUALIFY rank <= 10
"""

COMMENTER_RETENTION_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + """,
seen AS (SELECT DISTINCT author, month FROM dated_m WHERE author <> '[deleted]'),
firsts AS (SELECT author, min(month) AS cohort FROM seen GROUP BY author),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT cohort, month, size, count(*) AS active, count(*) / size AS share
FROM seen JOIN firsts USING (author) JOIN sizes USING (cohort) GROUP BY cohort, month, size
"""
)
