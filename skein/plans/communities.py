"""Community rankings: monthly counts, ranks, top-25 charts and rank movement.

All jobs start from the latest line per comment id and its parsed time. The
per-(month, community) counts are a partial/final hash aggregate, so a very
large community costs one row per task before the shuffle. Ranking windows
then run on those counts, one month per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.time import month_start, utc_date
from skein.operators.ranking import (
    count_by_period,
    movement,
    previous_period_best_rank,
    rank_within_period,
    top_n_per_period,
)
from skein.operators.versions import dated_comments, latest_comments
from skein.plans.common_sql import LATEST_TIMED_COMMENTS_CTE
from skein.sources.tables import read_comments


def monthly_community_counts(comments: DataFrame) -> DataFrame:
    """(month, subreddit, count) over comments with a time; names are case-sensitive."""
    dated = dated_comments(comments, ["subreddit"]).select(
        month_start(utc_date("epoch")).alias("month"), "subreddit"
    )
    return count_by_period(dated, "month", "subreddit")


def monthly_community_ranks(comments: DataFrame) -> DataFrame:
    return rank_within_period(monthly_community_counts(comments), "month", "subreddit").withColumn(
        "rank", F.col("rank").cast("int")
    )


def rank_chart(comments: DataFrame, n: int = 25) -> DataFrame:
    """Top ``n`` per month with movement against the whole previous month's ranking.

    The earliest month has nothing to compare with and gives no chart.
    """
    ranked = monthly_community_ranks(comments)
    # prev_rank comes from the previous month's full ranking, not its top n.
    with_prev = previous_period_best_rank(
        ranked, "month", "subreddit", current=top_n_per_period(ranked, n)
    )
    # The earliest month is left out of the chart: a scalar subquery, run once.
    first = ranked.agg(F.min("month")).scalar()
    comment, change = movement("rank", "prev_rank")
    return (
        with_prev.where(F.col("month") > first)
        .select(
            "month",
            "rank",
            "subreddit",
            "count",
            F.col("prev_rank").cast("int").alias("prev_rank"),
            comment.alias("comment"),
            change.alias("change"),
        )
    )


def community_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per community and UTC month."""
    return monthly_community_counts(read_comments(spark, data_dir)).select("month", "subreddit", "count")


def community_month_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every community ranked within every month by comment count."""
    return monthly_community_ranks(read_comments(spark, data_dir)).select(
        "month", "subreddit", "count", "rank"
    )


def top_communities_per_month(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` most commented communities of every month, the first month included."""
    ranked = monthly_community_ranks(read_comments(spark, data_dir))
    return top_n_per_period(ranked, n).select("month", "rank", "subreddit", "count")


def previous_month_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each community-month rank with the best case-folded rank of the previous month."""
    ranked = monthly_community_ranks(read_comments(spark, data_dir))
    return previous_period_best_rank(ranked, "month", "subreddit").select(
        "month", "subreddit", "rank", F.col("prev_rank").cast("int").alias("prev_rank")
    )


def monthly_rank_chart(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Top 25 communities per month and how each moved since the previous calendar month."""
    return rank_chart(read_comments(spark, data_dir), n)


def overall_top_communities(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """The ``n`` most commented communities over the whole log, whatever the time."""
    latest = latest_comments(read_comments(spark, data_dir), ["subreddit"])
    counts = latest.where(F.col("subreddit").isNotNull()).groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("count")
    )
    # A distributed top-k (per-task heaps, one small merge); the window then
    # numbers at most n rows.
    top = counts.orderBy(F.desc("count"), F.asc("subreddit")).limit(n)
    w = Window.orderBy(F.desc("count"), F.asc("subreddit"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "subreddit", "count")


def rising_communities(
    spark: SparkSession, data_dir: str, first_month: str = "2015-01-01", months: int = 5
) -> DataFrame:
    """Communities whose rank improved in every one of ``months`` consecutive months."""
    ranked = monthly_community_ranks(read_comments(spark, data_dir))
    start = F.to_date(F.lit(first_month))
    window = ranked.where(
        (F.col("month") >= start) & (F.col("month") < F.add_months(start, months))
    ).withColumn("_i", F.months_between(F.col("month"), start).cast("int"))
    per = window.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("_i", "rank"))).alias("_ranks"),
    )
    ranks = F.transform(F.col("_ranks"), lambda s: s.getField("rank"))
    improving = F.forall(
        F.sequence(F.lit(2), F.lit(months)),
        lambda k: F.element_at(ranks, k) < F.element_at(ranks, k - 1),
    )
    return per.where((F.col("_n") == months) & improving).select(
        "subreddit",
        F.element_at(ranks, 1).alias("rank_jan"),
        F.element_at(ranks, months).alias("rank_may"),
        (F.element_at(ranks, 1) - F.element_at(ranks, months)).cast("int").alias("gain"),
    )


def community_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community names written in more than one letter case, with each spelling's count."""
    latest = latest_comments(read_comments(spark, data_dir), ["subreddit"])
    spelled = (
        latest.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("folded", F.lower("subreddit"))
    )
    w = Window.partitionBy("folded")
    return (
        spelled.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .select("folded", "subreddit", "count")
    )


_RANKED_CTE = LATEST_TIMED_COMMENTS_CTE + r""",
counts AS (
    SELECT month, subreddit, CAST(count(*) AS BIGINT) AS count
    FROM dated_m WHERE subreddit IS NOT NULL GROUP BY month, subreddit
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, subreddit) AS INTEGER) AS rank
    FROM counts
),
prev AS (
    SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, lower(subreddit) AS folded, min(rank) AS prev_rank
    FROM ranked GROUP BY 1, 2
),
with_prev AS (
    SELECT r.*, CAST(p.prev_rank AS INTEGER) AS prev_rank
    FROM ranked r LEFT JOIN prev p ON p.month = r.month AND p.folded = lower(r.subreddit)
)
"""

COMMUNITY_MONTH_COUNTS_SQL = "WITH " + _RANKED_CTE + "SELECT month, subreddit, count FROM counts"

COMMUNITY_MONTH_RANK_SQL = "WITH " + _RANKED_CTE + "SELECT month, subreddit, count, rank FROM ranked"

TOP_COMMUNITIES_PER_MONTH_SQL = (
    "WITH " + _RANKED_CTE + "SELECT month, rank, subreddit, count FROM ranked WHERE rank <= 25"
)

PREVIOUS_MONTH_RANKS_SQL = (
    "WITH " + _RANKED_CTE + "SELECT month, subreddit, rank, prev_rank FROM with_prev"
)

MONTHLY_RANK_CHART_SQL = (
    "WITH "
    + _RANKED_CTE
    + r"""
SELECT month, rank, subreddit, count, prev_rank,
    CASE WHEN prev_rank IS NULL THEN 'NEW' WHEN prev_rank = rank THEN 'TIE'
         WHEN rank < prev_rank THEN 'UP' ELSE 'DOWN' END AS comment,
    CAST(coalesce(prev_rank - rank, rank) AS INTEGER) AS change
FROM with_prev
WHERE rank <= 25 AND month > (SELECT min(month) FROM ranked)
"""
)

OVERALL_TOP_COMMUNITIES_SQL = r"""
WITH latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
counts AS (
    SELECT subreddit, CAST(count(*) AS BIGINT) AS count FROM latest
    WHERE subreddit IS NOT NULL GROUP BY subreddit
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, subreddit) AS INTEGER) AS rank, subreddit, count
FROM counts ORDER BY count DESC, subreddit LIMIT 25
"""

RISING_COMMUNITIES_SQL = (
    "WITH "
    + _RANKED_CTE
    + r""",
w AS (
    SELECT subreddit, month, rank,
        lag(rank) OVER (PARTITION BY subreddit ORDER BY month) AS prev
    FROM ranked WHERE month BETWEEN DATE '2015-01-01' AND DATE '2015-05-01'
)
SELECT subreddit,
    max(rank) FILTER (WHERE month = DATE '2015-01-01') AS rank_jan,
    max(rank) FILTER (WHERE month = DATE '2015-05-01') AS rank_may,
    CAST(max(rank) FILTER (WHERE month = DATE '2015-01-01')
       - max(rank) FILTER (WHERE month = DATE '2015-05-01') AS INTEGER) AS gain
FROM w GROUP BY subreddit
HAVING count(*) = 5 AND count(*) FILTER (WHERE prev IS NULL OR rank < prev) = 5
"""
)

COMMUNITY_CASE_VARIANTS_SQL = r"""
WITH latest AS (
    SELECT * FROM comments
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
),
spelled AS (
    SELECT lower(subreddit) AS folded, subreddit, CAST(count(*) AS BIGINT) AS count
    FROM latest WHERE subreddit IS NOT NULL GROUP BY subreddit
)
SELECT folded, subreddit, count FROM spelled
WHERE folded IN (SELECT folded FROM spelled GROUP BY folded HAVING count(*) >= 2)
"""
