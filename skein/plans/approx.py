"""Approximate comment reports: most frequent items and distinct counts with bounded error.

Top communities and frequent words come from a summary of fixed size per group,
which follows ``TRACKED`` items. Its estimates lie within 3.5 / 16384, about
0.0002, of the group's total. Distinct bodies use HyperLogLog++ with a 1%
relative standard deviation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.text import clean_words
from skein.functions.time import month_start, utc_date
from skein.operators.versions import dated_comments
from skein.plans.vocabulary import remove_stop_words, stopword_set
from skein.sources.tables import read_comments

TRACKED = 12_000  # items that a summary follows; its table has the next power of two above 4/3 of that


def top_items(rows: DataFrame, group: str, item: str, n: int, tracked: int = TRACKED) -> DataFrame:
    """About the ``n`` most frequent items of each group: group, item, estimate and rank."""
    found = rows.groupBy(group).agg(F.call_function("approx_top_k", F.col(item), F.lit(n), F.lit(tracked)).alias("_top"))
    best = Window.partitionBy(group).orderBy(F.desc("estimate"), item)
    return found.select(group, F.inline("_top").alias(item, "estimate")).withColumn("rank", F.row_number().over(best))


def approx_top_communities_per_month(spark: SparkSession, data_dir: str, n: int = 25) -> DataFrame:
    """Approximate top ``n`` communities per UTC month from a fixed-size summary per month."""
    dated = dated_comments(read_comments(spark, data_dir), ["subreddit"]).where(F.col("subreddit").isNotNull())
    top = top_items(dated.select(month_start(utc_date("epoch")).alias("month"), "subreddit"), "month", "subreddit", n)
    return top.select("month", "rank", "subreddit", F.col("estimate").alias("count_est"))


def approx_frequent_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Approximate ``n`` most frequent non-stop words per UTC day, every comment counting."""
    dated = dated_comments(read_comments(spark, data_dir), ["body"]).where(F.col("body").isNotNull())
    words = dated.select(utc_date("epoch").alias("day"), F.explode(clean_words("body")).alias("word"))
    top = top_items(remove_stop_words(words, stopword_set(spark, data_dir)), "day", "word", n)
    return top.select("day", "word", F.col("estimate").alias("freq_est"))


def approx_distinct_bodies_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct comment bodies per UTC day (HyperLogLog++)."""
    dated = dated_comments(read_comments(spark, data_dir), ["body"]).where(F.col("body").isNotNull())
    return dated.groupBy(utc_date("epoch").alias("day")).agg(
        F.approx_count_distinct("body", rsd).cast("long").alias("distinct_est")
    )
