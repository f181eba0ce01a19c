"""Activity profiles: comments per second, hour, weekday-hour cell and day.

One scan and one aggregate give both the all-comments and the gilded counts
(a conditional count in the same pass), instead of filtering and scanning
twice. Fixed calendars (168 weekday-hour cells, a run of days) are generated
by exploding a sequence per group, so empty cells appear as 0 without a
cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.time import (
    epoch_seconds,
    iso_weekday,
    local_epoch_seconds,
    month_start,
    to_timestamp,
    utc_date,
    utc_hour,
    weekday_hour_label,
    weekday_name,
)
from skein.operators.versions import dated_comments, latest_comments
from skein.plans.common_sql import LATEST_TIMED_COMMENTS_CTE
from skein.sources.tables import read_comments

HOURS_PER_WEEK = 168


def is_gilded_once(col: str = "gilded"):
    """Gilded exactly once; 0, 2 or more and null do not count."""
    return F.coalesce(F.col(col) == 1, F.lit(False))


def _both_counts():
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(is_gilded_once()).alias("gilded_count"),
    ]


def hourly_counts(comments: DataFrame) -> DataFrame:
    """(day, hour, total_count, gilded_count) per UTC hour holding a comment."""
    dated = dated_comments(comments, ["gilded"])
    return dated.groupBy(utc_date("epoch").alias("day"), utc_hour("epoch").alias("hour")).agg(
        *_both_counts()
    )


def weekday_hour_cells(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Every group in ``df`` times the 168 (weekday, hour) cells of a week."""
    cell = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("_cell")
    return df.select(*group_cols).distinct().select(*group_cols, cell).select(
        *group_cols,
        (F.floor(F.col("_cell") / 24) + 1).cast("int").alias("weekday"),
        F.pmod(F.col("_cell"), F.lit(24)).cast("int").alias("hour"),
    )


def per_second_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per second of time, for all and for gilded-once comments."""
    dated = dated_comments(read_comments(spark, data_dir), ["gilded"])
    return dated.groupBy(to_timestamp("epoch").alias("second")).agg(*_both_counts())


def monthly_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per UTC hour with the hour's position in its month (empty hours absent)."""
    hourly = hourly_counts(read_comments(spark, data_dir)).withColumn("month", month_start("day"))
    w = Window.partitionBy("month").orderBy("day", "hour")
    return hourly.select(
        "month",
        "day",
        "hour",
        F.row_number().over(w).cast("int").alias("hour_index"),
        "total_count",
        "gilded_count",
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, totals in each of the 168 weekday-hour cells (a sum over dates, not a mean)."""
    hourly = hourly_counts(read_comments(spark, data_dir))
    cells = hourly.groupBy(
        month_start("day").alias("month"),
        iso_weekday("day").alias("weekday"),
        F.col("hour"),
    ).agg(F.sum("total_count").alias("total_count"), F.sum("gilded_count").alias("gilded_count"))
    grid = weekday_hour_cells(cells, ["month"])
    return grid.join(cells, ["month", "weekday", "hour"], "left").select(
        "month",
        "weekday",
        weekday_name("weekday").alias("weekday_name"),
        "hour",
        weekday_hour_label("weekday", "hour").alias("label"),
        F.coalesce("total_count", F.lit(0)).cast("long").alias("total_count"),
        F.coalesce("gilded_count", F.lit(0)).cast("long").alias("gilded_count"),
    )


def community_weekday_profile(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Weekday-hour profile (168 cells) of each of the ``n`` most commented communities."""
    latest = latest_comments(read_comments(spark, data_dir), ["subreddit", "created_utc"])
    named = latest.where(F.col("subreddit").isNotNull())
    top = (
        named.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.desc("_n"), F.asc("subreddit"))
        .limit(n)
        .select("subreddit")
    )
    # ``top`` holds at most n rows, so broadcasting it is safe at any scale.
    dated = named.join(F.broadcast(top), "subreddit", "left_semi").withColumn(
        "epoch", epoch_seconds("created_utc")
    ).where(F.col("epoch").isNotNull())
    counts = dated.groupBy(
        "subreddit",
        iso_weekday(utc_date("epoch")).alias("weekday"),
        utc_hour("epoch").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = weekday_hour_cells(top, ["subreddit"])
    return grid.join(counts, ["subreddit", "weekday", "hour"], "left").select(
        "subreddit", "weekday", "hour", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def gilded_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of gilded-once comments in each weekday-hour cell over the whole log."""
    hourly = hourly_counts(read_comments(spark, data_dir))
    cells = hourly.groupBy(iso_weekday("day").alias("weekday"), "hour").agg(
        F.sum("total_count").alias("total_count"), F.sum("gilded_count").alias("gilded_count")
    )
    grid = spark.range(HOURS_PER_WEEK).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"),
        F.pmod(F.col("id"), F.lit(24)).cast("int").alias("hour"),
    )
    joined = grid.join(cells, ["weekday", "hour"], "left")
    total = F.coalesce("total_count", F.lit(0)).cast("long")
    gilded = F.coalesce("gilded_count", F.lit(0)).cast("long")
    return joined.select(
        "weekday",
        "hour",
        total.alias("total_count"),
        gilded.alias("gilded_count"),
        F.when(total > 0, gilded / total).alias("share"),
    )


def local_time_hourly_counts(
    spark: SparkSession, data_dir: str, tz: str = "America/New_York"
) -> DataFrame:
    """Comments per local (date, hour) in zone ``tz``, for all and gilded-once comments."""
    dated = dated_comments(read_comments(spark, data_dir), ["gilded"]).withColumn(
        "_local", local_epoch_seconds("epoch", tz)
    )
    return dated.groupBy(utc_date("_local").alias("day"), utc_hour("_local").alias("hour")).agg(
        *_both_counts()
    )


def unusual_activity_days(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2015-01-01",
    last_day: str = "2015-05-31",
    threshold: float = 2.0,
) -> DataFrame:
    """Daily totals over a date range with a z-score against the range's mean and spread."""
    dated = dated_comments(read_comments(spark, data_dir))
    start, end = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    daily = (
        dated.select(utc_date("epoch").alias("day"))
        .where(F.col("day").between(start, end))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    days = daily.sparkSession.range(1).select(F.explode(F.sequence(start, end)).alias("day"))
    filled = days.join(daily, "day", "left").select(
        "day", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
    # The window spans the requested date range only (one row per day).
    whole = Window.partitionBy()
    mean = F.avg("count").over(whole)
    sd = F.stddev_pop("count").over(whole)
    z = F.when(sd > 0, (F.col("count") - mean) / sd)
    return filled.select("day", "count", z.alias("z")).select(
        "day", "count", "z", F.coalesce(F.abs("z") >= threshold, F.lit(False)).alias("unusual")
    )


def batch_spill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly batch: lines, and how many belong to it, precede it, follow it or have no time."""
    raw = read_comments(spark, data_dir).select(
        "batch_month",
        utc_date(epoch_seconds("created_utc")).alias("_day"),
        F.to_date(F.concat(F.col("batch_month"), F.lit("-01"))).alias("_start"),
    )
    in_month = (F.col("_day") >= F.col("_start")) & (F.col("_day") < F.add_months("_start", 1))
    return raw.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(in_month).alias("in_month"),
        F.count_if(F.col("_day") < F.col("_start")).alias("earlier"),
        F.count_if(F.col("_day") >= F.add_months("_start", 1)).alias("later"),
        F.count_if(F.col("_day").isNull()).alias("no_time"),
    )


_HOURLY_CTE = LATEST_TIMED_COMMENTS_CTE + r""",
hourly AS (
    SELECT day, hour, CAST(count(*) AS BIGINT) AS total_count,
        CAST(count(*) FILTER (WHERE gilded = 1) AS BIGINT) AS gilded_count
    FROM dated GROUP BY day, hour
),
grid AS (
    SELECT CAST(c // 24 + 1 AS INTEGER) AS weekday, CAST(c % 24 AS INTEGER) AS hour FROM range(168) t(c)
)
"""

PER_SECOND_COUNTS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + r"""
SELECT to_timestamp(epoch) AS second, CAST(count(*) AS BIGINT) AS total_count,
    CAST(count(*) FILTER (WHERE gilded = 1) AS BIGINT) AS gilded_count
FROM dated GROUP BY epoch
"""
)

MONTHLY_HOURLY_ACTIVITY_SQL = (
    "WITH "
    + _HOURLY_CTE
    + r"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, day, hour,
    CAST(row_number() OVER (PARTITION BY date_trunc('month', day) ORDER BY day, hour) AS INTEGER) AS hour_index,
    total_count, gilded_count
FROM hourly
"""
)

WEEKDAY_HOUR_PROFILE_SQL = (
    "WITH "
    + _HOURLY_CTE
    + r""",
cells AS (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month, CAST(isodow(day) AS INTEGER) AS weekday, hour,
        sum(total_count) AS total_count, sum(gilded_count) AS gilded_count
    FROM hourly GROUP BY ALL
),
months AS (SELECT DISTINCT month FROM cells)
SELECT m.month, g.weekday,
    ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.weekday] AS weekday_name,
    g.hour,
    ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][g.weekday] || ' Hour: ' || g.hour AS label,
    CAST(coalesce(c.total_count, 0) AS BIGINT) AS total_count,
    CAST(coalesce(c.gilded_count, 0) AS BIGINT) AS gilded_count
FROM months m CROSS JOIN grid g
LEFT JOIN cells c ON c.month = m.month AND c.weekday = g.weekday AND c.hour = g.hour
"""
)

COMMUNITY_WEEKDAY_PROFILE_SQL = (
    "WITH "
    + _HOURLY_CTE
    + r""",
top AS (
    SELECT subreddit FROM latest WHERE subreddit IS NOT NULL
    GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 10
),
counts AS (
    SELECT subreddit, CAST(isodow(day) AS INTEGER) AS weekday, hour, count(*) AS n
    FROM dated WHERE subreddit IN (SELECT subreddit FROM top) GROUP BY ALL
)
SELECT t.subreddit, g.weekday, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM top t CROSS JOIN grid g
LEFT JOIN counts c ON c.subreddit = t.subreddit AND c.weekday = g.weekday AND c.hour = g.hour
"""
)

GILDED_SHARE_BY_HOUR_SQL = (
    "WITH "
    + _HOURLY_CTE
    + r""",
cells AS (
    SELECT CAST(isodow(day) AS INTEGER) AS weekday, hour,
        sum(total_count) AS total_count, sum(gilded_count) AS gilded_count
    FROM hourly GROUP BY ALL
)
SELECT g.weekday, g.hour, CAST(coalesce(c.total_count, 0) AS BIGINT) AS total_count,
    CAST(coalesce(c.gilded_count, 0) AS BIGINT) AS gilded_count,
    CASE WHEN coalesce(c.total_count, 0) > 0 THEN c.gilded_count / c.total_count END AS share
FROM grid g LEFT JOIN cells c ON c.weekday = g.weekday AND c.hour = g.hour
"""
)

LOCAL_TIME_HOURLY_COUNTS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + r""",
local AS (
    SELECT timezone('America/New_York', to_timestamp(epoch)) AS lt, gilded FROM dated
)
SELECT CAST(lt AS DATE) AS day, CAST(hour(lt) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS total_count,
    CAST(count(*) FILTER (WHERE gilded = 1) AS BIGINT) AS gilded_count
FROM local GROUP BY 1, 2
"""
)

UNUSUAL_ACTIVITY_DAYS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + r""",
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2015-01-01', DATE '2015-06-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
filled AS (
    SELECT d.day, CAST(coalesce(n, 0) AS BIGINT) AS count FROM days d LEFT JOIN daily USING (day)
),
stats AS (SELECT avg(count) AS mean, stddev_pop(count) AS sd FROM filled)
SELECT day, count, CASE WHEN sd > 0 THEN (count - mean) / sd END AS z,
    coalesce(abs(CASE WHEN sd > 0 THEN (count - mean) / sd END) >= 2, false) AS unusual
FROM filled, stats
"""
)

BATCH_SPILL_REPORT_SQL = r"""
WITH parsed AS (
    SELECT batch_month,
        TRY_CAST(NULLIF(regexp_extract(created_utc, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS e,
        CAST(batch_month || '-01' AS DATE) AS start
    FROM comments
),
dated AS (
    SELECT batch_month, start,
        CASE WHEN e <= 9223372036854 THEN DATE '1970-01-01' + CAST(floor(e / 86400) AS INTEGER) END AS day
    FROM parsed
)
SELECT batch_month, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE day >= start AND day < start + INTERVAL 1 MONTH) AS BIGINT) AS in_month,
    CAST(count(*) FILTER (WHERE day < start) AS BIGINT) AS earlier,
    CAST(count(*) FILTER (WHERE day >= start + INTERVAL 1 MONTH) AS BIGINT) AS later,
    CAST(count(*) FILTER (WHERE day IS NULL) AS BIGINT) AS no_time
FROM dated GROUP BY batch_month
"""
