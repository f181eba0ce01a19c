"""Row-level comment jobs: current versions, time projections and selections.

These are the building blocks the reports start from: one current line per
comment id, its parsed time and calendar parts, and simple selections by
gilding, month or day.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.time import calendar_parts, epoch_seconds, to_timestamp, utc_date, utc_time_text
from skein.operators.keyed_table import KeyedTable, key_range
from skein.operators.versions import bodies_of_days, dated_comments, latest_comments
from skein.plans.common_sql import LATEST_TIMED_COMMENTS_CTE
from skein.session import checkpoint_dir
from skein.sources.tables import COMMENT_SCHEMA, read_comments

# The three days the vocabulary job looks at.
VOCABULARY_DAYS = ("2015-02-02", "2015-02-14", "2015-02-27")


def comment_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comment id: its most recently retrieved line, all columns unchanged.

    The lines are put into a stored table by id, where a newer ``retrieved_on``
    wins. Applying them again changes nothing, and a load of a few new lines
    rewrites only the ranges of ids that they fall in.
    """
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    table = KeyedTable(spark, f"{checkpoint_dir(spark)}/comment_versions/{name}", COMMENT_SCHEMA, "id", "retrieved_on", key_range("id"))
    table.upsert(read_comments(spark, data_dir))
    return table.read()


def comment_time_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its community and a readable UTC time (null when the time is unusable)."""
    raw = read_comments(spark, data_dir)
    return raw.select(
        "id", "subreddit", "created_utc", utc_time_text(epoch_seconds("created_utc")).alias("time_text")
    )


def comment_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with a time, with its UTC date, month, day of month, hour and weekday."""
    dated = dated_comments(read_comments(spark, data_dir))
    parts = calendar_parts("epoch")
    return dated.select("id", *[c.alias(n) for n, c in parts.items()])


def gilded_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments (current version) gilded exactly once; time validity does not matter."""
    latest = latest_comments(read_comments(spark, data_dir), ["subreddit", "created_utc", "gilded"])
    return latest.where(F.col("gilded") == 1).select("id", "subreddit", "created_utc", "gilded")


def comments_in_month(
    spark: SparkSession, data_dir: str, month: str = "2015-03-01"
) -> DataFrame:
    """Comments written in one UTC month, whatever batch they arrived in."""
    dated = dated_comments(read_comments(spark, data_dir), ["batch_month"])
    start = F.to_date(F.lit(month))
    day = utc_date("epoch")
    return dated.where((day >= start) & (day < F.add_months(start, 1))).select(
        "id", "batch_month", to_timestamp("epoch").alias("created_at")
    )


def comments_on_days(
    spark: SparkSession, data_dir: str, days: Sequence[str] = VOCABULARY_DAYS
) -> DataFrame:
    """Comments of the chosen UTC days, with the day kept as a grouping column."""
    return bodies_of_days(read_comments(spark, data_dir), days)


COMMENT_LATEST_VERSIONS_SQL = r"""
SELECT * FROM comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
"""

COMMENT_TIME_STRINGS_SQL = r"""
WITH parsed AS (
    SELECT id, subreddit, created_utc,
        TRY_CAST(NULLIF(regexp_extract(created_utc, '^\s*([0-9]+)\s*$', 1), '') AS BIGINT) AS e
    FROM comments
)
SELECT id, subreddit, created_utc,
    CASE WHEN e <= 9223372036854 THEN strftime(make_timestamp(e * 1000000), '%Y-%m-%d %H:%M:%S') END AS time_text
FROM parsed
"""

COMMENT_CALENDAR_PARTS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + r"""
SELECT id, to_timestamp(epoch) AS created_at, day, CAST(month(day) AS INTEGER) AS month,
    CAST(dayofmonth(day) AS INTEGER) AS day_of_month, hour, weekday,
    ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday] AS weekday_name
FROM dated_m
"""
)

GILDED_COMMENTS_SQL = r"""
SELECT id, subreddit, created_utc, gilded FROM comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1 AND gilded = 1
"""

COMMENTS_IN_MONTH_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + r"""
SELECT id, batch_month, to_timestamp(epoch) AS created_at FROM dated
WHERE day >= DATE '2015-03-01' AND day < DATE '2015-04-01'
"""
)

COMMENTS_ON_DAYS_SQL = (
    "WITH "
    + LATEST_TIMED_COMMENTS_CTE
    + r"""
SELECT id, day, body FROM dated
WHERE day IN (DATE '2015-02-02', DATE '2015-02-14', DATE '2015-02-27')
"""
)
