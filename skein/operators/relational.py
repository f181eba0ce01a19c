"""General DataFrame steps the comment jobs are built from.

Each is a small, declarative step that Catalyst can push down, prune and
combine with its neighbours; none collects data or changes session settings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.time import utc_date


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep, reorder and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def filter_flagged(df: DataFrame, col: str = "gilded", at_least: bool = False) -> DataFrame:
    """Rows whose flag count is exactly 1 (or at least 1 with ``at_least``); nulls never match."""
    cond = F.col(col) >= 1 if at_least else F.col(col) == 1
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_month(df: DataFrame, epoch: str, month: str) -> DataFrame:
    """Rows whose UTC time (epoch seconds) falls in the month starting on ``month`` (YYYY-MM-01)."""
    start = F.to_date(F.lit(month))
    day = utc_date(epoch)
    return df.where((day >= start) & (day < F.add_months(start, 1)))


def filter_days(df: DataFrame, epoch: str, days: Sequence[str], name: str = "day") -> DataFrame:
    """Rows on the listed UTC dates, with the date kept as a grouping column ``name``."""
    return df.withColumn(name, utc_date(epoch)).where(F.col(name).isin(*[F.to_date(F.lit(d)) for d in days]))


def frequent_words(freqs: DataFrame, min_freq: int, col: str = "freq") -> DataFrame:
    """Words frequent enough to display."""
    return freqs.where(F.col(col) >= min_freq)


def emit_keyed(df: DataFrame, key: Sequence[Column | str], value: Column | str, when: Column | None = None) -> DataFrame:
    """The map step of a keyed count: zero or one (key..., value) row per input row."""
    rows = df if when is None else df.where(when)
    keys = [F.col(k) if isinstance(k, str) else k for k in key]
    return rows.select(*keys, (F.col(value) if isinstance(value, str) else value).alias("value"))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str = "value", name: str = "total") -> DataFrame:
    """The reduce step: a running total per composite key, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def sort_by_weekday(profile: DataFrame, weekday: str = "weekday", hour: str = "hour") -> DataFrame:
    """Order a weekday-hour profile Monday first, then by hour (a total order for display)."""
    return profile.orderBy(weekday, hour)
