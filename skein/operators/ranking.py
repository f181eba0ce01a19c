"""Counting and ranking keys within periods, and comparing periods.

Ranks are ``row_number`` over (count descending, key ascending), so ties get
distinct ranks. The windows are partitioned by period and run on aggregated
(period, key) counts, never on raw rows. A top-n filter on ``row_number``
lets Catalyst insert a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_period(df: DataFrame, period: str, key: str, name: str = "count") -> DataFrame:
    """Rows per (period, key); null keys are left out. Counting is case-sensitive."""
    return df.where(F.col(key).isNotNull()).groupBy(period, key).agg(F.count(F.lit(1)).alias(name))


def rank_within_period(
    counts: DataFrame, period: str | None, key: str, count: str = "count", name: str = "rank"
) -> DataFrame:
    """Number keys 1, 2, ... within each period by count descending, ties by key ascending."""
    w = Window.orderBy(F.desc(count), F.asc(key))
    if period is not None:
        w = Window.partitionBy(period).orderBy(F.desc(count), F.asc(key))
    return counts.withColumn(name, F.row_number().over(w))


def top_n_per_period(ranked: DataFrame, n: int = 25, rank: str = "rank") -> DataFrame:
    return ranked.where(F.col(rank) <= n)


def previous_period_best_rank(
    ranked: DataFrame,
    period: str,
    key: str,
    rank: str = "rank",
    months: int = 1,
    current: DataFrame | None = None,
) -> DataFrame:
    """Attach ``prev_rank``: the best rank in the previous calendar period among case-folded names.

    The previous ranking is collapsed to one row per (period, folded name)
    before the join, so case variants never multiply rows. The join is on the
    folded name and the period shifted by ``months``, so a gap month yields
    null rather than the month before the gap. ``current`` (default: the
    whole ranking) is the set of rows that receive a ``prev_rank``.
    """
    prev = (
        ranked.select(
            F.add_months(F.col(period), months).alias("_period"),
            F.lower(F.col(key)).alias("_folded"),
            F.col(rank).alias("_r"),
        )
        .groupBy("_period", "_folded")
        .agg(F.min("_r").alias("prev_rank"))
    )
    base = ranked if current is None else current
    cur = base.withColumn("_folded", F.lower(F.col(key)))
    joined = cur.join(
        prev,
        (cur[period] == prev["_period"]) & (cur["_folded"] == prev["_folded"]),
        "left",
    )
    return joined.drop("_period", "_folded").select(*base.columns, "prev_rank")


def movement(rank: Column | str, prev_rank: Column | str) -> tuple[Column, Column]:
    """(comment, change): NEW/TIE/UP/DOWN and prev_rank - rank (the rank itself for NEW)."""
    r = F.col(rank) if isinstance(rank, str) else rank
    p = F.col(prev_rank) if isinstance(prev_rank, str) else prev_rank
    comment = (
        F.when(p.isNull(), F.lit("NEW"))
        .when(p == r, F.lit("TIE"))
        .when(r < p, F.lit("UP"))
        .otherwise(F.lit("DOWN"))
    )
    change = F.coalesce(p - r, r).cast("int")
    return comment, change
