"""Latest-version selection (upsert semantics as an aggregate).

Comment dumps and saved API responses hold several versions of one record.
Picking the newest one per key is written as a ``max_by`` aggregate instead of
a ``row_number`` window: an aggregate is combined map-side before the shuffle,
so a key with very many copies (a hot key) shrinks to one row per task before
it is exchanged, while a window would sort all its copies in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.time import epoch_seconds, utc_date


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` value.

    Only ``columns`` (default: every other column) are carried through the
    shuffle, so callers that need two fields shuffle two fields. When several
    rows share the largest ``order`` value, one of them is returned.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    carried = [c for c in dict.fromkeys([order, *columns]) if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in carried]), F.col(order)).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_v").getField(c).alias(c) for c in carried])


def latest_comments(comments: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per comment id: the line with the largest ``retrieved_on``.

    Lines equal in ``id`` and ``retrieved_on`` are identical copies, so the
    choice is unique. Exact repeated lines collapse to one.
    """
    if columns is None:
        columns = [c for c in comments.columns if c != "id"]
    out = latest_by_key(comments, ["id"], "retrieved_on", columns)
    return out.select("id", *columns)


def timed_comments(comments: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Latest version per id with its parsed time as ``epoch`` (null when unusable)."""
    cols = list(dict.fromkeys(["created_utc", *columns]))
    latest = latest_comments(comments, cols)
    return latest.withColumn("epoch", epoch_seconds("created_utc"))


def dated_comments(comments: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Latest version per id, keeping only comments with a usable time."""
    return timed_comments(comments, columns).where(F.col("epoch").isNotNull())


def bodies_of_days(comments: DataFrame, days: Sequence[str]) -> DataFrame:
    """(id, day, body) of the current comments written on the given UTC days.

    A line's own time tells whether its body can be needed, so bodies of other
    days are left out before the shuffle that finds the latest versions.
    """
    day = utc_date(epoch_seconds("created_utc"))
    wanted = F.when(day.isin(*[F.to_date(F.lit(d)) for d in days]), day)
    lines = comments.select("id", "retrieved_on", "body", wanted.alias("day"))
    lines = lines.withColumn("body", F.when(F.col("day").isNotNull(), F.col("body")))
    return latest_by_key(lines, ["id"], "retrieved_on", ["day", "body"]).where(F.col("day").isNotNull()).select("id", "day", "body")
