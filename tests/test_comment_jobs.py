"""Comment jobs on small hand-built logs: rank chart, activity, vocabulary, ingest."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import functions as F

from skein.sources.tables import COMMENT_SCHEMA
from skein.plans import activity, comment_rows as row_jobs, communities, ingest, vocabulary
from tables import comment_rows, write_tables


def epoch(text: str) -> str:
    return str(calendar.timegm(dt.datetime.fromisoformat(text).timetuple()))


def month_comments(counts: dict[str, int], day: str) -> list[dict]:
    rows = []
    for name, n in counts.items():
        rows += [{"subreddit": name, "created_utc": epoch(f"{day} 12:00:00")} for _ in range(n)]
    return rows


def test_rank_chart_movement(spark):
    rows = month_comments({"a": 9, "b": 7, "c": 5, "d": 3, "e": 1}, "2015-01-10")
    rows += month_comments({"e": 9, "B": 8, "f": 6, "a": 6, "c": 1}, "2015-02-10")
    # Odd rows: a null community, an unusable time, and a re-fetched line.
    rows += [
        {"subreddit": None, "created_utc": epoch("2015-02-10 12:00:00")},
        {"subreddit": "zz", "created_utc": "n/a"},
    ]
    data = write_tables(spark, {"comments": comment_rows(rows)})
    chart = communities.monthly_rank_chart(spark, data, n=4).orderBy("rank").collect()
    got = [(r["rank"], r["subreddit"], r["count"], r["comment"], r["change"]) for r in chart]
    assert got == [(1, "e", 9, "UP", 4), (2, "B", 8, "TIE", 0), (3, "a", 6, "DOWN", -2), (4, "f", 6, "NEW", 4)]
    assert {str(r["month"]) for r in chart} == {"2015-02-01"}


def test_latest_version_decides(spark):
    rows = [
        {"id": "x", "subreddit": "old", "created_utc": epoch("2015-01-05 00:00:00"), "retrieved_on": 1},
        {"id": "x", "subreddit": "new", "created_utc": epoch("2015-01-05 00:00:00"), "retrieved_on": 2},
        {"id": "x", "subreddit": "new", "created_utc": epoch("2015-01-05 00:00:00"), "retrieved_on": 2},
        {"id": "y", "subreddit": "new", "created_utc": epoch("2015-01-05 00:00:00"), "retrieved_on": 5},
        {"id": "y", "subreddit": "new", "created_utc": "1.42e+09", "retrieved_on": 6},
    ]
    data = write_tables(spark, {"comments": [r for r in comment_rows(rows)]})
    counts = communities.community_month_counts(spark, data).collect()
    assert [(r["subreddit"], r["count"]) for r in counts] == [("new", 1)]
    quarantined = ingest.comment_quarantine(spark, data).collect()
    assert [(r["id"], r["reason"]) for r in quarantined] == [("y", "bad_time")]


def test_activity_profile_and_gilded_rule(spark):
    rows = [
        {"created_utc": epoch("2015-02-28 23:59:59"), "gilded": 1},
        {"created_utc": epoch("2015-03-02 00:10:00"), "gilded": 0},
        {"created_utc": epoch("2015-03-02 00:20:00"), "gilded": 1},
        {"created_utc": epoch("2015-03-09 00:05:00"), "gilded": 2},
        {"created_utc": epoch("2015-03-09 00:06:00"), "gilded": None},
    ]
    data = write_tables(spark, {"comments": comment_rows([dict(r, subreddit="s") for r in rows])})
    hourly = activity.monthly_hourly_activity(spark, data).where(F.col("month") == "2015-03-01").orderBy("day")
    got = [(str(r["day"]), r["hour"], r["hour_index"], r["total_count"], r["gilded_count"]) for r in hourly.collect()]
    assert got == [("2015-03-02", 0, 1, 2, 1), ("2015-03-09", 0, 2, 2, 0)]
    profile = activity.weekday_hour_profile(spark, data).where(F.col("month") == "2015-03-01")
    assert profile.count() == 168
    monday = profile.where((F.col("weekday") == 1) & (F.col("hour") == 0)).first()
    assert (monday["label"], monday["total_count"], monday["gilded_count"]) == ("Monday Hour: 0", 4, 1)
    assert profile.agg(F.sum("total_count")).first()[0] == 4


def test_word_counts_distinct_and_every_copy(spark):
    body = "Spark counts words words"
    rows = [
        {"created_utc": epoch("2015-02-02 10:00:00"), "body": body},
        {"created_utc": epoch("2015-02-02 11:00:00"), "body": body},
        {"created_utc": epoch("2015-02-02 12:00:00"), "body": None},
    ]
    data = write_tables(spark, {"comments": comment_rows(rows)})
    distinct = {r["word"]: r["freq"] for r in vocabulary.daily_word_frequencies(spark, data).collect()}
    every = {r["word"]: r["freq"] for r in vocabulary.daily_word_frequencies_every_copy(spark, data).collect()}
    assert distinct == {"spark": 1, "counts": 1, "words": 2}
    assert every == {"spark": 2, "counts": 2, "words": 4}
    copies = vocabulary.identical_body_counts(spark, data).collect()
    assert [(r["body"], r["copies"]) for r in copies] == [(body, 2)]


def test_ingest_is_order_free_and_idempotent(spark, sf_small):
    from skein.sources.tables import read_comments
    import tempfile

    lines = read_comments(spark, sf_small)
    months = sorted(r.batch_month for r in lines.select("batch_month").distinct().collect())
    a = ingest.CommentStore(spark, tempfile.mkdtemp(prefix="store-a-"))
    a.load(lines, months)
    a.publish()
    b = ingest.CommentStore(spark, tempfile.mkdtemp(prefix="store-b-"))
    for m in reversed(months):
        b.load(lines, [m])
    b.load(lines, months[:2])
    b.publish()
    left = a.clean().orderBy("id").collect()
    right = b.clean().orderBy("id").collect()
    assert left == right
    assert len(left) == a.versions().where(F.col("reason").isNull()).count()


def test_ingest_finds_lines_added_to_a_loaded_month(spark):
    import tempfile

    from skein.sources.tables import read_comments

    first = {"id": "a", "created_utc": "1420070400", "subreddit": "x", "retrieved_on": 1, "batch_month": "2015-01"}
    later = [first | {"retrieved_on": 2, "body": "edited"}, first | {"id": "b"}, first | {"id": "c", "created_utc": "1420070400000"}]
    read = lambda *rows: read_comments(spark, write_tables(spark, {"comments": comment_rows(list(rows))}))
    store = ingest.CommentStore(spark, tempfile.mkdtemp(prefix="store-c-"))
    assert store.load(read(first)) == ["2015-01"]
    store.publish()
    assert store.load(read(*later)) == ["2015-01"]
    store.publish()
    assert {r.id: r.body for r in store.versions().select("id", "body").collect()} == {"a": "edited", "b": "text", "c": "text"}
    assert store.clean().count() == 3  # a time in milliseconds is a time, if a late one
    assert store.load(read(first, *later)) == []


def test_only_lines_of_repeated_ids_are_compared(spark):
    import tempfile

    lines = [{"id": "a", "retrieved_on": 1}, {"id": "b", "retrieved_on": 3}, {"id": "b", "retrieved_on": 2}, {"id": "c", "retrieved_on": 4}, {"id": "c", "retrieved_on": 4}]
    store = ingest.CommentStore(spark, tempfile.mkdtemp(prefix="store-d-"))
    store.load(spark.createDataFrame(comment_rows(lines), COMMENT_SCHEMA))
    current = store.current_lines(f"{store.root}/repeated")
    assert sorted((r.id, r.retrieved_on) for r in current.collect()) == [("a", 1), ("b", 3), ("c", 4)]
    assert {r.id for r in spark.read.parquet(f"{store.root}/repeated").collect()} == {"b", "c"}


def test_ingest_of_bad_comments_only(spark):
    data = write_tables(spark, {"comments": comment_rows([{"id": "a", "created_utc": "n/a", "subreddit": "x"}])})
    assert ingest.comment_ingest(spark, data).count() == 0
    assert [r.reason for r in ingest.comment_quarantine(spark, data).collect()] == ["bad_time"]


def test_vocabulary_of_chosen_days(spark):
    day, next_day = epoch("2015-02-02 10:00:00"), epoch("2015-02-03 00:00:00")
    rows = [
        {"id": "a", "created_utc": day, "body": "Apple apple banana banana banana"},
        {"id": "b", "created_utc": day, "body": "apple grape grape cherry"},
        {"id": "c", "created_utc": day, "body": "apple grape grape cherry"},
        {"id": "d", "created_utc": day, "body": "grape"},
        {"id": "e", "created_utc": day, "body": "stale stale stale", "retrieved_on": 1},
        {"id": "e", "created_utc": next_day, "body": "moved moved moved", "retrieved_on": 2},
        {"id": "f", "created_utc": next_day, "body": "early early early", "retrieved_on": 1},
        {"id": "f", "created_utc": day, "body": None, "retrieved_on": 2},
        {"id": "g", "created_utc": "n/a", "body": "undated undated undated"},
    ]
    data = write_tables(spark, {"comments": comment_rows(rows), "stop_terms": [(" Banana", "own")]})
    found = vocabulary.daily_vocabulary(spark, data, days=["2015-02-02"], min_freq=2).collect()
    assert sorted((str(r["day"]), r["rank"], r["word"], r["freq"]) for r in found) == [("2015-02-02", 1, "apple", 3), ("2015-02-02", 2, "grape", 3)]
    on_day = row_jobs.comments_on_days(spark, data, days=["2015-02-02"]).collect()
    assert {r["id"]: r["body"] for r in on_day} == {r["id"]: r["body"] for r in rows[:4]} | {"f": None}
