"""Streaming restarts, approximate reports and their error bounds."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skein.plans import approx, communities, forecasts, ingest, vocabulary
from skein.sources.tables import COMMENT_SCHEMA, read_comments, read_table
from skein.streaming import comments as comment_streams
from skein.streaming import counts as count_streams
from skein.streaming import forecasts as forecast_streams
from tables import comment_rows


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_comment_stream_survives_restart(spark, sf_small):
    lines = read_comments(spark, sf_small)
    source = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(source, "comments.parquet")
    months = sorted(r.batch_month for r in lines.select("batch_month").distinct().collect())
    # First run sees the first two monthly batches only.
    lines.where(F.col("batch_month").isin(months[:2])).write.parquet(table)
    first = count_streams.streaming_community_month_counts(spark, source).count()
    assert first > 0
    # The remaining batches arrive; the restarted stream reads only them.
    lines.where(~F.col("batch_month").isin(months[:2])).write.mode("append").parquet(table)
    streamed = count_streams.streaming_community_month_counts(spark, source)
    batch = communities.community_month_counts(spark, sf_small)
    assert sorted_rows(streamed) == sorted_rows(batch)
    # Running again with no new input changes nothing.
    again = count_streams.streaming_community_month_counts(spark, source)
    assert sorted_rows(again) == sorted_rows(batch)
    ingested = comment_streams.streaming_comment_ingest(spark, source)
    assert ingested.count() == ingested.select("id").distinct().count()


def test_compacted_log_gives_the_same_table(spark, sf_small):
    lines = read_comments(spark, sf_small)
    source = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(source, "comments.parquet")
    months = sorted(r.batch_month for r in lines.select("batch_month").distinct().collect())
    state = tempfile.mkdtemp(prefix="stream-state-")
    stream = comment_streams.CommentVersionStream(spark, table + "*", state)
    for i, month in enumerate(months):
        lines.where(F.col("batch_month") == month).write.mode("append").parquet(table)
        # Compact after every second batch, so reads mix a compaction and a tail.
        stream.run(compact_every=2)
    assert stream.log.compacted_upto(spark) >= 1
    streamed = comment_streams.ingested(stream.current())
    batch = ingest.comment_ingest(spark, sf_small).select(*streamed.columns)
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_counts_follow_new_versions_and_repeated_batches(spark):
    source, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    counts = count_streams.RunningCounts(spark, f"{source}/comments*", state)
    january, february = "1420070400", "1422748800"
    comment = lambda i, t, when, community, gilded=0: {"id": i, "retrieved_on": t, "created_utc": when, "subreddit": community, "gilded": gilded}
    batches = [
        [comment("a", 5, january, "x"), comment("b", 5, january, "x", 1), comment("c", 5, "n/a", "x")],
        # A later version moves one comment, spoils another and mends a third; an older one of the first changes nothing.
        [comment("a", 6, february, "y"), comment("b", 6, None, "x", 1), comment("c", 6, january, None), comment("a", 4, january, "z")],
    ]
    want = [{("2015-01-01", "x"): (2, 1)}, {("2015-02-01", "y"): (1, 0), ("2015-01-01", None): (1, 0)}]
    found = lambda: {(str(r.day), r.subreddit): (r.total_count, r.gilded_count) for r in counts.by("day", "subreddit").collect()}
    for rows, expected in zip(batches, want, strict=True):
        spark.createDataFrame(comment_rows(rows), COMMENT_SCHEMA).write.mode("append").parquet(f"{source}/comments.parquet")
        assert counts.run() and found() == expected
    # As after a stop between writing a batch and noting it down.
    counts.update(spark.createDataFrame(comment_rows(batches[1]), COMMENT_SCHEMA), counts.log.last_batch(spark))
    assert found() == want[1]


def test_forecast_stream_matches_batch_upsert(spark, odd_dir):
    streamed = forecast_streams.streaming_forecast_upsert(spark, odd_dir)
    batch = forecasts.forecast_hourly_upsert(spark, odd_dir).select(*streamed.columns)
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_top_items_bound_with_a_hot_key(spark):
    # One key holds a third of all rows; the rest is a long tail.
    n = 30000
    keys = ["hot"] * (n // 3) + [f"k{i % 5000}" for i in range(n - n // 3)]
    df = spark.createDataFrame(pd.DataFrame({"g": ["x"] * n, "item": keys})).repartition(8)
    for tracked, size in ((96, 128), (approx.TRACKED, 16384)):
        est = {r["item"]: r["estimate"] for r in approx.top_items(df, "g", "item", 20, tracked).collect()}
        exact = pd.Series(keys).value_counts()
        assert 1 <= len(est) <= 20 and max(est, key=est.get) == "hot"
        assert all(abs(exact[item] - v) <= n * 3.5 / size for item, v in est.items())


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_approximate_reports_within_bounds(spark, request, which):
    sf_small = request.getfixturevalue(which)
    est = approx.approx_top_communities_per_month(spark, sf_small).collect()
    exact = communities.community_month_rank(spark, sf_small).collect()
    by_month = {}
    for r in exact:
        by_month.setdefault(r["month"], {})[r["subreddit"]] = r["count"]
    for r in est:
        total = sum(by_month[r["month"]].values())
        assert abs(r["count_est"] - by_month[r["month"]][r["subreddit"]]) <= 0.001 * total
    for month, counts in by_month.items():
        ranked = sorted(counts.values(), reverse=True)
        c25 = ranked[min(24, len(ranked) - 1)]
        got = {r["subreddit"] for r in est if r["month"] == month}
        assert len(got) <= 25
        total = sum(counts.values())
        assert all(s in got for s, c in counts.items() if c > c25 + 0.002 * total)

    exact_words = {}
    for r in vocabulary.remove_stop_words(vocabulary.daily_word_frequencies_every_copy(spark, sf_small), vocabulary.stopword_set(spark, sf_small)).collect():
        exact_words.setdefault(r["day"], {})[r["word"]] = r["freq"]
    found = {}
    for r in approx.approx_frequent_words(spark, sf_small).collect():
        found.setdefault(r["day"], {})[r["word"]] = r["freq_est"]
    for day, counts in exact_words.items():
        total, least = sum(counts.values()), sorted(counts.values(), reverse=True)[:20][-1]
        got = found.get(day, {})
        assert len(got) <= 20 and all(abs(counts[w] - n) <= 0.001 * total for w, n in got.items())
        assert all(w in got for w, n in counts.items() if n > least + 0.002 * total)

    distinct = {r["day"]: r["distinct_est"] for r in approx.approx_distinct_bodies_per_day(spark, sf_small).collect()}
    copies = vocabulary.identical_body_counts(spark, sf_small).groupBy("day").count().collect()
    for r in copies:
        assert abs(distinct[r["day"]] - r["count"]) <= 0.05 * r["count"]


def test_temperature_quantiles_are_city_values(spark, odd_dir):
    q = {r["city"]: r for r in forecasts.forecast_temperature_quantiles(spark, odd_dir).collect()}
    values = forecasts.explode_hourly(
        read_table(spark, odd_dir, "forecasts").withColumn("city", F.trim("city")), ["city"]
    ).where(F.col("temperature").isNotNull())
    temps = {}
    for r in values.select("city", "temperature").collect():
        temps.setdefault(r["city"].strip(), []).append(r["temperature"])
    for city, row in q.items():
        xs = sorted(temps[city])
        n = len(xs)
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[name]]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_comment_schema_is_declared():
    assert len(COMMENT_SCHEMA.fields) == 22
