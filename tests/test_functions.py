"""Column expressions: time parsing, calendar parts, tokenising and units."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.functions.text import clean_words, normalized_term, word_tokens
from skein.functions.time import calendar_parts, epoch_seconds, local_epoch_seconds, utc_date, utc_hour, utc_time_text
from skein.functions.units import fahrenheit_to_celsius, fraction_to_percent, trimmed_key


def one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_epoch_parsing_accepts_only_plain_digits(spark):
    values = ["1420070668", " 1420070668 ", "1.42e+09", "1420070668.0", "n/a", "", None, "\t12\n", "99999999999999999999"]
    assert one_col(spark, values, epoch_seconds) == [1420070668, 1420070668, None, None, None, None, None, 12, None]


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    # 1420070668 is Thursday 2015-01-01 00:04:28 UTC; the test session runs in Los Angeles.
    df = spark.createDataFrame([(1420070668,)], "e long")
    parts = df.select(*[c.alias(n) for n, c in calendar_parts("e").items()]).first()
    assert str(parts["day"]) == "2015-01-01"
    assert (parts["month"], parts["day_of_month"], parts["hour"]) == (1, 1, 0)
    assert (parts["weekday"], parts["weekday_name"]) == (4, "Thursday")
    assert df.select(utc_time_text("e")).first()[0] == "2015-01-01 00:04:28"


def test_local_time_applies_daylight_saving(spark):
    # 2015-03-08 06:30 UTC is 01:30 EST; 2015-03-08 07:30 UTC is 03:30 EDT.
    df = spark.createDataFrame([(1425796200,), (1425799800,)], "e long")
    local = df.select(local_epoch_seconds("e", "America/New_York").alias("l"))
    rows = local.select(utc_date("l").cast("string"), utc_hour("l")).collect()
    assert [tuple(r) for r in rows] == [("2015-03-08", 1), ("2015-03-08", 3)]


def test_letter_and_apostrophe_tokens(spark):
    text = ["I can't—really—agree: it's 100% well-known!", "Don’t  PAY $50 for C++ <3", "[deleted]", "123 !!!", None]
    got = one_col(spark, text, word_tokens)
    assert got[0] == ["i", "can't", "really", "agree", "it's", "well", "known"]
    assert got[1] == ["don’t", "pay", "for", "c"]
    assert got[2] == ["deleted"]
    assert got[3] == []
    assert got[4] is None


def test_vocabulary_cleaning(spark):
    text = [
        "I can't—really—agree: it's 100% well-known!",
        "Don’t  PAY $50 for C++ <3",
        "Café\u00a0crème\nLOVE love",
        "[deleted]",
        "123 !!!",
    ]
    got = one_col(spark, text, clean_words)
    assert got == [["cantreallyagree", "wellknown"], ["dont"], ["café", "crème", "love", "love"], ["deleted"], []]


def test_stop_terms_are_trimmed_and_lowered(spark):
    assert one_col(spark, [" also", "The", "plain"], normalized_term) == ["also", "the", "plain"]


def test_celsius_rounds_half_to_even_on_the_written_value(spark):
    temps = [36.5, 31.9, 38.3, 34.7, 32.9, -40.0, None]
    assert one_col(spark, temps, fahrenheit_to_celsius, "double") == [2, 0, 4, 2, 0, -40, None]


def test_percent_and_keys(spark):
    assert one_col(spark, [0.25, 0.5, None], fraction_to_percent, "double") == [25.0, 50.0, None]
    keys = ["London,UK\t", "  Las,Vegas,USA", "Muğla,Turkey"]
    assert one_col(spark, keys, trimmed_key) == ["London,UK", "Las,Vegas,USA", "Muğla,Turkey"]
