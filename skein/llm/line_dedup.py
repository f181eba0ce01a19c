"""Removing passages of three or more lines that were seen before.

Lines with a word in them are compared in overlapping windows of three. The
first occurrence of a window, by doc_id and then by line, stays. All lines that
a later occurrence covers go, and overlapping windows merge, so a repeated
passage of any length from three lines on disappears as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.tables import read_table

WINDOW = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each text with lines to remove: ``row`` (a hash of doc_id and text) and their numbers, from 0."""
    numbered = F.transform(F.split("text", "\n"), lambda line, n: F.struct(n.alias("n"), F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "").alias("line")))
    lines = F.filter(numbered, lambda x: x["line"] != "")
    line = lambda place, part: F.element_at("lines", place)[part]
    places = lambda k: [k + j for j in range(WINDOW)]
    windows = F.transform(
        F.sequence(F.lit(1), F.size("lines") - (WINDOW - 1)),
        lambda k: F.struct(k.alias("place"), F.xxhash64(*[line(p, "line") for p in places(k)]).alias("window"), F.array(*[line(p, "n") for p in places(k)]).alias("numbers")),
    )
    found = (
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), lines.alias("lines")).where(F.size("lines") >= WINDOW)
        .select("doc_id", "row", F.explode(windows).alias("w"))
        .select("w.window", F.struct("doc_id", "row", "w.place").alias("at"), "w.numbers")
    )
    first = found.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last").drop("last")
    # Where a window overlaps its own first occurrence, the lines of that one stay.
    own = F.when(F.col("at.row") == F.col("first.row"), F.greatest(F.lit(0), F.col("first.place") + WINDOW - F.col("at.place"))).otherwise(0)
    return (
        found.join(first, "window").where("at <> first")
        .select(F.col("at.row").alias("row"), F.explode(F.filter("numbers", lambda x, k: k >= own)).alias("n"))
        .groupBy("row").agg(F.collect_set("n").alias("numbers"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``; adds n_lines and n_removed.

    Texts that are null, empty or shorter than three lines stay as they are.
    A row that repeats another in both doc_id and text gets the same result.
    Columns named n_lines or n_removed are replaced.
    """
    gone = repeated_lines(docs).select(F.col("row").alias("__row"), F.col("numbers").alias("__numbers"))
    joined = docs.withColumn("__key", F.xxhash64("doc_id", "text")).join(gone, F.col("__key") == F.col("__row"), "left")
    lines = F.split("text", "\n")
    split = joined.withColumn("__lines", F.when(F.col("__numbers").isNotNull(), lines))
    left = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__numbers")
    kept = F.array_join(F.transform(left, lambda n: F.get("__lines", n)), "\n")
    return split.withColumns({
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
        "n_removed": F.coalesce(F.size("__numbers"), F.lit(0)),
        "text": F.when(F.col("__numbers").isNull(), F.col("text")).otherwise(kept),
    }).drop("__key", "__row", "__numbers", "__lines")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier one, or an earlier part of it, has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
