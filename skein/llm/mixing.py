"""Mixing sources in chosen proportions, by weighted sampling without replacement.

Every source gets a budget of words. As long as the budget holds all of a
source, all its documents are taken, once for each complete epoch. What is left
buys a part of the source: its documents queue up by an exponential random
number divided by their quality (the method of Efraimidis and Spirakis), so
better documents tend to come first, and are taken in that order until the
budget is spent. The last one is taken only as far as the budget reaches.

The queue of a large source is not sorted as a whole. It is cut into stretches
of about ``STRETCH`` documents (at most 20 times as many, if all are of one
quality); sums over the stretches tell in which one the budget ends, and only
that one is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 10_000


def text_quality(text: Column) -> Column:
    """From 1 down to 0.1 the more of a text's characters are markup symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.1), F.lit(1.0) - 5 * symbols / F.greatest(F.length(text), F.lit(1)))


def place_in_queue(turn: Column) -> Column:
    """Where a turn lies among all possible ones, from 0 to 1: the share of smaller turns if all qualities are as frequent."""
    return 1 - sum((F.exp(-turn * k / 10) for k in range(1, 11)), F.lit(0.0)) / 10


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, epochs: float) -> DataFrame:
    """Adds each source's ``target``.

    The sources, in code-point order with null last, have the given weights in
    turn. They share ``budget`` times all words by weight, but none gets more
    than ``epochs`` times its own size; what that leaves goes to the others.
    ``sizes`` has one row for each source, so its windows are small.
    """
    by_name, total = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    full_at = F.col("source_size") * epochs / F.col("weight")
    in_turn = Window.orderBy(full_at, F.col("source").asc_nulls_last())
    before = F.sum(F.col("source_size") * epochs).over(in_turn) - F.col("source_size") * epochs
    still_open = F.sum("weight").over(in_turn.rowsBetween(0, Window.unboundedFollowing))
    # With the sources before it full, the others get this much for each unit of weight; the largest is the one that adds up.
    level = (F.sum("source_size").over(total) * budget - before) / still_open
    return (
        sizes.withColumn("weight", weight).withColumn("level", level).withColumn("level", F.max("level").over(total))
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(epochs)), F.col("level") * F.col("weight")))
        .drop("weight", "level")
    )


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes: doc_id, size, source_size, target, taken.

    ``docs`` needs doc_id, text and source. A null text has no words, a null
    source is a source of its own. Reruns take the same words. Rows that agree
    in all three columns may swap their results. Other columns are ignored.
    """
    chance = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    queued = stored(
        docs.select(
            "doc_id", F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            (-F.ln(chance) / F.coalesce(text_quality(F.col("text")), F.lit(1.0))).alias("turn"),
        ),
        "mix-queue",
    )
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    # In whole words, so that a target of exactly some epochs isn't taken for slightly less.
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    plan = (
        source_targets(sizes, weights, budget, epochs).withColumn("whole", whole)
        .withColumn("rest", words - F.col("whole") * F.col("source_size"))
        .withColumn("stretches", F.ceil(F.col("n") / STRETCH)).select(F.col("source").alias("of"), "source_size", "target", "whole", "rest", "stretches")
    )
    placed = queued.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("stretch", F.floor(place_in_queue(F.col("turn")) * F.col("stretches")))
    ahead = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        placed.groupBy("source", "stretch", "rest").agg(F.sum("size").alias("words"))
        .withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0)))
        .where("ahead <= rest AND ahead + words > rest").select(F.col("source").alias("ends"), F.col("stretch").alias("last"), "ahead")
    )
    known = placed.join(last, F.col("source").eqNullSafe(F.col("ends")), "left")
    in_turn = Window.partitionBy("source", "stretch").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.col("ahead") + F.coalesce(F.sum("size").over(in_turn), F.lit(0))
    parted = known.where("stretch = last").withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - spent)))
    others = known.where("last IS NULL OR stretch <> last").withColumn("part", F.when(F.col("stretch") < F.col("last"), F.col("size")).otherwise(0))
    return parted.unionByName(others).select("doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    Texts stay whole: the document at which a budget ends is taken if at least
    half of it fits, so a source misses its target by half a document at most.
    Rows with the same doc_id all get the largest share found for it.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = mix(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("__id")).agg(F.max(times).alias("__times")).where("__times > 0")
    copies = docs.join(taken, docs["doc_id"].eqNullSafe(F.col("__id"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__times"))))
    return copies.select(*docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all documents: sources weigh 3, 1, 2 in turn and share 150 % of all words, up to two epochs each."""
    return mix(read_table(spark, data_dir, "documents"))
