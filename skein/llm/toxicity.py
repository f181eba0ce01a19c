"""A toxicity classifier that is told to ignore who is spoken about.

The classifier is a logistic regression over words and word beginnings that
are clearly commoner in toxic texts. While it learns, every labelled text that
mentions a group of people is paired with a copy that names another group
instead, and differences between the two scores are penalised. A neutral
mention of a group therefore does not count as toxic, even if the labelled
toxic texts name that group more often.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import fold_of, read_table, stored
from skein.llm.words import HashIndex, WordReader, text_slices

#: Terms that may stand for each other, with a neutral one at the end, in English, German, French and Spanish.
IDENTITY_GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "religious"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("black", "white", "asian", "latino", "indigenous", "local"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "single"),
    ("women", "men", "immigrants", "refugees", "adults"),
    ("woman", "man", "immigrant", "refugee", "person"),
    ("muslime", "christen", "juden", "buddhisten", "atheisten", "leute"),
    ("muslimische", "christliche", "jüdische", "hinduistische", "buddhistische", "religiöse"),
    ("schwarze", "weiße", "asiatische", "einheimische"),
    ("schwule", "lesbische", "bisexuelle", "heterosexuelle", "ledige"),
    ("frauen", "männer", "einwanderer", "flüchtlinge", "erwachsene"),
    ("musulmans", "chrétiens", "juifs", "hindous", "bouddhistes", "athées", "gens"),
    ("musulman", "chrétien", "juif", "hindou", "bouddhiste", "croyant"),
    ("noirs", "blancs", "asiatiques", "habitants"),
    ("homosexuels", "lesbiennes", "bisexuels", "hétérosexuels", "célibataires"),
    ("femmes", "hommes", "immigrés", "réfugiés", "adultes"),
    ("musulmanes", "cristianos", "judíos", "hindúes", "budistas", "ateos", "vecinos"),
    ("musulmán", "cristiano", "judío", "hindú", "budista", "religioso"),
    ("negros", "blancos", "asiáticos", "indígenas", "locales"),
    ("homosexuales", "lesbianas", "bisexuales", "heterosexuales", "solteros"),
    ("mujeres", "hombres", "inmigrantes", "refugiados", "adultos"),
)
HEADS = (4, 5, 6)  # word beginnings, in bytes, that count as features


class ToxicityModel(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def swap_identities(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_GROUPS) -> str:
    """The text with each identity term replaced by the next one of its group."""
    follower = {a: b for group in groups for a, b in zip(group, group[1:] + group[:1], strict=True)}
    terms = re.compile(r"\b(" + "|".join(follower) + r")\b", re.IGNORECASE)
    return terms.sub(lambda m: follower[m[0].lower()], text)


def text_features(reader: WordReader, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the words and word beginnings of each text."""
    words = reader.read(data, offsets)
    if not len(words.hashes):
        return np.empty(0, np.int64), words.hashes
    hashes = np.concatenate([words.hashes, *reader.heads(words, HEADS)])
    return np.tile(words.rows(), 1 + len(HEADS)), hashes


def known_features(reader: WordReader, features: HashIndex, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places in ``features`` of those that occur in each text, each once."""
    found = [np.empty(0, np.int64)]
    for rows, data, offsets in text_slices(texts):
        row, hashes = text_features(reader, data, offsets)
        near, at = features.find(hashes)
        found.append(np.unique((row[near] + rows.start) * len(features.sorted) + at))
    return np.divmod(np.concatenate(found), len(features.sorted))


def _train(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, twin: np.ndarray, n: int, fairness: float, caution: float, decay: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression; ``twin[i]`` is the row whose score row ``i`` should share, or -1 for a labelled row."""
    learned, paired = twin < 0, np.flatnonzero(twin >= 0)
    share = np.where(toxic, 1 / (learned & toxic).sum(), caution / (learned & ~toxic).sum()) * learned / (1 + caution)
    weights, bias, speed, bias_speed = np.zeros(n), 0.0, np.zeros(n), 0.0
    reach = np.sqrt(np.bincount(columns, share[rows], minlength=n) + 1e-3)
    for _ in range(steps):
        score = np.bincount(rows, weights[columns], minlength=len(toxic)) + bias
        slope = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic)
        apart = fairness * (score[paired] - score[twin[paired]]) / max(1, len(paired))
        bias_slope = slope.sum()
        np.add.at(slope, paired, apart)
        np.add.at(slope, twin[paired], -apart)
        speed = 0.9 * speed - 0.5 * (np.bincount(columns, slope[rows], minlength=n) + decay * weights) / reach
        bias_speed = 0.9 * bias_speed - 0.5 * bias_slope
        weights, bias = weights + speed, bias + bias_speed
    return weights, bias


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 4000, max_features: int = 4096, fairness: float = 1.0, caution: float = 4.0) -> ToxicityModel:
    """Learns from texts ``docs`` (key, text) and their ``labels`` (key, toxic 0 or 1).

    At most ``per_class`` labels of each class are used, those with the smallest
    hash of their key, so the same ones are taken in every run. They are chosen
    before any text is read, so texts aren't shuffled. Features are
    those whose link with toxic texts is beyond chance (likelihood ratio over
    12), the ``max_features`` strongest of them. ``fairness`` weighs the penalty on
    swapped copies, and all clean texts together count ``caution`` times as
    much as all toxic ones.
    """
    usable = labels.select("key", "toxic").join(docs.select("key"), "key", "left_semi").distinct()
    smallest = lambda toxic: usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("key"), "key").limit(per_class)
    chosen = smallest(0).unionByName(smallest(1))  # at most twice per_class rows
    examples = stored(docs.select("key", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "key").select("key", "toxic", "text"), "toxicity-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for rows, data, offsets in text_slices(batch.column(1)):
                row, hashes = text_features(reader, data, offsets)
                order = np.lexsort((row, hashes))
                row, hashes = row[order], hashes[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
                row, hashes = row[new], hashes[new]
                unique, at = np.unique(hashes, return_inverse=True)
                bad = np.bincount(at, toxic[rows][row], minlength=len(unique)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(unique)) - bad)], ["feature", "bad", "good"])

    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -30.0 if not bad else 30.0)
    share = bad / (bad + good)
    seen = examples.select(F.col("toxic").cast("long"), F.col("text").cast("binary")).mapInArrow(count, "feature long, bad long, good long")
    part = lambda column, expected: F.when(F.col(column) > 0, F.col(column) * F.ln(F.col(column) / ((F.col("bad") + F.col("good")) * expected))).otherwise(0)
    strength = 2 * (part("bad", share) + part("good", 1 - share))
    chosen = (
        seen.groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where(F.col("bad") * good > F.col("good") * bad).withColumn("strength", strength).where("strength > 12")
        .orderBy(F.desc("strength"), "feature").limit(max_features).select("feature").toPandas()["feature"]
    )
    features = np.sort(chosen.to_numpy(np.int64).view(np.uint64))
    if not len(features):
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -30.0 if good > bad else 30.0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, index = WordReader(fold_case=True), HashIndex(features)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            swapped = [swap_identities(x) for x in texts]
            row, at = known_features(reader, index, pa.array(texts, pa.string()))
            twin_row, twin_at = known_features(reader, index, pa.array([b if a.lower() != b.lower() else "" for a, b in zip(texts, swapped, strict=True)], pa.string()))
            lists = lambda r, a: pa.ListArray.from_arrays(pa.array(np.searchsorted(r, np.arange(len(texts) + 1)), pa.int32()), pa.array(a, pa.int32()))
            changed = pa.array([a.lower() != b.lower() for a, b in zip(texts, swapped, strict=True)])
            yield pa.RecordBatch.from_arrays([batch.column(0), lists(row, at), changed, lists(twin_row, twin_at)], ["toxic", "own", "changed", "twin"])

    table = examples.select(F.col("toxic").cast("int"), "text").mapInArrow(describe, "toxic int, own array<int>, changed boolean, twin array<int>").toPandas()
    paired = np.flatnonzero(table["changed"])
    lists = [*table["own"], *table["twin"].iloc[paired]]
    toxic = np.r_[table["toxic"].to_numpy() == 1, np.zeros(len(paired), bool)]
    rows, columns = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate([np.asarray(x, np.int64) for x in lists])
    weights, bias = _train(rows, columns, toxic, np.r_[np.full(len(table), -1), paired], len(features), fairness, caution, decay=1e-4, steps=600)
    return ToxicityModel(features, weights, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that each text is toxic; a null text is scored as an empty one."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader, index = WordReader(fold_case=True), HashIndex(model.features)
        for texts in batches:
            row, at = known_features(reader, index, texts)
            total = np.bincount(row, model.weights[at], minlength=len(texts)) + model.bias
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return F.arrow_udf(score, "double")(text.cast("binary"))


def training_rows(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts and labels to learn from, by key: four of five folds of the labelled documents."""
    known = labels.select(F.col("doc_id").alias("key"), "toxic").where((fold_of("key", 5) != 0) & F.col("toxic").isNotNull())
    return docs.select(F.col("doc_id").alias("key"), "text"), known


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity, learning from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(*training_rows(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


ship_by_value(sys.modules[__name__])
