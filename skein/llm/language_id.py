"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each position of the code a
binary classifier over hashed byte trigrams tells the languages with +1 from
those with -1. A text gets the language whose codeword fits the classifiers'
answers at the least loss, each answer weighted by how well its classifier
separates the languages it was made for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import fold_of, read_table
from skein.llm.words import row_sums, text_slices

GRAM_BITS = 14
UNDETERMINED = "und"


class LanguageCodes(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x classifiers, +1 or -1
    weights: np.ndarray  # (grams + 1) x classifiers: log-odds of +1; 0 for the last, which stands for no gram
    trust: np.ndarray  # of each classifier


def gram_ids(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hashed trigram that starts at each byte; 2**GRAM_BITS where there is none.

    ASCII letters count as lower case, other ASCII characters as one space.
    """
    byte = np.arange(256)
    letter = (byte >= 128) | ((byte | 32) >= 97) & ((byte | 32) <= 122)
    fold = np.where(letter, np.where(byte < 128, byte | 32, byte), 32).astype(np.uint32)
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[:-2] = fold[data]
    key = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    ids = ((key * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int32)
    ids[key == 0x202020] = 1 << GRAM_BITS
    for k in (1, 2):  # those that would run into the next text
        ends = offsets[1:] - k
        ids[ends[ends >= offsets[:-1]]] = 1 << GRAM_BITS
    return ids


def codewords(n: int) -> np.ndarray:
    """Codewords for ``n`` languages: all splits in two for a few, far-apart random ones for many."""
    if n <= 6:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1).astype(np.float32)
    rng, bits = np.random.default_rng(n), 8 * int(np.ceil(np.log2(n)))
    drawn = [np.where(rng.random((n, bits)) < 0.5, 1, -1).astype(np.float32) for _ in range(50)]
    return max(drawn, key=lambda c: -(c @ c.T - 2 * bits * np.eye(n)).max())


def fit(training: DataFrame, text: str = "text", language: str = "lang") -> LanguageCodes:
    """Learns from every row with a language; gathers one count per language and gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for rows, data, offsets in text_slices(batch.column(1)):
                ids, lengths = gram_ids(data, offsets), np.diff(offsets)
                for name in set(names[rows]):
                    of = np.repeat(names[rows] == name, lengths)
                    found = np.bincount(ids[of], minlength=(1 << GRAM_BITS) + 1)[:-1]
                    seen[name] = seen.get(name, 0) + found
        for name, found in seen.items():
            grams = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(found[grams], pa.int64())], ["lang", "gram", "n"])

    rows = (
        training.select(F.col(language).cast("string").alias("lang"), F.col(text).cast("binary").alias("text"))
        .where("lang IS NOT NULL")
        .mapInArrow(count, "lang string, gram int, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    codes = codewords(len(languages))
    counts = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["gram"]] += rows["n"]
    profiles = counts / counts.sum(1, keepdims=True)
    weights = np.zeros(((1 << GRAM_BITS) + 1, codes.shape[1]), np.float32)
    for k, side in enumerate(codes.T):
        weights[:-1, k] = np.log(profiles[side > 0].mean(0)) - np.log(profiles[side < 0].mean(0))
    trust = np.clip((codes * (profiles @ weights[:-1])).min(0), 1e-3, None) if languages else np.ones(codes.shape[1])
    return LanguageCodes(languages, codes, weights, trust / max(trust.mean(), 1e-9) if len(trust) else trust)


def identify(text: Column, model: LanguageCodes, near: float = 0.2) -> Column:
    """A struct of ``language``, ``score`` (0 to 1) and ``ambiguous`` for each text.

    A null text, one without a letter, or any text if no language was learned
    gets ``und`` and score 0. ``ambiguous`` marks texts whose second-best
    language has more than ``near`` of the probability.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            best, score, unsure = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), bool)
            for rows, data, offsets in text_slices(texts):
                ids = gram_ids(data, offsets)
                grams = row_sums((ids < 1 << GRAM_BITS).astype(np.int32), offsets)
                margin = row_sums(model.weights[ids], offsets) / np.maximum(grams, 1)[:, None]
                sure = np.minimum(grams, 50)[:, None] / 2  # neighbouring grams overlap and repeat each other
                loss = np.logaddexp(0, -model.codewords[None] * (margin * sure)[:, None]) @ model.trust
                chance = np.exp(loss.min(1, keepdims=True, initial=np.inf) - loss)
                chance /= np.maximum(chance.sum(1, keepdims=True), 1e-9)
                ascii_letter = row_sums(((data | 32) >= 97) & ((data | 32) <= 122), offsets)
                for k in np.flatnonzero(~ascii_letter):
                    ascii_letter[k] = any(map(str.isalpha, bytes(data[offsets[k] : offsets[k + 1]]).decode("utf-8", "replace")))
                known = np.flatnonzero(ascii_letter) if model.languages else []
                if len(known):
                    order = np.sort(chance[known], axis=1)
                    at = np.arange(rows.start, rows.stop)[known]
                    best[at], score[at] = chance[known].argmax(1), order[:, -1]
                    unsure[at] = order[:, -2] > near if order.shape[1] > 1 else False
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(unsure)], ["language", "score", "ambiguous"])

    return F.arrow_udf(decode, "language string, score double, ambiguous boolean")(text.cast("binary"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document, learning from three quarters of those with a known one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold_of("doc_id", 4) == 2).alias("held_out"))
    model = fit(docs.where("NOT coalesce(held_out, false)"))
    found = docs.select("doc_id", "held_out", identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous")


ship_by_value(sys.modules[__name__])
