"""Quality rules: simple counts, and how far a text lies from ordinary language.

Each language has a reference: the shares of character classes and of common
function words over all its documents. A text is compared with every reference
by the Jensen-Shannon distance of both histograms and judged by the nearest.
Texts too short for stable histograms are not judged by distance.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.function_words import FUNCTION_WORDS
from skein.llm.tables import read_table
from skein.llm.words import HashIndex, WordReader, Words, ngram_hashes, ngram_rows, repeated, row_sums, text_slices

SYMBOLS = b"#*$%&|<>"
CLASSES = 7  # lower case, upper case, digit, white space, punctuation, other ASCII, beyond ASCII


class Histograms:
    """Counts character classes and common words of texts."""

    def __init__(self, common: dict[str, list[str]] = FUNCTION_WORDS) -> None:
        byte = np.arange(256)
        kind = np.full(256, 5)
        kind[(byte >= 97) & (byte <= 122)], kind[(byte >= 65) & (byte <= 90)], kind[(byte >= 48) & (byte <= 57)] = 0, 1, 2
        kind[(byte == 32) | (byte >= 9) & (byte <= 13)], kind[list(b".,;:!?'\"()-")], kind[byte >= 192] = 3, 4, 6
        kind[(byte >= 128) & (byte < 192)] = -1  # the rest of a character already counted
        self.classes = np.stack([kind == k for k in range(CLASSES)], 1).astype(np.int32)
        words = " ".join(sorted({w for group in common.values() for w in group})).encode()
        self.common = HashIndex(WordReader(fold_case=True).read(np.frombuffer(words, np.uint8), np.array([0, len(words)])).hashes)
        self.size = len(self.common.sorted)
        self.width = CLASSES + self.size + 1

    def count(self, data: np.ndarray, offsets: np.ndarray, folded: Words) -> np.ndarray:
        """One row for each text: character classes, common words, and how many words are not common."""
        out = np.zeros((len(offsets) - 1, self.width), np.int64)
        lengths = np.diff(offsets)
        counts = np.bincount(np.repeat(np.arange(len(lengths)), lengths) * 256 + data, minlength=256 * len(lengths))
        out[:, :CLASSES] = counts.reshape(-1, 256) @ self.classes
        hit, found = self.common.find(folded.hashes)
        out[:, CLASSES:-1] = np.bincount(folded.rows()[hit] * self.size + found, minlength=len(lengths) * self.size).reshape(len(lengths), -1)
        out[:, -1] = np.diff(folded.bounds) - out[:, CLASSES:-1].sum(1)
        return out


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The distance, from 0 to 1, between histograms along the last axis."""
    p, q = (x / np.maximum(x.sum(-1, keepdims=True), 1e-12) for x in (p, q))
    middle = np.maximum((p + q) / 2, 1e-300)
    part = lambda x: (x * np.log2(np.maximum(x, 1e-300) / middle)).sum(-1)
    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def references(docs: DataFrame, text: str = "text", language: str = "lang") -> np.ndarray:
    """One histogram for each language, over all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, histograms, seen = WordReader(fold_case=True), Histograms(), {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for rows, data, offsets in text_slices(batch.column(1)):
                found = histograms.count(data, offsets, reader.read(data, offsets))
                for name in set(names[rows]):
                    seen[name] = seen.get(name, 0) + found[names[rows] == name].sum(0)
        for name, found in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(range(len(found)), pa.int32()), pa.array(found)], ["lang", "bin", "n"])

    rows = (
        docs.select(F.col(language).cast("string").alias("lang"), F.col(text).cast("binary").alias("text"))
        .where("lang IS NOT NULL").mapInArrow(count, "lang string, bin int, n long")
        .groupBy("lang", "bin").agg(F.sum("n").cast("double").alias("n")).toPandas()
    )
    return rows.pivot(index="lang", columns="bin", values="n").to_numpy() if len(rows) else np.empty((0, Histograms().width))


def assess(text: Column, known: np.ndarray, farthest: float = 0.19, slack: float = 0.7, least_words: int = 50) -> Column:
    """A struct of the counts and the verdict for each text; a null text counts as empty.

    ``distance`` is the mean of both Jensen-Shannon distances to the nearest
    reference, null for texts of fewer than ``least_words`` words or without
    any reference. ``kept`` is false if a rule on the counts fails or the
    distance is over ``farthest`` plus ``slack`` over the root of the number of
    words: by chance alone, a short text lies farther from its language.
    """
    fields = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "distance": pa.float64()}

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader, folding, histograms = WordReader(fold_case=False), WordReader(fold_case=True), Histograms()
        byte = np.arange(256)
        in_word, symbol = ~reader.space & ((byte & 0xC0) != 0x80), np.isin(byte, list(SYMBOLS))
        for texts in batches:
            parts = [[] for _ in fields]
            for _, data, offsets in text_slices(texts):
                words = reader.read(data, offsets)
                n, n_repeat, twice = np.diff(words.bounds), np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1, np.int64)
                starts = ngram_rows(words, 3)
                again = starts[repeated(ngram_hashes(words.hashes, 3)[starts], words.rows()[starts])]
                covered = np.zeros(len(words.hashes), bool)
                for k in range(3):
                    covered[again + k] = True
                n_repeat += np.bincount(words.rows()[covered], minlength=len(n))
                raw = data.tobytes()
                for k in range(len(n)):
                    lines = [x for x in raw[offsets[k] : offsets[k + 1]].split(b"\n") if x.strip()]
                    twice[k] = len(lines) - len(set(lines))
                failed = (n < 50) | (100 * n_repeat > 50 * n)
                counts = histograms.count(data, offsets, folding.read(data, offsets))[:, None]
                distance = np.full(len(n), np.nan)
                if len(known):
                    apart = (jensen_shannon(counts[..., :CLASSES], known[:, :CLASSES]) + jensen_shannon(counts[..., CLASSES:], known[:, CLASSES:])) / 2
                    distance = np.where(n >= least_words, apart.min(1), np.nan)
                for part, x in zip(parts, (n, row_sums(in_word[data].astype(np.int64), offsets), row_sums(symbol[data].astype(np.int64), offsets), twice, n_repeat, failed, ~failed & ~(distance > farthest + slack / np.sqrt(np.maximum(n, 1))), distance), strict=True):
                    part.append(x)
            columns = [pa.array(np.concatenate(part) if part else [], kind, from_pandas=True) for part, kind in zip(parts, fields.values(), strict=True)]
            yield pa.StructArray.from_arrays(columns, list(fields))

    return F.arrow_udf(judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, distance double")(text.cast("binary"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, against references from all documents."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", assess(F.col("text"), references(docs)).alias("found")).select("doc_id", "found.*")


ship_by_value(sys.modules[__name__])
