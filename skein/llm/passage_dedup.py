"""Removing word passages that an earlier document has.

A window is 13 consecutive words. A word goes if it lies in a window that also
starts in a document with a smaller doc_id. To find such windows everywhere:

* The minimiser of a window is the smallest hash of its word pairs. It stays
  the same for several windows in a row; those travel together, packed as one
  string of word hashes, to the bucket of their minimiser. Equal windows have
  equal minimisers, so they meet there, and sorting brings them together.
* Word pairs that occur often are counted first and can't be minimisers, as all
  windows around them would fill one bucket. A window of such pairs only goes by
  the sum of all its pairs, which equal windows share too.
* Of equal strings that start out in the same task, only those of the smallest
  doc_id travel; for the others the answer is known. A passage that a third of
  all documents share therefore reaches its bucket a few times only.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import read_table
from skein.llm.words import WordReader, member_of, mixed, ngram_hashes, stretch, text_slices

WINDOW = 13
TASK_BYTES = 16 << 20  # text whose windows one task sorts, about
PACKED = "bucket int, runs int, words int, packed binary"
NEVER = np.uint64(2**64 - 1)  # stands for a pair that can't be a minimiser


def common_pairs(docs: DataFrame, buckets: int) -> np.ndarray:
    """Which word pairs are too common for a minimiser, by the last bits of their hashes.

    A pair is in at most 12 windows for each time it occurs. All pairs whose
    windows could fill a quarter of a bucket are found; some rarer ones that
    share their last bits, or come near that, count as common too.
    """
    slots, share = 1 << max(16, (256 * buckets).bit_length()), 1 / (4 * (WINDOW - 1) * buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = WordReader(fold_case=False), np.zeros(slots, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0), 4 << 20):
                pairs = ngram_hashes(reader.read(data, offsets).hashes, 2)
                counts += np.bincount((pairs & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
        # What tasks leave out adds up to half the share at most, so the other half decides.
        often = np.flatnonzero(counts > share / 2 * counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, often]), pa.array(np.r_[counts.sum(), counts[often]])], ["slot", "n"])

    counted = docs.where("doc_id IS NOT NULL").select(F.col("text").cast("binary")).mapInArrow(count, "slot long, n long")
    found = counted.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = (found.column(k).to_numpy() for k in (0, 1))
    common = np.zeros(slots, bool)
    common[slot[(slot >= 0) & (n > share / 2 * n[slot < 0].sum())]] = True
    return common


def window_runs(hashes: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share a minimiser: first word, number of words, minimiser."""
    pairs = ngram_hashes(hashes, 2)
    low, span = np.where(common[(pairs & np.uint64(len(common) - 1)).astype(np.int64)], NEVER, pairs), 1
    for step in (1, 2, 4, 4):  # the smallest of 2, 4, 8 and at last 12 pairs
        low, span = np.minimum(low[:-step], low[step:]), span + step
    starts = stretch(bounds[:-1], np.maximum(np.diff(bounds) - WINDOW + 1, 0))
    if not len(starts):
        return starts, starts, low[:0]
    low = low[starts]
    without = np.flatnonzero(low == NEVER)
    sums = np.r_[np.uint64(0), np.cumsum(pairs, dtype=np.uint64)]
    low[without] = mixed(sums[starts[without] + WINDOW - 1] - sums[starts[without]])
    first = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (starts[1:] != starts[:-1] + 1)])
    return starts[first], np.diff(np.r_[first, len(low)]) + WINDOW - 1, low[first]


def pack(docs: DataFrame, buckets: int) -> DataFrame:
    """Packs the windows of all documents into rows for each bucket; rows without words hold what is known already."""
    common = common_pairs(docs, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=False)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for rows, data, offsets in text_slices(batch.column(1), 4 << 20):
                words = reader.read(data, offsets)
                starts, sizes, low = window_runs(words.hashes, words.bounds, common)
                if not len(starts):
                    continue
                row = np.searchsorted(words.bounds, starts, "right") - 1
                doc = ids[rows][row]
                sums = np.r_[np.uint64(0), np.cumsum(words.hashes * reader.power[: len(words.hashes)], dtype=np.uint64)]
                whole = mixed((sums[starts + sizes] - sums[starts]) * reader.inverse[starts] + sizes.astype(np.uint64))
                order = np.lexsort((doc, whole))
                new = np.r_[True, whole[order][1:] != whole[order][:-1]]
                least = np.empty(len(doc), doc.dtype)
                least[order] = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
                travels = doc == least
                bucket = np.where(travels, (mixed(low) % np.uint64(buckets)).astype(np.int64), buckets + rows.start % buckets)
                order = np.argsort(bucket, kind="stable")
                bucket, doc, row, starts, sizes = bucket[order], doc[order], row[order], starts[order], sizes[order]
                length, place = np.diff(words.bounds)[row], starts - words.bounds[row]
                moving = np.where(travels[order], sizes, 0)
                packed = words.hashes.astype(np.uint32)[stretch(starts, moving)]
                cuts, ends = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)], np.r_[0, np.cumsum(moving)]
                columns = [doc.astype(np.int64), length.astype(np.int32), place.astype(np.int32), sizes.astype(np.int32)]
                raw = [b"".join([*(x[a:b].tobytes() for x in columns), packed[ends[a] : ends[b]].tobytes()]) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[cuts[:-1]] % buckets, pa.int32()), pa.array(np.diff(cuts), pa.int32()), pa.array(np.diff(ends[cuts]), pa.int32()),
                    pa.array([pa.compress(x, "zstd", asbytes=True) for x in raw], pa.binary()),
                ], ["bucket", "runs", "words", "packed"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, PACKED)


def seen_earlier(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs and positions of the windows that a smaller doc_id has too, for runs of words packed end to end."""
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    at = stretch(first, sizes - WINDOW + 1)
    run = np.repeat(np.arange(len(sizes)), sizes - WINDOW + 1)
    step = 1 << 19  # at a time, as they take eight times the memory of what comes in
    hashes = np.concatenate([ngram_hashes(words[k : k + step + WINDOW - 1].astype(np.uint64), WINDOW) for k in range(0, len(words) - WINDOW + 1, step)])[at]
    ordered = np.sort(hashes)
    twice = np.flatnonzero(member_of(hashes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    order = twice[np.lexsort((docs[run[twice]], hashes[twice]))]
    new = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]]) if len(order) else order
    least = np.repeat(order[new], np.diff(np.r_[new, len(order)]))
    later = docs[run[order]] > docs[run[least]]
    order, least = order[later], least[later]
    for k in range(WINDOW):
        same = words[at[order] + k] == words[at[least] + k]
        order, least = order[same], least[same]
    order = np.sort(order)
    return run[order], starts[run[order]] + at[order] - first[run[order]]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Words that earlier documents have: doc_id, n_words (of the document) and ranges of ``start`` and ``end``."""
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(doc: np.ndarray, length: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(length, pa.int32()), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["doc_id", "n_words", "start", "end"])

        held = []
        for batch in batches:
            for n, n_words, packed in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                raw = pa.decompress(packed, 20 * n + 4 * n_words, "zstd", asbytes=True)
                doc, (length, start, size) = np.frombuffer(raw, np.int64, n), np.frombuffer(raw, np.int32, 3 * n, 8 * n).reshape(3, n)
                if n_words:
                    held.append((doc, length, start, size, np.frombuffer(raw, np.uint32, n_words, 20 * n)))
                else:
                    yield ranges(doc, length, start, start + size)
        if held:
            doc, length, start, size, words = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            run, at = seen_earlier(doc, start, size, words)
            if len(run):
                new = np.r_[True, (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)]
                last = np.r_[new[1:], True]
                yield ranges(doc[run[new]], length[run[new]], at[new], at[last] + WINDOW)

    return pack(docs, buckets).repartitionById(buckets, "bucket").mapInArrow(find, "doc_id long, n_words int, start int, end int")


def cut_passages(text: Column, length: Column, ranges: Column) -> Column:
    """A struct of each text's number of words, how many the ranges cover, and the other words joined by spaces.

    Ranges that were found in a text of another ``length`` in words don't apply.
    """

    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, lengths, found in batches:
            out = []
            for value, n, parts in zip(texts.to_pylist(), lengths.to_pylist(), found.to_pylist(), strict=True):
                words = (value or b"").split()
                kept = words
                if parts and n == len(words):
                    keep = np.ones(len(words), bool)
                    for part in parts:
                        keep[part["start"] : part["end"]] = False
                    kept = [w for w, stays in zip(words, keep.tolist(), strict=True) if stays]
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n_words, n_removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())], ["n_words", "n_removed", "kept"])

    return F.arrow_udf(cut, "n_words long, n_removed long, kept binary").asNondeterministic()(text.cast("binary"), length, ranges)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, n_words, n_removed and ``kept``, the words that stay, joined by spaces (binary).

    Windows are judged on the texts as they come. A null text has no words. A
    row without doc_id keeps all its words and takes none from others. Rows
    that repeat a doc_id count as one document. Other columns are ignored.
    """
    found = (
        repeated_passages(docs).groupBy(F.col("doc_id").alias("__id"), F.col("n_words").alias("__n"))
        .agg(F.collect_list(F.struct("start", "end")).alias("__ranges"))
        .groupBy("__id").agg(F.max_by(F.struct("__n", "__ranges"), "__n").alias("__found"))
    )
    joined = docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("__id"), "left")
    return joined.select("doc_id", cut_passages(F.col("text"), F.col("__found.__n"), F.col("__found.__ranges")).alias("__cut")).select("doc_id", "__cut.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier ones have, and a digest of the rest."""
    cut = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(sys.modules[__name__])
