"""Writing a corpus as token ids in a compact binary form, and reading it back.

Ids are numbered anew by how often they occur, so that frequent ones are small
numbers and take one byte, most others two. Their lengths are kept apart from
their bytes: a control byte holds the lengths of four ids. A table lookup turns
control bytes into lengths and masks, so a whole block is decoded by a few
array operations (the layout of Lemire, Kurz and Rupp's Stream VByte).

Files are Parquet files, which Spark writes whole or not at all to any store.
A row is a block of documents: their doc_ids and lengths, the control bytes and
the data bytes. Blocks follow each other by ``shard`` and ``start``.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import read_table, stored
from skein.llm.words import WordReader, row_sums, stretch, text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK = 256  # documents in a block
SHARD_BYTES = 128 << 20  # of ids before coding, about
KNOWN_PARTS = 1_000_000  # parts of words whose ids a task remembers
KNOWN_IDS = 1 << 23  # ids of whole words that a task remembers, about
SLOTS = 1 << 20  # for these words; one that takes another's slot displaces it

# Control byte -> the lengths of its four ids, the first in the lowest bits.
LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) % 4 + 1).astype(np.uint8)

# How a tokenizer file says that white space only parts words and that letters come in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# That is easy to follow in words of ASCII without apostrophes (or <, which opens special tokens) and of Latin-1 letters.
PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|\n|[^a-z0-9ß-öø-ÿ\n]+")
# Byte-level vocabularies write bytes that don't print as characters from 256 on.
UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_NAMES = {b: 256 + k for k, b in enumerate(UNSEEN)}
WORD_END = 0xFFFFFFFF  # no id


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes many texts as the tokenizer does, each new word once and each new part of one once."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer, self.reader = Tokenizer.from_str(definition), WordReader(fold_case=False)
        rules = json.loads(definition)
        steps = (rules["normalizer"] or {}).get("normalizers", []), (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_word = (
            [s["type"] for s in steps[0]] == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps[1]] == ["Split", "ByteLevel"]
            and steps[1][0]["pattern"] == {"Regex": SPLIT} and all(t["content"].startswith("<") for t in rules["added_tokens"])
        )
        self.odd = np.ones(256, bool)
        self.odd[33:127] = self.odd[0xC3] = False
        self.odd[[39, 60]] = True
        self.odd[10] = False  # ends each word
        self.parts = {"\n": (WORD_END,)}
        self.forget()

    def forget(self) -> None:
        """Clears the memory of words: by slot a word's hash, where its ids begin in ``ids`` and how many they are."""
        self.hashes, self.ids = np.zeros(SLOTS, np.uint64), np.empty(0, np.uint32)
        self.begins, self.counts = np.zeros((2, SLOTS), np.int32)

    def odd_bytes(self, data: np.ndarray) -> np.ndarray:
        """Marks what isn't ASCII or a letter of Latin-1, which are two bytes, the first 0xC3."""
        odd, second = self.odd[data], np.flatnonzero(data[:-1] == 0xC3) + 1
        odd[second] = (data[second] == 0x97) | (data[second] == 0xB7)  # the signs for times and divided by
        return odd

    def encode_plain(self, words: str) -> np.ndarray:
        """The ids of words without odd bytes, with WORD_END after each, as the line feed after it says."""
        parts = PARTS.findall(words.lower())
        if len(self.parts) > KNOWN_PARTS:
            self.parts = {"\n": (WORD_END,)}
        tokenize = self.tokenizer.model.tokenize
        # Looks up the few parts at hand; taking the keys from the set would go through all that are remembered.
        for part in set(parts).difference(self.parts):
            self.parts[part] = tuple([t.id for t in tokenize(part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_NAMES))])
        return np.array(list(chain.from_iterable(map(self.parts.__getitem__, parts))), np.uint32)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Adds the ids of words to those remembered; returns where each word's begin and how many it has."""
        sizes = ends - starts + 1
        after = np.cumsum(sizes)
        text = data[np.minimum(stretch(starts, sizes), len(data) - 1)]
        text[after - 1] = 10
        odd = np.logical_or.reduceat(self.odd_bytes(text), after - sizes)
        plain, others = (text[np.repeat(chosen, sizes)].tobytes().decode() for chosen in (~odd, odd))
        found = [self.encode_plain(plain), np.array([i for ids in self.encode_whole(others.split("\n")[:-1]) for i in (*ids, WORD_END)], np.uint32)]
        until = np.flatnonzero(np.concatenate(found) == WORD_END)
        place = np.argsort(np.r_[np.flatnonzero(~odd), np.flatnonzero(odd)])
        begins = np.r_[0, until[:-1] + 1]
        self.ids, begins, counts = np.concatenate([self.ids, *found]), begins + len(self.ids), until - begins
        return begins[place], counts[place]

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text as the tokenizer itself finds them."""
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie end to end in ``data``, and how many each text has."""
        if not self.by_word:
            raw = data.tobytes()
            found = self.encode_whole([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
            return np.array(list(chain.from_iterable(found)), np.uint32), np.array([len(x) for x in found], np.int64)
        words = self.reader.read(data, offsets)
        if not len(words.hashes):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        slots = (words.hashes % SLOTS).astype(np.int64)
        begins, counts = self.begins[slots], self.counts[slots]
        new = np.flatnonzero(self.hashes[slots] != words.hashes)
        if len(new):
            _, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            found = self.encode_words(data, words.starts[first], words.ends[first])
            begins[new], counts[new] = found[0][which], found[1][which]
            self.hashes[slots[first]], self.begins[slots[first]], self.counts[slots[first]] = words.hashes[first], *found
        return self.ids[stretch(begins, counts)], row_sums(counts, words.bounds)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit numbers."""
    numbers, codes = numbers.astype("<u4"), np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    longer = codes[: len(numbers)]
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        longer += numbers > limit
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    width = (1, 2, 4, 4)[longer.max(initial=0)]
    used = np.empty((len(numbers), width), bool)
    for k in range(width):
        used[:, k] = longer >= k
    return control.tobytes(), np.compress(used.ravel(), numbers.astype(f"<u{width}").view(np.uint8)).tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[starts].astype(np.uint32)
    for k in range(1, sizes.max(initial=1)):
        numbers |= (padded[starts + k] * (sizes > k)).astype(np.uint32) << 8 * k
    return numbers


class Tokens(NamedTuple):
    """Encoded texts: doc_id and ``ids``, unsigned numbers of ``width`` bytes, the lowest first."""

    table: DataFrame
    width: int
    size: int  # of the vocabulary


def encode_texts(docs: DataFrame, definition: str, end: int) -> Tokens:
    """Each text's ids with ``end`` after them, as a stored table. A null text counts as empty."""
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_str(definition).get_vocab_size(), end + 1)
    width = 2 if size <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(definition)
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(1)):
                ids, counts = encoder.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end).astype(f"<u{width}")
                ends = np.r_[0, np.cumsum(counts + 1)] * width
                lists = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows], lists.cast(pa.binary())], ["doc_id", "ids"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, ids binary")
    return Tokens(stored(found, "token-ids"), width, size)


def ids_by_frequency(tokens: Tokens) -> np.ndarray:
    """All ids of the vocabulary, the most frequent first, equal ones by number."""
    width, size = tokens.width, tokens.size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0)):
                sums += np.bincount(data.view(f"<u{width}"), minlength=size)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(sums[seen])], ["id", "n"])

    found = tokens.table.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return np.argsort(-counts, kind="stable")


def write_tokens(docs: DataFrame, definition: str, end: int) -> tuple[DataFrame, np.ndarray]:
    """Writes token files in ascending doc_id order; returns their table and the id of each number.

    Rows without doc_id come first, rows with equal doc_id in the order of their
    ids. Columns other than doc_id and text are ignored.
    """
    tokens = encode_texts(docs, definition, end)
    by_rank = ids_by_frequency(tokens)
    width, ranks = tokens.width, np.argsort(by_rank).astype(np.uint32)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids = np.frombuffer(b"".join(part.column("ids").to_pylist()), f"<u{width}")
                sizes = [len(x.as_buffer()) // width for x in part.column("ids")]
                control, data = pack(ranks[ids])
                yield pa.RecordBatch.from_arrays([
                    part.column("shard").slice(0, 1), pa.array([start]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int32())), pa.array([control]), pa.array([data]),
                ], ["shard", "start", "doc_ids", "sizes", "control", "data"])
                start += len(ids)

    total = tokens.table.agg(F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()[0]
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD_BYTES)
    # Ranges are cut by ids, too, so that very many rows with one doc_id don't meet in one task.
    dealt = tokens.table.repartitionByRange(shards, "doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", F.xxhash64("ids"))
    coded = dealt.select("doc_id", "ids", F.spark_partition_id().alias("shard")).mapInArrow(code, "shard int, start long, doc_ids array<long>, sizes array<int>, control binary, data binary")
    return stored(coded, "token-files"), by_rank


def read_tokens(files: DataFrame, by_rank: np.ndarray) -> DataFrame:
    """Reads token files back: doc_id, start (ids before it in all files), and ids as little-endian unsigned 32-bit numbers."""
    ids_of = by_rank.astype("<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, start, doc_ids, sizes, control, data = (column[row] for column in batch.columns)
                sizes = np.array(sizes.as_py(), np.int64)
                ends = np.cumsum(sizes)
                ids = ids_of[unpack(control.as_py(), data.as_py(), int(ends[-1]))]
                lists = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(np.r_[0, ends] * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array([shard.as_py()] * len(sizes), pa.int32()), pa.array(doc_ids.as_py(), pa.int64()), pa.array(start.as_py() + ends - sizes), lists.cast(pa.binary())], ["shard", "doc_id", "start", "ids"])

    # One row for each file; the window over them finds what lies before each.
    whole = files.groupBy("shard").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = whole.select(F.col("shard").alias("of"), (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    found = files.select("shard", "start", "doc_ids", "sizes", "control", "data").mapInArrow(decode, "shard int, doc_id long, start long, ids binary")
    # One number for each 128 MB of ids: ten megabytes for a hundred terabytes.
    return found.join(F.broadcast(before), F.col("shard") == F.col("of")).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and tells from these where each lies, its length and a checksum of its ids."""
    files, by_rank = write_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer), end=1)
    return read_tokens(files, by_rank).select("doc_id", "start", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


ship_by_value(sys.modules[__name__])
