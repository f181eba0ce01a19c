"""Sampled SentencePiece segmentations that can be repeated and undone.

A text has many segmentations into the pieces of a vocabulary. They form a
lattice, from which one is drawn in proportion to its probability: a forward
pass sums the probability of all ways to reach each position, a backward pass
walks from the end and draws each piece. The random numbers come from a hash
of the row's key, so a row gets the same segmentation in every run. Characters
without a piece are written as bytes, so decoding gives back every text.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import read_table
from skein.llm.words import ByteHasher, HashIndex, by_level, mixed, row_sums, stretch, text_slices

SPACE = "▁"  # how pieces write a space
MODEL_FILE = "piece_bpe_32k.model"
LATTICE_BYTES = 1 << 20  # of words whose lattices are in memory together


def model_path() -> str:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Pieces(NamedTuple):
    ids: dict[str, int]  # of the ordinary pieces
    logs: list[float]  # log-probability of each id
    raw: list[bytes]  # what each id decodes to
    bytes: list[int]  # the id of each single byte


def load_pieces(path: str, sharpness: float = 1.0) -> Pieces:
    """Reads a SentencePiece model with byte pieces.

    A unigram model's scores are log-probabilities. A BPE model's are ranks;
    there, a piece counts as likely as its rank in Zipf's law says. Above 1,
    ``sharpness`` favours the likelier segmentations more.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    names, scores = [model.id_to_piece(i) for i in every], [model.get_score(i) for i in every]
    plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(SPACE in names[i].lstrip(SPACE) or "\n" in names[i] for i in plain):
        raise ValueError(f"{path}: pieces that run on into the next word aren't supported")
    raw = [name.replace(SPACE, " ").encode() for name in names]
    single = {int(names[i][3:5], 16): i for i in every if model.is_byte(i)}
    for byte, i in single.items():
        raw[i] = bytes([byte])
    for i in set(every) - set(plain) - set(single.values()):
        raw[i] = b""
    ranks = all(float(scores[i]).is_integer() for i in plain)
    logs = [sharpness * (-math.log(2 - s) if ranks else s) if s > -1e8 else -12.0 for s in scores]
    return Pieces({names[i]: i for i in plain}, logs, raw, [single[b] for b in range(256)])


class Sampler:
    """Draws segmentations for many words at once.

    A word here is a run of spaces with what follows up to the next space, or
    a line feed; no piece reaches across two of them, so each has a lattice of
    its own. All tables have a row for each byte of the different words and a
    column for each length in bytes of a piece that ends there.
    """

    def __init__(self, pieces: Pieces) -> None:
        self.hasher, self.bytes = ByteHasher(), np.array(pieces.bytes, np.int32)
        ids = np.array(list(pieces.ids.values()), np.int32)
        raw = [pieces.raw[i] for i in ids]
        ends = np.cumsum([len(x) for x in raw])
        sums = self.hasher.sums(np.frombuffer(b"".join(raw), np.uint8))
        known = self.hasher.between(sums, np.r_[0, ends[:-1]], ends)
        order = np.argsort(known)
        self.known, self.ids, self.longest = HashIndex(known), ids[order], max(map(len, raw))
        # Times e**2.5 a byte, words of any usual length keep a probability near 1.
        self.chance = np.exp(np.array([pieces.logs[i] + 2.5 * len(pieces.raw[i]) for i in ids])[order])
        self.byte_chance = np.exp(np.array([pieces.logs[i] + 2.5 for i in pieces.bytes]))

    def lattice(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For words end to end in ``data``: running shares of the pieces by length, and the pieces.

        The tables hold the words' bytes by level. Also returns where each level
        starts, and the place of each word in them.
        """
        starts, n = np.r_[0, ends[:-1]], len(data)
        lengths = ends - starts
        rank, levels, active = by_level(lengths)
        slot = levels[np.arange(n) - np.repeat(starts, lengths)] + np.repeat(rank, lengths)

        sums, until = self.hasher.sums(data), np.repeat(ends, lengths)
        lead = (data & 0xC0) != 0x80
        lead[starts] = True
        leads = np.flatnonzero(lead)
        size = np.zeros(n, np.int64)
        size[leads] = np.diff(np.r_[leads, n])
        at, whole, hits = leads, np.zeros(n, bool), []
        for length in range(1, min(self.longest, lengths.max()) + 1):
            at = at[at + length <= until[at]]
            hit, found = self.known.find(self.hasher.between(sums, at, at + length))
            whole[at[hit][size[at[hit]] == length]] = True
            hits.append((slot[at[hit] + length - 1], found))
        longest = max(k for k, (where, _) in enumerate(hits, 1) if k == 1 or len(where))  # here, often far less than in the vocabulary
        chance, piece = np.zeros((longest, n), np.float32), np.zeros((longest, n), np.int32)
        for k, (where, found) in enumerate(hits[:longest]):
            chance[k, where], piece[k, where] = self.chance[found], self.ids[found]
        alone = np.flatnonzero(np.repeat(~whole[leads], size[leads]))  # bytes of characters without a piece
        chance[0, slot[alone]], piece[0, slot[alone]] = self.byte_chance[data[alone]], self.bytes[data[alone]]

        ways = np.zeros((longest, len(rank)))  # to the places before, the nearest first
        ways[0] = 1
        for level, count in zip(levels, active, strict=False):
            share = np.cumsum(chance[:, level : level + count] * ways[:, :count], axis=0)
            total = share[-1]
            chance[:, level : level + count] = share / np.where(total == 0, 1, total)  # 0 inside a character
            ways = np.concatenate([total[None], ways[:-1, :count]])
            ways /= np.maximum(ways.max(axis=0), 1e-300)
        return np.ascontiguousarray(chance.T), piece, levels, rank

    def draw(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled pieces of each row, end to end, and how many each row has."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(keys), np.int64)
        space, line = data == 32, data == 10
        new = line.copy()
        new[1:] |= line[:-1] | space[1:] & ~space[:-1]
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(new)
        ends, row = np.r_[starts[1:], len(data)], np.searchsorted(offsets, starts, "right") - 1
        place = np.arange(len(starts)) - np.searchsorted(starts, offsets)[row]
        seeds = mixed(keys[row] + place.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        # Some words at a time, so that a very long text takes no more memory than a short one.
        cuts, found = [0], []
        while cuts[-1] < len(starts):
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, starts[cuts[-1]] + LATTICE_BYTES, "right"))))
            a, b = cuts[-2:]
            found.append(self.draw_words(data[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a], seeds[a:b]))
        counts = np.concatenate([n for _, n in found])
        return np.concatenate([ids for ids, _ in found]), np.bincount(row, counts, minlength=len(keys)).astype(np.int64)

    def draw_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled pieces of each word, end to end, and how many each word has."""
        _, sample, which = np.unique(self.hasher.between(self.hasher.sums(data), starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[sample]
        shares, pieces, levels, rank = self.lattice(data[stretch(starts[sample], sizes)], np.cumsum(sizes))
        left, at, rank, steps = np.arange(len(starts)), sizes[which] - 1, rank[which], []
        while len(left):
            seeds = mixed(seeds + np.uint64(0x9E3779B97F4A7C15))
            slot = levels[at] + rank
            length = (shares[slot] <= ((seeds >> np.uint64(40)) * 2.0**-24).astype(np.float32)[:, None]).sum(1)
            steps.append((left, pieces[length, slot]))
            at = at - length - 1
            more = at >= 0
            left, at, rank, seeds = left[more], at[more], rank[more], seeds[more]
        counts = np.zeros(len(starts), np.int64)
        for word, _ in steps:
            counts[word] += 1
        last, out = np.cumsum(counts) - 1, np.empty(counts.sum(), np.int32)
        for k, (word, found) in enumerate(steps):
            out[last[word] - k] = found
        return out, counts


def encode(text: Column, key: Column, pieces: Pieces) -> Column:
    """A sampled segmentation of each text as an array of piece ids.

    Equal texts with equal keys get equal segmentations. A null text gives
    null, an empty one an empty array. A null key counts as any other value.
    """

    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        sampler = Sampler(pieces)
        for texts, keys in batches:
            keys = keys.to_numpy(zero_copy_only=False).view(np.uint64)
            found = [sampler.draw(data, offsets, keys[rows]) for rows, data, offsets in text_slices(texts, 1 << 21)]
            sizes = np.concatenate([np.zeros(1, np.int64), *(x[1] for x in found)])
            offsets = pa.array(np.cumsum(sizes), pa.int32(), mask=np.r_[texts.is_null().to_numpy(zero_copy_only=False), False])
            yield pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *(x[0] for x in found)])))

    spaced = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise(text)  # as the first word of a text follows no space
    once = F.arrow_udf(sample, "array<int>").asNondeterministic()  # only so that Spark doesn't repeat it for each use
    return once(spaced.cast("binary"), F.xxhash64(key))


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text that a segmentation stands for."""
    sizes = np.array([len(x) for x in pieces.raw])
    starts, letters = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces.raw), np.uint8)

    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            parts = [pa.array([], pa.binary())]
            for at in range(0, len(lists), 250):
                part = lists.slice(at, 250)
                found, lengths = part.flatten().to_numpy(), part.value_lengths().fill_null(0).to_numpy()
                text = letters[stretch(starts[found], sizes[found])]
                size = row_sums(sizes[found], np.r_[0, np.cumsum(lengths)])
                kept = np.ones(len(text), bool)
                kept[(np.cumsum(size) - size)[size > 0]] = False  # the space before the first word
                ends = np.r_[0, np.cumsum(np.maximum(size - 1, 0))].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(text[kept])])
                parts.append(pc.if_else(part.is_null(), None, texts))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(join, "binary")(ids).cast("string")


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it gives back the text."""
    pieces = load_pieces(model or model_path())
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", "text", encode(F.col("text"), F.col("doc_id"), pieces).alias("piece_ids"))
    return found.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.col("text").eqNullSafe(decode(F.col("piece_ids"), pieces)).alias("lossless"))


ship_by_value(sys.modules[__name__])
