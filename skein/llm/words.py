"""Reading the words of many texts at once with NumPy, inside Arrow tasks.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Words are represented by 64-bit
hashes, which are the same in every task and every run.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skein.functions.python_tasks import ship_by_value

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # 5 modulo 8, so that its powers differ in many bits


class Words(NamedTuple):
    """The words of a slice of texts, in order."""

    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # the byte after each word
    hashes: np.ndarray  # uint64
    bounds: np.ndarray  # row r has the words bounds[r]:bounds[r + 1]

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cuts an array of texts between rows into slices of about ``limit`` bytes.

    Yields the rows, their bytes end to end, and the rows' offsets in them.
    A null text counts as empty. A longer text gets a slice of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield slice(at, end), raw[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` within each row; an empty row sums to 0."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = offsets[1:] > offsets[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out


class ByteHasher:
    """Hashes any stretches of a byte string; keeps its tables, so make one for each task."""

    def __init__(self) -> None:
        self.value = mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
        self.power = self.inverse = np.ones(1, np.uint64)

    def terms(self, data: np.ndarray) -> np.ndarray:
        if len(self.power) < len(data):
            n = max(len(data), SLICE_BYTES)
            self.power = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE, np.uint64)], dtype=np.uint64)
            self.inverse = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, pow(_BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)
        terms = self.value[data]
        terms *= self.power[: len(data)]
        return terms

    def sums(self, data: np.ndarray) -> np.ndarray:
        return np.cumsum(np.concatenate([np.zeros(1, np.uint64), self.terms(data)]), dtype=np.uint64)

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each start up to its end, given the ``sums`` of the string."""
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


class WordReader(ByteHasher):
    """Finds and hashes words."""

    def __init__(self, fold_case: bool) -> None:
        super().__init__()
        byte = np.arange(256)
        self.space = (byte == 32) | ((byte >= 9) & (byte <= 13))
        if fold_case:
            self.value = self.value[np.where((byte >= 65) & (byte <= 90), byte + 32, byte)]
        self.value[self.space] = 0
        self.last = np.empty(0, np.uint64)

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        if not len(data):
            return Words(*np.empty((2, 0), np.int64), np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
        inside = np.empty(len(data) + 1, bool)
        np.logical_not(self.space[data], out=inside[:-1])
        inside[-1] = False
        first = inside[:-1].copy()
        first[1:] &= ~inside[:-2]
        last = inside[:-1] & ~inside[1:]
        joints = offsets[1:-1]
        joints = joints[(joints > 0) & (joints < len(data))]
        first[joints] = inside[joints]
        last[joints - 1] = inside[joints - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not len(starts):
            return Words(starts, ends, np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
        self.last = self.terms(data)
        hashes = np.add.reduceat(self.last, starts) * self.inverse[starts]
        return Words(starts, ends, mixed(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets))


    def heads(self, words: Words, sizes: tuple[int, ...]) -> Iterator[np.ndarray]:
        """For the words read last: hashes of their first bytes, as many as each of ``sizes`` says."""
        sums = np.cumsum(np.concatenate([np.zeros(1, np.uint64), self.last]), dtype=np.uint64)
        for size in sizes:
            yield self.between(sums, words.starts, np.minimum(words.starts + size, words.ends)) ^ np.uint64(size)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive words, one for each start that leaves room."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + count]
        out ^= out >> np.uint64(29)
    return mixed(out)


class HashIndex:
    """Finds hashes in a fixed set, which is kept sorted."""

    def __init__(self, chosen: np.ndarray) -> None:
        self.sorted = np.sort(chosen)
        bucket = (self.sorted >> np.uint64(44)).astype(np.int64)
        sizes = np.bincount(bucket, minlength=1 << 20)
        self.first, self.filled, self.most = (np.cumsum(sizes) - sizes).astype(np.int32), sizes > 0, sizes.max(initial=0)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values are in the set, and the place of each of those in it."""
        bucket = (values >> np.uint64(44)).astype(np.int64)
        near = np.flatnonzero(self.filled[bucket])
        seen, at = values[near], self.first[bucket[near]]
        place = np.full(len(near), -1)
        for k in range(self.most):
            now = np.minimum(at + k, len(self.sorted) - 1)
            place = np.where(self.sorted[now] == seen, now, place)
        hit = place >= 0
        return near[hit], place[hit]


def member_of(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash is among ``chosen`` (sorted); quick where few are."""
    out = np.zeros(len(values), bool)
    if len(chosen):
        maybe = np.zeros(1 << 20, bool)
        maybe[chosen >> np.uint64(44)] = True
        near = np.flatnonzero(maybe[values >> np.uint64(44)])
        out[near] = chosen[np.minimum(np.searchsorted(chosen, values[near]), len(chosen) - 1)] == values[near]
    return out


def repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether each hash occurs twice or more within its row."""
    keys = hashes ^ mixed(rows.astype(np.uint64))
    ordered = np.sort(keys)
    return member_of(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))


def stretch(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def by_level(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A layout that holds the first items of all sequences, then all second ones, and so on, the longest first.

    Returns each sequence's place in every level, where the levels start, and
    how many sequences reach each level.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    return rank, np.r_[0, np.cumsum(active)], active


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, and their bounds; a shorter text has one run of all its words."""
    size = np.diff(words.bounds)
    counts = np.where(size >= n, size - n + 1, size > 0)
    bounds = np.r_[0, np.cumsum(counts)]
    out = np.zeros(bounds[-1], np.uint64)
    for length in range(1, n + 1):
        rows = np.flatnonzero(size == length if length < n else size >= n)
        out[stretch(bounds[rows], counts[rows])] = ngram_hashes(words.hashes, length)[stretch(words.bounds[rows], counts[rows])]
    return out, bounds


def ngram_rows(words: Words, n: int) -> np.ndarray:
    """The starts of ``n`` consecutive words that lie within one row."""
    starts = np.arange(max(0, len(words.hashes) - n + 1))
    return starts[np.repeat(words.bounds[1:], np.diff(words.bounds))[: len(starts)] >= starts + n]


ship_by_value(sys.modules[__name__])
