"""How the sources of each language differ in the words they use.

Each source gets a score against every other one of its language, and a list of
the words that set it apart from the language as a whole. Words are compared by
their smoothed share of all words, in billionths, with whole numbers only, so
results are the same on any cluster.

A word stands out more the more often a source has it and the rarer it is in the
language. A word that ``k`` others beat or equal in both, and come before in
alphabetical order, can't be among the first ``k``, whatever the totals are. So
every task keeps only the ``k``-skyband of its words, those with fewer than ``k``
such others, and only what is left is ranked.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import read_table, stored
from skein.llm.words import WordReader, mixed, stretch, text_slices

TOP = 200
LEAST_DOCUMENTS = 3
CHUNK = 50_000  # words that a task compares at a time
HELD = 1 << 20  # different words that a task gathers before it passes them on


class TermReader(WordReader):
    """Reads runs of ASCII letters and of characters beyond ASCII, with A to Z in lower case."""

    def __init__(self) -> None:
        super().__init__(fold_case=True)
        byte = np.arange(256)
        self.small = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint8)
        self.space = ~((self.small >= 97) & (self.small <= 122) | (byte >= 128))
        self.value[self.space] = 0


class Gathered:
    """Counts of words, each known by a hash of the word and its group."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, keys: np.ndarray, groups: np.ndarray, n: np.ndarray, docs: np.ndarray, sizes: np.ndarray, letters: np.ndarray) -> None:
        self.parts.append((keys, groups, n, docs, sizes, letters))
        self.size += len(keys)

    def merge(self) -> None:
        keys, groups, n, docs, sizes, letters = map(np.concatenate, zip(*self.parts, strict=True))
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        starts = (np.cumsum(sizes) - sizes)[first]
        total = lambda x: np.bincount(which, x, len(keys)).astype(np.int64)
        self.parts, self.size = [(keys, groups[first], total(n), total(docs), sizes[first], letters[stretch(starts, sizes[first])])], len(keys)

    def table(self, names: list[tuple[str, str]]) -> pa.RecordBatch:
        _, groups, n, docs, sizes, letters = self.parts[0]
        ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
        terms = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
        langs, sources = (pa.array(x, pa.string()).take(pa.array(groups)) for x in zip(*names, strict=True))
        self.parts, self.size = [], 0
        return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(n), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, least: int) -> DataFrame:
    """Words that at least ``least`` documents of a language have: lang, term, n, and ``counts`` for each source that has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, found, names = TermReader(), Gathered(), {}
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            group_of = np.array([names.setdefault(pair, len(names)) for pair in pairs], np.int64)
            for rows, data, offsets in text_slices(batch.column(2)):
                words = reader.read(data, offsets)
                row = words.rows()
                groups = group_of[rows][row]
                keys = words.hashes ^ mixed(groups.astype(np.uint64) + np.uint64(1))
                _, place, times = np.unique(keys ^ mixed(~row.astype(np.uint64)), return_index=True, return_counts=True)  # once for each document
                keys, first, which = np.unique(keys[place], return_index=True, return_inverse=True)
                one = place[first]
                sizes = words.ends[one] - words.starts[one]
                found.add(keys, groups[one], np.bincount(which, times, len(keys)).astype(np.int64), np.bincount(which, minlength=len(keys)), sizes, reader.small[data[stretch(words.starts[one], sizes)]])
                if found.size > HELD:
                    found.merge()
                    if found.size > HELD // 2:
                        yield found.table(list(names))
        if found.size:
            found.merge()
            yield found.table(list(names))

    texts = docs.select("lang", "source", F.col("text").cast("binary"))
    by_source = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = by_source.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return whole.where(F.col("docs") >= least).drop("docs")


def share(count: Column, total: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / total), by long division, three digits at a time, so that no product gets too large."""
    left, found = count + 1, F.lit(0).cast("long")
    for _ in range(3):
        found, left = found * 1000 + F.call_function("div", left * 1000, total), left * 1000 % total
    return found + 1


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``share`` for arrays."""
    left, found = counts + 1, np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        digits, left = np.divmod(left * 1000, totals)
        found = found * 1000 + digits
    return found + 1


def skyband(here: np.ndarray, everywhere: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """The points that fewer than ``k`` others dominate: ``here`` at least as high, ``everywhere`` at most as high, ``order`` lower."""
    turn = np.lexsort((order, everywhere, -here))
    cells = np.flatnonzero(np.r_[True, (np.diff(here[turn]) != 0) | (np.diff(everywhere[turn]) != 0)])
    ends = np.r_[cells[1:], len(turn)]
    kept = np.empty(len(turn), np.int64)
    size = 0
    height, rank = np.empty(len(turn), everywhere.dtype), np.empty(len(turn), order.dtype)
    for a, b in zip(cells.tolist(), ends.tolist(), strict=True):
        # Points of one cell differ by order alone, and a dominator that was dropped has k kept ones before it.
        cell = turn[a : min(b, a + k)]
        rivals = rank[:size][height[:size] <= everywhere[cell[0]]]
        if len(rivals):
            rivals = np.sort(np.partition(rivals, k - 1)[:k] if len(rivals) > k else rivals)
            cell = cell[np.searchsorted(rivals, order[cell]) + np.arange(len(cell)) < k]
        kept[size : size + len(cell)] = cell
        height[size : size + len(cell)], rank[size : size + len(cell)] = everywhere[cell], order[cell]
        size += len(cell)
    return kept[:size]


def standouts(terms: DataFrame, k: int) -> DataFrame:
    """For each source the words that can be among its first ``k``: lang, source, term, here, everywhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        waiting: dict[tuple[str, str], int] = {}

        def reduced(key: tuple[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            here, everywhere, words = map(np.concatenate, zip(*held[key], strict=True))
            # As bytes, as characters beyond the first 65,536 would sort differently otherwise.
            order = np.empty(len(words), np.int64)
            order[np.argsort(words, kind="stable")] = np.arange(len(words))
            best = skyband(here, everywhere, order, k)
            return here[best], everywhere[best], words[best]

        for batch in batches:
            sizes = batch.column("counts").value_lengths().to_numpy()
            flat = batch.column("counts").flatten()
            of = np.repeat(np.arange(len(batch)), sizes)
            langs, sources = batch.column("lang").dictionary_encode(), flat.field("source").dictionary_encode()
            group = langs.indices.to_numpy()[of].astype(np.int64) * max(1, len(sources.dictionary)) + sources.indices.to_numpy()
            here, everywhere = flat.field("n").to_numpy(), batch.column("n").to_numpy()
            words = np.array(batch.column("term").cast(pa.binary()).to_pylist() + [None], object)[:-1]
            turn = np.argsort(group, kind="stable")
            for part in np.split(turn, np.flatnonzero(np.diff(group[turn])) + 1) if len(turn) else []:
                lang, source = divmod(int(group[part[0]]), len(sources.dictionary))
                key = langs.dictionary[lang].as_py(), sources.dictionary[source].as_py()
                held.setdefault(key, []).append((here[part], everywhere[of[part]], words[of[part]]))
                waiting[key] = waiting.get(key, 0) + len(part)
                if waiting[key] > CHUNK:
                    held[key], waiting[key] = [reduced(key)], 0
        for key in held:
            here, everywhere, words = reduced(key)
            yield pa.RecordBatch.from_arrays([pa.array([key[0]] * len(here)), pa.array([key[1]] * len(here)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(here), pa.array(everywhere)], ["lang", "source", "term", "here", "everywhere"])

    return terms.mapInArrow(run, "lang string, source string, term string, here long, everywhere long")


def distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language (lang, source, item): the sum of their words' distances, as ``value``.

    ``groups`` has lang, source and total. The result has a row for each pair,
    and each task keeps one number for each; words are never paired.
    """
    sources: dict[str, list[tuple[str, int]]] = {}
    for row in groups.orderBy("lang", "source").collect():
        sources.setdefault(row.lang, []).append((row.source, row.total))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {name: k for k, (name, _) in enumerate(found)} for lang, found in sources.items()}
        totals = {lang: np.array([max(t, 1) for _, t in found], np.int64) for lang, found in sources.items()}
        sums = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                rows, n = batch.filter(pa.array(langs == lang)), len(places[lang])
                for at in range(0, len(rows), max(1, (1 << 20) // n)):
                    lists = rows.column("counts").slice(at, max(1, (1 << 20) // n))
                    flat = lists.flatten()
                    counts = np.zeros((len(lists), n), np.int64)
                    counts[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), [places[lang][s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    share = shares(counts, totals[lang]).T
                    found = sums.setdefault(lang, np.zeros((n, n), np.int64))
                    for k in range(n):
                        found[k] += ((share[k] - share) ** 2 // share).sum(1)
        for lang, found in sums.items():
            names = [name for name, _ in sources[lang]]
            pairs = np.argwhere(~np.eye(len(names), dtype=bool))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(pairs)), pa.array([names[i] for i in pairs[:, 0]], pa.string()), pa.array([names[i] for i in pairs[:, 1]], pa.string()), pa.array(found[pairs[:, 0], pairs[:, 1]])], ["lang", "source", "item", "value"])

    zero = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    return terms.mapInArrow(run, "lang string, source string, item string, value long").unionByName(zero).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, top: int = TOP, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Sources against each other (part ``pair``) and their most typical words (part ``term``).

    Returns lang, source, part, item, value and rank. ``docs`` needs text, lang
    and source; a null in any of them counts as ''. A source without words still
    has pairs; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = stored(term_counts(docs, least), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("words"), (F.sum("n") + F.count("*")).alias("all"))
    used = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("used"))
    groups = stored(
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", (F.coalesce("used", F.lit(0)) + F.coalesce("words", F.lit(0))).alias("total"), "all"), "term-totals",
    )
    own, whole = share(F.col("here"), F.col("total")), share(F.col("everywhere"), F.col("all"))
    typical = (
        standouts(terms, top).join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), own.alias("p"), whole.alias("q"))
        .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    )
    pairs = distances(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    best = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return typical.withColumn("rank", best).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", best))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the sources of all documents, language by language."""
    return divergence(read_table(spark, data_dir, "documents"))


# The same in DuckDB's SQL, by comparing all words with each other.
DOCUMENT_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
words AS (
  SELECT id, lang, source,
    unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs
),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (SELECT lang, source, term, coalesce(counts.n, 0) AS n FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
shares AS (SELECT *, 1 + 1000000000 * (n + 1) // (sum(n + 1) OVER (PARTITION BY lang, source))::HUGEINT AS p FROM cells),
whole AS (SELECT lang, term, 1 + 1000000000 * (n + 1) // (sum(n + 1) OVER (PARTITION BY lang))::HUGEINT AS q FROM kept),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
),
terms AS (SELECT lang, source, term AS item, (p - q) * (p - q) // q AS value FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q),
found AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs UNION ALL SELECT lang, source, 'term', item, value FROM terms)
SELECT lang, source, part, item, value::BIGINT AS value,
  (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""

ship_by_value(sys.modules[__name__])
