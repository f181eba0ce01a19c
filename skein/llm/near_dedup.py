"""Near-duplicate documents by MinHash bands, Bayesian pruning and exact checks.

1. Every text gets a MinHash signature. Texts with equal sets of shingles form
   one class; from here on its smallest doc_id stands for it.
2. Signatures that agree in all hashes of a band make candidates.
3. Candidates are compared hash by hash, a batch at a time. After each batch
   the Beta posterior of their similarity tells whether they may still reach
   the threshold; if the chance is below ``miss``, they are dropped.
4. What is left is checked on the full sets of shingles.

Members of a bucket are first compared with one of them only, which links nearly
all true duplicates at a cost in proportion to their number. Then those in the
same bucket that aren't connected yet are compared with each other, in blocks,
down to their full sets. Only links that join two groups come out of it, so no
group is missed and a large one doesn't fill the disk with pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.components import components
from skein.llm.tables import read_table, stored
from skein.llm.words import WordReader, mixed, shingles, stretch, text_slices

BANDS, BAND_ROWS = 20, 5
HASHES = 200  # in a signature; the bands use the first ones
BATCH = 25  # hashes compared between two looks at the posterior
BLOCK = 1000  # members of a bucket that are compared with each other at once,
BLOCK_SHINGLES = 2_000_000  # and shingles they have together, about


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per text: size and digest of its set of ``n``-word shingles, one byte for each MinHash, and the band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        factors = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(1)):
                found, bounds = shingles(reader.read(data, offsets), n)
                full = np.flatnonzero(bounds[1:] > bounds[:-1])
                size, digest = np.zeros(len(offsets) - 1, np.int64), np.zeros((2, len(offsets) - 1), np.uint64)
                for k in full:
                    one = np.unique(found[bounds[k] : bounds[k + 1]])
                    size[k], digest[0, k], digest[1, k] = len(one), one.sum(), mixed(one).sum()
                short, least = (found >> np.uint64(32)).astype(np.uint32), np.zeros((len(size), len(factors)), np.uint32)
                for k, factor in enumerate(factors):
                    if len(full):
                        least[full, k] = np.minimum.reduceat(short * factor, bounds[full])
                marks = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
                keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(size), 0)
                for part in np.moveaxis(least[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS), 2, 0):
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + part)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start : rows.stop], pa.array(size), pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)), pa.array([m.tobytes() for m in marks], pa.binary()), lists], ["doc_id", "size", "low", "high", "marks", "keys"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(sign, "doc_id long, size long, low long, high long, marks binary, keys array<long>")


def least_matches(threshold: float, miss: float) -> dict[int, int]:
    """For each number of hashes compared, the fewest matches with which the threshold is still within reach."""
    grid = np.linspace(0, 1, 4001)[1:-1]
    agree = threshold + (1 - threshold) / 256  # different texts agree in one byte of 256 by chance
    out = {}
    for seen in range(BATCH, HASHES + 1, BATCH):
        for matches in range(seen + 1):
            log = matches * np.log(grid) + (seen - matches) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= agree].sum() >= miss * density.sum():
                out[seen] = matches
                break
    return out


def may_match(left: np.ndarray, right: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures (one in each row) that stay in after every batch, and their matches."""
    alive, matches, before = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for seen, needed in least.items():
        matches[alive] += (left[alive, before:seen] == right[alive, before:seen]).sum(1)
        alive, before = alive[matches[alive] >= needed], seen
    return alive, matches[alive]


def probable_pairs(pairs: DataFrame, marks: DataFrame, least: dict[int, int]) -> DataFrame:
    """Those of the pairs (a, b) that survive the comparison of their signatures, with the number of matches."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(batch), -1) for k in (2, 3))
            alive, matches = may_match(left, right, least)
            kept = batch.take(pa.array(alive))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(matches)], ["a", "b", "matches"])

    of = lambda name: marks.select(F.col("id").alias(name), F.col("marks").alias(f"marks_{name}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "marks_a", "marks_b").mapInArrow(prune, "a long, b long, matches long")


def dealt_into_blocks(members: DataFrame) -> DataFrame:
    """Members (key, id, component, size) of buckets with several components; a large bucket is cut into blocks."""
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("total"), F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("total") / BLOCK_SHINGLES)).cast("int")
    return members.join(buckets.select("key", blocks.alias("blocks")), "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))


def in_cells(dealt: DataFrame) -> DataFrame:
    """Every two blocks of a bucket meet in a cell, on sides 1 and 2; a block meets itself on side 0."""
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.withColumn("cell", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).withColumn("side", side)


def missing_links(members: DataFrame, sets: DataFrame, least: dict[int, int], percent: int) -> DataFrame:
    """True links within buckets (key) between members (id, component, size, marks) of different components.

    A large bucket is cut into blocks; every two blocks meet in a cell, where
    signatures are compared first and full sets next. A link joins two
    components, which count as one from then on, so a cell of ``n`` members
    gives less than ``n`` links, however many pairs are alike.
    """
    cells = in_cells(dealt_into_blocks(members).join(sets, "id")).select("cell", "id", "component", "side", "marks", "shingles")

    def links(group: pa.Table) -> Iterator[tuple[int, int]]:
        ids, parts, side = (group.column(k).to_numpy().copy() for k in (1, 2, 3))
        marks = np.frombuffer(b"".join(group.column(4).to_pylist()), np.uint8).reshape(len(group), -1)
        lists = group.column(5).combine_chunks()
        found, bounds = lists.flatten().to_numpy().view(np.uint64), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]
        size = np.diff(bounds)
        for k in np.flatnonzero(side < 2):
            others = np.flatnonzero((parts != parts[k]) & ((side == 2) if side[k] else (ids > ids[k])))
            others = others[100 * np.minimum(size[others], size[k]) >= percent * np.maximum(size[others], size[k])]
            others = others[may_match(np.broadcast_to(marks[k], (len(others), marks.shape[1])), marks[others], least)[0]]
            if not len(others):
                continue
            mine = found[bounds[k] : bounds[k + 1]]
            theirs = found[stretch(bounds[others], size[others])]
            same = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
            both = np.add.reduceat(same.astype(np.int64), np.r_[0, np.cumsum(size[others])[:-1]])
            alike = others[100 * both >= percent * (size[k] + size[others] - both)]
            joined, at = np.unique(parts[alike], return_index=True)
            yield from ((ids[k], ids[x]) for x in alike[at])
            parts[np.isin(parts, joined)] = parts[k]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[pa.Table]:
            held = []
            for batch in batches:
                cell, at = batch.column(0).to_numpy(), 0
                for cut in [*(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]:
                    if held and held[-1].column(0)[-1].as_py() != cell[at]:
                        yield pa.Table.from_batches(held)
                        held = []
                    held.append(batch.slice(at, cut - at))
                    at = cut
            if held:
                yield pa.Table.from_batches(held)

        for group in groups():
            pairs = np.array(list(links(group)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(find, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets have at least ``percent`` of their union in common."""
    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.select("a", "b").join(of("a"), "a").join(of("b"), "b").where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(fold_case=True)
        for batch in batches:
            for rows, data, offsets in text_slices(batch.column(1)):
                found, bounds = shingles(reader.read(data, offsets), n)
                sets = [np.unique(found[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:], strict=False)]
                ends = np.r_[0, np.cumsum([len(x) for x in sets])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[rows.start : rows.stop], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))], ["id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(collect, "id long, shingles array<long>")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-3) -> DataFrame:
    """For each row: doc_id, n_shingles, component_id and kept.

    Texts are linked if their sets of shingles share ``percent`` of the union;
    ``component_id`` is the smallest doc_id that links lead to. A text without
    words (or null) is linked with nothing. A row without doc_id has no
    component and is kept. Rows that repeat a doc_id count as one document, so
    all of them are kept or none. Other columns are ignored.
    """
    signed = stored(signatures(docs, shingle_words), "signatures")
    usable = signed.where("size > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy("size", "low", "high").agg(F.min("doc_id").alias("id"), (F.count("*") > 1).alias("several"))
    ones = usable.join(classes.select("id"), F.col("doc_id") == F.col("id"), "left_semi").select(F.col("doc_id").alias("id"), "size", "marks", "keys")
    placed = ones.select("id", F.explode("keys").alias("key"))
    buckets = placed.groupBy("key").agg(F.min_by("id", F.xxhash64("id", "key")).alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = stored(placed.join(buckets, "key"), "buckets")
    involved = shared.select(F.col("id").alias("of")).distinct()
    marks = stored(ones.join(involved, F.col("id") == F.col("of"), "left_semi").select("id", "size", "marks"), "marks")
    sets = stored(shingle_sets(docs.join(involved, F.col("doc_id") == F.col("of"), "left_semi"), shingle_words), "shingles")

    least = least_matches(percent / 100, miss)
    stars = probable_pairs(shared.where("id <> pivot").select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct(), marks, least)
    either = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b"), "matches"))
    nearest = either.groupBy("a").agg(F.max_by("b", F.struct("matches", "b")).alias("b"))
    links = stored(confirmed(nearest, sets, percent), "links")
    grown = shared.join(components(links), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")).join(marks, "id")
    found = components(links.unionByName(stored(missing_links(grown, sets, least, percent), "links")))

    # One row for each class that has several texts or links. Kept as a table, so that Spark can split the join where a class is very large.
    linked = classes.join(found.withColumnRenamed("id", "member"), F.col("id") == F.col("member"), "left").where("several OR component IS NOT NULL")
    answers = stored(linked.select("size", "low", "high", F.coalesce("component", "id").alias("component")), "classes")
    known = signed.select("doc_id", "size", "low", "high").join(answers, ["size", "low", "high"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return known.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups all documents that share 85 % of their three-word shingles, and keeps the first of each group."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


ship_by_value(sys.modules[__name__])
