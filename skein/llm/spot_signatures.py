"""Document fingerprints from the words that follow common ones.

Ordinary prose is full of function words; menus, link lists and other frames of
a page hardly have any. Each function word is therefore the anchor of a
signature: the anchor with the next two content words after it. The start of a
text is an anchor too. The set of signatures is the text's fingerprint.

Fingerprints are compared by the Jaccard similarity of their sets. The sizes of
two sets alone bound it, so only sets whose sizes lie near each other can be
alike: ``length_partition`` cuts sizes so that a set's likes are in its own
partition or the next ones, and ``similar`` gives up as soon as the words left
to compare can't reach the threshold.

Likes are searched among all fingerprints. Two sets that are alike have one of
their rarest signatures in common, so only sets of near sizes that share such a
one are compared. The rarest ones of most texts are in no other text, so that
these are compared with nothing. Of the others, an outline of a few bits for
each signature shows first which two differ in too much; only sets that may
still be alike are fetched and compared in full.
"""

from __future__ import annotations

import hashlib
import math
import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.components import components
from skein.llm.function_words import FUNCTION_WORDS
from skein.llm.near_dedup import confirmed, dealt_into_blocks, in_cells, missing_links
from skein.llm.tables import read_table, stored
from skein.llm.words import HashIndex, WordReader, mixed, ngram_hashes, stretch, text_slices

CHAIN = 2  # content words in a signature
TASK_BYTES = 16 << 20  # text that one task compares, about
OFTEN = 8  # of 10,000 fingerprints that have a signature worth counting
SLICE = 500  # texts whose fingerprints are made at once
COMMON = 1 << 16  # signatures known to be common


class Spotter:
    """Finds the signatures of texts; keeps its tables, so make one for each task."""

    def __init__(self) -> None:
        words = " ".join(sorted({w for group in FUNCTION_WORDS.values() for w in group})).encode()
        self.reader = WordReader(fold_case=True)
        self.anchors = HashIndex(self.reader.read(np.frombuffer(words, np.uint8), np.array([0, len(words)])).hashes)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The sorted 32-bit signatures of each text; none for a text without words."""
        out = []
        for _, data, offsets in text_slices(texts):
            words = self.reader.read(data, offsets)
            common = np.zeros(len(words.hashes), bool)
            common[self.anchors.find(words.hashes)[0]] = True
            begins = words.bounds[:-1][words.bounds[1:] > words.bounds[:-1]]
            content = np.flatnonzero(~common)
            # A text of function words only is known by all of them.
            lone = np.diff(np.searchsorted(content, words.bounds)) == 0
            anchors = np.flatnonzero(common)
            first = np.r_[np.searchsorted(content, anchors), np.searchsorted(content, begins)]
            heads = np.r_[words.hashes[anchors], np.zeros(len(begins), np.uint64)]
            row = np.searchsorted(words.bounds, np.r_[anchors, begins], "right") - 1
            chain, end = [heads], words.bounds[row + 1]
            for k in range(CHAIN):
                at = np.append(content, len(words.hashes))[np.minimum(first + k, len(content))]
                chain.append(np.where(at < end, np.append(words.hashes, 0)[np.minimum(at, len(words.hashes))], 0).astype(np.uint64))
            signatures = (ngram_hashes(np.stack(chain, 1).ravel(), CHAIN + 1)[:: CHAIN + 1] >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(len(offsets)))
            for k in range(len(offsets) - 1):
                if lone[k]:
                    one = words.hashes[words.bounds[k] : words.bounds[k + 1]]
                    out.append((ngram_hashes(one, len(one)) >> np.uint64(32)).astype(np.uint32) if len(one) else np.empty(0, np.uint32))
                else:
                    out.append(np.unique(signatures[order[cuts[k] : cuts[k + 1]]]))
        return out


def to_text(signatures: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each signature, in order."""
    return signatures.astype(">u4").tobytes().hex()


def length_partition(size: int, threshold: float) -> int:
    """Sets at least ``threshold`` alike are in the same partition or in neighbouring ones."""
    # Partitions are a little wider than needed, so that rounding can't put a like two further on.
    return int(math.log(max(size, 1)) / (1e-9 - math.log(threshold))) if 0 < threshold < 1 else 0


def outline(signatures: np.ndarray) -> bytes:
    """For each remainder of the signatures a bit that says if an odd number of them has it.

    A signature that only one of two sets has changes one bit, so two sets differ
    in at least as many signatures as their outlines differ in bits.
    """
    width = max(64, 1 << (len(signatures) - 1).bit_length())
    return np.packbits(np.bincount(signatures & np.uint32(width - 1), minlength=width) % 2 == 1, bitorder="little").tobytes()


def folded(outlines: pa.Array, width: int) -> np.ndarray:
    """Outlines as rows of ``width`` bytes; what is wider is folded, as if it had been made so narrow."""
    lengths = pc.binary_length(outlines).to_numpy()
    out = np.empty((len(outlines), width), np.uint8)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        some = np.frombuffer(b"".join(outlines.take(pa.array(rows)).to_pylist()), np.uint8)
        out[rows] = np.bitwise_xor.reduce(some.reshape(len(rows), -1, width), axis=1)
    return out.view(np.uint64)


def may_be_alike(left: pa.Array, right: pa.Array, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each two sets, given by their outlines and the sum of their sizes, can be ``percent`` alike."""
    widths = np.minimum(pc.binary_length(left).to_numpy(), pc.binary_length(right).to_numpy())
    apart = np.zeros(len(widths), np.int64)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        apart[rows] = np.bitwise_count(folded(left.take(pa.array(rows)), width) ^ folded(right.take(pa.array(rows)), width)).sum(1, dtype=np.int64)
    return (100 + percent) * apart <= (100 - percent) * sizes


def set_id(signatures: np.ndarray) -> int:
    """A number that texts with equal fingerprints share."""
    return int.from_bytes(hashlib.sha256(signatures.tobytes()).digest()[:8], "little", signed=True)


def in_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The doc_id and fingerprint of each text, if not empty: id, and the signatures unless they have been given before."""
    spotter, given = Spotter(), set()
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            part = batch.slice(at, SLICE)
            sets = spotter.sets(part.column(1))
            ids = [set_id(x) for x in sets]
            new = [i not in given and not given.add(i) for i in ids]
            sizes = [len(x) if fresh else 0 for x, fresh in zip(sets, new, strict=True)]
            some = np.concatenate([np.empty(0, np.uint32), *(x for x, fresh in zip(sets, new, strict=True) if fresh)])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(some.astype(np.uint32).view(np.int32)))
            found = pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.int64()), lists], ["doc_id", "id", "spots"])
            yield found.filter(pa.array([len(x) > 0 for x in sets]))


def doc_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of several fingerprints end to end, and their bounds."""
    return lists.flatten().to_numpy().view(np.uint32), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]


def common_signatures(docs: DataFrame) -> np.ndarray:
    """Signatures that very many fingerprints have, the commonest last.

    They only order signatures. Any order gives the same likes, so it does no harm
    that tasks leave out what they see a few times and that the table is bounded.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(in_sets(batches), 10_000 // SLICE):
            found, counts = np.unique(np.concatenate([flat(x.column(2))[0] for x in some]), return_counts=True)
            often = counts >= OFTEN
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int32)), pa.array(counts[often])], ["spot", "n"])

    counts = doc_texts(docs).mapInArrow(count, "spot int, n long").groupBy("spot").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "spot").limit(COMMON).toPandas()
    return top["spot"].to_numpy(np.int32).view(np.uint32)[::-1]


def rarest_signatures(docs: DataFrame, percent: int) -> DataFrame:
    """For each row, its length partition, so many of its rarest signatures that any two at least ``percent`` alike share one, and its size and outline."""
    common = common_signatures(docs)
    order = np.argsort(common)
    known = common[order]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_sets(batches):
            found, bounds = flat(batch.column(2))
            size = np.diff(bounds)
            rank = np.zeros(len(found), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                rank = np.where(known[at] == found, order[at] + 1, 0)
            row = np.repeat(np.arange(len(size)), size)
            found = found[np.lexsort((found, rank, row))]
            take = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
            first = found[stretch(bounds[:-1], take)]
            parts = np.array([length_partition(n, percent / 100) for n in size], np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(take)], pa.int32()), pa.array(first.view(np.int32)))
            whole = flat(batch.column(2))[0]
            outlines = pa.array([outline(whole[a:b]) if b > a else None for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(parts), lists, pa.array(size, pa.int64()), outlines], ["doc_id", "id", "part", "rarest", "size", "outline"])

    return doc_texts(docs).mapInArrow(choose, "doc_id long, id long, part int, rarest array<int>, size long, outline binary")


def likely_pairs(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that can be alike, judged by their outlines (id, size, outline)."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = may_be_alike(batch.column(2), batch.column(3), batch.column(4).to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    of = lambda name: outlines.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("outline").alias(f"outline_{name}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "outline_a", "outline_b", F.col("size_a") + F.col("size_b"))
    return both.mapInArrow(choose, "a long, b long")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, cut only where it changes."""
    held = []
    for batch in batches:
        cell = batch.column(0).to_numpy()
        if len(cell) and (cut := int(np.searchsorted(cell, cell[-1]))):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def likely_members(members: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Members of buckets (key, id, component) that can be like one of another component in the same bucket.

    They come in new buckets, without those that had the same members left.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches):
            cell, side, ids, component, size = (table.column(k).to_numpy() for k in range(5))
            shapes, found = table.column(5).combine_chunks(), np.zeros(len(table), bool)
            for step in range(1, len(table)):
                a = np.flatnonzero(cell[step:] == cell[:-step])
                if not len(a):
                    break
                b = a + step
                a = a[(component[a] != component[b]) & ((side[a] == 0) | (side[a] != side[b])) & ~(found[a] & found[b])]
                a = a[100 * np.minimum(size[a], size[a + step]) >= percent * np.maximum(size[a], size[a + step])]
                if len(a):
                    a = a[may_be_alike(shapes.take(pa.array(a)), shapes.take(pa.array(a + step)), size[a] + size[a + step], percent)]
                    found[a] = found[a + step] = True
            if found.any():
                left = np.flatnonzero(found)
                starts = np.r_[0, np.flatnonzero(np.diff(cell[left])) + 1]
                keys = np.repeat(np.add.reduceat(mixed(ids[left].view(np.uint64)), starts), np.diff(np.r_[starts, len(left)]))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), ids[left], component[left], size[left])], ["key", "id", "component", "size"])

    # Outlines are short, so only the number of members tells how many blocks a bucket needs.
    dealt = dealt_into_blocks(members.withColumn("size", F.lit(0))).drop("size")
    cells = in_cells(dealt.join(outlines, "id")).select("cell", "side", "id", "component", "size", "outline")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(choose, "key long, id long, component long, size long").distinct()


def alike(docs: DataFrame, percent: int) -> DataFrame:
    """For each row whose fingerprint (set_id) several texts have or is like another one: its class, the smallest doc_id that links lead to.

    Only the rarest signatures are shuffled, and only those that several
    fingerprints have go on, with the own and the next length partition. Whole
    sets are made anew for those whose outlines leave a link possible, as this
    takes less than keeping all of them.
    """
    chosen = stored(rarest_signatures(docs, percent), "rarest")
    rarest = chosen.select("id", "part", F.explode("rarest").alias("spot"))
    several = stored(rarest.groupBy("spot").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("spot"), "shared-signatures")
    placed = rarest.join(several, "spot").select(F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("at"), "spot", "id").select(F.xxhash64("spot", "at").alias("key"), "id").distinct()
    placed = stored(placed, "placed")
    buckets = placed.groupBy("key").agg(F.min("id").alias("pivot"), F.bit_xor(F.xxhash64("id")).alias("members"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Sets that share several signatures meet in several buckets; those with the same members become one.
    shared = stored(placed.join(buckets, "key").groupBy(F.col("members").alias("key"), "id").agg(F.min("pivot").alias("pivot"), F.count("*").alias("n")), "buckets")
    outlines = chosen.where("size > 0").groupBy("id").agg(F.any_value("size").alias("size"), F.any_value("outline").alias("outline"))

    def whole(ids: DataFrame) -> DataFrame:
        sets = doc_texts(docs).mapInArrow(in_sets, "doc_id long, id long, spots array<int>")
        found = sets.where(F.size("spots") > 0).join(ids.distinct(), "id", "left_semi").groupBy("id").agg(F.any_value("spots").alias("spots"))
        # Long integers sort like the signatures.
        return stored(found, "sets").select("id", F.transform("spots", lambda x: x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("shingles"))

    # Most links show when each set is compared with the one that it shares most keys with; what is still apart is compared with all others.
    near = shared.where("id <> pivot").groupBy("id", "pivot").agg(F.sum("n").alias("n")).groupBy("id").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("b"))
    likely = stored(likely_pairs(near.select(F.col("id").alias("a"), "b"), outlines, percent), "likely-pairs")
    links = stored(confirmed(likely, whole(likely.select(F.explode(F.array("a", "b")).alias("id"))), percent), "links")
    grown = shared.join(components(links), "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = stored(likely_members(grown, outlines, percent), "likely-members")
    found = components(links.unionByName(stored(missing_links(apart.withColumn("marks", F.lit(b"\0")), whole(apart.select("id")), {}, percent), "links")))
    found = found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())  # the smallest id isn't in it yet
    texts = chosen.groupBy("id").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).join(found, "id", "left").where("copies > 1 OR component IS NOT NULL")
    classes = texts.groupBy(F.coalesce("component", "id").alias("component")).agg(F.min("first").alias("class_id"))
    named = stored(texts.select("id", F.coalesce("component", "id").alias("component")).join(classes, "component").select("id", "class_id"), "classes")
    return chosen.select("doc_id", "id").join(named, "id").select("doc_id", F.col("id").alias("set_id"), "class_id")


def packed(docs: DataFrame) -> DataFrame:
    """The texts of (doc_id, text, place) compressed, so that less is shuffled."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [press(x) if x else None for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), batch.column(2)], ["doc_id", "text", "place"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "place").mapInArrow(pack, "doc_id long, text binary, place long")


def similar(left: np.ndarray, right: np.ndarray, threshold: float = 0.0) -> float:
    """The Jaccard similarity of two sorted sets, or 0 if it is below ``threshold``; two empty sets are equal.

    Sets of very different size aren't compared at all. Others are compared part
    by part, up to where the threshold is out of reach.
    """
    small, large = sorted((left, right), key=len)
    if not len(large):
        return 1.0
    if len(small) < threshold * len(large) or abs(length_partition(len(small), threshold) - length_partition(len(large), threshold)) > 1:
        return 0.0
    needed, both, part = threshold * (len(small) + len(large)) / (1 + threshold), 0, 256
    for at in range(0, len(small), part):
        if both + len(small) - at < needed - 1e-9:
            return 0.0
        some = small[at : at + part]
        both += int((large[np.minimum(np.searchsorted(large, some), len(large) - 1)] == some).sum())
    found = both / (len(small) + len(large) - both)
    return found if found >= threshold else 0.0


def with_next(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Deals documents out so that each task has a range of doc_ids, the largest first, and what follows it.

    Adds ``spare`` for the document after the range, which belongs to another
    one. The classes (doc_id, set_id, class_id) of a range come before its
    documents, in rows of their own. The texts are compressed and shuffled once;
    only range borders reach the driver.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place")  # a null comes last
    ids = docs.select(place, F.octet_length("text").alias("size"))
    total = ids.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(total) // TASK_BYTES)
    cuts = ids.agg(F.percentile_approx("place", [k / n for k in range(1, n)] or [0.5], 20 * n).alias("cuts")).first()["cuts"] or []
    borders = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    ranged = lambda df: Bucketizer(splits=borders, inputCol="__at", outputCol="__range").transform(df.withColumn("__at", F.col("place").cast("double"))).withColumn("__range", F.col("__range").cast("int"))
    tops = {r["__range"]: r["top"] for r in ranged(ids.select("place")).groupBy("__range").agg(F.max("place").alias("top")).collect()} if len(borders) > 2 else {0: ids.agg(F.max("place")).first()[0]}
    order = sorted(tops)
    # The largest doc_id of each range also goes to the end of the range above; that of the highest to the lowest.
    also = spark.createDataFrame([(tops[r], order[(k + 1) % len(order)]) for k, r in enumerate(order) if tops[r] is not None], "top long, above int")
    base = packed(docs.select("doc_id", "text", place))
    in_range = lambda df: ranged(df) if len(borders) > 2 else df.withColumn("__range", F.lit(0))
    base = in_range(base)
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("spare"))
    spare = F.struct(F.col("above").alias("range"), F.lit(True).alias("spare"))
    dealt = base.join(F.broadcast(also), F.col("place") == F.col("top"), "left").select("doc_id", "text", "place", F.explode(F.when(F.col("above").isNull(), F.array(own)).otherwise(F.array(own, spare))).alias("to"))
    dealt = dealt.select("doc_id", "text", "place", "to.*")
    dealt = dealt.unionByName(in_range(classes.select("doc_id", "set_id", "class_id", place)).withColumnRenamed("__range", "range").drop("__at"), allowMissingColumns=True)
    order = [F.col("set_id").isNull(), "spare", F.desc("place"), "text"]
    return dealt.repartitionById(max(1, len(borders) - 1), "range").sortWithinPartitions(*order).select("doc_id", "text", "spare", "set_id", "class_id")


def fingerprints(docs: DataFrame, percent: int = 80) -> DataFrame:
    """For each row: its fingerprint, that of an edited copy, how alike it is to that copy and to the next document, and its class among all.

    Texts are linked if their fingerprints are at least ``percent`` alike;
    ``class_id`` is the smallest doc_id that links lead to. A text without words
    is linked with nothing.

    The edited copy has the second half of its characters replaced by the first
    ones of the next document (the next smaller doc_id; after the smallest comes
    the largest). A null text counts as empty, a null doc_id comes last, and rows
    with equal doc_id follow each other in an order that their texts decide. Other columns are ignored.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spotter, held, unpack, classes = Spotter(), None, zstandard.ZstdDecompressor().decompress, {}

        def rows(ids: list, texts: list[str]) -> pa.RecordBatch:
            halves = [len(x) // 2 for x in texts[:-1]]
            edited = [x[: len(x) - h] + y[:h] for x, y, h in zip(texts, texts[1:], halves, strict=False)]
            own, changed = spotter.sets(pa.array(texts, pa.large_string())), spotter.sets(pa.array(edited, pa.large_string()))
            columns = [
                pa.array(ids[:-1], pa.int64()), pa.array([len(x) for x in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in edited]),
                pa.array([to_text(x) for x in own[:-1]]), pa.array([to_text(x) for x in changed]),
                pa.array([similar(x, y) for x, y in zip(own, changed, strict=False)], pa.float64()),
                pa.array([similar(x, y) for x, y in zip(own, own[1:], strict=False)], pa.float64()),
                pa.array([i if (known := classes.get(set_id(x))) is None else known for i, x in zip(ids, own[:-1], strict=False)], pa.int64()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "class_id"])

        ended = False
        for batch in batches:
            named = batch.filter(batch.column(3).is_valid())
            classes.update(zip(named.column(3).to_pylist(), named.column(4).to_pylist(), strict=True))
            batch = batch.slice(len(named))
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                spare = part.column(2).to_pylist()
                stop = len(spare) if True not in spare else spare.index(True) + 1
                if ended:
                    break
                ended = stop <= len(spare) and True in spare
                ids, texts = part.column(0).to_pylist()[:stop], [unpack(x).decode() if x else "" for x in part.column(1).to_pylist()[:stop]]
                if held:
                    ids, texts = [held[0], *ids], [held[1], *texts]
                held = ids[-1], texts[-1]
                if len(ids) > 1:
                    yield rows(ids, texts)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, class_id long"
    return with_next(docs, alike(docs, percent)).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints all documents and edited copies of them."""
    return fingerprints(read_table(spark, data_dir, "documents"))


ship_by_value(sys.modules[__name__])
