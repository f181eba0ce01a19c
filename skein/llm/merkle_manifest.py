"""A manifest of hashes that proves what a corpus holds, row by row.

The rows of each language are the leaves of a tree in which every eight
neighbours have one parent, the hash of theirs. The roots of these trees are the
leaves of one more tree, whose root stands for the whole corpus. A row is proved
by its siblings on the way up: hashing them together again gives the root only
if the row is unchanged.

Large trees are cut into blocks, aligned subtrees of ``HEIGHT`` levels. A block
is built by one task from at most 4,096 leaves, and block roots are the leaves of
the next round, so no task ever holds a whole tree. Within a block, nodes lie in
the order of van Emde Boas: the tree is cut at half its height, the upper part
comes first, the lower ones follow, and each is laid out the same way. Whatever
the size of a page or cache line, a way up touches few of them. Where a node lies
follows from its depth and number alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.llm.tables import read_table, stored

FAN = 8
HEIGHT = 4  # levels of parents in a block
SPAN = FAN**HEIGHT  # leaves of a full block
BLOCKS = "tree string, block long, total long, root string, nodes binary"
PATHS = "tree string, block long, before array<string>, after array<string>"


def nodes_in(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where the nodes with these numbers at ``depth`` lie in a tree of ``levels`` levels; the root is at 0."""
    if levels == 1:
        return number
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, number)
    lower, width = levels - upper, FAN ** (depth - upper)
    return nodes_in(upper) + number // width * nodes_in(lower) + address(lower, depth - upper, number % width)


def height_of(total: int) -> int:
    """Levels of parents in each block of a tree with so many leaves; a lone leaf has none."""
    height = 0
    while height < HEIGHT and FAN**height < total:
        height += 1
    return height


def lay_out(leaves: list[str], total: int) -> bytes:
    """The nodes of a block, 32 bytes each, from its leaves (hexadecimal digests)."""
    height = height_of(total)
    nodes, level = np.zeros((nodes_in(height + 1), 32), np.uint8), "".join(leaves)
    for depth in range(height, -1, -1):
        count = len(level) // 64
        nodes[address(height + 1, depth, np.arange(count))] = np.frombuffer(bytes.fromhex(level), np.uint8).reshape(-1, 32)
        level = "".join([sha256(level[at : at + 64 * FAN].encode()).hexdigest() for at in range(0, len(level), 64 * FAN)])
    return nodes.tobytes()


class Block:
    """Finds the siblings on the way from a leaf to the root of its block."""

    def __init__(self, nodes: bytes, total: int, leaves: int) -> None:
        height, table = height_of(total), np.frombuffer(nodes, np.uint8).reshape(-1, 32)
        counts = [-(-leaves // FAN**k) for k in range(height)]
        self.levels = [table[address(height + 1, height - k, np.arange(n))].tobytes().hex() for k, n in enumerate(counts)]

    def siblings(self, leaf: int) -> tuple[list[str], list[str]]:
        """For each level: the digests before the node and after it under the same parent."""
        before, after = [], []
        for level in self.levels:
            first = leaf // FAN * FAN
            before.append(level[64 * first : 64 * leaf])
            after.append(level[64 * leaf + 64 : 64 * (first + FAN)])
            leaf //= FAN
        return before, after


def leaves_of(total: int, block: int) -> int:
    return min(SPAN, total - block * SPAN)


def folded(digest: str, before: list[str], after: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in zip(before, after, strict=True):
        digest = sha256((left + digest + right).encode()).hexdigest()
    return digest


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row: each value with its length in bytes before it, a null as ``-``."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Adds each leaf's ``place`` in its tree, from 0, and the tree's ``total``; only counts of sorted ranges meet in a window."""
    ranges = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = leaves.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    seen = stored(dealt.withColumn("seen", F.monotonically_increasing_id()), "merkle-leaves")  # the range, then the row in it
    by_range = seen.groupBy("tree", F.shiftright("seen", 33).alias("range")).agg(F.min("seen").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = by_range.select(F.col("tree").alias("of"), F.col("range"), (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = seen.join(starts, (F.col("tree") == F.col("of")) & (F.shiftright("seen", 33) == F.col("range")))
    return placed.withColumn("place", F.col("seen") + F.col("shift")).drop("of", "range", "shift", "seen")


def block_tables(leaves: DataFrame) -> list[DataFrame]:
    """Builds the trees of numbered leaves (tree, place, total, digest): their blocks, the lowest first."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        total = group.column("total")[0].as_py()
        nodes = lay_out(group.column("digest").to_pylist(), total)
        return pa.table({"tree": group.column("tree").slice(0, 1), "block": group.column("block").slice(0, 1), "total": [total], "root": [nodes[:32].hex()], "nodes": pa.array([nodes], pa.binary())})

    tables = []
    while True:
        grouped = leaves.select("tree", "place", "total", "digest", F.floor(F.col("place") / SPAN).alias("block")).groupBy("tree", "block")
        tables.append(stored(grouped.applyInArrow(build, BLOCKS), "merkle-blocks"))
        wide = tables[-1].where(F.col("total") > SPAN)
        if wide.isEmpty():
            return tables
        leaves = wide.select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / SPAN).alias("total"), F.col("root").alias("digest"))


def tree_roots(tables: list[DataFrame]) -> DataFrame:
    """Each tree's root."""
    last = [t.where(F.col("total") <= SPAN).select("tree", F.col("root").alias("digest")) for t in tables]
    return last[0] if len(last) == 1 else last[0].unionByName(tree_roots(tables[1:]))


def leaf_paths(blocks: DataFrame) -> DataFrame:
    """From blocks with the siblings above them: those above each of their leaves, which are blocks themselves or roots."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = leaves_of(row["total"], row["block"])
                block = Block(row["nodes"], row["total"], count)
                ways = [block.siblings(k) for k in range(count)]
                first = row["block"] * SPAN
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["tree"]] * count), pa.array(range(first, first + count), pa.int64()),
                    pa.array([w[0] + row["before"] for w in ways], pa.list_(pa.string())), pa.array([w[1] + row["after"] for w in ways], pa.list_(pa.string())),
                ], ["tree", "block", "before", "after"])

    return blocks.select("tree", "block", "total", "nodes", "before", "after").mapInArrow(climb, PATHS)


def with_paths(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with all siblings above them; ``above`` has those above each tree's root."""
    paths = None
    for k, blocks in reversed(list(enumerate(tables))):
        last = blocks.where(F.col("total") <= SPAN).select("tree", "block").join(above, "tree").select("tree", "block", "before", "after")
        joined = blocks.join(last if paths is None else last.unionByName(paths), ["tree", "block"])
        if k == 0:
            return joined
        paths = leaf_paths(joined)


def prove(rows: DataFrame) -> DataFrame:
    """Builds the manifest of ``rows`` and proves each of them.

    ``rows`` needs doc_id, tree (a string, null first), leaf and ``now``, the
    digest of the row as it is found today, or null if that is ``leaf``. Returns
    doc_id, leaf, subroot, root, proof_sha256, folded_root and verified. Rows
    with equal doc_id follow each other by leaf; one without comes first.
    """
    keyed = rows.select("doc_id", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), F.col("leaf").alias("digest"), "now")
    leaves = stored(numbered(keyed, "doc_id", "digest"), "merkle-numbered")
    tables = block_tables(leaves)
    subroots = tree_roots(tables)
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    top_tables = block_tables(tops)
    nothing = F.array().cast("array<string>")
    ways = leaf_paths(with_paths(top_tables, tree_roots(top_tables).select("tree", nothing.alias("before"), nothing.alias("after"))))
    above = stored(tops.select("name", "place", F.col("digest").alias("subroot")).join(ways, F.col("place") == F.col("block")).select(F.col("name").alias("tree"), "subroot", "before", "after"), "merkle-tops")
    blocks = with_paths(tables, above.drop("subroot")).join(above.select("tree", "subroot"), "tree")
    corpus = next((r.digest for r in tree_roots(top_tables).collect()), "")  # one digest, or none for an empty table

    def check(found: pa.Table, block: pa.Table) -> pa.Table:
        top = block.to_pylist()[0]
        inside = Block(top["nodes"], top["total"], leaves_of(top["total"], top["block"]))
        rest, reached, proofs, ends = "".join([x + y for x, y in zip(top["before"], top["after"], strict=True)]), {}, [], []
        for place, leaf, now in zip(*(found.column(c).to_pylist() for c in ("place", "digest", "now")), strict=True):
            before, after = inside.siblings(place % SPAN)
            proofs.append(sha256(("".join([x + y for x, y in zip(before, after, strict=True)]) + rest).encode()).hexdigest())
            end = folded(now or leaf, before, after)
            if end not in reached:  # all unchanged rows of a block go on from its root
                reached[end] = folded(end, top["before"], top["after"])
            ends.append(reached[end])
        n = len(found)
        return pa.table({
            "doc_id": found.column("doc_id"), "leaf": found.column("digest"), "subroot": [top["subroot"]] * n, "root": [corpus] * n,
            "proof_sha256": proofs, "folded_root": ends, "verified": [e == corpus for e in ends],
        })

    in_blocks = leaves.withColumn("block", F.floor(F.col("place") / SPAN)).groupBy("tree", "block")
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return in_blocks.cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, schema)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proves every document, after a third of them lost their capital letters, which the proof must show."""
    docs = read_table(spark, data_dir, "documents")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return prove(docs.select("doc_id", F.col("lang").alias("tree"), digest(F.col("text")).alias("leaf"), F.when(changed, digest(small)).alias("now")))


ship_by_value(sys.modules[__name__])
