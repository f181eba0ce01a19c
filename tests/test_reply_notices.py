"""Notices about answers follow whatever arrives, in any order and after a stop."""

from __future__ import annotations

import random
import tempfile

from tables import comment_rows

from skein.sources.tables import COMMENT_SCHEMA
from skein.streaming.notices import ReplyNotices


def comment(i: str, author: str | None, parent: str, version: int = 1, body: str | None = "text") -> dict:
    return {"id": i, "author": author, "parent_id": parent, "retrieved_on": version, "body": body, "subreddit": "s"}


def expected(lines: list[dict]) -> set:
    latest = {}
    for c in sorted(lines, key=lambda c: c["retrieved_on"]):
        latest[c["id"]] = c
    by_name = {f"t1_{i}": c for i, c in latest.items()}
    pairs = [(c, by_name[c["parent_id"]]) for c in latest.values() if c["parent_id"] in by_name]
    known = lambda a: a not in (None, "[deleted]")
    return {(c["id"], p["id"], p["author"], c["author"], "t3_x", c["body"]) for c, p in pairs if known(c["author"]) and known(p["author"]) and c["author"] != p["author"]}


def test_notices_follow_every_batch(spark):
    source, state = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-state-")
    batches = [
        # The answer comes before its comment; ids of different lengths lie in different parts.
        [comment("zz00001", "bob", "t1_a1"), comment("a2", "cid", "t3_x"), comment("a3", "dan", "t1_a2", body=None), comment("a4", "cid", "t1_a2")],
        [comment("a1", "ann", "t3_x"), comment("a3", "dan", "t1_a2"), comment("a5", "eve", "t1_zz00001")],
        # One answer moves to another comment, one author is gone, one old version comes late.
        [comment("a3", "dan", "t1_a1", 3), comment("zz00001", "[deleted]", "t1_a1", 3), comment("a1", None, "t3_x", 0)],
        [comment("a2", "fay", "t3_x", 4), comment("zz00001", "bob", "t1_a1", 5), comment("a5", "eve", "t3_a1", 5)],
    ]
    batches[1][1]["body"] = None  # a repeated line
    arrived = []
    for rows in batches:
        arrived += rows
        spark.createDataFrame(comment_rows(rows), COMMENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/comments.parquet")
        stream = ReplyNotices(spark, f"{source}/comments*", state).run()  # started anew each time
        found = [tuple(r) for r in stream.current().collect()]
        assert len(found) == len(set(found)) and set(found) == expected(arrived)
    # As after a stop between writing a batch and noting it down.
    stream.update(spark.createDataFrame(comment_rows(batches[-1]), COMMENT_SCHEMA), len(batches) - 1)
    assert {tuple(r) for r in stream.current().collect()} == expected(arrived)


def test_random_batches_in_any_order(spark):
    rng = random.Random(2)
    lines = [comment(f"c{rng.randrange(25)}", rng.choice(["ann", "bob", "cid", None, "[deleted]"]), rng.choice(["t3_x", f"t1_c{rng.randrange(30)}"]), v) for v in range(90)]
    rng.shuffle(lines)
    stream = ReplyNotices(spark, "", tempfile.mkdtemp(prefix="stream-state-"))
    for k in range(3):
        stream.update(spark.createDataFrame(comment_rows(lines[30 * k : 30 * k + 30]), COMMENT_SCHEMA), k)
    assert {tuple(r) for r in stream.current().collect()} == expected(lines)
