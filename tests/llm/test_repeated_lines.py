"""Repeated passages of lines against a plain search."""

from __future__ import annotations

import random
import time

from llm_corpus import documents, rows_by_id

from skein.llm import line_dedup


def cut_by_hand(texts: dict[int, str | None]) -> dict[int, str | None]:
    seen, out = {}, {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        lines = (text or "").split("\n")
        full = [n for n, line in enumerate(lines) if line.strip(" \t\r\v\f")]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(lines[n].strip(" \t\r\v\f") for n in full[k : k + 3])
            first = seen.setdefault(window, (doc_id, k))
            if first != (doc_id, k):
                # Where a window overlaps its own first occurrence, the lines of that one stay.
                gone |= {n for j, n in enumerate(full[k : k + 3]) if first[0] != doc_id or k + j >= first[1] + 3}
        out[doc_id] = text if text is None else "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


def test_random_lines_match_a_plain_search(spark):
    rng = random.Random(8)
    texts = ["\n".join(rng.choice(["a", "b", " b\t", "c", "", "  "]) for _ in range(rng.randrange(14))) for _ in range(60)]
    docs = documents(spark, [*texts, None, "", "a\na\na\na\na\na"])
    want = cut_by_hand({r.doc_id: r.text for r in docs.collect()})
    found = rows_by_id(line_dedup.without_repeated_lines(docs))
    assert {i: r.text for i, r in found.items()} == want
    assert any(r.n_removed for r in found.values())


def test_time_grows_with_the_lines(spark):
    def seconds(n: int) -> float:
        text = "\n".join(f"line {k}" for k in range(n))
        start = time.monotonic()
        rows = line_dedup.without_repeated_lines(documents(spark, [text, text])).select("n_removed").collect()
        assert sorted(r.n_removed for r in rows) == [0, n]
        return time.monotonic() - start

    seconds(1000)
    assert seconds(80_000) < 8 * seconds(20_000) + 5
