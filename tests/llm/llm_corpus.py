"""A small made-up corpus with odd rows, for tests that compare with brute force."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, row int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßn", k=rng.randint(1, 6))) for _ in range(300)] + ["The", "the", "of", "and"] * 20
    lines = lambda n: "\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(n))
    base = [lines(rng.randint(1, 12)) for _ in range(30)]
    near = []
    for text in base[:12]:
        for changes in (1, 4, 9):
            words = text.split(" ")
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    shared = base[20] + "\n" + base[3] + "\n" + base[21]
    return [None, "", " \n\t ", "one", "One two", "one  two", *base, *near, base[0], base[0].upper(), shared, "x " * 3000, "word " + "y" * 5000]


def documents(spark, texts: list[str | None] | None = None):
    """The texts under shuffled ids, with columns whose names clash with those of results."""
    texts = made_up_texts() if texts is None else texts
    ids = list(range(3, 3 + 2 * len(texts), 2))
    random.Random(5).shuffle(ids)
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 7 else None, None, "other", 1) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def rows_by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
