"""Duplicate removal, compared with brute force on a small corpus."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from llm_corpus import SCHEMA, documents, rows_by_id, words_of

from skein.llm.components import components
from skein.llm.line_dedup import without_repeated_lines
from skein.llm.near_dedup import near_duplicates
from skein.llm.passage_dedup import pack, without_repeated_passages
from skein.llm.words import WordReader, ngram_hashes


def shingle_set(text, n):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words_of(text)]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_exact_links(spark, n, percent):
    docs = documents(spark)
    sets = {r["doc_id"]: shingle_set(r["text"], n) for r in docs.collect()}
    reach = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(reach)
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    reach[i] = min(reach[i], reach[j])
        if reach == before:
            break
    found = rows_by_id(near_duplicates(docs, n, percent))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {i: (len(sets[i]), reach[i], reach[i] == i) for i in sets}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (4, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (4, 4, True)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {i: 10 for i in range(11, 61)} | {5: 3}


def test_passages_match_brute_force(spark):
    docs = documents(spark)
    words = {r["doc_id"]: words_of(r["text"]) for r in docs.collect()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    for i, r in rows_by_id(without_repeated_passages(docs)).items():
        stays = [True] * len(words[i])
        for k in range(len(words[i]) - 12):
            if first[tuple(words[i][k : k + 13])] < i:
                stays[k : k + 13] = [False] * 13
        kept = " ".join(w for w, s in zip(words[i], stays, strict=True) if s)
        assert (r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) == (len(stays), stays.count(False), kept)


def test_windows_around_a_common_word_pair_are_spread(spark):
    rng = random.Random(3)

    def pair_hash(pair):
        text = " ".join(pair).encode()
        return ngram_hashes(WordReader(fold_case=False).read(np.frombuffer(text, np.uint8), np.array([0, len(text)])).hashes, 2)[0]

    common = min(((f"of{k}", "the") for k in range(2000)), key=pair_hash)  # the minimiser of most windows it is in
    text = lambda: " ".join(w for _ in range(100) for w in (*common, *(f"w{rng.randrange(10**6)}" for _ in range(8))))
    docs = spark.createDataFrame([(i, text()) for i in range(60)], "doc_id long, text string")
    words = [r["n"] for r in pack(docs, 16).groupBy("bucket").agg({"words": "sum"}).toDF("bucket", "n").collect()]
    assert max(words) < 2 * sum(words) / 16


def test_lines_seen_before_go(spark):
    passage = "first line\nsecond line\n\n  third line\nfourth line"
    texts = {1: f"start\n{passage}\nend", 2: f"{passage}\nown end", 3: "first line\nsecond line", 4: None, 5: "\n".join(["same"] * 5), 6: ""}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, window string")
    found = rows_by_id(without_repeated_lines(docs))
    assert {i: r["text"] for i, r in found.items()} == texts | {2: "\nown end", 5: "same\nsame\nsame"}
    assert found[2]["n_removed"] == 4 and found[1]["window"] == "x"


@pytest.mark.parametrize("job", [near_duplicates, without_repeated_lines, without_repeated_passages])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
