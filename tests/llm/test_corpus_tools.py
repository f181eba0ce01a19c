"""Word reading, mixing, piece sampling and fingerprints."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from llm_corpus import SCHEMA, documents, made_up_texts, rows_by_id, words_of
from pyspark.sql import functions as F

from skein.llm import mixing, near_dedup, piece_sampling, spot_signatures
from skein.llm.words import WordReader, text_slices


@pytest.mark.parametrize("limit", [1, 500, 1 << 20])
def test_words_of_any_slice(limit):
    texts, reader, seen, found = made_up_texts(), WordReader(fold_case=True), {}, []
    for _, data, offsets in text_slices(pa.array(texts), limit):
        words = reader.read(data, offsets)
        for a, b in zip(words.bounds, words.bounds[1:], strict=False):
            found.append([(bytes(data[s:e]).lower(), h) for s, e, h in zip(words.starts[a:b], words.ends[a:b], words.hashes[a:b], strict=True)])
    assert [[w for w, _ in row] for row in found] == [(t or "").encode().lower().split() for t in texts]
    for word, value in sum(found, []):
        assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_mix_meets_targets(spark):
    docs = documents(spark)
    rows, again = mixing.mix(docs).collect(), mixing.mix(docs).collect()
    assert sorted(rows) == sorted(again)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        name = source[r["doc_id"]]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    open_, left = set(names), 1.5 * sum(sizes.values())
    while full := [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * sizes[s]]:
        left -= sum(2 * sizes[s] for s in full)
        open_ -= set(full)
    for s in names:
        want = left * weight[s] / sum(weight[x] for x in open_) if s in open_ else 2 * sizes[s]
        assert math.isclose(target[s], want, rel_tol=1e-9) and abs(taken[s] - want) <= 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts, words, longest = {r["doc_id"]: r["text"] for r in docs.collect()}, defaultdict(int), defaultdict(int)
    for r in mixed.collect():
        assert r["text"] == texts[r["doc_id"]]
        words[r["source"]] += len(words_of(r["text"]))
    for r in rows:
        longest[source[r["doc_id"]]] = max(longest[source[r["doc_id"]]], r["size"])
    assert all(abs(words[s] - taken[s]) <= longest[s] / 2 for s in names)


@pytest.mark.parametrize("epochs", [1, 2])
def test_budget_of_complete_epochs(spark, epochs):
    docs = documents(spark).withColumn("source", F.lit("only"))
    rows = mixing.mix(docs, weights=(49,), budget=float(epochs), epochs=3.0).collect()  # 1 / 49 * 49 < 1
    assert all(r["taken"] == epochs * r["size"] for r in rows)


def test_markup_does_not_crowd_one_stretch(spark):
    turns = spark.range(100_000).select((-F.log((F.col("id") + 0.5) / 100_000) / 0.1).alias("turn"))
    places = turns.groupBy(F.floor(mixing.place_in_queue(F.col("turn")) * 100)).count()
    assert places.agg(F.max("count")).first()[0] <= 20 * 1000


def pieces():
    return piece_sampling.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], piece_sampling.MODEL_FILE))


def test_sampled_pieces_decode_to_the_text(spark):
    odd = ["  two  spaces ", "▁ real ▁▁", "\n\n a\r\n\tb", "漢字 😀 é \0", " " * 40, "10.20.30.40 " * 3]
    docs = documents(spark, [*made_up_texts(), *odd])
    encoded = docs.select("doc_id", "text", piece_sampling.encode(F.col("text"), F.col("doc_id"), pieces()).alias("ids"))
    first, second = rows_by_id(encoded.withColumn("back", piece_sampling.decode(F.col("ids"), pieces()))), rows_by_id(encoded.repartition(3))
    assert all(r["back"] == r["text"] and r["ids"] == second[i]["ids"] for i, r in first.items())


def test_pieces_are_drawn_by_their_chance():
    known = pieces()
    sampler, word = piece_sampling.Sampler(known), b" there"
    ways = {(): 0.0}
    done = Counter()
    while ways:
        ids, log = ways.popitem()
        at = sum(len(known.raw[i]) for i in ids)
        if at == len(word):
            done[ids] = math.exp(log)
        for end in range(at + 1, len(word) + 1):
            piece = known.ids.get(word[at:end].decode().replace(" ", "▁"))
            if piece is not None:
                ways[(*ids, piece)] = log + known.logs[piece]
    n = 20_000
    found, sizes = sampler.draw(np.frombuffer(word * n, np.uint8), np.arange(n + 1) * len(word), np.arange(n, dtype=np.uint64))
    drawn = Counter(map(tuple, np.split(found.tolist(), np.cumsum(sizes)[:-1])))
    for ids, chance in done.items():
        share = chance / sum(done.values())
        assert abs(drawn[ids] / n - share) < 5 * math.sqrt(share / n) + 1e-3


def test_fingerprints_match_their_sets(spark):
    docs = documents(spark)
    order = sorted(docs.collect(), key=lambda r: -r["doc_id"])
    found = rows_by_id(spot_signatures.fingerprints(docs))
    likeness = lambda a, b: 1.0 if not a and not b else len(a & b) / len(a | b)
    signatures = lambda x: {x[k : k + 8] for k in range(0, len(x), 8)}
    by_text = {}
    for r, after in zip(order, order[1:] + order[:1], strict=True):
        x, text = found[r["doc_id"]], r["text"] or ""
        assert x["n_chars"] == len(text) and by_text.setdefault(text, x["fingerprint"]) == x["fingerprint"]
        assert math.isclose(x["near_next"], likeness(signatures(x["fingerprint"]), signatures(found[after["doc_id"]]["fingerprint"])))
        assert math.isclose(x["near_edited"], likeness(signatures(x["fingerprint"]), signatures(x["edited_fingerprint"])))


def test_likes_are_found_among_all_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2)  # so that groups are cut into blocks
    monkeypatch.setattr(spot_signatures, "OFTEN", 2)
    found = rows_by_id(spot_signatures.fingerprints(documents(spark), 60))
    sets = {i: {x["fingerprint"][k : k + 8] for k in range(0, len(x["fingerprint"]), 8)} for i, x in found.items()}
    likes = {i: [j for j, b in sets.items() if i != j and a and 100 * len(a & b) >= 60 * len(a | b)] for i, a in sets.items()}
    least = {i: i for i in sets}
    for _ in sets:
        least = {i: min([least[i], *(least[j] for j in likes[i])]) for i in sets}
    assert {i: x["class_id"] for i, x in found.items()} == least
    assert max(map(len, likes.values())) > 2


def test_unlike_sets_are_not_compared_in_full(spark, monkeypatch):
    compared, missing_links = [], spot_signatures.missing_links
    monkeypatch.setattr(spot_signatures, "missing_links", lambda members, *args: compared.append(members.count()) or missing_links(members, *args))
    # Made up for the test: each text has one signature of three in common with all others.
    docs = spark.createDataFrame([(k, f"a{k} b{k} the c{k} d{k} of shared words") for k in range(40)], "doc_id long, text string")
    assert all(x["class_id"] == i for i, x in rows_by_id(spot_signatures.fingerprints(docs, 60)).items())
    assert compared == [0]


def test_outlines_leave_out_no_like_sets():
    rng = np.random.default_rng(5)
    for size in (1, 5, 31, 33, 120, 700):
        one = np.unique(rng.integers(0, 2**32, size, dtype=np.uint32))
        for new in range(size):
            other = np.unique(np.r_[one[new // 2 :], rng.integers(0, 2**32, new, dtype=np.uint32)])
            both = len(np.intersect1d(one, other))
            shapes = [pa.array([spot_signatures.outline(x)]) for x in (one, other)]
            likely = spot_signatures.may_be_alike(*shapes, np.array([len(one) + len(other)]), 80)[0]
            assert likely or 100 * both < 80 * (len(one) + len(other) - both)
            assert not likely or both > 0


def test_pruned_similarity():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 900, rng.integers(1, 900))).astype(np.uint32) for _ in range(2))
        exact = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert math.isclose(spot_signatures.similar(a, b), exact)
        assert spot_signatures.similar(a, b, 0.3) == (exact if exact >= 0.3 else 0.0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(docs).count() == 0 and mixing.mixed_documents(docs).count() == 0
    assert spot_signatures.fingerprints(docs).count() == 0
    assert docs.select(piece_sampling.encode(F.col("text"), F.col("doc_id"), pieces())).count() == 0
