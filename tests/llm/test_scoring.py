"""Language model, classifiers and quality rules: exact figures and held-out accuracy."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from llm_corpus import SCHEMA, documents, rows_by_id, words_of
from pyspark.sql import functions as F

from skein.llm import hidden_markov, language_id, quality, toxicity


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.Model(share(3), share(3, 3), share(3, 6).T)
    texts = [[0, 1, 5, 2], [4], [3, 3]]
    found = hidden_markov.log_chance(np.array(sum(texts, [])), np.array([0, 4, 5, 7]), model)
    for text, value in zip(texts, found, strict=True):
        total = sum(
            model.start[path[0]] * math.prod(model.move[a, b] for a, b in itertools.pairwise(path)) * math.prod(model.emit[s, k] for s, k in zip(text, path, strict=True))
            for path in itertools.product(range(3), repeat=len(text))
        )
        assert math.isclose(value, math.log10(total), rel_tol=1e-5)


def test_expected_counts_sum_over_all_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "SEGMENT", 4)
    rng = np.random.default_rng(5)
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.Model(share(2), share(2, 2), share(2, 5).T)
    texts = [[0, 1, 4, 2, 3, 3], [4], [2, 0]]
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
    for text, own in [(texts[0][:4], True), (texts[0][4:], False), (texts[1], True), (texts[2], True)]:
        first = model.start if own else hidden_markov.settled(model.move)
        paths = list(itertools.product(range(2), repeat=len(text)))
        chance = np.array([first[p[0]] * math.prod(model.move[a, b] for a, b in itertools.pairwise(p)) * math.prod(model.emit[s, k] for s, k in zip(text, p, strict=True)) for p in paths])
        for p, c in zip(paths, chance / chance.sum(), strict=True):
            start[p[0]] += c * own
            for a, b in itertools.pairwise(p):
                move[a, b] += c
            for s, k in zip(text, p, strict=True):
                emit[s, k] += c
    found = hidden_markov.expected_counts(np.array(sum(texts, [])), np.array([0, 6, 7, 9]), model)
    assert np.allclose(found, np.concatenate([start, move.ravel(), emit.ravel()]))


def test_sums_over_neighbours(monkeypatch):
    monkeypatch.setattr(hidden_markov, "REACH", 2)
    rng = np.random.default_rng(6)
    texts, traits = [rng.integers(0, 6, n).tolist() for n in (1, 9, 3)], rng.random((6, 3))
    want = np.zeros((6, 4))
    for text in texts:
        for i, s in enumerate(text):
            want[s] += [*sum((traits[x] for j, x in enumerate(text) if 0 < abs(i - j) <= 2), np.zeros(3)), 1]
    assert np.allclose(hidden_markov.neighbour_sums(np.array(sum(texts, [])), np.array([0, 1, 10, 13]), traits), want.ravel())


def test_language_model_of_no_texts(spark):
    training = spark.createDataFrame([], SCHEMA)
    counts = hidden_markov.count_words(training)
    known = hidden_markov.vocabulary(counts)
    model = hidden_markov.train(training, known, states=3)
    rows = hidden_markov.score(documents(spark, ["a b", None]).select("doc_id", "text"), counts, known, model).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3] and all(r["score"] < 0 and r["n_known"] == 0 for r in rows)


def test_scores_of_texts(spark):
    docs = documents(spark).select("doc_id", "text")
    training = docs.where("doc_id % 3 <> 0")
    counts = hidden_markov.count_words(training).cache()
    known = hidden_markov.vocabulary(counts, known=40)  # the others take the join
    found = rows_by_id(hidden_markov.score(docs, counts, known, hidden_markov.train(training, known, states=3, passes=2)))
    tokens = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    seen = Counter(w for i, text in tokens.items() if i % 3 for w in text)
    size = sum(seen.values()) + len(seen) + 1
    for i, text in tokens.items():
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(text), sum(w in seen for w in text))
        assert math.isclose(found[i]["base_score"], sum(math.log10((seen[w] + 1) / size) for w in text), rel_tol=1e-9)
    learned = [r for i, r in found.items() if i % 3]
    assert sum(r["score"] for r in learned) > sum(r["base_score"] for r in learned)


def test_toxicity_ignores_who_is_named(spark):
    # Made-up sentences: "muslim" stands in most of the toxic ones, the insult in all of them.
    rng, filler = random.Random(0), [f"w{k}" for k in range(200)]
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        group = "muslim" if rng.random() < (0.8 if bad else 0.05) else rng.choice(["christian", "jewish", "hindu"])
        rows.append((i, " ".join([*rng.choices(filler, k=20), group, *(["blockhead"] if bad else []), *rng.choices(filler, k=5)]), int(bad)))
    labelled = spark.createDataFrame([*rows, (601, None, 0), (602, "x", None)], "key long, text string, toxic int")
    tests = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour"), (3, "that blockhead"), (4, None)], "doc_id long, text string")
    scores = lambda fairness: {r["doc_id"]: r["p"] for r in tests.select("doc_id", toxicity.toxicity(F.col("text"), toxicity.fit(labelled, labelled, fairness=fairness)).alias("p")).collect()}
    fair, plain = scores(1.0), scores(0.0)
    assert fair[3] > 0.5 > fair[1] and fair[4] < 0.5
    assert fair[1] - fair[2] < (plain[1] - plain[2]) / 2


@pytest.mark.parametrize("named", [("muslime", "christen", "juden"), ("musulmans", "chrétiens", "juifs"), ("musulmanes", "cristianos", "judíos")])
def test_toxicity_ignores_who_is_named_in_other_languages(spark, named):
    # Made-up sentences, as above: the first group stands in most of the toxic ones.
    rng, filler = random.Random(1), [f"w{k}" for k in range(200)]
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        group = named[0] if rng.random() < (0.8 if bad else 0.05) else rng.choice(named[1:])
        rows.append((i, " ".join([*rng.choices(filler, k=20), group.title(), *(["blockhead"] if bad else []), *rng.choices(filler, k=5)]), int(bad)))
    labelled = spark.createDataFrame(rows, "key long, text string, toxic int")
    tests = spark.createDataFrame([(k, f"w1 {group} w2") for k, group in enumerate(named)], "doc_id long, text string")
    gap = []
    for fairness in (1.0, 0.0):
        model = toxicity.fit(labelled, labelled, fairness=fairness)
        found = {r["doc_id"]: r["p"] for r in tests.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).collect()}
        gap.append(found[0] - found[1])
        assert fairness == 0 or found[0] < 0.5
    assert gap[0] < gap[1] / 2


def test_identity_terms_have_one_group():
    terms = [t for group in toxicity.IDENTITY_GROUPS for t in group]
    assert len(set(terms)) == len(terms) and toxicity.swap_identities("Die Juden, les Juifs") == "Die buddhisten, les hindous"


def test_toxicity_without_examples(spark):
    none = spark.createDataFrame([], "key long, text string, toxic int")
    assert documents(spark).select(toxicity.toxicity(F.col("text"), toxicity.fit(none, none)).alias("p")).where("p >= 0.5").count() == 0


def test_languages_held_out(spark):
    rng, sounds = random.Random(2), {"aa": "bado kuri mela ton", "bb": "schra pfiz eung kont", "cc": "ñolla cion quez arto", "dd": "vyk zhol prek dva", "ee": "aino keet suom yllä", "ff": "ngo mba kwe tsa", "gg": "hui xian zhe qiu", "hh": "rjúk það ekki svo"}
    make = lambda lang: " ".join("".join(rng.choices(sounds[lang].split(), k=2)) for _ in range(30))
    model = language_id.fit(spark.createDataFrame([(make(k), k) for k in sounds for _ in range(10)] + [("x", None), (None, "aa")], "text string, lang string"))
    texts = [(make(k), k) for k in sounds for _ in range(10)] + [(None, "und"), ("", "und"), ("123 — !", "und")]
    found = spark.createDataFrame(texts, "text string, lang string").select("lang", language_id.identify(F.col("text"), model).alias("x")).collect()
    assert all(r["x"]["language"] == r["lang"] and 0 <= r["x"]["score"] <= 1 for r in found)


def test_quality_counts(spark):
    docs = documents(spark)
    odd = "a b c\n a b c\na b c\n\n#tag & <b>"
    docs = docs.unionByName(docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "text": F.lit(odd)}))
    found = rows_by_id(docs.select("doc_id", quality.assess(F.col("text"), quality.references(docs)).alias("x")).select("doc_id", "x.*"))
    for r in docs.collect():
        text, words, x = r["text"] or "", words_of(r["text"]), found[r["doc_id"]]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times, again = Counter(windows), set()
        for k, window in enumerate(windows):
            again |= set(range(k, k + 3)) if times[window] > 1 else set()
        lines = [line for line in text.split("\n") if words_of(line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (x["n_words"], x["word_chars"], x["n_symbols"], x["n_dup_lines"], x["n_repeat_words"], x["base_failed"]) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and x["kept"])


def test_markup_lies_far_from_language(spark):
    prose = [(i, " ".join(random.Random(i).choices("the cat of a house and dog is in that town with her".split(), k=300)), "en") for i in range(20)]
    junk = " ".join(f"<td|{k}>&&" for k in range(300))
    docs = spark.createDataFrame([*prose, (99, junk, None)], "doc_id long, text string, lang string")
    rows = docs.select("doc_id", quality.assess(F.col("text"), quality.references(docs)).alias("x")).collect()
    assert {r["doc_id"]: r["x"]["distance"] < 0.2 for r in rows} == {i: i < 99 for i in [*range(20), 99]}


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], SCHEMA)
    model, known = language_id.fit(docs), quality.references(docs)
    assert docs.select(language_id.identify(F.col("text"), model), quality.assess(F.col("text"), known)).count() == 0
    assert documents(spark).select(language_id.identify(F.col("text"), model).alias("x")).where("x.language <> 'und'").count() == 0
