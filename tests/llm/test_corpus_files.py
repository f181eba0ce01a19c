"""Token files, the manifest of hashes and the comparison of sources."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from llm_corpus import SCHEMA, documents, made_up_texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm import merkle_manifest, source_divergence, token_files

# Made up: letters, signs and special tokens that a quick way could get wrong.
ODD_TEXTS = ["It's we'LL 've 's", "<|endoftext|>x <|startoftext|>", "漢字😀 é é × ÷ ß Ÿ", "a\0b \x1f\x85 \xad", "12.50%% <b>", "İ ΣΑΣ ªº"]


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], list(range(0, 70_000, 7))])
def test_packed_numbers_come_back(numbers):
    control, data = token_files.pack(np.array(numbers, np.uint32))
    assert token_files.unpack(control, data, len(numbers)).tolist() == numbers
    assert len(control) == -(-len(numbers) // 4)


def test_token_files_hold_what_the_tokenizer_says(spark):
    docs = documents(spark, [*made_up_texts(), *ODD_TEXTS]).unionByName(documents(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("long")))
    definition = token_files.tokenizer_definition()
    files, by_rank = token_files.write_tokens(docs, definition, end=1)
    found = sorted(token_files.read_tokens(files, by_rank).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_str(definition), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for row, got in zip(rows, found, strict=True):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert (got.doc_id, got.start, np.frombuffer(got.ids, "<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)


class Listening:
    """A tokenizer that notes which texts it gets."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model, self.texts = tokenizer, tokenizer.model, []

    def encode_batch_fast(self, texts: list[str], **options: bool) -> list:
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_words_met_again_are_not_encoded_again():
    encoder = token_files.TextEncoder(token_files.tokenizer_definition())
    encoder.tokenizer = Listening(encoder.tokenizer)
    for text in ("it's 漢字 one", "two 漢字 it's it's"):
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == encoder.tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(encoder.tokenizer.texts) == ["it's", "漢字"]


@pytest.mark.parametrize(("slots", "known"), [(1, 1 << 23), (4, 1 << 23), (1 << 21, 5)])
def test_forgotten_words_are_encoded_anew(monkeypatch, slots, known):
    monkeypatch.setattr(token_files, "SLOTS", slots)
    monkeypatch.setattr(token_files, "KNOWN_IDS", known)
    encoder = token_files.TextEncoder(token_files.tokenizer_definition())
    for text in [*made_up_texts(), *ODD_TEXTS] * 2:
        data = np.frombuffer((text or "").encode(), np.uint8)
        ids, counts = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert counts.tolist() == [len(ids)]


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_every_node_has_a_place_of_its_own(levels):
    places = np.concatenate([merkle_manifest.address(levels, d, np.arange(8**d)) for d in range(levels)])
    assert places[0] == 0 and sorted(places) == list(range(merkle_manifest.nodes_in(levels)))


def joined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def grown(level: list[str]) -> list[list[str]]:
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def test_proofs_match_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "HEIGHT", 1)  # so that small trees are cut into blocks
    monkeypatch.setattr(merkle_manifest, "SPAN", 8)
    sizes = {None: 1, "a": 9, "b": 70, "z": 513, "é": 8}
    rows = [(i, tree, joined(str(i)), joined("new") if i % 5 == 0 else None) for i, tree in enumerate(t for t, n in sizes.items() for _ in range(n))]
    found = {r.doc_id: r for r in merkle_manifest.prove(spark.createDataFrame(rows, "doc_id long, tree string, leaf string, now string")).collect()}
    trees = {t: [r for r in rows if r[1] == t] for t in sizes}
    levels = {t: grown([r[2] for r in members]) for t, members in trees.items()}
    top = grown([levels[t][-1][0] for t in sizes])
    for k, (tree, members) in enumerate(trees.items()):
        for place, (doc_id, _, leaf, now) in enumerate(members):
            siblings, folded = [], now or leaf
            for level, at in [(x, place // 8**n) for n, x in enumerate(levels[tree][:-1])] + [(x, k // 8**n) for n, x in enumerate(top[:-1])]:
                first = at // 8 * 8
                before, after = level[first:at], level[at + 1 : first + 8]
                siblings += before + after
                folded = joined(*before, folded, *after)
            got = found[doc_id]
            assert (got.leaf, got.subroot, got.root, got.proof_sha256, got.folded_root) == (leaf, levels[tree][-1][0], top[-1][0], joined(*siblings), folded)
            assert got.verified == (now is None)


def test_row_digest_tells_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "", "-", "é")], "a long, b string, c string, d string, e string")
    assert row.select(merkle_manifest.row_digest(*[F.col(c) for c in "abcde"])).first()[0] == joined("1:1", "-", "0:", "1:-", "2:é")


def test_skyband_keeps_those_with_few_dominators():
    rng = np.random.default_rng(1)
    for k in (1, 3, 20):
        here, everywhere, order = rng.integers(0, 12, 400), rng.integers(0, 12, 400), rng.permutation(400)
        above = (here >= here[:, None]) & (everywhere <= everywhere[:, None]) & (order < order[:, None])
        assert sorted(source_divergence.skyband(here, everywhere, order, k)) == np.flatnonzero(above.sum(1) < k).tolist()


def divergence_by_hand(rows: list, top: int) -> set:
    words = [(r.lang or "", r.source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))) for r in rows]
    out, by_bytes = set(), lambda x: (-x[1], x[0].encode())
    for lang in {w[0] for w in words}:
        seen, counts = Counter(), defaultdict(Counter)
        for own, source, found in words:
            if own == lang:
                seen.update(set(found))
                counts[source].update(found)
        kept = [t for t, n in seen.items() if n >= 3]
        shares = lambda n, kept=kept: {t: 1 + 10**9 * (n[t] + 1) // (sum(n[x] for x in kept) + len(kept)) for t in kept}
        whole, own = shares(sum(counts.values(), Counter())), {s: shares(n) for s, n in counts.items()}
        for source, p in own.items():
            pairs = [(s, sum((p[t] - q[t]) ** 2 // q[t] for t in kept)) for s, q in own.items() if s != source]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if counts[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs, key=by_bytes)), ("term", sorted(terms, key=by_bytes)[:top])):
                out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("top", [5, 200])
def test_divergence_matches_plain_counts(spark, monkeypatch, top):
    monkeypatch.setattr(source_divergence, "CHUNK", 20)
    monkeypatch.setattr(source_divergence, "HELD", 100)
    lang = F.when(F.col("doc_id") % 5 == 0, None).when(F.col("doc_id") % 5 < 4, F.lit("x")).otherwise(F.lit("y"))
    docs = documents(spark).withColumn("lang", lang).repartition(5)
    lone = spark.createDataFrame([(1, None, "lone", "s1", None, "", 1), (2, "12 34", "lone", "s2", None, "", 1)], SCHEMA)
    docs = docs.unionByName(lone)
    found = source_divergence.divergence(docs, top)
    assert set(map(tuple, found.collect())) == divergence_by_hand(docs.collect(), top)


def test_share_of_very_large_counts(spark):
    count, total = 8 * 10**14, 9 * 10**14 + 7
    exact = 1 + 10**9 * (count + 1) // total
    assert spark.range(1).select(source_divergence.share(F.lit(count), F.lit(total))).first()[0] == exact
    assert source_divergence.shares(np.array([count]), np.array([total])).tolist() == [exact]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    files, by_rank = token_files.write_tokens(docs, token_files.tokenizer_definition(), end=1)
    assert token_files.read_tokens(files, by_rank).count() == 0
    assert merkle_manifest.prove(docs.select("doc_id", F.col("lang").alias("tree"), F.col("text").alias("leaf"), F.lit(None).cast("string").alias("now"))).count() == 0
    assert source_divergence.divergence(docs).count() == 0


def test_checksums_are_those_of_the_ids(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = token_files.document_tokens(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_str(token_files.tokenizer_definition())
    assert {r.ids_crc32 for r in rows} == {zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for t in ("one two", "")}
