"""The stages from raw documents to pieces, each on what the one before it kept."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest
from llm_corpus import SCHEMA
from pyspark.sql import functions as F

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def tables(spark) -> str:
    # Made-up documents: one in eight has the insult that labels call toxic, some repeat others.
    rng, words = random.Random(9), [f"word{k}" for k in range(400)]
    text = lambda: "\n".join(" ".join(rng.choices(words, k=9)) for _ in range(8))
    rows = [(i, f"{text()}\nblockhead" if i % 8 == 0 else text(), "en", f"s{i % 3}", 0) for i in range(240)]
    passage = text()
    rows += [(1000, rows[1][1] + " more", "en", "s1", 0), (1001, f"{rows[2][1]}\n{passage}", None, None, 0), (1002, f"{text()}\n{passage}", "en", "s1", 0)]
    rows += [(1003, None, None, None, None), (1004, "", "en", "s2", 0)]
    root = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(0, 240, 1) if i % 3], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    texts = lambda df: {r["doc_id"]: r["text"] for r in df.collect()}
    clean = stages["toxicity"](spark, docs, tables)
    assert set(texts(docs)) - set(texts(clean)) == {i for i in range(240) if i % 8 == 0}
    cut = texts(stages["line dedup"](spark, docs, tables))
    assert cut[1000].count("\n") == 0 and cut[1002].count("\n") == 7 and cut[1003] is None and cut[2] == texts(docs)[2]
    kept = set(texts(stages["near duplicates"](spark, docs, tables)))
    assert set(texts(docs)) - kept == {1000}
    mixed = stages["mixing"](spark, docs, tables)
    assert mixed.columns == COLUMNS and all(r["text"] == texts(docs)[r["doc_id"]] for r in mixed.limit(20).collect())


def test_all_stages_and_none_to_do(spark, tables):
    assert corpus_pipeline.run(spark, tables).where(F.size("piece_ids") > 0).count() > 150
    empty = tempfile.mkdtemp(prefix="pipeline-empty-")
    spark.createDataFrame([], SCHEMA).select(*COLUMNS).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{tables}/labels.parquet").limit(0).write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
