"""Reading JSON files: lines and whole documents, broken ones among them."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from skein.operators.forecast import explode_hourly
from skein.plans.ingest import CommentStore
from skein.sources.json import read_json_documents, read_json_lines
from skein.sources.tables import COMMENT_SCHEMA, FORECAST_SCHEMA


def test_lines_reach_the_comment_store(spark, tmp_path):
    rows = [
        {"id": "a", "subreddit": "x", "created_utc": "1420070400", "gilded": 1, "retrieved_on": 1, "batch_month": "2015-01", "unknown": [5]},
        {"id": "b", "subreddit": "x", "created_utc": "n/a", "retrieved_on": 1, "batch_month": "2015-01"},
    ]
    # The line in the middle is cut off on purpose.
    (tmp_path / "one.json").write_text("\n".join([json.dumps(rows[0]), '{"id": "c", "subr', json.dumps(rows[1])]))
    lines = read_json_lines(spark, str(tmp_path), COMMENT_SCHEMA)
    assert lines.columns == COMMENT_SCHEMA.names
    assert sorted((r["id"] or "", r["gilded"]) for r in lines.collect()) == [("", None), ("a", 1), ("b", None)]
    store = CommentStore(spark, tempfile.mkdtemp(prefix="store-json-"))
    store.load(lines.where(F.col("id").isNotNull()))
    store.publish()
    assert [r["id"] for r in store.clean().collect()] == ["a"]
    assert [(r["id"], r["reason"]) for r in store.quarantine().collect()] == [("b", "bad_time")]


def test_documents_over_many_lines(spark, tmp_path):
    hours = [{"time": 1420070400 + 3600 * k, "temperature": 50.5 + k} for k in range(2)]
    response = {"city": "Rome,IT", "latitude": 41.9, "hourly": {"summary": "Clear", "data": hours}}
    (tmp_path / "rome.json").write_text(json.dumps(response, indent=2))
    (tmp_path / "cut.json").write_text(json.dumps(response, indent=2)[:40])  # cut off on purpose
    records = explode_hourly(read_json_documents(spark, str(tmp_path), FORECAST_SCHEMA), ["city"])
    assert sorted((r["city"], r["time"], r["temperature"]) for r in records.collect()) == [("Rome,IT", h["time"], h["temperature"]) for h in hours]
