"""Small hand-built tables written as Parquet, for tests of whole jobs."""

from __future__ import annotations

import os
import tempfile

from skein.sources.tables import COMMENT_COLUMNS, SCHEMAS

COMMENT_DEFAULTS = {
    "id": None,
    "subreddit": None,
    "created_utc": None,
    "gilded": 0,
    "body": "text",
    "author": "someone",
    "score": 1,
    "ups": 1,
    "downs": 0,
    "controversiality": 0,
    "retrieved_on": 1430000000,
    "edited": False,
    "archived": False,
    "score_hidden": False,
    "distinguished": None,
    "author_flair_text": None,
    "author_flair_css_class": None,
    "name": None,
    "parent_id": "t3_x",
    "link_id": "t3_x",
    "subreddit_id": "t5_x",
    "batch_month": "2015-01",
}


def comment_rows(rows: list[dict]) -> list[tuple]:
    out = []
    for i, r in enumerate(rows):
        full = dict(COMMENT_DEFAULTS)
        full["id"] = f"c{i}"
        full.update(r)
        full["name"] = full["name"] or f"t1_{full['id']}"
        out.append(tuple(full[c] for c in COMMENT_COLUMNS))
    return out


def write_tables(spark, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each named table as ``<root>/<name>.parquet`` and return the folder."""
    root = root or tempfile.mkdtemp(prefix="skein-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root
