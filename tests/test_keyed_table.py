"""The table of current rows: what a load touches, and what it leaves alone."""

from __future__ import annotations

import random
import tempfile

from skein.operators import keyed_table
from skein.operators.keyed_table import KeyedTable, key_range
from skein.sources.tables import COMMENT_SCHEMA
from tables import comment_rows


def table_of(spark) -> KeyedTable:
    return KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), COMMENT_SCHEMA, "id", "retrieved_on", key_range("id", 2))


def test_loads_in_any_order_give_the_newest_rows(spark):
    rng = random.Random(6)
    rows = [{"id": f"{rng.randrange(4)}{rng.randrange(30):02d}", "retrieved_on": k, "score": k} for k in rng.sample(range(300), 200)]
    want = {}
    for r in rows:
        want[r["id"]] = max(want.get(r["id"], -1), r["score"])
    df = lambda part: spark.createDataFrame(comment_rows(part), COMMENT_SCHEMA)
    for loads in ([rows[:90], rows[90:]], [rows[90:], rows[:90], rows[90:]]):
        table = table_of(spark)
        for part in loads:
            table.upsert(df(part))
        assert {r.id: r.score for r in table.read().collect()} == want


def test_a_small_load_leaves_other_parts_alone(spark):
    table = table_of(spark)
    df = lambda ids, t: spark.createDataFrame(comment_rows([{"id": i, "retrieved_on": t} for i in ids]), COMMENT_SCHEMA)
    table.upsert(df(["a00", "a01", "b00", "c00", "x"], 1))
    before = table.places()
    assert table.upsert(df(["b01", "b00"], 2)) == ["3-b"]
    after = table.places()
    assert {p for p in after if after[p] != before.get(p)} == {"3-b"}
    assert sorted((r.id, r.retrieved_on) for r in table.read().collect()) == [("a00", 1), ("a01", 1), ("b00", 2), ("b01", 2), ("c00", 1), ("x", 1)]
    assert table.upsert(df([], 3)) == [] and table.read({"1-"}).count() == 1


def test_rows_with_single_keys_are_shuffled_once(spark, monkeypatch):
    table = table_of(spark)
    df = lambda rows: spark.createDataFrame(comment_rows([{"id": i, "retrieved_on": t} for i, t in rows]), COMMENT_SCHEMA)
    table.upsert(df([("a00", 1), ("a01", 5), ("b00", 1)]))
    plans, latest = [], keyed_table.latest_by_key

    def watched(*args):
        found = latest(*args)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(keyed_table, "latest_by_key", watched)
    table.upsert(df([("a00", 2), ("a01", 3), ("c00", 1)]), single=True)
    assert [p.count("Exchange hashpartitioning") for p in plans] == [1]
    assert sorted((r.id, r.retrieved_on) for r in table.read().collect()) == [("a00", 2), ("a01", 5), ("b00", 1), ("c00", 1)]
