"""Operator building blocks: matrix API, relational steps, latest versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators.matrix_api import DenseMatrix, SparseMatrix, multiply
from skein.operators.relational import (
    emit_keyed,
    filter_days,
    filter_flagged,
    filter_month,
    frequent_words,
    project_columns,
    query_view,
    sort_by_weekday,
    sum_by_key,
)
from skein.operators.versions import latest_by_key

A = [(1, 1, 4.0), (1, 3, -2.0), (2, 2, 5.0), (3, 4, 7.0), (4, 3, 3.0), (5, 2, -6.0), (5, 4, 2.0)]
B = [(1, 1, 2.0), (1, 5, 9.0), (2, 3, -1.0), (3, 2, 6.0), (4, 4, -3.0), (4, 5, 1.0)]


def dense(cells, shape):
    m = np.zeros(shape)
    for r, c, v in cells:
        m[r - 1, c - 1] = v
    return m


def as_numpy(m):
    if isinstance(m, SparseMatrix):
        return dense([(r["row"], r["col"], r["val"]) for r in m.cells.collect()], (m.nrow, m.ncol))
    rows = {r["row"]: r["values"] for r in m.rows.collect()}
    return np.array([rows[i] for i in range(1, m.nrow + 1)])


def test_multiply_dispatches_on_layout_and_checks_shapes(spark):
    a = SparseMatrix(spark.createDataFrame(A, "row int, col int, val double"), 5, 4)
    b = SparseMatrix(spark.createDataFrame(B, "row int, col int, val double"), 4, 5)
    expected = dense(A, (5, 4)) @ dense(B, (4, 5))
    ab = multiply(a, b)
    assert isinstance(ab, SparseMatrix) and np.array_equal(as_numpy(ab), expected)
    da = a.to_dense()
    assert isinstance(da, DenseMatrix) and np.array_equal(as_numpy(da), dense(A, (5, 4)))
    mixed = multiply(da, b)
    assert isinstance(mixed, DenseMatrix) and np.array_equal(as_numpy(mixed), expected)
    assert np.array_equal(as_numpy(da.to_sparse()), dense(A, (5, 4)))
    assert np.array_equal(as_numpy(a.transpose()), dense(A, (5, 4)).T)
    with pytest.raises(ValueError):
        multiply(a, a)


def test_relational_steps(spark):
    df = spark.createDataFrame(
        [(1425168000, 1, "x"), (1425254400, 2, "y"), (1424995200, None, "x"), (1423958400, 1, "z")],
        "e long, gilded long, k string",
    )
    assert filter_flagged(df).count() == 2
    assert filter_flagged(df, at_least=True).count() == 3
    assert filter_month(df, "e", "2015-03-01").count() == 2
    assert [str(r["day"]) for r in filter_days(df, "e", ["2015-02-15"]).collect()] == ["2015-02-15"]
    totals = sum_by_key(emit_keyed(df, ["k"], F.lit(1)), ["k"]).orderBy("k").collect()
    assert [(r["k"], r["total"]) for r in totals] == [("x", 2), ("y", 1), ("z", 1)]
    assert project_columns(df, {"k": "key", "e": "epoch"}).columns == ["key", "epoch"]
    assert frequent_words(spark.createDataFrame([("a", 5), ("b", 4)], "word string, freq long"), 5).count() == 1
    assert query_view(df, "tiny_view", "SELECT count(*) AS n FROM tiny_view").first()["n"] == 4
    prof = spark.createDataFrame([(2, 0), (1, 5), (1, 0)], "weekday int, hour int")
    assert [tuple(r) for r in sort_by_weekday(prof).collect()] == [(1, 0), (1, 5), (2, 0)]


def test_latest_by_key_keeps_newest_and_collapses_copies(spark):
    rows = [("a", 1, "old"), ("a", 3, "new"), ("a", 3, "new"), ("b", 2, "only")]
    df = spark.createDataFrame(rows, "id string, v long, text string")
    got = {r["id"]: (r["v"], r["text"]) for r in latest_by_key(df, ["id"], "v").collect()}
    assert got == {"a": (3, "new"), "b": (2, "only")}


def test_block_product_with_ragged_tiles(spark):
    from skein.operators.blocks import multiply_dense_blocks

    rng = np.random.default_rng(5)
    mats = {1: (rng.normal(size=(7, 10)), rng.normal(size=(10, 5))), 2: (rng.normal(size=(3, 3)), rng.normal(size=(3, 9)))}
    left = [(k, i + 1, [float(x) for x in a[i]]) for k, (a, _) in mats.items() for i in range(a.shape[0])]
    right = [(k, i + 1, [float(x) for x in b[i]]) for k, (_, b) in mats.items() for i in range(b.shape[0])]
    schema = "k long, row int, values array<double>"
    out = multiply_dense_blocks(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"], block=4)
    got = {}
    for r in out.collect():
        assert got.setdefault((r["k"], r["row"], r["col"]), r["val"]) == r["val"]
    for k, (a, b) in mats.items():
        product = np.array([[got.pop((k, i + 1, j + 1), 0.0) for j in range(b.shape[1])] for i in range(a.shape[0])])
        assert np.allclose(product, a @ b, rtol=1e-12, atol=1e-12)
    assert not got
