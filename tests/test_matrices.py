"""Matrix jobs against literal matrices, NumPy products and round trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.operators.matrix import unordered_entries
from skein.plans import matrices
from tables import write_tables

NOW = dt.datetime(2024, 1, 1)

# Two non-zeros a row at most, at either end and in between.
DENSE_5X4 = np.array(
    [
        [1.25, 0, 0, -3.5],
        [0, 0, 2.75, 0],
        [-0.125, 4.0, 0, 0],
        [0, 0, 0, 6.5],
        [0, -7.25, 0.5, 0],
    ]
)

# Factors of a product: A is 5 x 4, B is 4 x 5, both as (row, col, val).
A_CELLS = [(1, 1, 4), (1, 3, -2), (2, 2, 5), (3, 1, 1), (3, 4, 7), (4, 3, 3), (5, 2, -6), (5, 4, 2)]
B_CELLS = [(1, 1, 2), (1, 5, 9), (2, 3, -1), (3, 1, 4), (3, 2, 6), (4, 2, 8), (4, 4, -3), (4, 5, 1)]


def sparse_rows(mid, cells):
    return [(mid, i + 1, r, c, float(v)) for i, (r, c, v) in enumerate(cells)]


def dense_of(cells, shape):
    m = np.zeros(shape)
    for r, c, v in cells:
        m[r - 1, c - 1] = v
    return m


AB = dense_of(A_CELLS, (5, 4)) @ dense_of(B_CELLS, (4, 5))


@pytest.fixture(scope="module")
def example_dir(spark):
    dense_rows = [(13, i + 1, [float(x) for x in row]) for i, row in enumerate(DENSE_5X4)]
    dense_rows += [(10, i + 1, [float(x) for x in row]) for i, row in enumerate(dense_of(A_CELLS, (5, 4)))]
    dense_rows += [(11, i + 1, [float(x) for x in row]) for i, row in enumerate(dense_of(B_CELLS, (4, 5)))]
    tables = {
        "matrices": [
            (1, "sparse", 5, 4, NOW),
            (2, "sparse", 4, 5, NOW),
            (10, "dense", 5, 4, NOW),
            (11, "dense", 4, 5, NOW),
            (12, "sparse", 3, 3, NOW),
            (13, "dense", 5, 4, NOW),
        ],
        "matrix_entries": sparse_rows(1, A_CELLS) + sparse_rows(2, B_CELLS),
        "dense_rows": dense_rows,
        "matmul_requests": [
            (100, 1, 2, NOW),
            (101, 1, 11, NOW),
            (102, 10, 2, NOW),
            (103, 10, 11, NOW),
            (104, 1, 1, NOW),
            (105, 1, 99, NOW),
            (105, 1, 99, NOW),
        ],
    }
    return write_tables(spark, tables)


def to_numpy_rows(rows, key, nrows):
    out = {}
    for r in rows:
        out.setdefault(r[key], {})[r["row"]] = r["values"]
    return {k: np.array([v[i] for i in range(1, nrows + 1)]) for k, v in out.items()}


def test_dense_to_sparse_keeps_row_major_non_zeros(spark, example_dir):
    got = matrices.dense_to_sparse(spark, example_dir).where("matrix_id = 13").orderBy("pos").collect()
    expected = [(r + 1, c + 1, DENSE_5X4[r, c]) for r in range(5) for c in range(4) if DENSE_5X4[r, c] != 0]
    assert [(x["row"], x["col"], x["val"]) for x in got] == expected
    assert [x["pos"] for x in got] == list(range(1, 9))


def test_sparse_to_dense_round_trip(spark, example_dir):
    rows = matrices.sparse_to_dense(spark, example_dir).collect()
    dense = to_numpy_rows([r for r in rows if r["matrix_id"] == 1], "matrix_id", 5)[1]
    assert np.array_equal(dense, dense_of(A_CELLS, (5, 4)))
    # A valid matrix without entries still gives all its rows, as zeros.
    empty = [r for r in rows if r["matrix_id"] == 12]
    assert sorted(r["row"] for r in empty) == [1, 2, 3]
    assert all(r["values"] == [0.0, 0.0, 0.0] for r in empty)


def test_products_of_every_layout_equal_numpy(spark, example_dir):
    cells = matrices.matrix_product_requests(spark, example_dir).collect()
    by_request = {}
    for r in cells:
        by_request.setdefault(r["request_id"], []).append((r["row"], r["col"], r["val"], r["result_layout"]))
    assert set(by_request) == {100, 101, 102, 103}
    for rid, got in by_request.items():
        assert np.array_equal(dense_of([(a, b, v) for a, b, v, _ in got], (5, 5)), AB)
        assert {x[3] for x in got} == ({"sparse"} if rid == 100 else {"dense"})
    dd = to_numpy_rows(matrices.dense_dense_product(spark, example_dir).collect(), "request_id", 5)
    assert np.array_equal(dd[103], AB)
    ds = to_numpy_rows(matrices.dense_sparse_product(spark, example_dir).collect(), "request_id", 5)
    sd = to_numpy_rows(matrices.sparse_dense_product(spark, example_dir).collect(), "request_id", 5)
    assert np.array_equal(ds[102], AB) and np.array_equal(sd[101], AB)


def test_request_status(spark, example_dir):
    status = {r["request_id"]: (r["status"], r["result_layout"]) for r in matrices.matmul_request_status(spark, example_dir).collect()}
    assert status[104] == ("shape_mismatch", None)
    assert status[105] == ("invalid_input", None)
    assert status[100] == ("ok", "sparse")
    assert status[103] == ("ok", "dense")


def test_results_and_refusals_are_written(spark, example_dir, tmp_path):
    served = matrices.serve_requests(spark, example_dir, str(tmp_path / "served"))
    assert {r["request_id"] for r in spark.read.parquet(str(tmp_path / "served" / "results")).collect()} == {100, 101, 102, 103}
    refused = {r["request_id"]: r["status"] for r in spark.read.parquet(str(tmp_path / "served" / "refused")).collect()}
    assert refused == {104: "shape_mismatch", 105: "invalid_input"} and served.refused.count() == 2
    report = matrices.write_validation_report(spark, example_dir, str(tmp_path / "report"))
    assert sorted(report.collect()) == sorted(spark.read.parquet(str(tmp_path / "report")).collect()) != []


VALIDATION_CASES = {
    # name: (nrow, ncol, [(row, col, val)], valid)
    "well_formed": (2, 5, [(1, 2, 7.0), (1, 5, -1.0), (2, 1, 0.5)], True),
    "column_out_of_bounds": (6, 2, [(3, 1, 7.0), (3, 3, 1.0)], False),
    "row_out_of_bounds": (2, 9, [(2, 8, 4.0), (3, 1, 4.0)], False),
    "unordered": (5, 5, [(1, 1, 6.0), (4, 2, 6.0), (4, 1, 6.0), (5, 5, 6.0)], False),
    "stored_zeros": (2, 2, [(1, 1, 3.0), (2, 2, 0.0)], False),
    "index_zero": (4, 3, [(0, 1, 1.0), (2, 1, 2.0)], False),
    "duplicate_cell": (4, 3, [(1, 1, 1.0), (1, 1, 2.0)], False),
    "null_value": (4, 3, [(1, 1, None)], False),
    "nan_value": (4, 3, [(1, 1, float("nan"))], False),
    "no_entries": (4, 3, [], True),
    "null_shape": (None, 3, [(1, 1, 1.0)], False),
    "zero_columns": (4, 0, [], False),
}


def test_sparse_validation_cases(spark):
    names = sorted(VALIDATION_CASES)
    mats, entries = [], []
    for mid, name in enumerate(names):
        nrow, ncol, cells, _ = VALIDATION_CASES[name]
        mats.append((mid, "sparse", nrow, ncol, NOW))
        entries += [(mid, i + 1, r, c, v) for i, (r, c, v) in enumerate(cells)]
    data = write_tables(spark, {"matrices": mats, "matrix_entries": entries, "dense_rows": []})
    report = {r["matrix_id"]: r for r in matrices.sparse_matrix_validation(spark, data).collect()}
    for mid, name in enumerate(names):
        assert report[mid]["is_valid"] == VALIDATION_CASES[name][3], name
    assert report[names.index("duplicate_cell")]["duplicates"] == 1
    assert report[names.index("unordered")]["unordered"] == 1


def test_order_across_stripes_and_gaps(spark):
    rng = np.random.default_rng(2)
    rows = []
    for matrix in range(6):
        places = np.sort(rng.choice(200, 60, replace=False))  # positions with gaps
        cells = sorted({(int(r), int(c)) for r, c in rng.integers(1, 20, (60, 2))})
        for _ in range(matrix):
            i, j = rng.integers(0, len(cells), 2)
            cells[i], cells[j] = cells[j], cells[i]
        rows += [(matrix, int(p), r, c) for p, (r, c) in zip(places, cells, strict=False)]
    want = {m: 0 for m in range(6)}
    for (m, _, *a), (n, _, *b) in zip(rows, rows[1:], strict=False):
        want[m] += m == n and b <= a
    df = spark.createDataFrame(rows, "matrix_id long, pos long, row int, col int").repartition(4)
    for stripe in (1, 7, 1000):
        assert {r.matrix_id: r.unordered for r in unordered_entries(df, stripe).collect()} == want
    assert max(want.values()) > 1


def test_dense_validation_cases(spark):
    mats = [(1, "dense", 2, 2, NOW), (2, "dense", 3, 2, NOW), (3, "dense", 2, 2, NOW), (4, "dense", 2, 2, NOW)]
    rows = [
        (1, 1, [1.0, 2.0]), (1, 2, [3.0, 4.0]),
        (2, 1, [1.0, 2.0]), (2, 3, [1.0, 2.0]),
        (3, 1, [1.0]), (3, 2, [1.0, 2.0]),
        (4, 1, [1.0, None]), (4, 2, [1.0, 2.0]), (4, 5, [1.0, 2.0]),
    ]
    data = write_tables(spark, {"matrices": mats, "matrix_entries": [], "dense_rows": rows})
    rep = {r["matrix_id"]: r for r in matrices.dense_matrix_validation(spark, data).collect()}
    assert [rep[i]["is_valid"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert rep[2]["missing_rows"] == 1 and rep[3]["bad_length"] == 1
    assert rep[4]["nonfinite"] == 1 and rep[4]["extra_rows"] == 1


def random_sparse(rng, n, m, density):
    mask = rng.random((n, m)) < density
    vals = rng.integers(-5, 6, size=(n, m)).astype(float)
    vals[vals == 0] = 1.0
    return np.where(mask, vals, 0.0)


def test_gram_power_and_norm_equal_numpy(spark):
    rng = np.random.default_rng(7)
    shapes = {1: (6, 4), 2: (5, 5), 3: (3, 7), 4: (4, 4)}
    dense = {mid: random_sparse(rng, *s, 0.5) for mid, s in shapes.items()}
    mats = [(mid, "sparse", s[0], s[1], NOW) for mid, s in shapes.items()]
    entries = []
    for mid, a in dense.items():
        cells = [(r + 1, c + 1, a[r, c]) for r in range(a.shape[0]) for c in range(a.shape[1]) if a[r, c] != 0]
        entries += sparse_rows(mid, cells)
    data = write_tables(spark, {"matrices": mats, "matrix_entries": entries, "dense_rows": []})

    gram = matrices.sparse_gram_matrices(spark, data).collect()
    power = matrices.sparse_matrix_power(spark, data).collect()
    for mid, a in dense.items():
        g = np.zeros((a.shape[1], a.shape[1]))
        for r in gram:
            if r["matrix_id"] == mid:
                g[r["row"] - 1, r["col"] - 1] = r["val"]
        assert np.array_equal(g, a.T @ a)
        if a.shape[0] == a.shape[1]:
            p = np.zeros(a.shape)
            for r in power:
                if r["matrix_id"] == mid:
                    p[r["row"] - 1, r["col"] - 1] = r["val"]
            assert np.array_equal(p, np.linalg.matrix_power(a, 4))
    assert {r["matrix_id"] for r in power} <= {2, 4}

    exact = {r["matrix_id"]: r["norm"] for r in matrices.sparse_spectral_norm(spark, data).collect()}
    iterated = {
        r["matrix_id"]: r["norm"]
        for r in matrices.sparse_spectral_norm(spark, data, max_dense_dim=0).collect()
    }
    for mid, a in dense.items():
        truth = np.linalg.norm(a, 2)
        assert abs(exact[mid] - truth) <= 1e-9 * truth
        assert abs(iterated[mid] - truth) <= 1e-6 * truth


def test_product_plan_has_no_cartesian_product(spark, example_dir):
    plan = matrices.sparse_sparse_product(spark, example_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("HashAggregate") >= 2


def test_complete_cells_count(spark, example_dir):
    cells = matrices.complete_matrix_cells(spark, example_dir)
    per = {r["matrix_id"]: r["count"] for r in cells.groupBy("matrix_id").count().collect()}
    assert per == {1: 20, 2: 20, 12: 9}
    assert cells.where(F.col("val") != 0).count() == 16


def test_salted_product_of_a_hot_inner_index(spark):
    from skein.operators.matrix import multiply_cells

    # Column 1 of the left matrix is filled in every row, and row 1 of the
    # right matrix in every column: one inner index carries 60 x 40 products.
    rng = np.random.default_rng(11)
    a = random_sparse(rng, 60, 5, 0.3)
    a[:, 0] = rng.integers(1, 5, size=60)
    b = random_sparse(rng, 5, 40, 0.3)
    b[0, :] = rng.integers(1, 5, size=40)

    def cells(m):
        return [(1, r + 1, c + 1, float(m[r, c])) for r in range(m.shape[0]) for c in range(m.shape[1]) if m[r, c]]

    schema = "k long, row int, col int, val double"
    left, right = spark.createDataFrame(cells(a), schema), spark.createDataFrame(cells(b), schema)
    out = multiply_cells(left, right, ["k"], work_per_task=100).collect()
    got = np.zeros((60, 40))
    for r in out:
        got[r["row"] - 1, r["col"] - 1] = r["val"]
    assert np.array_equal(got, a @ b)


def test_ordering_check_with_gaps_in_positions(spark):
    mats = [(1, "sparse", 3, 3, NOW), (2, "sparse", 3, 3, NOW), (3, "sparse", 3, 3, NOW)]
    entries = [
        # Ordered, positions with gaps.
        (1, 2, 1, 1, 1.0), (1, 5, 2, 2, 2.0), (1, 9, 3, 3, 3.0),
        # Gaps and one step backwards.
        (2, 1, 1, 2, 1.0), (2, 4, 1, 1, 2.0), (2, 6, 3, 3, 3.0),
        # Contiguous and ordered.
        (3, 1, 1, 1, 1.0), (3, 2, 1, 3, 2.0), (3, 3, 2, 1, 3.0),
    ]
    data = write_tables(spark, {"matrices": mats, "matrix_entries": entries, "dense_rows": []})
    rep = {r["matrix_id"]: (r["unordered"], r["is_valid"]) for r in matrices.sparse_matrix_validation(spark, data).collect()}
    assert rep == {1: (0, True), 2: (1, False), 3: (0, True)}


def test_dense_requests_through_block_tiles(spark, example_dir):
    by_cells = to_numpy_rows(matrices.dense_dense_product(spark, example_dir).collect(), "request_id", 5)
    by_blocks = to_numpy_rows(matrices.dense_dense_product(spark, example_dir, block_work=0).collect(), "request_id", 5)
    assert np.array_equal(by_cells[103], AB) and np.array_equal(by_blocks[103], AB)


def test_small_cells_stay_beside_large_terms(spark):
    from skein.operators.matrix import multiply_cells

    left = spark.createDataFrame([(1, 1, k, v) for k, v in ((1, 1e13), (2, 1.0), (3, -1e13), (4, 0.0))], "m int, row int, col int, val double")
    right = spark.createDataFrame([(1, k, 1, 1.0) for k in (1, 2, 3, 4)], "m int, row int, col int, val double")
    assert [r["val"] for r in multiply_cells(left, right, ["m"]).collect()] == [1.0]


def test_power_iteration_says_if_it_does_not_settle(spark):
    cells = spark.createDataFrame([(1, 1, 1, 3.0), (1, 2, 2, 2.9)], "matrix_id int, row int, col int, val double")
    dims = spark.createDataFrame([(1, 2)], "matrix_id int, dim int")
    with pytest.raises(RuntimeError):
        matrices.power_iteration_norms(cells, dims, max_iter=4, check_every=2)


def test_one_left_cell_against_many_right_cells(spark):
    from skein.operators.matrix import multiply_cells

    left = spark.createDataFrame([(1, 1, 1, 2.0)], "k int, row int, col int, val double")
    right = spark.createDataFrame([(1, 1, j, float(j)) for j in range(1, 501)], "k int, row int, col int, val double")
    out = multiply_cells(left, right, ["k"], work_per_task=100).collect()
    assert sorted((r["row"], r["col"], r["val"]) for r in out) == [(1, j, 2.0 * j) for j in range(1, 501)]
