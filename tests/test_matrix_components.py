"""Principal components against NumPy, for every shape and way of working."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from tables import write_tables

from skein.operators.principal import principal_components, reduced_rows
from skein.plans.matrix_components import matrix_principal_components, reduce_matrices
from skein.session import new_folder


def made_up_matrices() -> dict[int, np.ndarray]:
    rng = np.random.default_rng(5)
    few = rng.normal(size=(40, 2)) @ rng.normal(size=(2, 9))
    far = rng.normal(size=(30, 4)) * [1, 0.1, 1e-2, 1e-4] + 1e3  # small differences between large values
    sparse = np.where(rng.random((50, 6)) < 0.1, rng.normal(size=(50, 6)), 0)
    sparse[20:45] = 0  # blocks without cells
    equal = np.tile([0.1, 0.7, 0, 1 / 3], (23, 1))
    return {1: rng.normal(size=(37, 5)), 2: rng.normal(size=(6, 45)), 3: few, 4: few.T, 5: far, 6: far.T, 7: sparse, 8: sparse.T, 9: equal, 10: np.zeros((3, 30)), 11: rng.normal(size=(1, 8)), 12: rng.normal(size=(14, 14)), 13: np.array([[1.0], [4.0]])}


def wanted(matrix: np.ndarray) -> list[tuple[float, float]]:
    if len(matrix) < 2 or (matrix == matrix[0]).all():
        return []
    squares = np.linalg.svd(matrix - matrix.mean(0), compute_uv=False) ** 2
    return [(s / (len(matrix) - 1), s / squares.sum()) for s in squares[:10] if s >= 1e-9 * squares.sum()]


def check_rows(matrix: np.ndarray, places: np.ndarray) -> None:
    """Reduced rows are as far from each other as the whole ones, if no component is missing."""
    apart = lambda m: np.linalg.norm(m[:, None] - m[None], axis=2)
    assert np.allclose(apart(matrix), apart(places), atol=1e-4 * apart(matrix).max()) and np.allclose(places.mean(0), 0, atol=1e-8 * np.abs(matrix).max())


@pytest.mark.parametrize("side,block", [(1024, 2048), (1024, 2), (3, 10)])
def test_components_match_numpy(spark, side, block):
    some = made_up_matrices()
    if side == 3:  # a decomposition of its own for each larger matrix
        some = {k: some[k] for k in (1, 2, 7, 9, 13)}
    shapes = spark.createDataFrame([(k, *m.shape) for k, m in some.items()], "matrix_id long, nrow int, ncol int")
    cells = spark.createDataFrame([(k, int(r) + 1, int(c) + 1, float(m[r, c])) for k, m in some.items() for r, c in np.argwhere(m)], "matrix_id long, row int, col int, val double")
    components = principal_components(shapes, cells, side=side, block=block).checkpoint()
    found, places = defaultdict(list), {}
    for r in components.orderBy("matrix_id", "component").collect():
        found[r.matrix_id].append((r.squares / (some[r.matrix_id].shape[0] - 1), r.share))
        places[r.matrix_id] = np.zeros((len(some[r.matrix_id]), r.component))
    for k, m in some.items():
        assert len(found[k]) == len(wanted(m)), k
        assert np.allclose(found[k], wanted(m), rtol=1e-6, atol=0), k
    for r in reduced_rows(shapes, cells, components).collect():
        places[r.matrix_id][r.row - 1, r.component - 1] = r.value
    for k, reduced in places.items():
        if np.linalg.matrix_rank(some[k] - some[k].mean(0)) <= 10:
            check_rows(some[k], reduced)


def test_stored_matrices_of_both_layouts(spark):
    m, now = made_up_matrices()[7], dt.datetime(2024, 1, 1)
    cells = [(1, n + 1, int(r) + 1, int(c) + 1, float(m[r, c])) for n, (r, c) in enumerate(np.argwhere(m))]
    tables = {
        "matrices": [(1, "sparse", *m.shape, now), (2, "dense", *m.shape, now), (3, "sparse", 2, 2, now), (4, "sparse", 5, 5, now)],
        "matrix_entries": [*cells, (3, 1, 9, 9, 1.0)],
        "dense_rows": [(2, r + 1, [float(x) for x in row]) for r, row in enumerate(m)],
    }
    found = reduce_matrices(spark, write_tables(spark, tables), new_folder(spark, "test"))
    for k in (1, 2):
        rows = found.components.where(f"matrix_id = {k}").orderBy("component").collect()
        assert np.allclose([(r.variance, r.share) for r in rows], wanted(m), rtol=1e-6, atol=0)
        assert found.rows.where(f"matrix_id = {k}").count() == len(m) * len(rows)
    assert found.components.where("matrix_id > 2").isEmpty()


def test_stored_tables(spark, odd_dir):
    found = matrix_principal_components(spark, odd_dir)
    assert found.columns == ["matrix_id", "component", "variance", "share"]
    assert found.where("share > 1 + 1e-12 OR share < 1e-9 OR component > 10").isEmpty() and not found.isEmpty()
