"""Two distributed matrix types and one ``multiply`` that picks the plan by layout.

A matrix is a DataFrame plus its shape. ``SparseMatrix`` holds coordinate
rows (row, col, val), 1-based; ``DenseMatrix`` holds row arrays (row,
values). Products are sparse only when both inputs are; a shape mismatch
raises ``ValueError`` before any job runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.matrix import cells_to_rows, dense_cells, multiply_cells, transpose_cells

_KEY = "_matrix"


@dataclass(frozen=True)
class SparseMatrix:
    cells: DataFrame
    nrow: int
    ncol: int

    def to_dense(self) -> DenseMatrix:
        shapes = self.cells.sparkSession.createDataFrame([(0, self.nrow, self.ncol)], f"{_KEY} int, nrow int, ncol int")
        rows = cells_to_rows(self.cells.withColumn(_KEY, F.lit(0)), shapes, [_KEY]).drop(_KEY)
        return DenseMatrix(rows, self.nrow, self.ncol)

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(transpose_cells(self.cells, []), self.ncol, self.nrow)


@dataclass(frozen=True)
class DenseMatrix:
    rows: DataFrame
    nrow: int
    ncol: int

    def to_sparse(self) -> SparseMatrix:
        return SparseMatrix(dense_cells(self.rows, []), self.nrow, self.ncol)


Matrix = SparseMatrix | DenseMatrix


def _cells(m: Matrix) -> DataFrame:
    cells = m.cells if isinstance(m, SparseMatrix) else dense_cells(m.rows, [])
    return cells.select("row", "col", "val").withColumn(_KEY, F.lit(0))


def multiply(a: Matrix, b: Matrix) -> Matrix:
    """a x b; sparse when both are sparse, dense otherwise."""
    if a.ncol != b.nrow:
        raise ValueError(f"cannot multiply {a.nrow}x{a.ncol} by {b.nrow}x{b.ncol}")
    product = multiply_cells(_cells(a), _cells(b), [_KEY]).drop(_KEY)
    result = SparseMatrix(product, a.nrow, b.ncol)
    if isinstance(a, SparseMatrix) and isinstance(b, SparseMatrix):
        return result
    return result.to_dense()
