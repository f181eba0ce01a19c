"""Matrix jobs over the stored matrix tables: validation, conversion and products.

``matrices`` holds one row per matrix (layout and shape), ``matrix_entries``
the coordinate rows of sparse matrices and ``dense_rows`` the row arrays of
dense ones. Every job works on all matrices at once; invalid matrices give no
rows, and product requests are checked before they are served.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.operators.blocks import multiply_dense_blocks
from skein.operators.matrix import (
    cells_to_rows,
    dense_cells,
    dense_validation,
    multiply_cells,
    row_major_positions,
    sparse_validation,
    transpose_cells,
    valid_shapes,
)
from skein.session import checkpoint_dir, new_folder
from skein.sources.tables import read_table

ship_by_value(sys.modules[__name__])

# Dense x dense requests with more multiply-adds than this (left nrow x
# inner size x right ncol) use block tiles; smaller ones the cell join,
# whose fixed cost is lower.
BLOCK_PRODUCT_WORK = 1 << 26

# Largest Gram-matrix side solved with one dense eigen-decomposition per
# matrix (1024 x 1024 doubles is 8 MB); larger matrices use power iteration.
MAX_DENSE_EIGEN_DIM = 1024


def _tables(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "matrices"),
        read_table(spark, data_dir, "matrix_entries"),
        read_table(spark, data_dir, "dense_rows"),
    )


def valid_sparse(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(shapes, cells) of the valid sparse matrices."""
    matrices, entries, _ = _tables(spark, data_dir)
    shapes = (
        sparse_validation(matrices, entries)
        .where("is_valid")
        .select("matrix_id", F.col("nrow").cast("int"), F.col("ncol").cast("int"))
    )
    cells = entries.join(shapes.select("matrix_id"), "matrix_id", "left_semi").select(
        "matrix_id", "row", "col", "val"
    )
    return shapes, cells


def valid_dense(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(shapes, rows) of the valid dense matrices."""
    matrices, _, rows = _tables(spark, data_dir)
    shapes = (
        dense_validation(matrices, rows)
        .where("is_valid")
        .select("matrix_id", F.col("nrow").cast("int"), F.col("ncol").cast("int"))
    )
    kept = rows.join(shapes.select("matrix_id"), "matrix_id", "left_semi").select(
        "matrix_id", "row", "values"
    )
    return shapes, kept


def validated_matrices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shapes of every matrix with validity, non-zero cells of the valid ones, valid dense rows).

    The validation result (one row per matrix) is checkpointed, so the
    request status, the cells and the product's skew check all read it
    instead of validating each matrix again.
    """
    checkpoint_dir(spark)
    matrices, entries, rows = _tables(spark, data_dir)
    shapes = valid_shapes(matrices, entries, rows).checkpoint(eager=True)
    valid = shapes.where("is_valid")
    sparse_cells = entries.join(
        valid.where(F.col("layout") == "sparse").select("matrix_id"), "matrix_id", "left_semi"
    ).select("matrix_id", "row", "col", "val")
    dense_kept = rows.join(
        valid.where(F.col("layout") == "dense").select("matrix_id"), "matrix_id", "left_semi"
    )
    return shapes, sparse_cells.unionByName(dense_cells(dense_kept, ["matrix_id"])), dense_kept


def sparse_matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored sparse matrix: entry count, each kind of violation and validity."""
    return write_validation_report(spark, data_dir, new_folder(spark, "matrix-validation"))


def write_validation_report(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Writes the validation report to the new folder ``target`` and reads it from there."""
    matrices, entries, _ = _tables(spark, data_dir)
    fields = ["matrix_id", "entries", "bad_shape", "out_of_bounds", "zeros", "nonfinite", "duplicates", "unordered", "is_valid"]
    report = sparse_validation(matrices, entries).select(*fields)
    report.write.parquet(target)
    return spark.read.schema(report.schema).parquet(target)


def dense_matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored dense matrix: missing, extra, wrong-length and non-finite rows, and validity."""
    matrices, _, rows = _tables(spark, data_dir)
    return dense_validation(matrices, rows).select(
        "matrix_id", "missing_rows", "extra_rows", "bad_length", "nonfinite", "is_valid"
    )


def sparse_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sparse matrix as row arrays with explicit zeros (empty rows included)."""
    shapes, cells = valid_sparse(spark, data_dir)
    return cells_to_rows(cells, shapes, ["matrix_id"])


def dense_to_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid dense matrix as non-zero cells numbered in row-major order."""
    _, rows = valid_dense(spark, data_dir)
    cells = dense_cells(rows, ["matrix_id"])
    return row_major_positions(cells, ["matrix_id"]).select("matrix_id", "pos", "row", "col", "val")


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid sparse matrix transposed, renumbered in row-major order of the new cells."""
    shapes, cells = valid_sparse(spark, data_dir)
    t = row_major_positions(transpose_cells(cells, ["matrix_id"]), ["matrix_id"])
    swapped = shapes.select(
        "matrix_id", F.col("ncol").alias("nrow"), F.col("nrow").alias("ncol")
    )
    return t.join(swapped, "matrix_id").select("matrix_id", "nrow", "ncol", "pos", "row", "col", "val")


def complete_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every valid sparse matrix, zeros included (nrow x ncol rows each)."""
    shapes, cells = valid_sparse(spark, data_dir)
    rows = cells_to_rows(cells, shapes, ["matrix_id"])
    return rows.select("matrix_id", "row", F.posexplode("values").alias("_p", "val")).select(
        "matrix_id", "row", (F.col("_p") + 1).cast("int").alias("col"), "val"
    )


def request_status(spark: SparkSession, data_dir: str, shapes: DataFrame | None = None) -> DataFrame:
    """Each distinct request with both matrices' shapes, its status and result layout."""
    requests = read_table(spark, data_dir, "matmul_requests").dropDuplicates(["request_id"])
    if shapes is None:
        shapes, _, _ = validated_matrices(spark, data_dir)

    def side(prefix: str) -> DataFrame:
        return shapes.select(
            F.col("matrix_id").alias(f"{prefix}_id"),
            F.col("layout").alias(f"{prefix}_layout"),
            F.col("nrow").alias(f"{prefix}_nrow"),
            F.col("ncol").alias(f"{prefix}_ncol"),
            F.col("is_valid").alias(f"{prefix}_valid"),
        )

    j = (
        requests.select("request_id", "left_id", "right_id")
        .join(side("left"), "left_id", "left")
        .join(side("right"), "right_id", "left")
    )
    usable = F.coalesce(F.col("left_valid"), F.lit(False)) & F.coalesce(F.col("right_valid"), F.lit(False))
    status = (
        F.when(~usable, F.lit("invalid_input"))
        .when(F.col("left_ncol") != F.col("right_nrow"), F.lit("shape_mismatch"))
        .otherwise(F.lit("ok"))
    )
    both_sparse = (F.col("left_layout") == "sparse") & (F.col("right_layout") == "sparse")
    layout = F.when(both_sparse, F.lit("sparse")).otherwise(F.lit("dense"))
    return j.withColumn("status", status).withColumn(
        "result_layout", F.when(F.col("status") == "ok", layout)
    )


def matmul_request_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each multiplication request can run, and why not otherwise."""
    return request_status(spark, data_dir).select("request_id", "status", "result_layout")


def product_cells(
    spark: SparkSession,
    data_dir: str,
    left_layout: str | None = None,
    right_layout: str | None = None,
    block_work: int = BLOCK_PRODUCT_WORK,
    validated: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(ok requests, non-zero product cells) for ok requests with the given layouts.

    Large dense x dense pairs (more than ``block_work`` multiply-adds) go
    through the block product; every other pair joins non-zero cells on the
    inner index. ``validated`` is the result of ``validated_matrices``, if known.
    """
    shapes, cells, dense_rows = validated or validated_matrices(spark, data_dir)
    ok = request_status(spark, data_dir, shapes).where(F.col("status") == "ok")
    if left_layout is not None:
        ok = ok.where(F.col("left_layout") == left_layout)
    if right_layout is not None:
        ok = ok.where(F.col("right_layout") == right_layout)
    work = F.col("left_nrow").cast("long") * F.col("left_ncol") * F.col("right_ncol")
    by_blocks = (F.col("left_layout") == "dense") & (F.col("right_layout") == "dense") & (work > block_work)
    by_cells = ok.where(~by_blocks)
    left = by_cells.select("request_id", F.col("left_id").alias("matrix_id")).join(cells, "matrix_id")
    right = by_cells.select("request_id", F.col("right_id").alias("matrix_id")).join(cells, "matrix_id")
    product = multiply_cells(left.drop("matrix_id"), right.drop("matrix_id"), ["request_id"])
    if ok.where(by_blocks).isEmpty():
        return ok, product
    return ok, product.unionByName(dense_block_product(ok.where(by_blocks), dense_rows))


def dense_block_product(ok: DataFrame, dense_rows: DataFrame) -> DataFrame:
    """Non-zero cells of the dense x dense requests in ``ok``, by tiles: (request_id, row, col, val)."""
    left = ok.select("request_id", F.col("left_id").alias("matrix_id")).join(dense_rows, "matrix_id")
    right = ok.select("request_id", F.col("right_id").alias("matrix_id")).join(dense_rows, "matrix_id")
    return multiply_dense_blocks(left.drop("matrix_id"), right.drop("matrix_id"), ["request_id"])


def matrix_product_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero result cells of every ok request, whatever the layouts of its matrices."""
    return serve_requests(spark, data_dir, new_folder(spark, "matrix-products")).results


class ServedRequests(NamedTuple):
    """What was written for a set of multiplication requests."""

    results: DataFrame  # non-zero cells, those of a request next to each other
    refused: DataFrame  # requests that can't run, and why


def serve_requests(spark: SparkSession, data_dir: str, target: str) -> ServedRequests:
    """Multiplies for every request that can run and writes results and refusals below the new folder ``target``."""
    validated = validated_matrices(spark, data_dir)
    ok, product = product_cells(spark, data_dir, validated=validated)
    results = product.join(ok.select("request_id", "result_layout"), "request_id").select("request_id", "row", "col", "val", "result_layout")
    refused = request_status(spark, data_dir, validated[0]).where(F.col("status") != "ok").select("request_id", "left_id", "right_id", "status")
    results.sortWithinPartitions("request_id", "row", "col").write.parquet(f"{target}/results")
    refused.write.parquet(f"{target}/refused")
    return ServedRequests(spark.read.schema(results.schema).parquet(f"{target}/results"), spark.read.schema(refused.schema).parquet(f"{target}/refused"))


def matrix_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ok request: non-zero cells of its result, and multiplications of two non-zero values that it takes.

    Multiplications are counted from how many cells share each inner index, and
    pairs of matrices that several requests name are looked at once.
    """
    shapes, cells, _ = validated_matrices(spark, data_dir)
    ok = request_status(spark, data_dir, shapes).where(F.col("status") == "ok").select("request_id", "left_id", "right_id")
    pairs = ok.select("left_id", "right_id").distinct()
    ids = ["left_id", "right_id"]

    def inner(side: str, index: str, count: str) -> DataFrame:
        per_index = cells.groupBy(F.col("matrix_id").alias(side), F.col(index).alias("_k")).agg(F.count(F.lit(1)).alias(count))
        return pairs.join(per_index, side)

    work = inner("left_id", "col", "_nl").join(inner("right_id", "row", "_nr"), [*ids, "_k"]).groupBy(*ids).agg(F.sum(F.col("_nl") * F.col("_nr")).alias("partial_products"))
    left = pairs.join(cells.withColumnRenamed("matrix_id", "left_id"), "left_id")
    right = pairs.join(cells.withColumnRenamed("matrix_id", "right_id"), "right_id")
    filled = multiply_cells(left, right, ids).groupBy(*ids).agg(F.count(F.lit(1)).alias("nonzero_cells"))
    found = ok.join(filled, ids, "left").join(work, ids, "left")
    return found.select("request_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("nonzero_cells", "partial_products")])


def sparse_sparse_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse x sparse requests as non-zero result cells."""
    _, product = product_cells(spark, data_dir, "sparse", "sparse")
    return product.select("request_id", "row", "col", "val")


def _dense_product(spark: SparkSession, data_dir: str, left: str, right: str) -> DataFrame:
    ok, product = product_cells(spark, data_dir, left, right)
    shapes = ok.select("request_id", F.col("left_nrow").alias("nrow"), F.col("right_ncol").alias("ncol"))
    return cells_to_rows(product, shapes, ["request_id"])


def dense_dense_product(spark: SparkSession, data_dir: str, block_work: int = BLOCK_PRODUCT_WORK) -> DataFrame:
    """Dense x dense requests as dense result rows (block tiles for large requests)."""
    ok, product = product_cells(spark, data_dir, "dense", "dense", block_work)
    shapes = ok.select("request_id", F.col("left_nrow").alias("nrow"), F.col("right_ncol").alias("ncol"))
    return cells_to_rows(product, shapes, ["request_id"])


def dense_sparse_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense x sparse requests as dense result rows."""
    return _dense_product(spark, data_dir, "dense", "sparse")


def sparse_dense_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse x dense requests as dense result rows, rows of zeros included."""
    return _dense_product(spark, data_dir, "sparse", "dense")


def sparse_gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """A-transpose times A for every valid sparse matrix, as non-zero cells."""
    _, cells = valid_sparse(spark, data_dir)
    return multiply_cells(transpose_cells(cells, ["matrix_id"]), cells, ["matrix_id"])


def sparse_matrix_power(spark: SparkSession, data_dir: str, power: int = 4) -> DataFrame:
    """``power``-th power of every valid square sparse matrix, by repeated squaring."""
    if power < 1:
        raise ValueError("power must be at least 1")
    shapes, cells = valid_sparse(spark, data_dir)
    square = shapes.where(F.col("nrow") == F.col("ncol")).select("matrix_id")
    base = cells.join(square, "matrix_id", "left_semi")
    checkpoint_dir(spark)
    result, factor, p = None, base, power
    while p:
        if p & 1:
            result = factor if result is None else multiply_cells(result, factor, ["matrix_id"])
        p >>= 1
        if p:
            # Stored, as both sides of the next product read it.
            factor = multiply_cells(factor, factor, ["matrix_id"]).checkpoint()
    return result.select("matrix_id", "row", "col", "val")


def _largest_eigenvalue(pdf: pd.DataFrame) -> pd.DataFrame:
    """Largest eigenvalue of one symmetric Gram matrix given as cells."""
    dim = int(pdf["dim"].iloc[0])
    g = np.zeros((dim, dim))
    g[pdf["row"].to_numpy() - 1, pdf["col"].to_numpy() - 1] = pdf["val"].to_numpy()
    top = float(np.linalg.eigvalsh(g)[-1]) if dim else 0.0
    return pd.DataFrame({"matrix_id": [int(pdf["matrix_id"].iloc[0])], "eig": [max(top, 0.0)]})


def _oriented(cells: DataFrame, shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transpose wide matrices so that B-transpose B is the smaller Gram matrix."""
    j = cells.join(shapes, "matrix_id")
    wide = F.col("nrow") < F.col("ncol")
    b = j.select(
        "matrix_id",
        F.when(wide, F.col("col")).otherwise(F.col("row")).alias("row"),
        F.when(wide, F.col("row")).otherwise(F.col("col")).alias("col"),
        "val",
    )
    dims = shapes.select("matrix_id", F.least("nrow", "ncol").alias("dim"))
    return b, dims


def power_iteration_norms(
    b: DataFrame, dims: DataFrame, tol: float = 1e-13, max_iter: int = 3000, check_every: int = 5
) -> DataFrame:
    """Largest singular value of each matrix in ``b`` (cells) by power iteration on B-transpose B.

    Each pass is two sparse matrix-vector products (joins and sums). The
    operand is checkpointed once, and the vector at every convergence check,
    to the session's checkpoint folder, so plans stay small and a lost
    executor only costs the passes since the last check. The loop stops when
    every matrix's Rayleigh quotient changes by at most ``tol`` (relative)
    between checks; if that takes over ``max_iter`` passes, an error is raised.
    """
    checkpoint_dir(b.sparkSession)
    b = b.checkpoint(eager=True)
    # Start vector with distinct positive components, so it is not orthogonal
    # to the top singular vector for structured matrices.
    v = dims.select("matrix_id", F.explode(F.sequence(F.lit(1), F.col("dim"))).alias("j")).select(
        "matrix_id", "j", (F.lit(1.0) + F.col("j") * F.lit(1e-3)).alias("x")
    )
    v = _normalize(v).checkpoint(eager=True)
    prev = None
    est = None
    for it in range(1, max_iter + 1):
        u = (
            b.join(v.withColumnRenamed("j", "col"), ["matrix_id", "col"])
            .groupBy("matrix_id", "row")
            .agg(F.sum(F.col("val") * F.col("x")).alias("x"))
        )
        w = (
            b.join(u.withColumnRenamed("x", "y"), ["matrix_id", "row"])
            .groupBy("matrix_id", F.col("col").alias("j"))
            .agg(F.sum(F.col("val") * F.col("y")).alias("x"))
        )
        v = _normalize(w)
        if it % check_every == 0:
            v = v.checkpoint(eager=True)
            est = u.groupBy("matrix_id").agg(F.sum(F.col("x") * F.col("x")).alias("eig")).checkpoint(eager=True)
            if prev is not None:
                change = (
                    est.join(prev.withColumnRenamed("eig", "_prev"), "matrix_id", "full")
                    .select(
                        F.max(
                            F.abs(F.coalesce("eig", F.lit(0.0)) - F.coalesce("_prev", F.lit(0.0)))
                            / F.greatest(F.abs(F.coalesce("eig", F.lit(0.0))), F.lit(1e-300))
                        ).alias("c")
                    )
                    .first()["c"]
                )
                if change is None or change <= tol:
                    break
            prev = est
    else:
        raise RuntimeError(f"power iteration did not settle within {max_iter} passes")
    return est.select("matrix_id", F.sqrt("eig").alias("norm"))


def _normalize(v: DataFrame) -> DataFrame:
    norms = v.groupBy("matrix_id").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("_norm"))
    norm = F.col("_norm")
    return v.join(norms, "matrix_id").select(
        "matrix_id", "j", F.when(norm > 0, F.col("x") / norm).otherwise(F.lit(0.0)).alias("x")
    )


def sparse_spectral_norm(
    spark: SparkSession, data_dir: str, max_dense_dim: int = MAX_DENSE_EIGEN_DIM
) -> DataFrame:
    """Largest singular value of every valid sparse matrix (0 when it has no entries).

    The Gram matrix of the smaller side is formed with a distributed product.
    Gram matrices up to ``max_dense_dim`` on a side (a proven bound on one
    group's size) are solved exactly per matrix with NumPy; larger ones go
    through distributed power iteration.
    """
    shapes, cells = valid_sparse(spark, data_dir)
    b, dims = _oriented(cells, shapes)
    small_ids = dims.where(F.col("dim") <= max_dense_dim)
    small_b = b.join(small_ids.select("matrix_id"), "matrix_id", "left_semi")
    gram = multiply_cells(transpose_cells(small_b, ["matrix_id"]), small_b, ["matrix_id"], drop_zeros=False)
    exact = (
        gram.join(small_ids, "matrix_id")
        .groupBy("matrix_id")
        .applyInPandas(_largest_eigenvalue, "matrix_id long, eig double")
        .select("matrix_id", F.sqrt("eig").alias("norm"))
    )
    large_ids = dims.where(F.col("dim") > max_dense_dim)
    norms = exact
    if not large_ids.isEmpty():
        large_b = b.join(large_ids.select("matrix_id"), "matrix_id", "left_semi")
        norms = exact.unionByName(power_iteration_norms(large_b, large_ids))
    return shapes.select("matrix_id").join(norms, "matrix_id", "left").select(
        "matrix_id", F.coalesce("norm", F.lit(0.0)).alias("norm")
    )


# Shared first steps of the matrix DuckDB SQL: validity of every matrix,
# the non-zero cells of valid ones and the status of every request.
_MATRIX_CTE = r"""
sm AS (SELECT matrix_id, nrow, ncol FROM matrices WHERE layout = 'sparse'),
se AS (SELECT e.*, sm.nrow, sm.ncol FROM matrix_entries e JOIN sm USING (matrix_id)),
so AS (
    SELECT *, lag(row) OVER w AS prow, lag(col) OVER w AS pcol
    FROM se WINDOW w AS (PARTITION BY matrix_id ORDER BY pos)
),
sper AS (
    SELECT matrix_id, count(*) AS entries,
        count(*) FILTER (WHERE row < 1 OR col < 1 OR (nrow >= 1 AND row > nrow) OR (ncol >= 1 AND col > ncol)) AS out_of_bounds,
        count(*) FILTER (WHERE val = 0) AS zeros,
        count(*) FILTER (WHERE val IS NULL OR isnan(val) OR isinf(val)) AS nonfinite,
        count(*) FILTER (WHERE prow IS NOT NULL AND NOT (row > prow OR (row = prow AND col > pcol))) AS unordered
    FROM so GROUP BY matrix_id
),
sdup AS (
    SELECT matrix_id, sum(n - 1) AS duplicates
    FROM (SELECT matrix_id, row, col, count(*) AS n FROM se GROUP BY ALL) WHERE n > 1 GROUP BY matrix_id
),
sval AS (
    SELECT sm.matrix_id, sm.nrow, sm.ncol,
        CAST(coalesce(entries, 0) AS BIGINT) AS entries,
        (nrow IS NULL OR ncol IS NULL OR nrow < 1 OR ncol < 1) AS bad_shape,
        CAST(coalesce(out_of_bounds, 0) AS BIGINT) AS out_of_bounds,
        CAST(coalesce(zeros, 0) AS BIGINT) AS zeros,
        CAST(coalesce(nonfinite, 0) AS BIGINT) AS nonfinite,
        CAST(coalesce(duplicates, 0) AS BIGINT) AS duplicates,
        CAST(coalesce(unordered, 0) AS BIGINT) AS unordered
    FROM sm LEFT JOIN sper USING (matrix_id) LEFT JOIN sdup USING (matrix_id)
),
svalid AS (
    SELECT *, (NOT bad_shape AND out_of_bounds = 0 AND zeros = 0 AND nonfinite = 0
               AND duplicates = 0 AND unordered = 0) AS is_valid
    FROM sval
),
dm AS (SELECT matrix_id, nrow, ncol FROM matrices WHERE layout = 'dense'),
dr AS (SELECT d.*, dm.nrow, dm.ncol FROM dense_rows d JOIN dm USING (matrix_id)),
dper AS (
    SELECT matrix_id, count(*) AS nrows,
        count(DISTINCT CASE WHEN row >= 1 AND row <= nrow THEN row END) AS dist,
        count(*) FILTER (WHERE len(values) <> ncol) AS bad_length,
        count(*) FILTER (WHERE len(list_filter(values, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0) AS nonfinite
    FROM dr GROUP BY matrix_id
),
dval AS (
    SELECT dm.matrix_id, dm.nrow, dm.ncol,
        CAST(CASE WHEN nrow IS NULL THEN 0 ELSE greatest(nrow - coalesce(dist, 0), 0) END AS BIGINT) AS missing_rows,
        CAST(coalesce(nrows, 0) - coalesce(dist, 0) AS BIGINT) AS extra_rows,
        CAST(coalesce(bad_length, 0) AS BIGINT) AS bad_length,
        CAST(coalesce(nonfinite, 0) AS BIGINT) AS nonfinite
    FROM dm LEFT JOIN dper USING (matrix_id)
),
dvalid AS (
    SELECT *, (coalesce(nrow >= 1, false) AND coalesce(ncol >= 1, false) AND missing_rows = 0
               AND extra_rows = 0 AND bad_length = 0 AND nonfinite = 0) AS is_valid
    FROM dval
),
shapes AS (
    SELECT matrix_id, 'sparse' AS layout, nrow, ncol, is_valid FROM svalid
    UNION ALL SELECT matrix_id, 'dense', nrow, ncol, is_valid FROM dvalid
),
scells AS (
    SELECT e.matrix_id, e.row, e.col, e.val FROM matrix_entries e
    JOIN svalid v ON v.matrix_id = e.matrix_id AND v.is_valid
),
dcells AS (
    SELECT matrix_id, row, CAST(generate_subscripts(values, 1) AS INTEGER) AS col, unnest(values) AS val
    FROM dense_rows WHERE matrix_id IN (SELECT matrix_id FROM dvalid WHERE is_valid)
),
cells AS (SELECT * FROM scells UNION ALL SELECT * FROM dcells WHERE val <> 0),
req AS (SELECT DISTINCT request_id, left_id, right_id FROM matmul_requests),
status AS (
    SELECT q.request_id, q.left_id, q.right_id, l.layout AS left_layout, r.layout AS right_layout,
        l.nrow AS left_nrow, r.ncol AS right_ncol,
        CASE WHEN NOT (coalesce(l.is_valid, false) AND coalesce(r.is_valid, false)) THEN 'invalid_input'
             WHEN l.ncol <> r.nrow THEN 'shape_mismatch' ELSE 'ok' END AS status
    FROM req q LEFT JOIN shapes l ON l.matrix_id = q.left_id LEFT JOIN shapes r ON r.matrix_id = q.right_id
),
ok AS (
    SELECT *, CASE WHEN left_layout = 'sparse' AND right_layout = 'sparse' THEN 'sparse' ELSE 'dense' END AS result_layout
    FROM status WHERE status = 'ok'
),
prod AS (
    SELECT o.request_id, a.row, b.col, sum(a.val * b.val) AS val
    FROM ok o JOIN cells a ON a.matrix_id = o.left_id JOIN cells b ON b.matrix_id = o.right_id AND b.row = a.col
    GROUP BY ALL
),
nzprod AS (SELECT request_id, row, col, val FROM prod WHERE val <> 0)
"""


def _dense_product_sql(left: str, right: str) -> str:
    return (
        "WITH "
        + _MATRIX_CTE
        + f""",
sel AS (SELECT * FROM ok WHERE left_layout = '{left}' AND right_layout = '{right}'),
grid AS (
    SELECT request_id, CAST(i AS INTEGER) AS row, CAST(j AS INTEGER) AS col
    FROM sel, range(1, left_nrow + 1) r(i), range(1, right_ncol + 1) c(j)
)
SELECT g.request_id, g.row, list(coalesce(p.val, 0.0) ORDER BY g.col) AS values
FROM grid g LEFT JOIN nzprod p USING (request_id, row, col)
GROUP BY g.request_id, g.row
"""
    )


SPARSE_MATRIX_VALIDATION_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT matrix_id, entries, bad_shape, out_of_bounds, zeros, nonfinite, duplicates, unordered, is_valid FROM svalid
"""
)

DENSE_MATRIX_VALIDATION_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT matrix_id, missing_rows, extra_rows, bad_length, nonfinite, is_valid FROM dvalid
"""
)

SPARSE_TO_DENSE_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """,
grid AS (
    SELECT matrix_id, CAST(i AS INTEGER) AS row, CAST(j AS INTEGER) AS col
    FROM svalid, range(1, nrow + 1) r(i), range(1, ncol + 1) c(j) WHERE is_valid
)
SELECT g.matrix_id, g.row, list(coalesce(s.val, 0.0) ORDER BY g.col) AS values
FROM grid g LEFT JOIN scells s USING (matrix_id, row, col) GROUP BY g.matrix_id, g.row
"""
)

COMPLETE_MATRIX_CELLS_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """,
grid AS (
    SELECT matrix_id, CAST(i AS INTEGER) AS row, CAST(j AS INTEGER) AS col
    FROM svalid, range(1, nrow + 1) r(i), range(1, ncol + 1) c(j) WHERE is_valid
)
SELECT g.matrix_id, g.row, g.col, coalesce(s.val, 0.0) AS val
FROM grid g LEFT JOIN scells s USING (matrix_id, row, col)
"""
)

DENSE_TO_SPARSE_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT matrix_id, row_number() OVER (PARTITION BY matrix_id ORDER BY row, col) AS pos, row, col, val
FROM dcells WHERE val <> 0
"""
)

MATRIX_TRANSPOSE_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT s.matrix_id, v.ncol AS nrow, v.nrow AS ncol,
    row_number() OVER (PARTITION BY s.matrix_id ORDER BY s.col, s.row) AS pos,
    s.col AS row, s.row AS col, s.val
FROM scells s JOIN svalid v USING (matrix_id)
"""
)

MATMUL_REQUEST_STATUS_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT request_id, status,
    CASE WHEN status = 'ok' THEN
        CASE WHEN left_layout = 'sparse' AND right_layout = 'sparse' THEN 'sparse' ELSE 'dense' END END AS result_layout
FROM status
"""
)

MATRIX_PRODUCT_REQUESTS_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT p.request_id, CAST(p.row AS INTEGER) AS row, CAST(p.col AS INTEGER) AS col, p.val, o.result_layout
FROM nzprod p JOIN ok o USING (request_id)
"""
)

MATRIX_PRODUCT_REPORT_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """,
filled AS (SELECT request_id, count(*) AS nonzero_cells FROM nzprod GROUP BY request_id),
work AS (
    SELECT o.request_id, count(*) AS partial_products
    FROM ok o JOIN cells a ON a.matrix_id = o.left_id JOIN cells b ON b.matrix_id = o.right_id AND b.row = a.col
    GROUP BY o.request_id
)
SELECT request_id, coalesce(nonzero_cells, 0) AS nonzero_cells, coalesce(partial_products, 0) AS partial_products
FROM ok LEFT JOIN filled USING (request_id) LEFT JOIN work USING (request_id)
"""
)

SPARSE_SPARSE_PRODUCT_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """
SELECT p.request_id, CAST(p.row AS INTEGER) AS row, CAST(p.col AS INTEGER) AS col, p.val
FROM nzprod p JOIN ok o USING (request_id)
WHERE o.left_layout = 'sparse' AND o.right_layout = 'sparse'
"""
)

DENSE_DENSE_PRODUCT_SQL = _dense_product_sql("dense", "dense")
DENSE_SPARSE_PRODUCT_SQL = _dense_product_sql("dense", "sparse")
SPARSE_DENSE_PRODUCT_SQL = _dense_product_sql("sparse", "dense")

SPARSE_GRAM_MATRICES_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """,
g AS (
    SELECT a.matrix_id, a.col AS row, b.col AS col, sum(a.val * b.val) AS val
    FROM scells a JOIN scells b ON a.matrix_id = b.matrix_id AND a.row = b.row GROUP BY ALL
)
SELECT matrix_id, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, val FROM g WHERE val <> 0
"""
)

SPARSE_MATRIX_POWER_SQL = (
    "WITH "
    + _MATRIX_CTE
    + """,
sq AS (
    SELECT s.* FROM scells s JOIN svalid v USING (matrix_id) WHERE v.nrow = v.ncol
),
a2 AS (
    SELECT a.matrix_id, a.row, b.col, sum(a.val * b.val) AS val
    FROM sq a JOIN sq b ON a.matrix_id = b.matrix_id AND a.col = b.row GROUP BY ALL
),
a4 AS (
    SELECT a.matrix_id, a.row, b.col, sum(a.val * b.val) AS val
    FROM a2 a JOIN a2 b ON a.matrix_id = b.matrix_id AND a.col = b.row GROUP BY ALL
)
SELECT matrix_id, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, val
FROM a4 WHERE val <> 0
"""
)
