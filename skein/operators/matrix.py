"""Distributed matrices stored as tables.

A sparse matrix is a set of coordinate rows ``(row, col, val)``; a dense one
is a set of row arrays ``(row, values)``. Many matrices live in one table and
are told apart by key columns (``matrix_id``, or ``request_id`` for products),
so every operator works on all of them at once.

Products join only the non-zero cells on the inner index and sum the partial
products per output cell. The sum is a hash aggregate, so partial products are
combined inside each task before the shuffle. Positions in row-major order
are computed from per-row counts and a within-row number, so no window ever
holds a whole matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Positions of one matrix whose order is checked in one task.
ORDER_STRIPE = 1_000_000


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def sparse_validation(matrices: DataFrame, entries: DataFrame) -> DataFrame:
    """Per sparse matrix: counts of each kind of rule violation and ``is_valid``.

    Rules: a positive shape; values finite and non-zero; indices within the
    shape; one entry per cell; and, in ``pos`` order, each cell strictly after
    the previous one in row-major order. A matrix without entries is valid.

    Entries are aggregated once per cell (spreading a large matrix over all
    tasks) and the cell counts rolled up per matrix; the ordering check cuts a
    large matrix into stripes.
    """
    sparse = matrices.where(F.col("layout") == "sparse").select("matrix_id", "nrow", "ncol")
    e = entries.join(sparse, "matrix_id").select("matrix_id", "pos", "row", "col", "val", "nrow", "ncol")

    out_of_bounds = (
        (F.col("row") < 1)
        | (F.col("col") < 1)
        | (F.coalesce(F.col("nrow") >= 1, F.lit(False)) & (F.col("row") > F.col("nrow")))
        | (F.coalesce(F.col("ncol") >= 1, F.lit(False)) & (F.col("col") > F.col("ncol")))
    )
    per_cell = e.groupBy("matrix_id", "row", "col").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(out_of_bounds).alias("_oob"),
        F.count_if(F.col("val") == 0).alias("_zeros"),
        F.count_if(~is_finite(F.col("val"))).alias("_nonfinite"),
    )
    per_matrix = per_cell.groupBy("matrix_id").agg(
        F.sum("_n").alias("entries"),
        F.sum("_oob").alias("out_of_bounds"),
        F.sum("_zeros").alias("zeros"),
        F.sum("_nonfinite").alias("nonfinite"),
        F.sum(F.col("_n") - 1).alias("duplicates"),
    )
    unordered = unordered_entries(e.select("matrix_id", "pos", "row", "col"))
    counts = ["entries", "out_of_bounds", "zeros", "nonfinite", "duplicates", "unordered"]
    report = sparse.join(per_matrix, "matrix_id", "left").join(unordered, "matrix_id", "left")
    bad_shape = (
        F.col("nrow").isNull() | F.col("ncol").isNull() | (F.col("nrow") < 1) | (F.col("ncol") < 1)
    )
    report = report.select(
        "matrix_id",
        "nrow",
        "ncol",
        bad_shape.alias("bad_shape"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
    valid = ~F.col("bad_shape")
    for c in counts[1:]:
        valid = valid & (F.col(c) == 0)
    return report.withColumn("is_valid", valid)


def _not_after(row: Column, col: Column, prev_row: Column, prev_col: Column) -> Column:
    """True when (row, col) is not strictly after (prev_row, prev_col) in row-major order."""
    return ~((row > prev_row) | ((row == prev_row) & (col > prev_col)))


def unordered_entries(e: DataFrame, stripe: int = ORDER_STRIPE) -> DataFrame:
    """(matrix_id, unordered): entries not strictly after their predecessor in ``pos`` order.

    Positions may have gaps. Each matrix is cut into stripes of ``stripe``
    positions, which are checked on their own; then the first entry of a stripe
    is compared with the last one before it. So no task sorts a whole matrix.
    """
    cell = F.struct("row", "col")
    before = F.lag(cell).over(Window.partitionBy("matrix_id", "_stripe").orderBy("pos"))
    late = lambda now, then: F.coalesce(_not_after(now["row"], now["col"], then["row"], then["col"]), F.lit(False))
    stripes = (
        e.select("matrix_id", "pos", cell.alias("_cell"), "row", "col", F.floor(F.col("pos") / stripe).alias("_stripe")).withColumn("_before", before)
        .groupBy("matrix_id", "_stripe")
        .agg(F.count_if(late(F.col("_cell"), F.col("_before"))).alias("_within"), F.min_by("_cell", "pos").alias("_first"), F.max_by("_cell", "pos").alias("_last"))
    )
    joint = late(F.col("_first"), F.lag("_last").over(Window.partitionBy("matrix_id").orderBy("_stripe")))
    return stripes.select("matrix_id", (F.col("_within") + joint.cast("int")).alias("_n")).groupBy("matrix_id").agg(F.sum("_n").alias("unordered"))


def dense_validation(matrices: DataFrame, rows: DataFrame) -> DataFrame:
    """Per dense matrix: missing, extra, wrong-length and non-finite rows, and ``is_valid``."""
    dense = matrices.where(F.col("layout") == "dense").select("matrix_id", "nrow", "ncol")
    r = rows.join(dense, "matrix_id")
    in_range = (F.col("row") >= 1) & F.coalesce(F.col("row") <= F.col("nrow"), F.lit(False))
    has_bad = F.exists("values", lambda x: ~is_finite(x))
    per = r.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.when(in_range, F.col("row"))).alias("_distinct_in_range"),
        F.count_if(F.size("values") != F.col("ncol")).alias("bad_length"),
        F.count_if(has_bad).alias("nonfinite"),
    )
    j = dense.join(per, "matrix_id", "left")
    seen = F.coalesce(F.col("_distinct_in_range"), F.lit(0))
    missing = F.when(F.col("nrow").isNull(), F.lit(0)).otherwise(F.greatest(F.col("nrow") - seen, F.lit(0)))
    extra = F.coalesce(F.col("_rows"), F.lit(0)) - seen
    out = j.select(
        "matrix_id",
        "nrow",
        "ncol",
        missing.cast("long").alias("missing_rows"),
        extra.cast("long").alias("extra_rows"),
        F.coalesce("bad_length", F.lit(0)).cast("long").alias("bad_length"),
        F.coalesce("nonfinite", F.lit(0)).cast("long").alias("nonfinite"),
    )
    valid = (
        F.coalesce(F.col("nrow") >= 1, F.lit(False))
        & F.coalesce(F.col("ncol") >= 1, F.lit(False))
        & (F.col("missing_rows") == 0)
        & (F.col("extra_rows") == 0)
        & (F.col("bad_length") == 0)
        & (F.col("nonfinite") == 0)
    )
    return out.withColumn("is_valid", valid)


def valid_shapes(matrices: DataFrame, entries: DataFrame, rows: DataFrame) -> DataFrame:
    """(matrix_id, layout, nrow, ncol, is_valid) for every stored matrix of either layout."""
    s = sparse_validation(matrices, entries).select(
        "matrix_id", F.lit("sparse").alias("layout"), "nrow", "ncol", "is_valid"
    )
    d = dense_validation(matrices, rows).select(
        "matrix_id", F.lit("dense").alias("layout"), "nrow", "ncol", "is_valid"
    )
    return s.unionByName(d)


def dense_cells(rows: DataFrame, keys: Sequence[str], nonzero_only: bool = True) -> DataFrame:
    """Row arrays to (keys, row, col, val) cells; zeros (including -0.0) dropped by default."""
    cells = rows.select(*keys, "row", F.posexplode("values").alias("_p", "val")).select(
        *keys, "row", (F.col("_p") + 1).cast("int").alias("col"), "val"
    )
    return cells.where(F.col("val") != 0) if nonzero_only else cells


def cells_to_rows(cells: DataFrame, shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells to one row array per index 1..nrow, absent cells as 0.

    ``shapes`` holds (keys, nrow, ncol). One output row must fit in a task.
    """
    keys = list(keys)
    index = shapes.select(*keys, "ncol", F.explode(F.sequence(F.lit(1), F.col("nrow"))).alias("row"))
    # In column order, each cell brings the zeros before it, so a row takes time in proportion to its length.
    cells_in_row = F.sort_array(F.collect_list(F.struct("col", "val")))
    grouped = cells.groupBy(*keys, "row").agg(cells_in_row.alias("_c"))
    before = lambda i: F.when(i > 0, F.element_at("_c", F.greatest(i, F.lit(1)))["col"]).otherwise(0)
    parts = F.transform("_c", lambda c, i: F.concat(F.array_repeat(F.lit(0.0), c["col"] - before(i) - 1), F.array(c["val"])))
    tail = F.array_repeat(F.lit(0.0), (F.col("ncol") - F.element_at("_c", -1)["col"]).cast("int"))
    values = F.when(F.col("_c").isNull(), F.array_repeat(F.lit(0.0), F.col("ncol").cast("int"))).otherwise(F.concat(F.flatten(parts), tail))
    return index.join(grouped, [*keys, "row"], "left").select(
        *keys, F.col("row").cast("int").alias("row"), values.alias("values")
    )


def row_major_positions(cells: DataFrame, keys: Sequence[str], name: str = "pos") -> DataFrame:
    """Number cells 1, 2, ... in row-major order within each key.

    pos = (cells in earlier rows) + (rank within the row). The running sum runs
    over one count per row and the rank over one row, so a very large matrix
    never lands in a single window partition.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, "row").orderBy("col")
    numbered = cells.withColumn("_within", F.row_number().over(within))
    per_row = cells.groupBy(*keys, "row").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_row.select(*keys, "row", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, [*keys, "row"]).withColumn(
        name, (F.col("_offset") + F.col("_within")).cast("long")
    ).drop("_within", "_offset")


def multiply_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    drop_zeros: bool = True,
    work_per_task: int = 4_000_000,
) -> DataFrame:
    """Product of cell tables: left (keys, row, col, val) times right (keys, row, col, val).

    Joins on (keys, inner index) and sums the partial products per output
    cell. Cells that sum to exactly zero are dropped; every other one stays,
    however small it is against its terms.

    An inner index shared by many cells on both sides (say a column filled
    in every row) makes left count x right count partial products under one
    join key. Such keys are cut into a grid: left cells into stripes by row,
    right cells into stripes by column, each side by its own count. A stripe is
    copied once for each stripe of the other side, so a side with few cells
    causes no copies of the other, and a field of the grid takes about
    ``work_per_task`` multiplications.
    """
    keys = list(keys)
    a = left.select(*keys, F.col("row").alias("_i"), F.col("col").alias("_k"), F.col("val").alias("_a"))
    b = right.select(*keys, F.col("row").alias("_k"), F.col("col").alias("_j"), F.col("val").alias("_b"))
    inner = [*keys, "_k"]
    left_n = a.groupBy(*inner).agg(F.count(F.lit(1)).alias("_nl"))
    right_n = b.groupBy(*inner).agg(F.count(F.lit(1)).alias("_nr"))
    work = F.col("_nl") * F.col("_nr")
    # Stripes of as many cells on either side; a side with fewer cells than that leaves its share of the work to the other.
    side = math.isqrt(work_per_task)
    left_size = F.greatest(F.lit(side), F.lit(work_per_task) / F.col("_nr"))
    right_size = F.greatest(F.lit(side), F.lit(work_per_task) / F.col("_nl"))
    heavy = left_n.join(right_n, inner).where(work > work_per_task).select(
        *inner,
        F.ceil(F.col("_nl") / left_size).cast("int").alias("_across"),
        F.ceil(F.col("_nr") / right_size).cast("int").alias("_down"),
    )
    stripe = lambda index, n: F.pmod(F.xxhash64(index), F.coalesce(n, F.lit(1))).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.coalesce(n, F.lit(1)) - 1))
    a = a.join(heavy, inner, "left").select(*inner, "_i", "_a", stripe("_i", "_across").alias("_x"), every("_down").alias("_y"))
    b = b.join(heavy, inner, "left").select(*inner, "_j", "_b", stripe("_j", "_down").alias("_y"), every("_across").alias("_x"))
    term = F.col("_a") * F.col("_b")
    summed = a.join(b, [*inner, "_x", "_y"]).groupBy(*keys, "_i", "_j").agg(F.sum(term).alias("val"))
    if drop_zeros:
        summed = summed.where(F.col("val") != 0)
    return summed.select(
        *keys, F.col("_i").cast("int").alias("row"), F.col("_j").cast("int").alias("col"), "val"
    )


def transpose_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.select(*keys, F.col("col").alias("row"), F.col("row").alias("col"), "val")
