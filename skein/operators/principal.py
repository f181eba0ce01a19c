"""Principal components of many matrices at once.

A matrix is cut into blocks along its longer side. Each block is centred and
reduced to the triangular factor of its QR decomposition, which keeps its singular
values and is no larger than the shorter side squared; factors are then stacked and
reduced again, eight at a time. Forming covariances instead would lose half of the
digits, and with them the small components.

Matrices whose shorter side is too long for that go to Spark's own distributed
decomposition, one after the other.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.python_tasks import ship_by_value
from skein.operators.matrix import cells_to_rows, transpose_cells

ship_by_value(sys.modules[__name__])

BLOCK = 2048  # rows of a block
SIDE = 1024  # the longest shorter side that tasks reduce themselves
FAN_IN = 8
LEAST_SHARE = 1e-9

FACTORS = "matrix_id long, block int, count long, centre array<double>, factor array<double>"
FOUND = "matrix_id long, component int, squares double, share double, vector array<double>"


def triangle(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r").ravel()


def reduced_block(cells: pd.DataFrame) -> pd.DataFrame:
    """The centre and triangular factor of one block, given as cells and its matrix's shape."""
    one = cells.iloc[0]
    tall, side, at = one.nrow >= one.ncol, int(min(one.nrow, one.ncol)), int(one.block) * int(one["size"])
    rows = np.zeros((min(int(one["size"]), int(max(one.nrow, one.ncol)) - at), side))
    cells = cells[cells.val != 0]
    rows[cells.long - 1 - at, cells.short - 1] = cells.val
    # Measured from the first observation, so that equal ones differ by exactly nothing.
    first = rows[:1].copy() if tall else rows[:, :1].copy()
    rows -= first
    mean = rows.mean(0 if tall else 1, keepdims=True)
    centre = (first + mean)[0] if tall else np.zeros(side)
    return pd.DataFrame({"matrix_id": [one.matrix_id], "block": [one.block], "count": [len(rows) if tall else 0], "centre": [centre], "factor": [triangle(rows - mean)]})


def merged_blocks(parts: pd.DataFrame) -> pd.DataFrame:
    """The centre and factor of several blocks together."""
    parts = parts.sort_values("block")
    stack, count, centre = [], 0, np.zeros(len(parts.centre.iloc[0]))
    for part in parts.itertuples():
        stack.append(np.reshape(part.factor, (-1, len(centre))))
        if part.count:
            apart, both = part.centre - centre, count + part.count
            stack.append(np.sqrt(count * (part.count / both)) * apart[None])
            centre, count = (centre + apart * (part.count / both) if count else np.array(part.centre)), both
    return pd.DataFrame({"matrix_id": parts.matrix_id.iloc[:1], "block": parts.block.iloc[:1] // FAN_IN, "count": [count], "centre": [centre], "factor": [triangle(np.concatenate(stack))]})


def directions(matrix_id: int, squares: np.ndarray, total: float, vectors: np.ndarray, n: int) -> pd.DataFrame:
    """The first ``n`` components that count; the largest entry of each vector is positive."""
    keep = np.flatnonzero(squares[:n] >= LEAST_SHARE * total) if total > 0 else np.empty(0, int)
    kept = [vectors[k] * np.sign(vectors[k][np.abs(vectors[k]).argmax()]) for k in keep]
    return pd.DataFrame({"matrix_id": [matrix_id] * len(keep), "component": keep + 1, "squares": squares[keep], "share": squares[keep] / (total or 1.0), "vector": pd.Series(kept, dtype=object)})


def large_directions(shape: dict, cells: DataFrame, n: int) -> pd.DataFrame:
    """The components of one matrix that no task could hold the factor of.

    Only ``n`` vectors as long as the shorter side reach the driver.
    """
    spark, tall = cells.sparkSession, shape["nrow"] >= shape["ncol"]
    one = cells.where(F.col("matrix_id") == shape["matrix_id"])
    own = spark.createDataFrame([(shape["matrix_id"], max(shape["nrow"], shape["ncol"]), min(shape["nrow"], shape["ncol"]))], "matrix_id long, nrow int, ncol int")
    rows = cells_to_rows(one if tall else transpose_cells(one, ["matrix_id"]), own, ["matrix_id"])
    if tall:
        vectors = rows.select(array_to_vector("values").alias("raw"))
        centred = StandardScaler(withMean=True, withStd=False, inputCol="raw", outputCol="row").fit(vectors).transform(vectors).select("row")
    else:
        mean = F.aggregate("values", F.lit(0.0), lambda a, x: a + x) / F.size("values")
        centred = rows.withColumn("_mean", mean).select(array_to_vector(F.transform("values", lambda x: x - F.col("_mean"))).alias("row"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row").persist())
    total = float(np.square(matrix.computeColumnSummaryStatistics().normL2()).sum())
    if not total:
        return directions(shape["matrix_id"], np.empty(0), 0.0, np.empty((0, 0)), n)
    found = matrix.computeSVD(min(n, min(shape["nrow"], shape["ncol"])))
    return directions(shape["matrix_id"], found.s.toArray() ** 2, total, found.V.toArray().T, n)


def principal_components(shapes: DataFrame, cells: DataFrame, n: int = 10, side: int = SIDE, block: int = BLOCK) -> DataFrame:
    """Up to ``n`` main directions in which the rows of each matrix vary.

    ``shapes`` has (matrix_id, nrow, ncol) and should be stored, ``cells`` the
    non-zero (matrix_id, row, col, val). ``squares`` is the sum of squares along a
    component and ``share`` its part of all. ``vector`` has the weights of the
    columns; for a matrix with fewer rows than columns it has one entry for each
    row instead: the row's place along the component, scaled to length 1. Equal
    rows have no components, and those with a share below 1e-9 are left out.
    """
    spark = shapes.sparkSession
    shapes = shapes.where("nrow > 1").select("matrix_id", "nrow", "ncol")
    small, tall = shapes.where(F.least("nrow", "ncol") <= side), F.col("nrow") >= F.col("ncol")
    last = F.floor((F.greatest("nrow", "ncol") - 1) / block).cast("int")
    # A zero for each block, so that those without cells count as well.
    zeros = small.select("matrix_id", "nrow", "ncol", F.explode(F.sequence(F.lit(0), last)).alias("block"), F.lit(0).alias("long"), F.lit(0).alias("short"), F.lit(0.0).alias("val"))
    long, short = F.when(tall, F.col("row")).otherwise(F.col("col")), F.when(tall, F.col("col")).otherwise(F.col("row"))
    placed = cells.join(small, "matrix_id").select("matrix_id", "nrow", "ncol", F.floor((long - 1) / block).cast("int").alias("block"), long.alias("long"), short.alias("short"), "val")
    factors = placed.unionByName(zeros).withColumn("size", F.lit(block)).groupBy("matrix_id", "block").applyInPandas(reduced_block, FACTORS)
    left = small.agg(F.max(last)).first()[0] or 0
    while left:
        factors = factors.groupBy("matrix_id", F.floor(F.col("block") / FAN_IN)).applyInPandas(merged_blocks, FACTORS)
        left //= FAN_IN

    def solved(batches):
        for batch in batches:
            for one in batch.itertuples():
                _, lengths, vectors = np.linalg.svd(np.reshape(one.factor, (-1, len(one.centre))), full_matrices=False)
                yield directions(one.matrix_id, lengths**2, float((lengths**2).sum()), vectors, n)

    found = factors.mapInPandas(solved, FOUND)
    large = [large_directions(s.asDict(), cells, n) for s in shapes.where(F.least("nrow", "ncol") > side).toLocalIterator()]
    return reduce(DataFrame.unionByName, [spark.createDataFrame(x.assign(vector=x.vector.map(np.ndarray.tolist)).to_dict("records"), FOUND) for x in large if len(x)], found)


def reduced_rows(shapes: DataFrame, cells: DataFrame, components: DataFrame) -> DataFrame:
    """Each row of the matrices by its place along the components: (matrix_id, row, component, value); the mean row is at 0."""
    known = components.join(shapes.select("matrix_id", "nrow", "ncol"), "matrix_id")
    wide = known.where("nrow < ncol").select("matrix_id", "component", "squares", F.posexplode("vector").alias("at", "part"))
    wide = wide.select("matrix_id", (F.col("at") + 1).alias("row"), "component", (F.col("part") * F.sqrt("squares")).alias("value"))
    tall = known.where("nrow >= ncol")
    weights = tall.select("matrix_id", "component", F.posexplode("vector").alias("at", "weight")).withColumn("col", F.col("at") + 1).drop("at")
    sums = cells.join(weights, ["matrix_id", "col"]).groupBy("matrix_id", "row", "component").agg(F.sum(F.col("val") * F.col("weight")).alias("value"))
    means = sums.join(shapes.select("matrix_id", "nrow"), "matrix_id").groupBy("matrix_id", "component").agg((F.sum("value") / F.first("nrow")).alias("mean"))
    every = tall.select("matrix_id", "component", F.explode(F.sequence(F.lit(1), F.col("nrow"))).alias("row"))
    placed = every.join(sums, ["matrix_id", "row", "component"], "left").join(means, ["matrix_id", "component"], "left")
    placed = placed.select("matrix_id", "row", "component", (F.coalesce("value", F.lit(0.0)) - F.coalesce("mean", F.lit(0.0))).alias("value"))
    return placed.unionByName(wide)
