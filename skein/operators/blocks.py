"""Block (tiled) product of dense matrices held as row arrays.

Each matrix is cut into square tiles of at most ``block`` x ``block`` values.
Left tile (i-block, k-block) meets right tile (k-block, j-block) in an equi-join
on the inner tile index. Every such pair is multiplied on its own with NumPy, and
the products are summed cell by cell, so a task holds three tiles, whatever the
size of the matrices. This avoids most of the n^3 partial products that a cell
join would make for full matrices: one in ``block`` is left.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.functions.python_tasks import ship_by_value

ship_by_value(sys.modules[__name__])


def _row_slices(rows: DataFrame, keys: list[str], block: int, row_block: str, col_block: str) -> DataFrame:
    """(keys, row_block, col_block, row, slice): each row array cut into column blocks."""
    n_blocks = F.ceil(F.size("values") / F.lit(block)).cast("int")
    exploded = rows.select(
        *keys, "row", "values", F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias(col_block)
    )
    return exploded.select(
        *keys,
        F.floor((F.col("row") - 1) / block).cast("int").alias(row_block),
        col_block,
        "row",
        F.slice("values", F.col(col_block) * block + 1, F.lit(block)).alias("slice"),
    )


def _tiles(slices: DataFrame, keys: list[str], row_block: str, col_block: str, name: str) -> DataFrame:
    return slices.groupBy(*keys, row_block, col_block).agg(
        F.collect_list(F.struct("row", "slice")).alias(name)
    )


def _tile_product(pair: pd.DataFrame) -> pd.DataFrame:
    """The product of one left and one right tile, as row pieces."""
    one = pair.iloc[0]
    left, right = (sorted(one[side], key=lambda s: s["row"]) for side in ("left", "right"))
    product = np.array([s["slice"] for s in left], dtype=float) @ np.array([s["slice"] for s in right], dtype=float)
    same = pair.drop(columns=["left", "right", "ib", "kb"]).loc[pair.index.repeat(len(left))].reset_index(drop=True)
    return same.assign(row=[s["row"] for s in left], slice=list(product))


def multiply_dense_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str], block: int = 128) -> DataFrame:
    """(keys, row, col, val) cells of left x right for every key, without zeros.

    ``left`` and ``right`` hold (keys, row, values); within a key, left rows
    have as many values as right has rows.
    """
    keys = list(keys)
    lt = _tiles(_row_slices(left, keys, block, "ib", "kb"), keys, "ib", "kb", "left")
    # Right rows are indexed by the inner dimension: their row block is kb.
    rt = _tiles(_row_slices(right, keys, block, "kb", "jb"), keys, "kb", "jb", "right")
    key_fields = [f for f in left.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, T.StructField("jb", T.IntegerType()), T.StructField("row", T.IntegerType()), T.StructField("slice", T.ArrayType(T.DoubleType()))])
    pairs = lt.join(rt, [*keys, "kb"]).select(*keys, "ib", "kb", "jb", "left", "right")
    parts = pairs.groupBy(*keys, "ib", "kb", "jb").applyInPandas(_tile_product, schema)
    cells = parts.select(*keys, "row", "jb", F.posexplode("slice").alias("_p", "_v"))
    summed = cells.groupBy(*keys, "row", (F.col("jb") * block + F.col("_p") + 1).cast("int").alias("col")).agg(F.sum("_v").alias("val"))
    return summed.where(F.col("val") != 0)
