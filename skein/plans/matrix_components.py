"""Reducing wide matrices to the few columns in which their rows differ most."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.principal import principal_components, reduced_rows
from skein.plans.matrices import validated_matrices
from skein.session import new_folder


class ReducedMatrices(NamedTuple):
    components: DataFrame  # matrix_id, component, variance, share
    rows: DataFrame  # matrix_id, row, component, value


def matrix_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid matrix of either layout, up to ten main directions of its rows and how much each explains."""
    return reduce_matrices(spark, data_dir, new_folder(spark, "reduced-matrices")).components


def reduce_matrices(spark: SparkSession, data_dir: str, target: str, n: int = 10) -> ReducedMatrices:
    """Writes the components and the reduced rows of all valid matrices to the new folder ``target``."""
    shapes, cells, _ = validated_matrices(spark, data_dir)
    shapes = shapes.where("is_valid AND nrow > 1").select("matrix_id", F.col("nrow").cast("int"), F.col("ncol").cast("int"))
    found = principal_components(shapes, cells, n).checkpoint()
    components = found.join(shapes, "matrix_id").select("matrix_id", "component", (F.col("squares") / (F.col("nrow") - 1)).alias("variance"), "share")
    tables = {"components": components, "rows": reduced_rows(shapes, cells, found)}
    for name, table in tables.items():
        table.write.parquet(f"{target}/{name}")
    return ReducedMatrices(*(spark.read.schema(table.schema).parquet(f"{target}/{name}") for name, table in tables.items()))
