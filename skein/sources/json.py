"""JSON sources: line-delimited records, JSON text columns and whole documents.

All three take a declared schema. Schema inference costs a full extra scan
and makes types depend on the sample, so it is only used when the caller
passes no schema at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(
    spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None
) -> DataFrame:
    """One JSON object per line; ``paths`` may be files, directories or globs."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def parse_json_column(col: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON text column into a struct under ``schema``."""
    return F.from_json(col, schema, {"mode": "PERMISSIVE"})


def parse_json_records(df: DataFrame, col: str, schema: T.StructType) -> DataFrame:
    """Parse a column of JSON text lines into typed top-level columns.

    A line that is not valid JSON gives a row of nulls rather than failing the
    job, so one bad line does not stop a load of billions.
    """
    parsed = df.select(parse_json_column(F.col(col), schema).alias("_rec"))
    return parsed.select(*[F.col("_rec").getField(f.name).alias(f.name) for f in schema.fields])


def read_json_documents(
    spark: SparkSession, paths: str | list[str], schema: T.StructType
) -> DataFrame:
    """Each file holds one (possibly multi-line) JSON document, e.g. a saved API response."""
    return spark.read.option("multiLine", True).schema(schema).json(paths)


def records_to_json_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Serialise every row to one JSON object per line, writing nulls explicitly."""
    return df.select(
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias(col)
    )
