"""Declared schemas and readers for the stored tables.

Every table is read with a declared schema, so a scan never infers types and
a malformed file fails loudly instead of silently changing column types.
Tables are addressed as ``<data_dir>/<name>.parquet``; the path may be a
single file or a directory of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("created_utc", T.StringType()),
        T.StructField("gilded", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("ups", T.LongType()),
        T.StructField("downs", T.LongType()),
        T.StructField("controversiality", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("edited", T.BooleanType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("score_hidden", T.BooleanType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("author_flair_css_class", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("subreddit_id", T.StringType()),
        T.StructField("batch_month", T.StringType()),
    ]
)

COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]

STOP_TERM_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("origin", T.StringType())]
)

CITY_SCHEMA = T.StructType([T.StructField("city", T.StringType())])

COORD_SCHEMA = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("coord", COORD_SCHEMA),
    ]
)

HOURLY_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("precipProbability", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("apparentTemperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("windSpeed", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("summary", T.StringType()),
                    T.StructField("data", T.ArrayType(HOURLY_RECORD_SCHEMA)),
                ]
            ),
        ),
    ]
)

MATRIX_SCHEMA = T.StructType(
    [
        T.StructField("matrix_id", T.LongType()),
        T.StructField("layout", T.StringType()),
        T.StructField("nrow", T.IntegerType()),
        T.StructField("ncol", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MATRIX_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("matrix_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("val", T.DoubleType()),
    ]
)

DENSE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("matrix_id", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

MATMUL_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "comments": COMMENT_SCHEMA,
    "stop_terms": STOP_TERM_SCHEMA,
    "cities": CITY_SCHEMA,
    "locations": LOCATION_SCHEMA,
    "forecasts": FORECAST_SCHEMA,
    "matrices": MATRIX_SCHEMA,
    "matrix_entries": MATRIX_ENTRY_SCHEMA,
    "dense_rows": DENSE_ROW_SCHEMA,
    "matmul_requests": MATMUL_REQUEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comments")
