"""Loading JSON text files into tables, with broken records set aside as they stand.

A record counts only if all of it can be parsed. One that is cut off or isn't
JSON gives no row, even if its first fields could be read, and is kept in a side
table with where it came from, so that it can be mended and loaded again. Each
load parses its files once and writes both tables in the same pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators.forecast import RECORD_FIELDS, explode_hourly
from skein.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA, FORECAST_SCHEMA

BROKEN = "broken_text"

# A month as it stands in the name of a dump, such as RC_2015-01.json, or of its folder; the last one counts.
MONTH_IN_PATH = r".*(?<![0-9A-Za-z])([0-9]{4}-(?:0[1-9]|1[0-2]))(?![0-9A-Za-z])"


class LoadedJson(NamedTuple):
    """What a load wrote: the typed records, and the broken ones as text."""

    records: DataFrame
    broken: DataFrame


def load_json_text(texts: DataFrame, schema: T.StructType, target: str) -> LoadedJson:
    """Parses the column ``value`` under ``schema`` and writes records and broken texts below the new folder ``target``.

    Other columns of ``texts`` say where a text came from and are kept in both
    tables. Blank texts are no records. Nothing is written over.
    """
    origin = [f for f in texts.schema.fields if f.name != "value"]
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}
    whole = T.StructType([*schema.fields, T.StructField(BROKEN, T.StringType())])
    parsed = texts.where(F.trim(F.regexp_replace("value", r"\s", "")) != "").withColumn("_record", F.from_json("value", whole, options))
    # Text such as "null" is JSON but no record.
    broken = F.coalesce(F.col(f"_record.{BROKEN}"), F.when(F.col("_record").isNull(), F.col("value")))
    fields = [F.col("_record").getField(f.name).alias(f.name) for f in schema.fields]
    parsed.select(*[f.name for f in origin], *fields, broken.alias(BROKEN), broken.isNotNull().alias("is_broken")).write.partitionBy("is_broken").parquet(target)
    stored = T.StructType([*origin, *whole.fields, T.StructField("is_broken", T.BooleanType())])
    rows = texts.sparkSession.read.schema(stored).parquet(target)
    names = [f.name for f in origin]
    return LoadedJson(rows.where("NOT is_broken").select(*names, *schema.names), rows.where("is_broken").select(*names, BROKEN))


def load_comment_dumps(spark: SparkSession, paths: str | list[str], target: str) -> LoadedJson:
    """Loads monthly comment dumps: one JSON object a line, the month in the name of the file or its folder.

    The records have all comment columns, ``batch_month`` among them; the broken
    lines have ``batch_month`` and their text.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(paths)
    month = F.regexp_extract(F.col("_metadata.file_path"), MONTH_IN_PATH, 1)
    fields = T.StructType([f for f in COMMENT_SCHEMA.fields if f.name != "batch_month"])
    found = load_json_text(lines.select("value", F.when(month != "", month).alias("batch_month")), fields, target)
    return LoadedJson(found.records.select(*COMMENT_COLUMNS), found.broken)


def read_document_texts(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The JSON documents of text files, each over several lines and any number to a file.

    A document starts with a brace at the start of a line; whatever is nested in
    it is indented. So a large file is read by many tasks, and a document that
    broke off ends where the next one starts.
    """
    parts = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n{").text(paths)
    # The separator took the brace of every document but the first of a file.
    opened = F.when(F.ltrim("value").startswith("{"), F.col("value")).otherwise(F.concat(F.lit("{"), "value"))
    return parts.where(F.trim(F.regexp_replace("value", r"\s", "")) != "").select(opened.alias("value"), F.col("_metadata.file_path").alias("file"))


def load_forecast_documents(spark: SparkSession, paths: str | list[str], target: str) -> LoadedJson:
    """Loads saved forecast responses: the records have a row for each hour, the broken ones the text of the response."""
    found = load_json_text(read_document_texts(spark, paths), FORECAST_SCHEMA, target)
    hours = explode_hourly(found.records, ["city", "fetched_at", "latitude", "longitude"])
    return LoadedJson(hours.select("city", "fetched_at", "latitude", "longitude", *RECORD_FIELDS), found.broken)
