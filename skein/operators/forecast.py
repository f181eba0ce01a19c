"""Forecast response operators: flattening, display units and latest-fetch selection.

A forecast response is a nested document whose ``hourly.data`` array holds
one record per hour. Records are flattened with ``inline`` and, where the
current forecast is wanted, the record from the most recently fetched
response is kept for each (city, hour) with a ``max_by`` aggregate. City keys
are compared after trimming white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.time import to_timestamp
from skein.functions.units import fahrenheit_to_celsius, fraction_to_percent, trimmed_key
from skein.operators.versions import latest_by_key
from skein.sources.tables import HOURLY_RECORD_SCHEMA

RECORD_FIELDS = [f.name for f in HOURLY_RECORD_SCHEMA.fields]


def explode_hourly(responses: DataFrame, keys: list[str]) -> DataFrame:
    """One row per hourly record: ``keys`` of the response plus the record's fields.

    A null ``hourly`` or an empty ``data`` array gives no rows.
    """
    return responses.select(*keys, F.inline(F.col("hourly.data")))


def display_units(records: DataFrame) -> list[Column]:
    """Record fields in display units: timestamp, percentages and whole degrees Celsius."""
    return [
        to_timestamp("time").alias("time"),
        F.col("summary"),
        fraction_to_percent("precipProbability").alias("precipProbability"),
        fahrenheit_to_celsius("temperature").alias("temperature"),
        fahrenheit_to_celsius("apparentTemperature").alias("apparentTemperature"),
        fraction_to_percent("humidity").alias("humidity"),
        F.col("windSpeed"),
        F.col("pressure"),
    ]


def current_hourly_records(forecasts: DataFrame) -> DataFrame:
    """For each (trimmed city, hour): the record of the latest-fetched response holding it.

    Exactly repeated responses change nothing; when two different responses
    tie on ``fetched_at`` either may supply the record.
    """
    records = explode_hourly(
        forecasts.withColumn("city", trimmed_key("city")),
        ["city", "fetched_at", "latitude", "longitude"],
    )
    carried = ["latitude", "longitude", *[c for c in RECORD_FIELDS if c != "time"]]
    return latest_by_key(records, ["city", "time"], "fetched_at", carried)


def latest_locations(locations: DataFrame) -> DataFrame:
    """Latest successful geocoding response per trimmed city: (city, latitude, longitude, fetched_at)."""
    ok = locations.where((F.col("status") == 200) & F.col("coord").isNotNull()).select(
        trimmed_key("city").alias("city"),
        "fetched_at",
        F.col("coord.lat").alias("latitude"),
        F.col("coord.lon").alias("longitude"),
    )
    return latest_by_key(ok, ["city"], "fetched_at", ["latitude", "longitude"]).select(
        "city", "latitude", "longitude", "fetched_at"
    )
