"""Forecast jobs: saved geocoding and hourly forecast responses to display tables.

A forecast response is a nested document whose ``hourly.data`` array holds
one record per hour. Records are flattened with ``inline`` and, where the
current forecast is wanted, the record from the most recently fetched
response is kept for each (city, hour) with a ``max_by`` aggregate. City keys
are compared after trimming white space, so ``London,UK\t`` and
``London,UK`` are one city.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.time import to_timestamp, utc_date
from skein.functions.units import fahrenheit_to_celsius, fraction_to_percent, trimmed_key
from skein.operators.forecast import (
    RECORD_FIELDS,
    current_hourly_records,
    display_units,
    explode_hourly,
    latest_locations,
)
from skein.operators.keyed_table import KeyedTable
from skein.operators.versions import latest_by_key
from skein.plans.common_sql import CELSIUS_SQL, CURRENT_RECORDS_CTE
from skein.session import checkpoint_dir
from skein.sources.tables import read_table
from skein.streaming.forecasts import forecast_upsert_table

# Display-unit metrics of the current-forecast series, in chart order.
SERIES_METRICS = ["temperature", "precipProbability", "humidity", "windSpeed", "pressure"]


def forecast_hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly record of every saved response, raw fields, repeated responses kept."""
    forecasts = read_table(spark, data_dir, "forecasts")
    return explode_hourly(forecasts, ["city", "fetched_at", "latitude", "longitude"]).select(
        "city", "fetched_at", "latitude", "longitude", *RECORD_FIELDS
    )


def normalized_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly record in display units, with its response's city and fetch time."""
    records = explode_hourly(read_table(spark, data_dir, "forecasts"), ["city", "fetched_at"])
    return records.select("city", "fetched_at", *display_units(records))


def forecast_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table per city: for each hour the values of the latest-fetched response.

    Responses are loaded through the resumable upsert log keyed by (city,
    hour), so a stopped load resumes without duplicating rows and a response
    loaded again changes nothing.
    """
    current = forecast_upsert_table(spark, data_dir)
    units = display_units(current)
    return current.select(
        "city",
        units[0],
        "fetched_at",
        "latitude",
        "longitude",
        *units[1:],
    )


def forecast_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed city: responses received, responses rejected for having no hourly data, records."""
    forecasts = read_table(spark, data_dir, "forecasts")
    n = F.coalesce(F.size("hourly.data"), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    return forecasts.groupBy(trimmed_key("city").alias("city")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(n == 0).alias("rejected"),
        F.sum(n).cast("long").alias("records"),
    )


def location_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each geocoding response with coordinates as a (latitude, longitude) row."""
    locations = read_table(spark, data_dir, "locations")
    return locations.where(F.col("coord").isNotNull()).select(
        "city", "fetched_at", F.col("coord.lat").alias("latitude"), F.col("coord.lon").alias("longitude")
    )


def latest_city_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current coordinates of each city, kept in a stored table that newer successful responses update."""
    found = latest_locations(read_table(spark, data_dir, "locations"))
    name = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    part = F.pmod(F.xxhash64("city"), F.lit(16)).cast("string")
    table = KeyedTable(spark, f"{checkpoint_dir(spark)}/city_locations/{name}", found.schema, "city", "fetched_at", part)
    table.upsert(found)
    return table.read()


def city_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listed city: its coordinates and the hourly table of its latest forecast.

    Responses of other cities are left out first. Then the latest response is
    chosen per city (one response per city survives each task's partial
    aggregate), and only that response is flattened.
    """
    cities = read_table(spark, data_dir, "cities").select(trimmed_key("city").alias("city")).distinct()
    locations = latest_locations(read_table(spark, data_dir, "locations"))
    forecasts = read_table(spark, data_dir, "forecasts").withColumn("city", trimmed_key("city"))
    latest = latest_by_key(forecasts.join(cities, "city", "left_semi"), ["city"], "fetched_at", ["hourly"])
    records = explode_hourly(latest, ["city"])
    joined = (
        cities.join(locations.select("city", "latitude", "longitude"), "city")
        .join(records, "city")
    )
    units = display_units(joined)
    return joined.select("city", "latitude", "longitude", *units)


def forecast_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form (city, time, metric, value) series of the current forecasts, nulls left out."""
    current = current_hourly_records(read_table(spark, data_dir, "forecasts"))
    wide = current.select(
        "city",
        to_timestamp("time").alias("time"),
        fahrenheit_to_celsius("temperature").cast("double").alias("temperature"),
        fraction_to_percent("precipProbability").alias("precipProbability"),
        fraction_to_percent("humidity").alias("humidity"),
        F.col("windSpeed").cast("double"),
        F.col("pressure").cast("double"),
    )
    return (
        wide.unpivot(["city", "time"], SERIES_METRICS, "metric", "value")
        .where(F.col("value").isNotNull())
        .select("city", "time", "metric", "value")
    )


def forecast_metric_ranges(spark: SparkSession, data_dir: str, pad: float = 10.0) -> DataFrame:
    """Chart axis ranges per city for precipitation, humidity, wind and pressure."""
    current = current_hourly_records(read_table(spark, data_dir, "forecasts"))
    wide = current.select(
        "city",
        fraction_to_percent("precipProbability").alias("precipProbability"),
        fraction_to_percent("humidity").alias("humidity"),
        F.col("windSpeed"),
        F.col("pressure"),
    )
    long = wide.unpivot(
        ["city"], ["precipProbability", "humidity", "windSpeed", "pressure"], "metric", "value"
    ).where(F.col("value").isNotNull())
    stats = long.groupBy("city", "metric").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    lower = F.when(F.col("metric") == "pressure", F.col("_min") - pad).otherwise(F.lit(0.0))
    return stats.select("city", "metric", lower.alias("lower"), (F.col("_max") + pad).alias("upper"))


def daily_forecast_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day of the current forecasts: coldest, warmest hour and top chance of rain."""
    current = current_hourly_records(read_table(spark, data_dir, "forecasts"))
    c = fahrenheit_to_celsius("temperature")
    return current.groupBy("city", utc_date("time").alias("day")).agg(
        F.min(c).alias("min_temp"),
        F.max(c).alias("max_temp"),
        F.max(fraction_to_percent("precipProbability")).alias("max_precip"),
        F.count(F.lit(1)).alias("hours"),
    )


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed cities without a successful location lookup or without any forecast record."""
    cities = read_table(spark, data_dir, "cities").select(trimmed_key("city").alias("city")).distinct()
    located = (
        read_table(spark, data_dir, "locations")
        .where((F.col("status") == 200) & F.col("coord").isNotNull())
        .select(trimmed_key("city").alias("city"))
        .distinct()
        .withColumn("has_location", F.lit(True))
    )
    forecast = (
        read_table(spark, data_dir, "forecasts")
        .where(F.coalesce(F.size("hourly.data"), F.lit(0)) > 0)
        .select(trimmed_key("city").alias("city"))
        .distinct()
        .withColumn("has_forecast", F.lit(True))
    )
    j = cities.join(located, "city", "left").join(forecast, "city", "left").select(
        "city",
        F.coalesce("has_location", F.lit(False)).alias("has_location"),
        F.coalesce("has_forecast", F.lit(False)).alias("has_forecast"),
    )
    return j.where(~F.col("has_location") | ~F.col("has_forecast"))


def forecast_temperature_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles (Fahrenheit) per trimmed city.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most n / ``accuracy``.
    """
    records = explode_hourly(
        read_table(spark, data_dir, "forecasts").withColumn("city", trimmed_key("city")), ["city"]
    ).where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return records.groupBy("city").agg(q.alias("_q")).select(
        "city",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


FORECAST_HOURLY_ROWS_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + """
SELECT city, fetched_at, latitude, longitude, time, summary, icon, precipProbability, temperature,
    apparentTemperature, humidity, windSpeed, pressure FROM rec
"""
)

NORMALIZED_FORECAST_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT city, fetched_at, to_timestamp(time) AS time, summary, precipProbability * 100 AS precipProbability,
    {CELSIUS_SQL.format(x="temperature")} AS temperature, {CELSIUS_SQL.format(x="apparentTemperature")} AS apparentTemperature,
    humidity * 100 AS humidity, windSpeed, pressure FROM rec
"""
)

FORECAST_HOURLY_UPSERT_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT tcity AS city, to_timestamp(time) AS time, fetched_at, latitude, longitude, summary,
    precipProbability * 100 AS precipProbability,
    {CELSIUS_SQL.format(x="temperature")} AS temperature, {CELSIUS_SQL.format(x="apparentTemperature")} AS apparentTemperature,
    humidity * 100 AS humidity, windSpeed, pressure FROM cur
"""
)

LOCATION_COORDINATES_SQL = r"""
SELECT city, fetched_at, coord.lat AS latitude, coord.lon AS longitude FROM locations WHERE coord IS NOT NULL
"""

_LATEST_LOCATIONS_CTE = r"""
loc AS (
    SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, coord.lat AS latitude, coord.lon AS longitude, fetched_at
    FROM locations WHERE status = 200 AND coord IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(city, '^\s+|\s+$', '', 'g') ORDER BY fetched_at DESC) = 1
)
"""

LATEST_CITY_LOCATIONS_SQL = "WITH " + _LATEST_LOCATIONS_CTE + "SELECT city, latitude, longitude, fetched_at FROM loc"

CITY_FORECAST_REPORT_SQL = (
    "WITH "
    + _LATEST_LOCATIONS_CTE
    + r""",
cit AS (SELECT DISTINCT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city FROM cities),
lf AS (
    SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, hourly FROM forecasts
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(city, '^\s+|\s+$', '', 'g') ORDER BY fetched_at DESC) = 1
),
r AS (SELECT city, unnest(hourly.data, recursive := true) FROM lf)
"""
    + f"""
SELECT c.city, l.latitude, l.longitude, to_timestamp(r.time) AS time, r.summary,
    r.precipProbability * 100 AS precipProbability,
    {CELSIUS_SQL.format(x="r.temperature")} AS temperature, {CELSIUS_SQL.format(x="r.apparentTemperature")} AS apparentTemperature,
    r.humidity * 100 AS humidity, r.windSpeed, r.pressure
FROM cit c JOIN loc l USING (city) JOIN r USING (city)
"""
)

FORECAST_METRIC_SERIES_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f""",
w AS (
    SELECT tcity AS city, to_timestamp(time) AS time, CAST({CELSIUS_SQL.format(x="temperature")} AS DOUBLE) AS temperature,
        precipProbability * 100 AS precipProbability, humidity * 100 AS humidity, windSpeed, pressure FROM cur
)
SELECT city, time, metric, value FROM (
    UNPIVOT w ON temperature, precipProbability, humidity, windSpeed, pressure INTO NAME metric VALUE value
) WHERE value IS NOT NULL
"""
)

FORECAST_METRIC_RANGES_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + """,
w AS (
    SELECT tcity AS city, precipProbability * 100 AS precipProbability, humidity * 100 AS humidity, windSpeed, pressure
    FROM cur
),
l AS (
    SELECT city, metric, value FROM (
        UNPIVOT w ON precipProbability, humidity, windSpeed, pressure INTO NAME metric VALUE value
    ) WHERE value IS NOT NULL
)
SELECT city, metric, CASE WHEN metric = 'pressure' THEN min(value) - 10 ELSE 0.0 END AS lower,
    max(value) + 10 AS upper
FROM l GROUP BY city, metric
"""
)

DAILY_FORECAST_EXTREMES_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT tcity AS city, DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER) AS day,
    min({CELSIUS_SQL.format(x="temperature")}) AS min_temp, max({CELSIUS_SQL.format(x="temperature")}) AS max_temp,
    max(precipProbability * 100) AS max_precip, CAST(count(*) AS BIGINT) AS hours
FROM cur GROUP BY 1, 2
"""
)

FORECAST_LOAD_REPORT_SQL = r"""
SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, CAST(count(*) AS BIGINT) AS responses,
    CAST(count(*) FILTER (WHERE coalesce(len(hourly.data), 0) = 0) AS BIGINT) AS rejected,
    CAST(sum(coalesce(len(hourly.data), 0)) AS BIGINT) AS records
FROM forecasts GROUP BY 1
"""

UNMATCHED_CITIES_SQL = r"""
WITH cit AS (SELECT DISTINCT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city FROM cities),
loc AS (
    SELECT DISTINCT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city FROM locations
    WHERE status = 200 AND coord IS NOT NULL
),
fc AS (
    SELECT DISTINCT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city FROM forecasts
    WHERE coalesce(len(hourly.data), 0) > 0
)
SELECT city, city IN (SELECT city FROM loc) AS has_location, city IN (SELECT city FROM fc) AS has_forecast
FROM cit
WHERE NOT (city IN (SELECT city FROM loc)) OR NOT (city IN (SELECT city FROM fc))
"""
