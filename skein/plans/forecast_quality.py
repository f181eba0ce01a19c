"""How far saved forecasts can be trusted: how much they still change, and which hours none of them covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.functions.time import to_timestamp
from skein.functions.units import trimmed_key
from skein.operators.forecast import explode_hourly
from skein.sources.tables import read_table


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """By hours from the fetch to the hour itself: how far temperatures lay from the last forecast, in degrees Celsius."""
    records = explode_hourly(read_table(spark, data_dir, "forecasts").withColumn("city", trimmed_key("city")), ["city", "fetched_at"])
    known = records.where(F.col("time").isNotNull() & F.col("temperature").isNotNull())
    # All forecasts of one hour, as many as responses reach it; the largest is the latest, and the warmest of equally late ones.
    versions = known.groupBy("city", "time").agg(F.collect_set(F.struct("fetched_at", "temperature")).alias("versions")).withColumn("final", F.array_max("versions"))
    earlier = versions.select("time", "final", F.explode("versions").alias("v")).where("v.fetched_at < final.fetched_at")
    lead = F.floor((F.col("time") * 1_000_000 - F.unix_micros("v.fetched_at")) / 3_600_000_000).cast("int")
    change = F.abs(F.col("v.temperature") - F.col("final.temperature")) * 5 / 9
    return earlier.groupBy(lead.alias("lead_hours")).agg(F.count("*").alias("compared"), F.avg(change).alias("mean_change"), F.max(change).alias("max_change"))


def forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours between two forecast ones of a city that no saved response covers."""
    records = explode_hourly(read_table(spark, data_dir, "forecasts").select(trimmed_key("city").alias("city"), "hourly"), ["city"])
    hours = records.where(F.col("time").isNotNull()).select("city", F.floor(F.col("time") / 3600).alias("hour")).distinct()
    after = F.lead("hour").over(Window.partitionBy("city").orderBy("hour"))
    gaps = hours.withColumn("after", after).where(F.col("after") > F.col("hour") + 1)
    start = lambda hour: to_timestamp(hour * 3600)
    return gaps.select("city", start(F.col("hour") + 1).alias("gap_start"), start(F.col("after")).alias("gap_end"), (F.col("after") - F.col("hour") - 1).alias("hours"))


_RECORDS_CTE = r"""
records AS (
    SELECT regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, fetched_at, unnest(hourly.data, recursive := true) FROM forecasts
)
"""

FORECAST_REVISIONS_SQL = (
    "WITH "
    + _RECORDS_CTE
    + """,
known AS (SELECT DISTINCT city, fetched_at, time, temperature FROM records WHERE time IS NOT NULL AND temperature IS NOT NULL),
finals AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY city, time ORDER BY fetched_at DESC, temperature DESC) = 1),
changes AS (
    SELECT CAST(floor((k.time - epoch(k.fetched_at)) / 3600) AS INTEGER) AS lead_hours, abs(k.temperature - f.temperature) * 5 / 9 AS change
    FROM known k JOIN finals f USING (city, time) WHERE k.fetched_at < f.fetched_at
)
SELECT lead_hours, count(*) AS compared, avg(change) AS mean_change, max(change) AS max_change FROM changes GROUP BY lead_hours
"""
)

FORECAST_GAPS_SQL = (
    "WITH "
    + _RECORDS_CTE
    + """,
hours AS (SELECT DISTINCT city, CAST(floor(time / 3600) AS BIGINT) AS hour FROM records WHERE time IS NOT NULL),
nexts AS (SELECT *, lead(hour) OVER (PARTITION BY city ORDER BY hour) AS next FROM hours)
SELECT city, to_timestamp((hour + 1) * 3600) AS gap_start, to_timestamp(next * 3600) AS gap_end, next - hour - 1 AS hours
FROM nexts WHERE next > hour + 1
"""
)
