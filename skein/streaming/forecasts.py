"""Streaming forecast upsert: arriving responses merged into the hourly table.

Each micro-batch flattens its responses to hourly records and logs, per
(trimmed city, hour), the record of the newest fetch in that batch. The
hourly table is the newest logged record per (city, hour) by ``fetched_at``,
so a response that arrives out of fetch order never overrides a newer one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skein.functions.time import to_timestamp
from skein.functions.units import fahrenheit_to_celsius, fraction_to_percent
from skein.operators.versions import latest_by_key
from skein.operators.forecast import current_hourly_records
from skein.plans.common_sql import CELSIUS_SQL, CURRENT_RECORDS_CTE
from skein.session import checkpoint_dir
from skein.sources.tables import FORECAST_SCHEMA, HOURLY_RECORD_SCHEMA, table_path
from skein.streaming.sink import BATCH_BYTES, BatchLog, run_available, stream_path

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("time", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        *[f for f in HOURLY_RECORD_SCHEMA.fields if f.name != "time"],
    ]
)


# Batches logged between compactions of the record log.
COMPACT_EVERY = 20


def _newest_per_hour(batch: DataFrame) -> DataFrame:
    return current_hourly_records(batch)


def _latest_records(logged: DataFrame) -> DataFrame:
    carried = [f.name for f in RECORD_SCHEMA.fields if f.name not in ("city", "time", "fetched_at")]
    return latest_by_key(logged, ["city", "time"], "fetched_at", carried).select(
        *[f.name for f in RECORD_SCHEMA.fields]
    )


def forecast_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(FORECAST_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source)
    )


class ForecastUpsertStream:
    def __init__(self, spark: SparkSession, source: str, state_dir: str):
        self.spark = spark
        self.source = source
        self.state_dir = state_dir.rstrip("/")
        self.log = BatchLog(f"{self.state_dir}/records", RECORD_SCHEMA)

    def run(self, batch_bytes: int = BATCH_BYTES, compact_every: int = COMPACT_EVERY) -> ForecastUpsertStream:
        stream = forecast_stream(self.spark, self.source, batch_bytes)
        last = run_available(stream, self.log.writer(_newest_per_hour), f"{self.state_dir}/checkpoint")
        if last >= 0 and last - self.log.compacted_upto(self.spark) >= compact_every:
            self.log.compact(self.spark, last, _latest_records)
        return self

    def table(self) -> DataFrame:
        return self.log.current(self.spark, _latest_records)


def forecast_upsert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run (or resume) the upsert of the responses of ``data_dir``; the hourly records, raw units."""
    source = stream_path(table_path(data_dir, "forecasts"))
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    state = f"{checkpoint_dir(spark)}/streams/forecast_upsert/{key}"
    return ForecastUpsertStream(spark, source, state).run().table()


def streaming_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly forecast table kept current by the response stream, newest fetch winning."""
    table = forecast_upsert_table(spark, data_dir)
    return table.select(
        "city",
        to_timestamp("time").alias("time"),
        "fetched_at",
        fahrenheit_to_celsius("temperature").alias("temperature"),
        fraction_to_percent("precipProbability").alias("precipProbability"),
        fraction_to_percent("humidity").alias("humidity"),
        "windSpeed",
        "pressure",
    )


STREAMING_FORECAST_UPSERT_SQL = (
    "WITH "
    + CURRENT_RECORDS_CTE
    + f"""
SELECT tcity AS city, to_timestamp(time) AS time, fetched_at, {CELSIUS_SQL.format(x="temperature")} AS temperature,
    precipProbability * 100 AS precipProbability, humidity * 100 AS humidity, windSpeed, pressure
FROM cur
"""
)
