"""Keeping stored weather current from a stream of daily place counts.

Each micro-batch applies the weather-append rules to its daily rows: place-days
already stored in the table as it was before the stream started are skipped, the
first PRCP and TAVG readings of the latest first response page are taken, and
each (day, location_id, datatype) is written once and never revised.  Keys written
by earlier batches are excluded, and every batch writes to its own batch folder
with overwrite, so replays and restarts add nothing.

Response pages are decoded once, when the stream starts, and their readings stored by day, so a
batch opens only those of its own days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators import weather
from pluvio.operators.ordering import next_ids
from pluvio.session import scratch_path
from pluvio.streaming.batches import read_batches, write_batch

WEATHER_SCHEMA = (
    "id bigint, datatype string, day timestamp_ntz, value decimal(7,2), location_name string, "
    "location_id string, count bigint"
)
KEY = ["day", "location_id", "datatype"]


def readings_by_day(weather_pages: DataFrame) -> DataFrame:
    """The first reading of each measure on first pages, stored in a folder for each day and read back."""
    spark = weather_pages.sparkSession
    folder = scratch_path(spark, "readings-by-day")
    values = weather.first_page_values(weather_pages)
    values.repartition("day").write.partitionBy("day").parquet(folder)
    return spark.read.schema(values.schema).parquet(folder)


def apply_batch(
    spark: SparkSession,
    daily: DataFrame,
    stored: DataFrame,
    readings: DataFrame,
    sink: str,
    batch_id: int,
    first_day: dt.date,
    last_day: dt.date,
) -> None:
    """Append the new weather rows implied by one batch of daily rows; ``readings`` as by :func:`readings_by_day`."""
    in_range = daily.where(
        (F.col("day") >= F.lit(first_day.isoformat()).cast("date")) & (F.col("day") <= F.lit(last_day.isoformat()).cast("date"))
    )
    days = [row["day"] for row in in_range.select("day").distinct().collect()]
    pending = weather.pending_days(in_range, stored)
    rows = weather.weather_rows(pending, readings.where(F.col("day").isin(days)))
    one_per_key = rows.groupBy(*KEY).agg(F.max(F.struct("count", "value", "location_name")).alias("w")).select(
        *KEY, "w.value", "w.location_name", "w.count"
    )
    earlier = read_batches(spark, sink, WEATHER_SCHEMA, before=batch_id)
    taken = stored.select(*KEY).unionByName(earlier.select(*KEY))
    fresh = one_per_key.join(taken, KEY, "left_anti")
    existing_ids = stored.select("id").unionByName(earlier.select("id"))
    with_ids = next_ids(fresh, existing_ids, KEY)
    write_batch(with_ids.select(*[c.split(" ")[0] for c in WEATHER_SCHEMA.split(", ")]), sink, batch_id)


def start_weather_sink(
    spark: SparkSession,
    daily_stream: DataFrame,
    stored: DataFrame,
    weather_pages: DataFrame,
    sink: str,
    checkpoint: str,
    first_day: dt.date,
    last_day: dt.date,
    available_now: bool = True,
) -> StreamingQuery:
    """Consume daily place rows and append their weather to ``sink``; ``stored`` is the table at start."""
    readings = readings_by_day(weather_pages)
    writer = daily_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, stored, readings, sink, batch_id, first_day, last_day)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_weather(spark: SparkSession, stored: DataFrame, sink: str) -> DataFrame:
    """The stored table as it was at start plus every row the sink appended."""
    added = read_batches(spark, sink, WEATHER_SCHEMA).drop("batch")
    return stored.select(*added.columns).unionByName(added)
