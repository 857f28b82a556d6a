"""Recorded weather-service response pages.

A request is one place and day; its readings come in pages of ``limit`` readings at
1-based row offsets 1, 1 + limit, ...  A body looks like
``{"metadata": {"resultset": {"offset", "count", "limit"}}, "results": [...]}``;
unknown fields are ignored, absent results mean no readings and absent metadata
means count 0, limit 0, offset 1.  ``{}`` is a page without data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_BODY_SCHEMA = (
    "metadata struct<resultset: struct<offset: int, count: int, limit: int>>, "
    "results array<struct<date: string, datatype: string, station: string, value: double>>"
)


def decoded_pages(weather_pages: DataFrame) -> DataFrame:
    """Status-200 pages with parsed results and rs_count, rs_limit, rs_offset (defaults applied)."""
    body = F.from_json("body", PAGE_BODY_SCHEMA)
    rs = body.getField("metadata").getField("resultset")
    return weather_pages.where(F.col("status") == 200).select(
        "page_id",
        "location_id",
        "day",
        "page_offset",
        "fetched_at",
        body.getField("results").alias("results"),
        F.coalesce(rs.getField("count"), F.lit(0)).alias("rs_count"),
        F.coalesce(rs.getField("limit"), F.lit(0)).alias("rs_limit"),
        F.coalesce(rs.getField("offset"), F.lit(1)).alias("rs_offset"),
    )


def explode_readings(pages: DataFrame) -> DataFrame:
    """One row per reading of decoded pages, with its 1-based position in results."""
    exploded = pages.select("*", F.posexplode("results").alias("pos", "r")).drop("results")
    return exploded.select(
        *[c for c in exploded.columns if c not in ("pos", "r")],
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.date").try_cast("timestamp_ntz").alias("date"),
        F.col("r.datatype").alias("datatype"),
        F.col("r.station").alias("station"),
        F.col("r.value").alias("value"),
    )


def flatten_pages(weather_pages: DataFrame) -> DataFrame:
    """Every reading of every status-200 page, with the page's keys and result-set metadata."""
    return explode_readings(decoded_pages(weather_pages)).select(
        "page_id",
        "location_id",
        "day",
        "page_offset",
        "position",
        "date",
        "datatype",
        "station",
        "value",
        F.col("rs_count").cast("int").alias("rs_count"),
        F.col("rs_limit").cast("int").alias("rs_limit"),
        F.col("rs_offset").cast("int").alias("rs_offset"),
    )
