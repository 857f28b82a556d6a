"""Weather beside activity: picking readings, planning requests and keyed appends.

Recorded pages are grouped by request (place and day).  Everything per request is
computed after one shuffle on (location_id, day): picking the latest page per
offset, ranking readings across pages and taking the first reading per measure
all run on that partitioning, so no further exchange is planned.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.numeric import measurement_decimal
from pluvio.functions.text import prefer_non_empty
from pluvio.operators.ordering import next_ids
from pluvio.sources.pages import decoded_pages, explode_readings

MEASURES = ("PRCP", "TAVG")
WEATHER_COLUMNS = ["id", "datatype", "day", "value", "location_name", "location_id", "count"]
REQUEST = ("location_id", "day")


def latest_pages(weather_pages: DataFrame) -> DataFrame:
    """Per request and page offset, the latest status-200 page (by fetched_at, then page_id)."""
    pages = decoded_pages(weather_pages)
    w = Window.partitionBy(*REQUEST).orderBy(F.col("page_offset"), F.desc("fetched_at"), F.desc("page_id"))
    prev = F.lag("page_offset").over(w)
    return pages.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("page_offset"))
    ).drop("_prev")


def ranked_readings(weather_pages: DataFrame) -> DataFrame:
    """Readings of the latest pages, ranked per request by (page_offset, position) from 1."""
    readings = explode_readings(latest_pages(weather_pages))
    w = Window.partitionBy(*REQUEST).orderBy("page_offset", "position")
    return readings.withColumn("rank", F.row_number().over(w).cast("int"))


def first_measurements(weather_pages: DataFrame, max_readings: int | None = 25) -> DataFrame:
    """Per request and datatype, the first counted reading: station, value and rank.

    Only readings with rank <= ``max_readings`` count (all when ``None``).  Stations are
    not averaged.
    """
    ranked = ranked_readings(weather_pages)
    if max_readings is not None:
        ranked = ranked.where(F.col("rank") <= max_readings)
    first = F.min(F.struct("rank", "station", "value")).alias("f")
    return ranked.groupBy(*REQUEST, "datatype").agg(first).select(
        *REQUEST, "datatype", "f.station", "f.value", "f.rank"
    )


def effect_on_activity(observations: DataFrame) -> DataFrame:
    """``effect`` of PRCP and of TAVG on ln(events), with a constant for every place and every weekday.

    ``observations`` has location_id, weekday (0 to 6), events, prcp and tavg.  Differences
    from the place's own means leave the place constants out, so least squares needs only the
    products of nine columns, summed by Spark.  An effect that the observations leave open is null.
    """
    columns = [f"on_{day}" for day in range(7)] + ["PRCP", "TAVG", "activity"]
    values = [(F.col("weekday") == day).cast("double") for day in range(7)]
    values += [F.col("prcp").cast("double"), F.col("tavg").cast("double"), F.ln("events")]
    place = Window.partitionBy("location_id")
    apart = observations.select("location_id", *(v.alias(c) for v, c in zip(values, columns))).select(
        "location_id", *((F.col(c) - F.avg(c).over(place)).alias(c) for c in columns)
    )
    pairs = [(a, b) for a in range(10) for b in range(a, 10)]
    sums = apart.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("location_id").alias("places"),
        *(F.coalesce(F.sum(F.col(columns[a]) * F.col(columns[b])), F.lit(0.0)).alias(f"s{a}_{b}") for a, b in pairs),
    ).first()
    products = np.zeros((10, 10))
    for a, b in pairs:
        products[a, b] = products[b, a] = sums[f"s{a}_{b}"]
    scale = np.sqrt(np.diag(products)[:9])
    scale[scale < 1e-9] = np.inf  # a column that never varies within a place
    strengths, axes = np.linalg.eigh(products[:9, :9] / np.outer(scale, scale))
    solid = strengths > 1e-10
    solved = axes[:, solid] @ ((axes[:, solid].T @ (products[:9, 9] / scale)) / strengths[solid]) / scale
    is_open = (np.abs(axes[:, ~solid]) > 1e-6).any(axis=1)
    rows = [
        (columns[at], None if is_open[at] else float(solved[at]), sums["observations"], sums["places"]) for at in (7, 8)
    ]
    return observations.sparkSession.createDataFrame(rows, "datatype string, effect double, observations long, places long")


def preview_readings(weather_pages: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ranked readings of every request."""
    return ranked_readings(weather_pages).where(F.col("rank") <= n).select(
        *REQUEST, "rank", "datatype", "station", "value"
    )


def first_page_values(weather_pages: DataFrame) -> DataFrame:
    """Per request and datatype, the first reading on the latest status-200 first page.

    Later pages are ignored, so a measure beyond the first page counts as missing.
    """
    first = latest_pages(weather_pages).where(F.col("page_offset") == 1)
    readings = explode_readings(first)
    pick = F.min(F.struct("position", "value")).alias("f")
    return readings.groupBy(*REQUEST, "datatype").agg(pick).select(*REQUEST, "datatype", F.col("f.value").alias("value"))


def later_offsets() -> Column:
    """Offsets of the pages that follow a decoded first page by its count: none without readings or a limit."""
    return F.when(
        (F.size("results") > 0) & (F.col("rs_limit") > 0) & (F.col("rs_count") > F.col("rs_limit")),
        F.sequence(F.col("rs_limit") + 1, F.col("rs_count"), F.col("rs_limit")),
    ).otherwise(F.array().cast("array<int>"))


def pages_to_fetch(weather_pages: DataFrame) -> DataFrame:
    """Pages still to request per (location_id, day): a missing first page, or later pages its count implies."""
    requests = weather_pages.select(*REQUEST).distinct()
    firsts = latest_pages(weather_pages).where(F.col("page_offset") == 1)
    planned = firsts.select(*REQUEST, later_offsets().alias("offsets"))
    needed = requests.join(planned, list(REQUEST), "left").select(
        *REQUEST,
        F.explode(
            F.when(F.col("offsets").isNull(), F.array(F.lit(1))).otherwise(F.col("offsets"))
        ).alias("page_offset"),
    )
    have = decoded_pages(weather_pages).select(*REQUEST, "page_offset").distinct()
    return needed.join(have, [*REQUEST, "page_offset"], "left_anti").select(
        *REQUEST, F.col("page_offset").cast("int").alias("page_offset")
    )


def stored_place_days(location_weather: DataFrame) -> DataFrame:
    """Distinct (date, location_id) with any stored row."""
    return location_weather.select(F.to_date("day").alias("stored_date"), F.col("location_id").alias("stored_id")).distinct()


def pending_days(daily: DataFrame, location_weather: DataFrame) -> DataFrame:
    """Daily place rows whose date has no stored row for their city id nor their country id.

    Two anti-joins on (date, id) equality rather than one join with ``OR``, which would
    plan a nested loop.  Adds location_id and location_name (city preferred when non-empty).
    """
    stored = stored_place_days(location_weather)
    by_city = daily.join(
        stored, (daily["day"] == stored["stored_date"]) & (daily["city_nid"] == stored["stored_id"]), "left_anti"
    )
    by_country = by_city.join(
        stored, (by_city["day"] == stored["stored_date"]) & (by_city["country_nid"] == stored["stored_id"]), "left_anti"
    )
    return by_country.withColumn("location_id", prefer_non_empty(F.col("city_nid"), F.col("country_nid"))).withColumn(
        "location_name", prefer_non_empty(F.col("city"), F.col("country"))
    )


def densify(pending: DataFrame, firsts: DataFrame) -> DataFrame:
    """Exactly one PRCP and one TAVG row per pending row; a missing reading has station '' and null value."""
    both = pending.withColumn("datatype", F.explode(F.array(*[F.lit(m) for m in MEASURES])))
    j = both.join(firsts.select(*REQUEST, "datatype", "station", F.col("value").alias("r_value"), F.lit(True).alias("_found")), [*REQUEST, "datatype"], "left")
    return j.select(
        "day",
        "profile_location",
        "location_id",
        "location_name",
        "datatype",
        F.when(F.col("_found"), F.col("station")).otherwise(F.lit("")).alias("station"),
        F.col("r_value").alias("value"),
        "count",
    )


def absent_rows(location_weather: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The new rows, in the stored columns, whose key (day, location_id, datatype) is not stored yet.

    Competing new rows for one key are reduced to one (the largest count).  Ids continue
    after the stored maximum, contiguous.
    """
    key = ["day", "location_id", "datatype"]
    one_per_key = new_rows.groupBy(*key).agg(
        F.max(F.struct("count", "value", "location_name")).alias("w")
    ).select(*key, "w.value", "w.location_name", "w.count")
    fresh = one_per_key.join(location_weather.select(*key), key, "left_anti")
    with_ids = next_ids(fresh, location_weather, key)
    return with_ids.select(*[F.col(c).cast(location_weather.schema[c].dataType) for c in WEATHER_COLUMNS])


def append_absent(location_weather: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored weather, never changed, plus :func:`absent_rows`."""
    return location_weather.select(*WEATHER_COLUMNS).unionByName(absent_rows(location_weather, new_rows))


def weather_rows(pending: DataFrame, values: DataFrame) -> DataFrame:
    """Candidate stored rows (day, datatype, value, location_name, location_id, count) for pending place-days."""
    both = pending.withColumn("datatype", F.explode(F.array(*[F.lit(m) for m in MEASURES])))
    j = both.join(values, [*REQUEST, "datatype"], "left")
    return j.select(
        F.col("day").cast("timestamp_ntz").alias("day"),
        "datatype",
        measurement_decimal(F.col("value")).alias("value"),
        "location_name",
        "location_id",
        F.col("count").cast("bigint").alias("count"),
    )


def station_coverage(weather_pages: DataFrame) -> DataFrame:
    """Per request, how much the latest first page holds: readings, distinct stations and measures.

    Shows how representative "the first reading of a measure" is for a place and day:
    a first page from many stations and measures picks one of many candidates.
    """
    firsts = explode_readings(latest_pages(weather_pages).where(F.col("page_offset") == 1))
    return firsts.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct("datatype").alias("measures"),
        F.max(F.col("rs_count")).alias("listed"),
    )


def recounted(location_weather: DataFrame, totals: DataFrame, logged_days: DataFrame) -> DataFrame:
    """Stored weather with ``count`` taken from ``totals`` (day, location_id, events), 0 where they have none.

    On days missing from ``logged_days`` (day) the log is empty, and counts stay.
    """
    stored = location_weather.withColumn("_day", F.to_date("day"))
    events = totals.select(F.col("day").alias("_day"), "location_id", "events")
    logged = logged_days.select(F.col("day").alias("_day"), F.lit(True).alias("_logged")).distinct()
    counted = F.when(F.col("_logged"), F.coalesce("events", F.lit(0))).otherwise(F.col("count")).cast("bigint")
    return (
        stored.join(events, ["_day", "location_id"], "left")
        .join(logged, "_day", "left")
        .withColumn("count", counted)
        .select(*location_weather.columns)
    )
