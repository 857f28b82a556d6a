"""Geocoder answers merged into the cache, and the catalogue place that fits a result best.

The first result of an answer counts.  Of its address components, the first one listing a
type speaks for that type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.json import first_components, is_json
from pluvio.functions.text import country_code
from pluvio.schemas import GEOCODES
from pluvio.sources.catalog import typed_catalog


def component(components: Column, type_name: str) -> Column:
    """The first address component that lists ``type_name``; null when none does."""
    listed = lambda c: F.coalesce(F.array_contains(c["types"], F.lit(type_name)), F.lit(False))
    return F.get(F.filter(components, listed), 0)


def answered(geocoder_answers: DataFrame) -> DataFrame:
    """The latest usable answer for every location asked, in the cache's columns.

    Usable is a status of 200 with one whole JSON object as body; one without results gives ``[]``.
    """
    usable = (F.col("status") == 200) & F.col("body").rlike(r"^\s*\{") & is_json(F.col("body"))
    latest = F.max(F.struct("fetched_at", "answer_id", "body")).alias("answer")
    parts = first_components(F.col("data"))
    return (
        geocoder_answers.where(usable)
        .groupBy("location")
        .agg(latest)
        .select(
            "location",
            F.col("answer.fetched_at").alias("fetched"),
            F.coalesce(F.get_json_object("answer.body", "$.results"), F.lit("[]")).alias("data"),
        )
        .select(
            "*",
            component(parts, "locality")["long_name"].alias("city"),
            component(parts, "administrative_area_level_1")["short_name"].alias("state"),
            component(parts, "country")["long_name"].alias("country"),
        )
    )


def merged(cached: DataFrame, results: DataFrame) -> DataFrame:
    """The cache with ``results`` (one for a location) added; a cached result that has data is kept."""
    done = cached.where(F.col("data").isNotNull()).select("location")
    fresh = results.select(*GEOCODES.names).join(done, "location", "left_anti")
    return cached.join(fresh.select("location"), "location", "left_anti").unionByName(fresh)


def best_places(geocodes: DataFrame, place_catalog: DataFrame) -> DataFrame:
    """location, geocoder_code, catalog_code and location_id of every cached location in a catalogue country.

    The country is found by name, since the two services' country codes clash.  A city of that
    country with the locality's name is the better place; among namesakes, one in the
    result's state comes first, then the smallest id.
    """
    parts = first_components(F.col("data"))
    named = geocodes.select(
        "location",
        component(parts, "country").alias("country"),
        component(parts, "locality")["long_name"].alias("city_name"),
        component(parts, "administrative_area_level_1")["short_name"].alias("state"),
    ).select("location", "city_name", "state", F.col("country.long_name").alias("name"), F.col("country.short_name").alias("geocoder_code"))
    catalogue = typed_catalog(place_catalog).where("id IS NOT NULL")
    countries = catalogue.where("kind = 'CNTRY'").groupBy("name").agg(F.min("id").alias("country_id"))
    cities = (
        catalogue.where("kind = 'CITY'")
        .select(
            F.substring_index("name", ", ", 1).alias("city_name"),
            country_code(F.col("id")).alias("catalog_code"),
            F.when(F.instr("name", ", ") > 0, F.expr("substring(name, instr(name, ', ') + 2)")).alias("region"),
            "id",
        )
        .distinct()
    )
    in_country = named.join(countries, "name").withColumn("catalog_code", country_code(F.col("country_id")))
    elsewhere = ~F.coalesce(F.startswith("region", F.concat("state", F.lit(" "))), F.lit(False))
    city = F.min(F.when(F.col("id").isNotNull(), F.struct(elsewhere.alias("elsewhere"), "id")))["id"]
    return (
        in_country.join(cities, ["city_name", "catalog_code"], "left")
        .groupBy("location", "geocoder_code", "catalog_code", "country_id")
        .agg(city.alias("city_id"))
        .select("location", "geocoder_code", "catalog_code", F.coalesce("city_id", "country_id").alias("location_id"))
    )


def location_points(geocodes: DataFrame) -> DataFrame:
    """location, lat and lng (degrees) of every cached location whose first result has a valid point."""
    point = F.from_json(F.get_json_object("data", "$[0].geometry.location"), "lat double, lng double")
    valid = F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)
    return geocodes.select("location", point.alias("point")).select("location", "point.*").where(valid)


def city_points(points: DataFrame, best_places: DataFrame) -> DataFrame:
    """location_id, lat and lng of every city: the point of the smallest location whose best place it is."""
    placed = best_places.where(F.startswith("location_id", F.lit("CITY:"))).select("location", "location_id").join(points, "location")
    first = F.min(F.struct("location", "lat", "lng")).alias("first")
    return placed.groupBy("location_id").agg(first).select("location_id", "first.lat", "first.lng")
