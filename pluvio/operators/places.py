"""Matching geocoded profile locations to catalogue places.

A profile location is the free text an account gives as its place.  Its cached
geocoder result is reduced to the first candidate's address components; the
first component's short name is compared with catalogue country codes (for a
result that is a single country) or with catalogue city names (for a result with
a first-level administrative area and no fifth-level one).

The catalogue is small and bounded (one row per place), so it is broadcast after
a size check; geocodes and accounts are never broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.json import (
    component_has_type,
    first_components,
    first_components_json,
    first_short_name,
)
from pluvio.functions.text import prefer_non_empty
from pluvio.operators.sizing import checked_broadcast, fits
from pluvio.sources.catalog import catalog_cities, catalog_countries


def address_projection(geocodes: DataFrame) -> DataFrame:
    """profile_location, comp (components as structs), comp_json, n_components, shortname, first_types."""
    comp = first_components(F.col("data"))
    return geocodes.select(
        F.col("location").alias("profile_location"),
        comp.alias("comp"),
        first_components_json(F.col("data")).alias("comp_json"),
    ).select(
        "profile_location",
        "comp",
        "comp_json",
        F.when(F.col("comp").isNotNull(), F.size("comp")).alias("n_components"),
        first_short_name(F.col("comp")).alias("shortname"),
        F.get(F.col("comp"), 0).getField("types").alias("first_types"),
    )


def is_country_level(comp: F.Column) -> F.Column:
    """Exactly one component, and some component typed ``country``."""
    return (F.coalesce(F.size(comp) == 1, F.lit(False))) & component_has_type(comp, "country")


def is_city_level(comp: F.Column) -> F.Column:
    """Some component typed ``administrative_area_level_1`` and none typed ``..._level_5``."""
    return component_has_type(comp, "administrative_area_level_1") & ~component_has_type(
        comp, "administrative_area_level_5"
    )


def location_level(comp: F.Column) -> F.Column:
    """'country', 'city' or 'none' for a first-result component list."""
    return (
        F.when(is_country_level(comp), F.lit("country"))
        .when(is_city_level(comp), F.lit("city"))
        .otherwise(F.lit("none"))
    )


def country_matches(
    geocodes: DataFrame,
    place_catalog: DataFrame,
    catalog_small: bool | None = None,
    crosswalk: Mapping[str, str] | None = None,
) -> DataFrame:
    """Every (geocodes row, country record) pair: a single-country result whose code is the record's.

    ``catalog_small`` is the outcome of a size check of the catalogue already taken.  The
    geocoder and the catalogue use different country codes; ``crosswalk`` gives the
    catalogue's code for a geocoder's.  Codes that it lacks, all by default, count as they are.
    """
    addr = address_projection(geocodes).where(is_country_level(F.col("comp")))
    bound = place_catalog if catalog_small is None else catalog_small
    countries = checked_broadcast(catalog_countries(place_catalog), bound=bound)
    code = addr["shortname"]
    if crosswalk:
        codes = F.create_map(*(F.lit(code) for pair in crosswalk.items() for code in pair))
        code = F.coalesce(F.try_element_at(codes, code), code)
    return addr.join(countries, code == countries["n_shortname"]).select(
        "shortname", "profile_location", F.col("comp_json").alias("comp"), "n_shortname", "n_id"
    )


def city_matches(geocodes: DataFrame, place_catalog: DataFrame, catalog_small: bool | None = None) -> DataFrame:
    """Every (geocodes row, city record) pair: a city-level result whose short name is the city's name.

    The country is not compared, so namesake cities in several countries all match.
    """
    addr = address_projection(geocodes).where(is_city_level(F.col("comp")))
    bound = place_catalog if catalog_small is None else catalog_small
    cities = checked_broadcast(catalog_cities(place_catalog), bound=bound)
    return addr.join(cities, addr["shortname"] == cities["n_name"]).select(
        "n_id", "profile_location", F.col("comp_json").alias("comp"), "shortname", "n_name"
    )


def coverage(geocodes: DataFrame, place_catalog: DataFrame) -> DataFrame:
    """One row: cached strings, how many are geocoded, of each level and matched to the catalogue, and shares.

    Each string is read once and meets only the distinct codes and names of the catalogue.
    """
    comp = first_components(F.col("data"))
    strings = geocodes.select(
        F.coalesce(F.json_array_length("data") > 0, F.lit(False)).alias("geocoded"), comp.alias("comp")
    ).select(
        "geocoded",
        is_country_level(F.col("comp")).alias("is_country"),
        is_city_level(F.col("comp")).alias("is_city"),
        first_short_name(F.col("comp")).alias("short_name"),
    )
    codes = catalog_countries(place_catalog).select(F.col("n_shortname").alias("code")).distinct()
    names = catalog_cities(place_catalog).select(F.col("n_name").alias("name")).distinct()
    found = strings.join(codes, F.col("is_country") & (F.col("short_name") == F.col("code")), "left").join(
        names, F.col("is_city") & (F.col("short_name") == F.col("name")), "left"
    )
    counts = found.agg(
        F.count(F.lit(1)).alias("strings"),
        F.count_if("geocoded").alias("geocoded"),
        F.count_if("is_country").alias("country_level"),
        F.count_if(F.col("is_city") & ~F.col("is_country")).alias("city_level"),
        F.count("code").alias("matched_country"),
        F.count("name").alias("matched_city"),
        F.count(F.coalesce("code", "name")).alias("matched"),
    )
    return counts.withColumns(
        {
            "geocoded_share": F.try_divide("geocoded", "strings"),
            "matched_share": F.try_divide("matched", "geocoded"),
        }
    ).drop("matched")


def countries_in_profiles(
    geocodes: DataFrame,
    place_catalog: DataFrame,
    catalog_small: bool | None = None,
    crosswalk: Mapping[str, str] | None = None,
) -> DataFrame:
    """One profile spelling per country code: the smallest location in binary order, then n_id.

    Planned as a partial and final aggregate (``min`` over a struct whose leading
    fields are the tie-break), not as a sorted window.
    """
    best = F.min(F.struct("profile_location", "n_id", "comp", "n_shortname")).alias("best")
    return (
        country_matches(geocodes, place_catalog, catalog_small, crosswalk)
        .groupBy("shortname")
        .agg(best)
        .select(
            "shortname",
            "best.profile_location",
            "best.comp",
            "best.n_shortname",
            "best.n_id",
        )
    )


def cities_in_profiles(geocodes: DataFrame, place_catalog: DataFrame, catalog_small: bool | None = None) -> DataFrame:
    """One profile spelling per catalogue city id: the smallest location in binary order."""
    best = F.min(F.struct("profile_location", "n_name", "comp", "shortname")).alias("best")
    return (
        city_matches(geocodes, place_catalog, catalog_small)
        .groupBy("n_id")
        .agg(best)
        .select("n_id", "best.profile_location", "best.comp", "best.shortname", "best.n_name")
    )


def place_links(countries: DataFrame, cities: DataFrame) -> DataFrame:
    """Per profile location, every combination of its matched country row and city rows.

    Columns profile_location, country, country_nid, city, city_nid; a side without a
    match is null.  A location with k matched cities and a country gives k rows.
    """
    co = countries.select(
        "profile_location", F.col("shortname").alias("country"), F.col("n_id").alias("country_nid")
    )
    ci = cities.select("profile_location", F.col("n_name").alias("city"), F.col("n_id").alias("city_nid"))
    return co.join(ci, "profile_location", "full").select(
        "profile_location", "country", "country_nid", "city", "city_nid"
    )


def links_bound(catalog_small: bool, spellings: str = "one") -> bool | None:
    """The size-check outcome that holds for :func:`profile_place_links`, or None when unknown.

    With one spelling per place there is at most one row per catalogue country and one
    per catalogue city, so a small catalogue means small links; with every spelling
    there is no such bound and the links must be counted themselves.
    """
    return catalog_small if spellings == "one" else None


def profile_place_links(
    geocodes: DataFrame,
    place_catalog: DataFrame,
    spellings: str = "one",
    catalog_small: bool | None = None,
    crosswalk: Mapping[str, str] | None = None,
) -> DataFrame:
    """:func:`place_links` over one spelling per place (``'one'``) or every spelling (``'all'``)."""
    if catalog_small is None:
        catalog_small = fits(place_catalog)
    if spellings == "one":
        return place_links(
            countries_in_profiles(geocodes, place_catalog, catalog_small, crosswalk),
            cities_in_profiles(geocodes, place_catalog, catalog_small),
        )
    if spellings == "all":
        return place_links(
            country_matches(geocodes, place_catalog, catalog_small, crosswalk),
            city_matches(geocodes, place_catalog, catalog_small),
        )
    raise ValueError(f"spellings must be 'one' or 'all', not {spellings!r}")


def resolve_place(links: DataFrame) -> DataFrame:
    """Adds location_id (city id if non-empty, else country id) and location_name (likewise)."""
    return links.withColumn("location_id", prefer_non_empty(F.col("city_nid"), F.col("country_nid"))).withColumn(
        "location_name", prefer_non_empty(F.col("city"), F.col("country"))
    )
