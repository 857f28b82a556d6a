"""The weather service's place catalogue, kept as downloaded JSON lines.

Each line is one JSON object with ``mindate``, ``maxdate``, ``name``, ``datacoverage``
and ``id``; the category (``CNTRY`` or ``CITY``) is a column beside it.  Country ids
look like ``FIPS:XX``, city ids like ``CITY:XX000001`` and city names like
``Town, XX`` or ``Town, ST XX``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.text import city_name_prefix, country_code
from pluvio.functions.time import parse_wallclock

CATALOG_RECORD_SCHEMA = "id string, name string, mindate string, maxdate string"

# Key order and date layout of the catalogue's own record format.
CATALOG_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'+00:00'",
    "ignoreNullFields": "false",
}


def read_catalog_lines(spark, path: str, category: str) -> DataFrame:
    """Downloaded JSON-lines files of one category as (line_no, category, record) rows.

    Each non-empty line is one record; line numbers follow file and line order and are
    unique, not contiguous.
    """
    lines = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    return lines.select(
        F.monotonically_increasing_id().alias("line_no"), F.lit(category).alias("category"), F.col("value").alias("record")
    )


def typed_catalog(place_catalog: DataFrame) -> DataFrame:
    """One typed row per catalogue line: line_no, kind, id, name, mindate, maxdate.

    Keys other than id, name, mindate and maxdate are dropped; dates keep their
    wall-clock part and drop any offset.  Repeated lines stay separate rows.
    """
    rec = F.from_json("record", CATALOG_RECORD_SCHEMA)
    return place_catalog.select(
        F.col("line_no"),
        F.col("category").alias("kind"),
        rec.getField("id").alias("id"),
        rec.getField("name").alias("name"),
        parse_wallclock(rec.getField("mindate")).alias("mindate"),
        parse_wallclock(rec.getField("maxdate")).alias("maxdate"),
    )


def catalog_countries(place_catalog: DataFrame) -> DataFrame:
    """Distinct country records: n_id and its two-letter code n_shortname."""
    typed = typed_catalog(place_catalog).where(F.col("kind") == "CNTRY")
    return typed.select(F.col("id").alias("n_id"), country_code(F.col("id")).alias("n_shortname")).distinct()


def catalog_cities(place_catalog: DataFrame) -> DataFrame:
    """Distinct city records: n_id and n_name, the name before its first ``', '``."""
    typed = typed_catalog(place_catalog).where(F.col("kind") == "CITY")
    return typed.select(F.col("id").alias("n_id"), city_name_prefix(F.col("name")).alias("n_name")).distinct()


def catalog_place_names(place_catalog: DataFrame) -> DataFrame:
    """One stored place name per catalogue id: the city name for a city, the code for a country."""
    typed = typed_catalog(place_catalog).where(F.col("kind").isin("CNTRY", "CITY"))
    name = F.when(F.col("kind") == "CITY", city_name_prefix(F.col("name"))).otherwise(country_code(F.col("id")))
    return typed.groupBy(F.col("id").alias("location_id")).agg(F.min(name).alias("location_name"))


def catalog_json_lines(typed: DataFrame) -> DataFrame:
    """(kind, line): each typed row as a compact JSON object in the catalogue's record format.

    Keys come in the order mindate, maxdate, name, id; dates are written as
    ``yyyy-MM-ddTHH:mm:ss.SSS+00:00``, nulls as JSON null, non-ASCII text as itself.
    """
    record = F.struct("mindate", "maxdate", "name", "id")
    return typed.select("kind", F.to_json(record, CATALOG_JSON_OPTIONS).alias("line"))


def catalog_keys(place_catalog: DataFrame) -> DataFrame:
    """(json_key, records): distinct top-level keys and how many lines carry each."""
    keys = F.array_distinct(F.json_object_keys("record"))
    return (
        place_catalog.select(F.explode(keys).alias("json_key"))
        .groupBy("json_key")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def catalog_wide(place_catalog: DataFrame, keys: list[str]) -> DataFrame:
    """line_no, category and one text column per top-level key in ``keys`` (null when absent).

    ``keys`` usually comes from :func:`catalog_keys`; the key names are few, so
    collecting them is cheap, and the projection itself runs on the executors.
    """
    values = F.json_tuple(F.col("record"), *keys)
    return place_catalog.select("line_no", "category", values).toDF("line_no", "category", *keys)
