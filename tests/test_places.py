"""Place matching and the precipitation report on rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from pluvio.plans import queries as q
from pluvio.schemas import TABLE_SCHEMAS


def write(spark, folder, name, columns, rows):
    """Table ``name`` with ``rows`` of ``columns``; its other columns are null."""
    schema = TABLE_SCHEMAS[name]
    full = [tuple(dict(zip(columns.split(), row)).get(field.name) for field in schema) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def result(*components):
    """A geocoder's first result; each component is a short name and its types."""
    parts = [{"short_name": name} | ({"types": types.split()} if types is not None else {}) for name, types in components]
    return json.dumps([{"address_components": parts}, {"address_components": [{"short_name": "FR", "types": ["country"]}]}])


STATE = ("X", "administrative_area_level_1")


@pytest.fixture()
def tables(spark, scratch):
    cached = [
        ("France", result(("FR", "country political"))),
        ("france", result(("FR", "country"))),
        ("fr", result(("fr", "country"))),
        ("France, France", result(("FR", "country"), ("FR", "country"))),
        ("Atlantis", result(("AT", "country"))),
        ("Salem", result(("Salem", "locality"), STATE)),
        ("salem!", result(("Salem", None), STATE)),
        ("Salem 5", result(("Salem", "administrative_area_level_5"), STATE)),
        ("Region", result(("FR", "country administrative_area_level_1"))),
        ("Town", result(("", "locality"), STATE)),
        ("none", "[]"),
        ("later", None),
        ("odd", '{"a": 1}'),
    ]
    write(spark, scratch, "geocodes", "location data", cached)
    places = [("CNTRY", "FIPS:FR", "France"), ("CNTRY", "FIPS:FR", "France"), ("CITY", "CITY:US000001", "Salem, OR US"),
              ("CITY", "CITY:IN000001", "Salem, IN"), ("CITY", "CITY:XX000001", "Nameless")]
    lines = [(at, kind, json.dumps({"id": code, "name": name})) for at, (kind, code, name) in enumerate(places)]
    write(spark, scratch, "place_catalog", "line_no category record", lines)
    located = ["France", "france", "Salem", "Atlantis", " ", None, "later", "Atlantis", "unheard of"]
    write(spark, scratch, "accounts", "id login location", [(at, f"u{at}", place) for at, place in enumerate(located)])
    events = [(at, userid) for at, userid in enumerate(["0", "1", "1", "3", "3", "4", "6", "7", "07", None, "2"])]
    write(spark, scratch, "repo_events", "id userid", events)
    return scratch


def test_one_spelling_of_each_place(spark, tables):
    found = q.countries_in_profiles(spark, tables).drop("comp").collect()
    assert [tuple(r) for r in found] == [("FR", "France", "FR", "FIPS:FR")]
    found = q.cities_in_profiles(spark, tables).drop("comp").collect()
    assert sorted(map(tuple, found)) == [
        ("CITY:IN000001", "Salem", "Salem", "Salem"), ("CITY:US000001", "Salem", "Salem", "Salem"), ("CITY:XX000001", "Town", "", "")
    ]


def test_places_of_accounts(spark, tables):
    found = q.account_places(spark, tables).select("id", "country_nid", "city_nid", "location_id", "location_name").collect()
    assert sorted(map(tuple, found)) == [
        (0, "FIPS:FR", None, "FIPS:FR", "FR"),
        (2, None, "CITY:IN000001", "CITY:IN000001", "Salem"),
        (2, None, "CITY:US000001", "CITY:US000001", "Salem"),
    ]


def test_unmatched_locations_of_active_accounts(spark, tables):
    found = q.unmatched_locations(spark, tables).collect()
    assert sorted(map(tuple, found)) == [("Atlantis", 2, 3, True), ("france", 1, 2, True), ("later", 1, 1, False)]


def test_coverage_counts_every_string_once(spark, tables):
    (found,) = q.geocode_coverage(spark, tables).collect()
    # Countries: France, france, fr, Atlantis, Region; cities: Salem, salem!, Town.
    assert tuple(found) == (13, 10, 5, 3, 3, 3, 10 / 13, 6 / 10)


def test_report_puts_the_best_covered_names_first(spark, scratch):
    monday = dt.datetime(2020, 1, 6)
    stored = [("PRCP", 0, "2.00", "A", "c1", 5), ("TAVG", 0, "1.00", "A", "c1", 5), ("PRCP", 6, None, "A", "c2", 1), ("PRCP", 1, "9.00", "B", "c3", 2),
              ("PRCP", 2, "1.00", None, "c4", 3), ("TAVG", 2, "1.00", "C", "c5", 3), ("PRCP", 1, "0.50", "A", "c1", 4)]
    rows = [(at, kind, monday + dt.timedelta(day), value and Decimal(value), *rest) for at, (kind, day, value, *rest) in enumerate(stored)]
    write(spark, scratch, "location_weather", "id datatype day value location_name location_id count", rows)
    found = q.precipitation_report(spark, scratch).orderBy("position").collect()
    assert [(r.position, r.weekday, r.location_name, str(r.measurement), r.commit_count, r.location_count) for r in found] == [
        (1, 3, None, "1.00", 3, None), (2, 2, "A", "0.50", 4, 4), (3, 1, "A", "2.00", 5, 4), (4, 0, "A", "None", 1, 4), (5, 2, "B", "9.00", 2, 1)
    ]
