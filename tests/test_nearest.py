"""The nearest place to a point equals a comparison with every place, also at the poles and the date line."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from pluvio.operators import nearest
from pluvio.plans import queries
from pluvio.schemas import TABLE_SCHEMAS


def _km(a, b):
    """Distance by the angle between two unit vectors, accurate for near points too."""
    at = [(math.cos(math.radians(y)) * math.cos(math.radians(x)), math.cos(math.radians(y)) * math.sin(math.radians(x)), math.sin(math.radians(y))) for y, x in (a, b)]
    return 2 * 6371 * math.asin(min(1.0, math.dist(*at) / 2))


@pytest.mark.parametrize("max_km", [None, 300.0])
def test_nearest_equals_brute_force(spark, max_km):
    rng = random.Random(5)
    anywhere = lambda: (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
    odd = [(90.0, 0.0), (-90.0, 77.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (89.9, -120.0)]
    points = [(n, n % 3, *at) for n, at in enumerate(odd + [anywhere() for _ in range(150)])]
    clustered = [(47 + rng.random(), 8 + rng.random()) for _ in range(60)]
    places = [(rng.randrange(2), n, *at) for n, at in enumerate(odd + clustered + [anywhere() for _ in range(40)])]
    found = nearest.with_nearest(
        spark.createDataFrame(points, "point int, day int, lat double, lng double"),
        spark.createDataFrame(places, "day int, place int, lat double, lng double"),
        ["day"],
        max_km,
    ).collect()
    assert len(found) == len(points)
    for row in found:
        near = min(((_km((row["lat"], row["lng"]), at), place) for day, place, *at in places if day == row["day"]), default=None)
        if near is None or (max_km and near[0] > max_km):
            assert row["place"] is None and row["distance_km"] is None
        else:
            assert row["distance_km"] == pytest.approx(near[0], abs=1e-3)
            assert _km((row["lat"], row["lng"]), places[row["place"]][2:]) == pytest.approx(near[0], abs=1e-3)


def test_equally_near_places_go_by_id(spark):
    point = spark.createDataFrame([(1, 10.0, 10.0)], "day int, lat double, lng double")
    places = spark.createDataFrame([(1, "b", 1, 11.0, 10.0), (1, "a", 9, 11.0, 10.0)], "day int, id string, value int, lat double, lng double")
    assert [(r["id"], r["value"]) for r in nearest.with_nearest(point, places, ["day"]).collect()] == [("a", 9)]


def _write(spark, folder, name, rows):
    schema = TABLE_SCHEMAS[name]
    spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{folder}/{name}.parquet")


def test_activity_beside_the_nearest_weather(spark, scratch, small):
    """Made-up villages near Bern, one of them without a valid point."""
    day = dt.datetime(2020, 1, 6)

    def place(lat, city=None):
        parts = [{"long_name": "Switzerland", "short_name": "CH", "types": ["country"]}]
        parts += [{"long_name": city, "short_name": city, "types": ["locality"]}] if city else []
        return json.dumps([{"address_components": parts, "geometry": {"location": {"lat": lat, "lng": 7}}}])

    _write(spark, scratch, "geocodes", [
        {"location": "Bern", "data": place(47, "Bern")}, {"location": "Village", "data": place(46)},
        {"location": "Text", "data": place("46")}, {"location": "Beyond", "data": place(91)}, {"location": "None", "data": "[]"},
    ])
    people = enumerate(["Bern", "Village", "Text", "Beyond", "None", None], 1)
    _write(spark, scratch, "accounts", [{"id": n, "login": str(n), "location": place} for n, place in people])
    _write(spark, scratch, "repo_events", [{"id": n, "userid": str(n % 6 + 1), "createdat": day} for n in range(12)])
    _write(spark, scratch, "place_catalog", [
        {"line_no": 1, "category": "CNTRY", "record": '{"id": "FIPS:SZ", "name": "Switzerland"}'},
        {"line_no": 2, "category": "CITY", "record": '{"id": "CITY:SZ000001", "name": "Bern, SZ"}'},
    ])
    pages = spark.read.parquet(f"{small}/weather_pages.parquet").schema
    body = {"metadata": {"resultset": {"offset": 1, "count": 1, "limit": 25}},
            "results": [{"date": "2020-01-06T00:00:00", "datatype": "PRCP", "station": "S", "attributes": "", "value": 2.5}]}
    page = {"page_id": 1, "location_id": "CITY:SZ000001", "day": day.date(), "page_offset": 1, "fetched_at": day, "status": 200, "body": json.dumps(body)}
    spark.createDataFrame([tuple(page.get(c) for c in pages.names)], pages).write.parquet(f"{scratch}/weather_pages.parquet")
    found = {(r["location"], r["datatype"]): tuple(r)[3:] for r in queries.nearest_weather_activity(spark, scratch).collect()}
    degree = math.pi * 6371 / 180
    assert found == {
        ("Bern", "PRCP"): (2, "CITY:SZ000001", 2.5, 0.0), ("Bern", "TAVG"): (2, None, None, None),
        ("Village", "PRCP"): (2, "CITY:SZ000001", 2.5, pytest.approx(degree)), ("Village", "TAVG"): (2, None, None, None),
    }
    near = queries.nearest_weather_activity(spark, scratch, max_km=100).where("location_id IS NOT NULL").collect()
    assert [r["location"] for r in near] == ["Bern"]
