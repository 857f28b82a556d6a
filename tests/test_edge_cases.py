"""Edge cases of the scalar rules and operators on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pluvio.functions import city_name_prefix, exact_id_key, measurement_decimal, weekday_sunday0
from pluvio.operators import activity, places, weather
from pluvio.operators.ordering import with_positions


def test_city_name_prefix(spark):
    df = spark.createDataFrame([("Bern, SZ",), ("Bern",), ("A, B, C",), (None,)], "name string")
    got = [r[0] for r in df.select(city_name_prefix(F.col("name"))).collect()]
    assert got == ["Bern", "", "A", None]


def test_ids_compare_as_exact_text(spark):
    df = spark.createDataFrame([("1",), ("01",), (" 1",), ("abc",), (None,), ("+1",)], "u string")
    assert [r[0] for r in df.select(exact_id_key(F.col("u"))).collect()] == [1, None, None, None, None, None]


def test_measurement_rounds_half_up_and_overflow_fails(spark):
    df = spark.createDataFrame([(2.675,), (-0.125,), (None,)], "v double")
    got = [r[0] for r in df.select(measurement_decimal(F.col("v"))).collect()]
    assert got == [Decimal("2.68"), Decimal("-0.13"), None]
    with pytest.raises(Exception):
        spark.createDataFrame([(123456.0,)], "v double").select(measurement_decimal(F.col("v"))).collect()


def test_weekday_sunday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 5),), (dt.date(2020, 1, 11),)], "d date")
    assert [r[0] for r in df.select(weekday_sunday0(F.col("d"))).collect()] == [0, 6]


def test_half_open_days(spark):
    rows = [(1, dt.datetime(2020, 1, 1, 23, 59, 59, 500000)), (2, dt.datetime(2020, 1, 2))]
    ev = spark.createDataFrame(rows, "id long, createdat timestamp_ntz")
    got = activity.with_day(activity.events_in_range(ev, "2020-01-01", "2020-01-01")).collect()
    assert [(r["id"], r["day"]) for r in got] == [(1, dt.date(2020, 1, 1))]


def _geocode(*components):
    """A made-up geocoder result with the given (short_name, types) components."""
    comps = [{"long_name": n, "short_name": n, **({"types": t} if t is not None else {})} for n, t in components]
    return json.dumps([{"address_components": comps}])


def test_place_levels_and_namesakes(spark):
    geocodes = spark.createDataFrame(
        [
            ("Bern CH", _geocode(("CH", ["country"]))),
            ("bern", _geocode(("Bern", ["locality"]), ("BE", ["administrative_area_level_1"]))),
            ("Bern!", _geocode(("Bern", ["locality"]), ("BE", ["administrative_area_level_1"]))),
            ("deep", _geocode(("Bern", None), ("X", ["administrative_area_level_1"]), ("Y", ["administrative_area_level_5"]))),
            ("none", "[]"),
            ("null", None),
        ],
        "location string, data string",
    )
    catalog = spark.createDataFrame(
        [
            (1, "CNTRY", '{"id": "FIPS:CH", "name": "China"}'),
            (2, "CNTRY", '{"id": "FIPS:SZ", "name": "Switzerland"}'),
            (3, "CITY", '{"id": "CITY:SZ000001", "name": "Bern, SZ"}'),
            (4, "CITY", '{"id": "CITY:US000009", "name": "Bern, NC US"}'),
            (5, "CITY", '{"id": "CITY:SZ000001", "name": "Bern, SZ"}'),
        ],
        "line_no long, category string, record string",
    )
    co = {r["shortname"]: r["n_id"] for r in places.countries_in_profiles(geocodes, catalog).collect()}
    assert co == {"CH": "FIPS:CH"}
    ci = {r["n_id"]: r["profile_location"] for r in places.cities_in_profiles(geocodes, catalog).collect()}
    assert ci == {"CITY:SZ000001": "Bern!", "CITY:US000009": "Bern!"}
    all_ci = places.city_matches(geocodes, catalog).count()
    assert all_ci == 4


def test_pending_days_blocked_by_country(spark):
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 6), 3, "p", "SZ", "FIPS:SZ", "Bern", "CITY:SZ000001")],
        "day date, count long, profile_location string, country string, country_nid string, city string, city_nid string",
    )
    stored = spark.createDataFrame(
        [(1, "PRCP", dt.datetime(2020, 1, 6), Decimal("1.00"), "SZ", "FIPS:SZ", 5)],
        "id long, datatype string, day timestamp_ntz, value decimal(7,2), location_name string, location_id string, count long",
    )
    assert weather.pending_days(daily, stored).count() == 0


def test_first_measurement_beyond_first_page(spark):
    readings = [{"date": "2020-01-06T00:00:00", "datatype": "PRCP", "station": f"S{i}", "value": 1.0} for i in range(25)]
    later = [{"date": "2020-01-06T00:00:00", "datatype": "TAVG", "station": "T", "value": 4.5}]

    def meta(offset):
        return {"resultset": {"offset": offset, "count": 26, "limit": 25}}

    pages = spark.createDataFrame(
        [
            (1, "FIPS:SZ", dt.date(2020, 1, 6), 1, dt.datetime(2020, 4, 1), 200, json.dumps({"metadata": meta(1), "results": readings})),
            (2, "FIPS:SZ", dt.date(2020, 1, 6), 26, dt.datetime(2020, 4, 1), 200, json.dumps({"metadata": meta(26), "results": later})),
            (3, "FIPS:SZ", dt.date(2020, 1, 7), 1, dt.datetime(2020, 4, 1), 200, "{}"),
        ],
        "page_id long, location_id string, day date, page_offset int, fetched_at timestamp_ntz, status int, body string",
    )
    capped = {r["datatype"] for r in weather.first_measurements(pages, 25).collect()}
    assert capped == {"PRCP"}
    full = {r["datatype"]: r["rank"] for r in weather.first_measurements(pages, None).collect()}
    assert full == {"PRCP": 1, "TAVG": 26}
    assert weather.pages_to_fetch(pages).count() == 0


def test_positions_match_sorted_order(spark):
    rows = [(i % 7, (i * 37) % 11) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    got = with_positions(df, [F.desc("a"), F.asc("b")]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 501))
    assert [(r["a"], r["b"]) for r in got] == sorted(rows, key=lambda t: (-t[0], t[1]))


def test_conform_schema_adds_later_columns_and_defaults(spark):
    from pluvio.operators.conform import conform_schema
    from pluvio.schemas import REPOSITORIES, REPOSITORY_DEFAULTS

    old = spark.createDataFrame([(1, "a/b", None), (2, "c/d", 5)], "id long, name string, stars int")
    got = conform_schema(old, REPOSITORIES, REPOSITORY_DEFAULTS).collect()
    assert [f.name for f in REPOSITORIES.fields] == list(got[0].asDict())
    assert [(r["id"], r["stars"], r["size"], r["deleted"], r["topics"]) for r in got] == [
        (1, 0, 0, False, None),
        (2, 5, 0, False, None),
    ]


def test_day_spine(spark):
    from pluvio.functions.time import day_spine

    df = spark.createDataFrame(
        [(dt.date(2020, 1, 30), dt.date(2020, 2, 1)), (dt.date(2020, 2, 2), dt.date(2020, 2, 1))], "a date, b date"
    )
    got = [r[0] for r in df.select(day_spine(F.col("a"), F.col("b"))).collect()]
    assert got == [[dt.date(2020, 1, 30), dt.date(2020, 1, 31), dt.date(2020, 2, 1)], []]


def test_catalog_wide_projection(spark):
    from pluvio.sources.catalog import catalog_keys, catalog_wide

    cat = spark.createDataFrame(
        [(1, "CITY", '{"id": "CITY:A1", "name": "A, B", "extra": {"x": 1}}'), (2, "CITY", '{"id": "CITY:A2"}')],
        "line_no long, category string, record string",
    )
    keys = sorted(r["json_key"] for r in catalog_keys(cat).collect())
    rows = {r["line_no"]: r.asDict() for r in catalog_wide(cat, keys).collect()}
    assert keys == ["extra", "id", "name"]
    assert rows[1]["extra"] == '{"x":1}' and rows[2]["name"] is None


def test_partitioned_log_prunes_days(spark, scratch):
    log = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, 5)), (2, dt.datetime(2020, 1, 2, 5)), (3, dt.datetime(2020, 1, 3, 5))],
        "id long, createdat timestamp_ntz",
    ).withColumn("day", F.to_date("createdat"))
    log.write.partitionBy("day").parquet(f"{scratch}/log")
    stored = spark.read.parquet(f"{scratch}/log")
    picked = activity.events_in_range(stored, "2020-01-02", "2020-01-02")
    assert [r["id"] for r in picked.collect()] == [2]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 2020-01-02", plan)


def test_catalog_lines_read_back(spark, scratch):
    from pluvio.sources.catalog import read_catalog_lines, typed_catalog

    path = f"{scratch}/countries.jsonl"
    with open(path, "w", encoding="utf-8") as out:
        # Made-up catalogue lines, one with a Unicode name and one blank line.
        out.write('{"mindate":"1763-01-01T00:00:00.000+02:00","maxdate":null,"name":"Zürich","id":"FIPS:SZ"}\n\n')
        out.write('{"mindate":"1950-01-01T00:00:00.000+00:00","maxdate":"2020-05-01T00:00:00.000+00:00","name":"X","id":"FIPS:XX"}\n')
    typed = {r["id"]: r for r in typed_catalog(read_catalog_lines(spark, path, "CNTRY")).collect()}
    assert set(typed) == {"FIPS:SZ", "FIPS:XX"}
    assert typed["FIPS:SZ"]["name"] == "Zürich" and typed["FIPS:SZ"]["mindate"] == dt.datetime(1763, 1, 1)
    assert typed["FIPS:SZ"]["maxdate"] is None and typed["FIPS:SZ"]["kind"] == "CNTRY"


def test_row_comparison_is_a_multiset_comparison(spark):
    from pluvio.sources.snapshot import compare_rows

    schema = "id long, tags array<string>, at timestamp_ntz"
    t = dt.datetime(2020, 1, 1, 0, 0, 0, 1)
    a = spark.createDataFrame([(1, ["x", "y"], t), (1, ["x", "y"], t), (2, None, None)], schema)
    same = spark.createDataFrame([(2, None, None), (1, ["x", "y"], t), (1, ["x", "y"], t)], schema)
    fewer_copies = spark.createDataFrame([(1, ["x", "y"], t), (2, None, None), (2, None, None)], schema)
    list_order = spark.createDataFrame([(1, ["y", "x"], t), (1, ["x", "y"], t), (2, None, None)], schema)
    micros = spark.createDataFrame([(1, ["x", "y"], t), (1, ["x", "y"], t.replace(microsecond=2)), (2, None, None)], schema)
    assert compare_rows(a, same) == (3, 3, True)
    assert compare_rows(a, fewer_copies) == (3, 3, False)
    assert compare_rows(a, list_order)[2] is False
    assert compare_rows(a, micros)[2] is False
    assert compare_rows(a, a.withColumn("id", F.col("id").cast("int")))[2] is False


@pytest.mark.parametrize(
    "name", ["daily_geo_activity", "late_event_profile", "write_catalog_jsonl", "refresh_place_catalog", "flatten_weather_pages"]
)
def test_results_do_not_depend_on_the_session_time_zone(spark, small, name):
    from pluvio.plans import queries as q

    def rows():
        df = getattr(q, name)(spark, small)
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = rows()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows() == in_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
