"""Queries and intake on a few rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from pluvio.operators import conform, eventlog
from pluvio.plans import queries
from pluvio.schemas import TABLE_SCHEMAS
from pluvio.sources import tsv


def _write(spark, folder, name, columns, rows):
    """Table ``name`` with ``rows`` of ``columns``; its other columns are null."""
    schema = TABLE_SCHEMAS[name]
    full = [tuple(dict(zip(columns, row)).get(field.name) for field in schema) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def _geocode(name, kind):
    return json.dumps([{"address_components": [{"long_name": name, "short_name": name, "types": [kind]},
                                               {"long_name": "X", "short_name": "X", "types": ["administrative_area_level_1"]}][: 1 + (kind == "locality")]}])


@pytest.fixture()
def tables(spark, scratch):
    monday, late = dt.datetime(2020, 1, 6), dt.datetime(2020, 1, 6, 23, 59, 59, 500000)
    events = [
        (1, "7", monday), (2, "7", late), (3, "8", monday), (4, "07", monday), (5, None, monday), (6, "9", monday),
        (7, "7", None), (8, "7", dt.datetime(2020, 1, 7)), (9, "8", dt.datetime(2020, 4, 1)),
    ]
    _write(spark, scratch, "repo_events", ["id", "userid", "createdat"], events)
    _write(spark, scratch, "accounts", ["id", "login", "location"], [(7, "a", "Bern"), (8, "b", "CH"), (9, "c", "nowhere")])
    _write(spark, scratch, "geocodes", ["location", "data"], [("Bern", _geocode("Bern", "locality")), ("CH", _geocode("CH", "country"))])
    catalogue = [
        (1, "CNTRY", '{"id": "FIPS:CH", "name": "China"}'),
        (2, "CITY", '{"id": "CITY:SZ000001", "name": "Bern, SZ"}'),
    ]
    _write(spark, scratch, "place_catalog", ["line_no", "category", "record"], catalogue)
    return scratch


def test_daily_counts(spark, tables):
    first, second = dt.date(2020, 1, 6), dt.date(2020, 1, 7)
    found = queries.daily_geo_activity(spark, tables).select("day", "count", "profile_location", "country_nid", "city_nid")
    assert sorted(found.collect(), key=str) == sorted(
        [(first, 2, "Bern", None, "CITY:SZ000001"), (second, 1, "Bern", None, "CITY:SZ000001"), (first, 1, "CH", "FIPS:CH", None)],
        key=str,
    )
    totals = queries.daily_place_totals(spark, tables).select("day", "location_id", "events").collect()
    assert set(totals) == {(first, "CITY:SZ000001", 2), (second, "CITY:SZ000001", 1), (first, "FIPS:CH", 1)}


def test_event_log_violations_in_one_scan(spark, tables):
    events = spark.read.parquet(f"{tables}/repo_events.parquet")
    long_name = events.limit(1).withColumn("id", F.lit(1).cast("long")).withColumn("reponame", F.repeat(F.lit("x"), F.lit(5000)))
    found = conform.conform_events(events.union(long_name).union(long_name.withColumn("id", F.lit(None).cast("long")))).collect()
    assert {(r["id"], r["field"], r["problem"], r["length"]) for r in found} == {
        (None, "id", "id_null", None), (1, "reponame", "too_long", 5000), (None, "reponame", "too_long", 5000), (1, "id", "duplicate_id", None),
    }


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_lateness_ignores_the_session_time_zone(spark, zone):
    # The clocks of Los Angeles skip an hour in between.
    times = [dt.datetime(2020, 3, 8, 4), dt.datetime(2020, 3, 8, 1), dt.datetime(2020, 3, 8, 2)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        log = spark.createDataFrame(list(enumerate(times)), "id long, createdat timestamp_ntz")
        assert {tuple(r) for r in eventlog.lateness_profile(log).collect()} == {(3, 1), (2, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    ("root", "uri", "path"),
    [
        ("s3a://bucket/archive", "s3a://bucket/archive/d/parsed_events.tsv", "d/parsed_events.tsv"),
        ("hdfs://node:8020/a/", "hdfs://node:8020/a/b%20c/x+y.tsv", "b c/x+y.tsv"),
        ("file:/data/my archive", "file:///data/my%20archive/x.tsv", "x.tsv"),
    ],
)
def test_paths_below_the_archive_root(spark, root, uri, path):
    row = spark.createDataFrame([(uri,)], "uri string")
    assert row.select(tsv.relative_path(F.col("uri"), tsv.root_path(spark, root))).first()[0] == path


def test_files_below_a_relative_root_keep_their_path_and_text(spark, scratch, monkeypatch):
    root = os.path.relpath(f"{scratch}/my archive")
    os.makedirs(f"{root}/day")
    with open(f"{root}/day/parsed_events.tsv", "w", newline="") as out:
        out.write('PushEvent\t2020-01-02 01:00:00\t1\t"a\rb"\t7\tx\t\t\t\n')
    rows, rejects = tsv.load_events_tsv(spark, f"./{root}")
    assert [(r["path"], r["reponame"]) for r in rows.collect()] == [("day/parsed_events.tsv", "a\rb")]
    assert rejects.count() == 0


def test_country_codes_follow_a_crosswalk(spark, scratch):
    """The catalogue calls Switzerland SZ and China CH; the geocoder calls Switzerland CH."""
    _write(spark, scratch, "geocodes", ["location", "data"], [("Schweiz", _geocode("CH", "country")), ("France", _geocode("FR", "country"))])
    countries = [("FIPS:SZ", "Switzerland"), ("FIPS:CH", "China"), ("FIPS:FR", "France")]
    lines = [(i, "CNTRY", json.dumps({"id": code, "name": name})) for i, (code, name) in enumerate(countries)]
    _write(spark, scratch, "place_catalog", ["line_no", "category", "record"], lines)
    found = lambda **options: {
        r["profile_location"]: r["n_id"] for r in queries.countries_in_profiles(spark, scratch, **options).collect()
    }
    assert found() == {"Schweiz": "FIPS:CH", "France": "FIPS:FR"}
    assert found(crosswalk={"CH": "SZ"}) == {"Schweiz": "FIPS:SZ", "France": "FIPS:FR"}
