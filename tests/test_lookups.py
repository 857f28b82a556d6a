"""Geocoding, memberships, the raw archive and weather effects on rows made up here."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.functions.json import canonical_json, is_json
from pluvio.operators import activity, conform, geocoding, users, weather
from pluvio.sources import archive, tsv

DAY = dt.datetime(2020, 1, 6, 12)


def _result(country=None, code=None, state=None, city=None):
    part = lambda long, short, kind: {"long_name": long, "short_name": short, "types": ["political", kind]}
    parts = [{"long_name": "8000", "short_name": "8000"}]
    parts += [part(city, city, "locality")] if city else []
    parts += [part(state, state, "administrative_area_level_1")] if state else []
    parts += [part(country, code, "country")] if country else []
    return [{"address_components": parts}]


def test_equal_json_has_one_form(spark):
    groups = [
        ["[1]", "[1.0]", " [ 1e0 ]", "[10E-1]"], ['{"a":1,"b":[0]}', '{"b": [-0.00], "a": 7, "a": 1}'], ["[0.1]", "[1e-1]"],
        ["[0.1000000000000000000001]"], ["[100000000000000000000001]", "[100000000000000000000001.0]"], ["[1e23]"], ["[1e5000]"],
        ['["1"]'], ['["é"]', '["\\u00e9"]'], ["[true]"], ["[]"], ["no json"], ["[NaN]"], ["[" * 50_000], [""], [None],
    ]
    texts = [(number, text) for number, group in enumerate(groups) for text in group]
    found = spark.createDataFrame(texts, "number int, text string").select("number", canonical_json("text").alias("form")).collect()
    assert len(set(map(tuple, found))) == len({r.form for r in found}) == len(groups)
    assert {r.form for r in found if r.number == 1} == {'{"a":1,"b":[0]}'}


def test_only_one_whole_json_value_is_json(spark):
    texts = {"{}": True, " [1, null]\n": True, '"a"': True, "": False, "{'a': 1}": False, "NaN": False, "[1": False, "{} x": False,
             "1" * 5000: True, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts


def test_lookup_table_violations(spark):
    geocodes = spark.createDataFrame([("a", "[]"), ("a", "[]"), ("b", "[1"), ("c", None), (None, "{}"), (None, "{}")], "location string, data string")
    members = spark.createDataFrame([(1, [2]), (1, None), (3, [])], "organization long, members array<long>")
    assert sorted(map(tuple, conform.conform_lookup_tables(geocodes, members).collect()), key=str) == sorted(
        [("geocodes", "a", "key_duplicate"), ("geocodes", None, "key_null"), ("geocodes", "b", "data_not_json"), ("org_members", "1", "key_duplicate")],
        key=str,
    )


def test_latest_usable_answers_fill_the_cache(spark):
    body = lambda results: json.dumps({"results": results})
    answers = [
        (1, "Bern", DAY, 200, body(_result("Old"))), (2, "Bern", DAY, 200, body(_result("Switzerland", "CH", "BE", "Bern"))),
        (3, "Bern", DAY + dt.timedelta(1), 500, ""), (4, "nowhere", DAY, 200, "{}"), (5, "cut", DAY, 200, '{"results": ['), (6, "kept", DAY, 200, body([])),
    ]
    found = geocoding.answered(spark.createDataFrame(answers, "answer_id long, location string, fetched_at timestamp_ntz, status int, body string"))
    cached = [("Bern", None, None, None, None, None), ("kept", None, '[{"x": 1}]', None, None, None)]
    cache = spark.createDataFrame(cached, "location string, fetched timestamp_ntz, data string, city string, state string, country string")
    rows = {r.location: r for r in geocoding.merged(cache, found).collect()}
    assert set(rows) == {"Bern", "nowhere", "kept"}
    assert rows["Bern"][3:] == ("Bern", "BE", "Switzerland") and json.loads(rows["Bern"].data) == _result("Switzerland", "CH", "BE", "Bern")
    assert rows["nowhere"].data == "[]" and rows["kept"].data == '[{"x": 1}]'


def test_best_places_and_their_activity(spark):
    places = [("CNTRY", "FIPS:SZ", "Switzerland"), ("CNTRY", "FIPS:US", "United States"), ("CITY", "CITY:SZ000001", "Bern, SZ"),
              ("CITY", "CITY:US000001", "Salem, MA US"), ("CITY", "CITY:US000002", "Salem, OR US"), ("CITY", "CITY:US000003", "Bern")]
    lines = [(at, kind, json.dumps({"id": code, "name": name})) for at, (kind, code, name) in enumerate(places)]
    catalogue = spark.createDataFrame(lines, "line_no long, category string, record string")
    wanted = {
        "Bern": (_result("Switzerland", "CH", "BE", "Bern"), "CITY:SZ000001"), "CH": (_result("Switzerland", "CH"), "FIPS:SZ"),
        "Salem OR": (_result("United States", "US", "OR", "Salem"), "CITY:US000002"), "Salem": (_result("United States", "US", None, "Salem"), "CITY:US000001"),
        "Bern US": (_result("United States", "US", None, "Bern"), "CITY:US000003"), "Atlantis": (_result("Atlantis", "AT"), None), "empty": ([], None),
    }
    geocodes = spark.createDataFrame([(k, json.dumps(v[0])) for k, v in wanted.items()], "location string, data string")
    best = geocoding.best_places(geocodes, catalogue)
    assert {r.location: r.location_id for r in best.collect()} == {k: v[1] for k, v in wanted.items() if v[1]}

    events = spark.createDataFrame([("1", DAY), ("1", DAY), ("2", DAY), ("01", DAY), ("1", None)], "userid string, createdat timestamp_ntz")
    accounts = spark.createDataFrame([(1, "Bern"), (2, "Bern"), (3, "CH")], "id long, location string")
    assert activity.best_place_activity(events, accounts, best).collect() == [(DAY.date(), "CITY:SZ000001", 3)]
    members = spark.createDataFrame([(9, [1, 1, 2, None]), (8, [2]), (7, None)], "organization long, members array<long>")
    assert set(activity.organization_activity(events, members).collect()) == {(9, DAY.date(), 3, 2), (8, DAY.date(), 1, 1)}


def test_refetch_queue_takes_old_answers_only(spark):
    events = spark.createDataFrame([("Ann",), ("Ann",), ("bob",), ("cy",)], "username string")
    candidates = spark.createDataFrame([("Ann", "1"), ("bob", "2"), ("cy", "3")], "username string, event_userid string")
    fetches = [(1, "ann", DAY, 404, ""), (2, "ann", DAY + dt.timedelta(9), 500, ""), (3, "bob", DAY, 200, "{}"), (4, "bob", DAY + dt.timedelta(9), 200, "{}")]
    stored = spark.createDataFrame(fetches, "fetch_id long, login string, fetched_at timestamp_ntz, status int, body string")
    assert users.refetch_queue(events, candidates, stored, DAY + dt.timedelta(1)).collect() == [("Ann", "1", DAY, 2)]


def test_push_events_come_back_from_their_day_files(spark, scratch):
    push = {"type": "PushEvent", "created_at": "2020-01-06T12:00:00Z", "repo": {"id": 5, "name": 'o/"r\t\n'}, "actor": {"id": 7, "login": ""}}
    records = [json.dumps(push), json.dumps(push | {"actor": None}), json.dumps(push | {"type": "ForkEvent", "x": "PushEvent"}), "", "null", json.dumps(push)[:-9],
               json.dumps(push | {"created_at": "soon"}), json.dumps(push | {"created_at": "2020-01-07T00:00:00Z"}), None,
               json.dumps(push) + " }", json.dumps(push) + ' {"x": 1}']
    rows, rejects = archive.push_events(spark.createDataFrame(list(enumerate(records)), "archive_id long, record string"))
    assert {tuple(r) for r in rejects.collect()} == {(3, "not_an_object"), (4, "not_an_object"), (5, "not_an_object"), (6, "bad_time"), *((at, "not_an_object") for at in (8, 9, 10))}
    archive.write_day_files(rows, f"{scratch}/days")
    read, bad = tsv.load_events_tsv(spark, f"{scratch}/days")
    columns = ["type", "createdat", "repoid", "reponame", "userid", "username"]
    assert sorted(read.select(*columns).collect(), key=str) == sorted(rows.select(*columns).collect(), key=str)
    assert read.count() == 3 and bad.count() == 0 and read.select("path").distinct().count() == 2


@pytest.mark.parametrize("constant_rain", [False, True])
def test_weather_effects_match_one_regression(spark, constant_rain):
    pick = np.random.default_rng(3)
    place, weekday = pick.integers(0, 6, 90), pick.integers(0, 7, 90)
    rain, warmth, events = pick.random(90) * 9, pick.normal(5, 8, 90), pick.integers(1, 500, 90)
    if constant_rain:
        rain = place * 1.5
    columns = np.column_stack([np.eye(6)[place], np.eye(7)[weekday][:, 1:], rain, warmth])
    expected = np.linalg.lstsq(columns, np.log(events), rcond=None)[0][-2:]
    rows = [(str(p), int(w), int(e), float(r), float(t)) for p, w, e, r, t in zip(place, weekday, events, rain, warmth)]
    observed = spark.createDataFrame(rows, "location_id string, weekday int, events long, prcp double, tavg double")
    found = {r.datatype: r for r in weather.effect_on_activity(observed).collect()}
    assert found["TAVG"].effect == pytest.approx(expected[1]) and (found["TAVG"].observations, found["TAVG"].places) == (90, 6)
    assert found["PRCP"].effect is None if constant_rain else found["PRCP"].effect == pytest.approx(expected[0])
    assert [r.effect for r in weather.effect_on_activity(observed.limit(0)).collect()] == [None, None]
