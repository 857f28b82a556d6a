"""Queries without exact SQL, checked against brute-force computations of their definition."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from pluvio.plans import queries as q
from pluvio.schemas import LOCATION_WEATHER


def test_approx_active_users_within_five_percent(spark, odd):
    approx = {(r["day"], r["location_id"]): r["users"] for r in q.approx_active_users_by_place(spark, odd).collect()}
    events = q.activity.with_day(
        q.activity.events_in_range(spark.read.parquet(f"{odd}/repo_events.parquet"), "2020-01-01", "2020-03-31")
    )
    links = q._links(spark, odd)
    from pluvio.functions.text import prefer_non_empty

    acc = spark.read.parquet(f"{odd}/accounts.parquet").select(F.col("id").cast("string").alias("userid"), "location")
    resolved = links.select(
        "profile_location", prefer_non_empty(F.col("city_nid"), F.col("country_nid")).alias("location_id")
    ).distinct()
    exact_rows = (
        events.join(acc, "userid")
        .join(resolved, F.col("location") == F.col("profile_location"))
        .groupBy("day", "location_id")
        .agg(F.count_distinct("userid").alias("users"))
        .collect()
    )
    exact = {(r["day"], r["location_id"]): r["users"] for r in exact_rows}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= math.ceil(0.05 * n), (key, approx[key], n)


def test_quantiles_within_rank_tolerance(spark, odd):
    totals = q.daily_place_totals(spark, odd).collect()
    values = defaultdict(list)
    for r in totals:
        values[r["location_id"]].append(r["events"])
    for r in q.approx_place_activity_quantiles(spark, odd).collect():
        vals = sorted(values[r["location_id"]])
        n = len(vals)
        assert r["active_days"] == n
        for qq, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r["location_id"], got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_identity_groups_equal_union_find(spark, odd):
    rows = spark.read.parquet(f"{odd}/repo_events.parquet").select("userid", "username").distinct().collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r["userid"] is not None:
            find(("id", r["userid"]))
            if r["username"] is not None:
                a, b = find(("id", r["userid"])), find(("name", r["username"]))
                if a != b:
                    parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        ids = sorted(v for k, v in nodes if k == "id")
        names = [v for k, v in nodes if k == "name"]
        for i in ids:
            expected[i] = (ids[0], len(ids), len(names))
    got = {r["userid"]: (r["group_key"], r["group_userids"], r["group_usernames"]) for r in q.actor_identity_groups(spark, odd).collect()}
    assert got == expected


def test_geocode_result_frequency_groups_equal_json(spark, odd):
    rows = spark.read.parquet(f"{odd}/geocodes.parquet").select("location", "data").collect()
    groups = defaultdict(list)
    for r in rows:
        key = None if r["data"] is None else json.dumps(json.loads(r["data"]), sort_keys=True)
        groups[key].append(r["location"])
    expected = sorted(
        ((len(locs), min(locs)) for locs in groups.values()),
        key=lambda t: (-t[0], t[1].encode("utf-8")),
    )
    got = q.geocode_result_frequency(spark, odd).orderBy("position").collect()
    assert [(r["locations"], r["sample_location"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        if r["data"] is not None:
            want = [k for k, locs in groups.items() if r["sample_location"] in locs][0]
            assert json.dumps(json.loads(r["data"]), sort_keys=True) == want


def test_catalog_lines_round_trip(spark, odd):
    lines = q.write_catalog_jsonl(spark, odd).collect()
    typed = {r["line_no"]: r for r in q.refresh_place_catalog(spark, odd).collect()}
    assert len(lines) == len(typed)
    for line in lines:
        obj = json.loads(line["line"])
        assert list(obj) == ["mindate", "maxdate", "name", "id"]
        assert " " not in line["line"].replace(obj["name"] or "", "")
        if obj["mindate"] is not None:
            assert obj["mindate"].endswith("+00:00") and len(obj["mindate"]) == 29


def test_rain_activity_fit_equals_least_squares(spark, scratch):
    # Made-up stored weather: a fitted place, one with constant rain, one with constant
    # activity, and one with too few days.
    values = {
        "FIT": [(0.0, 10), (1.5, 14), (2.25, 13), (4.0, 20), (0.5, 9), (3.0, 18)],
        "SAME_RAIN": [(1.0, 3), (1.0, 5), (1.0, 8), (1.0, 1), (1.0, 2)],
        "SAME_COUNT": [(0.0, 7), (1.0, 7), (2.0, 7), (3.0, 7), (4.0, 7)],
        "FEW": [(0.0, 1), (1.0, 2), (2.0, 4)],
    }
    rows = []
    for place, pairs in values.items():
        for i, (x, y) in enumerate(pairs):
            day = dt.datetime(2020, 1, 1) + dt.timedelta(days=i)
            rows.append((len(rows) + 1, "PRCP", day, Decimal(str(x)), place, place, y))
            rows.append((len(rows) + 1, "TAVG", day, Decimal("9.99"), place, place, y))
    spark.createDataFrame(rows, LOCATION_WEATHER).write.parquet(f"{scratch}/location_weather.parquet")
    got = {r["location_id"]: r for r in q.rain_activity_fit(spark, scratch).collect()}
    assert set(got) == {"FIT", "SAME_COUNT"}
    x, y = (np.array(v, dtype=float) for v in zip(*values["FIT"]))
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - np.sum((y - (intercept + slope * x)) ** 2) / np.sum((y - y.mean()) ** 2)
    assert got["FIT"]["n"] == 6
    assert math.isclose(got["FIT"]["slope"], slope, rel_tol=1e-9)
    assert math.isclose(got["FIT"]["intercept"], intercept, rel_tol=1e-9)
    assert math.isclose(got["FIT"]["r2"], r2, rel_tol=1e-9)
    assert got["SAME_COUNT"]["slope"] == 0 and got["SAME_COUNT"]["intercept"] == 7 and got["SAME_COUNT"]["r2"] is None
