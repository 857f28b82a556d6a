"""Fetch jobs against an in-process fake service: paging, retries, status rows and the shapes downstream operators read."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pluvio.operators import weather
from pluvio.schemas import WEATHER_PAGES
from pluvio.sources import fetch
from pluvio.sources.catalog import typed_catalog


def make_weather_service(counts: dict, flaky: set):
    """A made-up weather service: ``counts[location_id]`` readings per day; ``flaky`` ids fail I/O once."""

    def factory():
        class Service:
            def __init__(self):
                self.failed = set()

            def get(self, path, params):
                if path == "locations":
                    total = counts[params["locationcategoryid"]]
                    off, lim = params["offset"], params["limit"]
                    results = [
                        {"mindate": "1950-01-01T00:00:00.000+00:00", "maxdate": "2020-05-01T00:00:00.000+00:00",
                         "name": f"Town{i}, X{i % 3}", "datacoverage": 1, "id": f"{params['locationcategoryid']}:{i}"}
                        for i in range(off, min(off + lim, total + 1))
                    ]
                    return 200, json.dumps({"metadata": {"resultset": {"offset": off, "count": total, "limit": lim}}, "results": results})
                loc = params["locationid"]
                if loc == "DOWN":
                    return 503, ""
                key = (loc, params["offset"])
                if loc in flaky and key not in self.failed:
                    self.failed.add(key)
                    raise OSError("connection reset")
                total = counts.get(loc, 0)
                if total == 0:
                    return 200, "{}"
                off, lim = params["offset"], params["limit"]
                results = [
                    {"date": params["startdate"] + "T00:00:00", "datatype": "PRCP" if i == total else "TMAX",
                     "station": f"S{i}", "value": float(i)}
                    for i in range(off, min(off + lim, total + 1))
                ]
                return 200, json.dumps({"metadata": {"resultset": {"offset": off, "count": total, "limit": lim}}, "results": results})

        return Service()

    return factory


def _saver(spark, scratch):
    runs = []

    def save(df):
        path = f"{scratch}/saved-{len(runs)}"
        runs.append(path)
        df.write.parquet(path)
        return spark.read.parquet(path)

    return save


def test_weather_pages_follow_counts_and_retry(spark, scratch):
    counts = {"A": 60, "B": 3, "C": 0}
    requests = spark.createDataFrame(
        [(loc, dt.date(2020, 1, 6)) for loc in ["A", "B", "C", "DOWN"]], "location_id string, day date"
    )
    pages = fetch.fetch_all_pages(
        requests,
        make_weather_service(counts, flaky={"A"}),
        _saver(spark, scratch),
        partitions=2,
        requests_per_second=0,
        sleep=lambda s: None,
    )
    got = sorted((r["location_id"], r["page_offset"], r["status"], r["attempts"]) for r in pages.collect())
    assert got == [
        ("A", 1, 200, 2),
        ("A", 26, 200, 2),
        ("A", 51, 200, 2),
        ("B", 1, 200, 1),
        ("C", 1, 200, 1),
        *(("DOWN", 1, 503, attempt) for attempt in (1, 2, 3)),
    ]
    recorded = pages.withColumn("page_id", F.monotonically_increasing_id())
    firsts = {r["location_id"]: r["rank"] for r in weather.first_measurements(recorded, None).where("datatype = 'PRCP'").collect()}
    assert firsts == {"A": 60, "B": 3}
    assert weather.pages_to_fetch(recorded).where("location_id <> 'DOWN'").count() == 0


def test_a_request_given_up_leaves_the_other_answers(spark):
    def factory():
        class Broken:
            def get(self, path, params):
                if path == "users/other":
                    return 200, "{}"
                raise OSError("no route to host")

        return Broken()

    logins = spark.createDataFrame([("someone",), ("other",)], "login string")
    rows = fetch.fetch_profiles(logins, factory, partitions=1, requests_per_second=0, sleep=lambda s: None).collect()
    assert sorted((r["login"], r["status"], r["body"], r["attempts"]) for r in rows) == [
        ("other", 200, "{}", 1),
        ("someone", None, "no route to host", 3),
    ]


def test_every_attempt_is_paced():
    waits = []

    class Broken:
        def get(self, path, params):
            raise OSError("no route to host")

    answers = list(fetch.RetryPolicy().answers(Broken(), "data", {}, lambda: waits.append(1), lambda s: None))
    assert answers == [(None, "no route to host", 3)] and len(waits) == 3


def test_tasks_together_keep_the_rate(spark):
    logins = spark.createDataFrame([(f"user{n}",) for n in range(50)], "login string")
    for rate, tasks in ((4.0, 4), (0.5, 1), (0, 8)):
        assert fetch.fetch_profiles(logins, lambda: None, requests_per_second=rate).rdd.getNumPartitions() == tasks
    slept = []
    wait = fetch._paced(0.5, slept.append)
    wait()
    wait()
    assert len(slept) == 2 and all(0.4 < gap <= 0.5 for gap in slept)  # a task's first request waits too


def test_recorded_answers_play_the_service(spark):
    page = lambda count, n: json.dumps({"metadata": {"resultset": {"offset": 1, "count": count, "limit": 2}}, "results": [{}] * n})
    day = dt.date(2020, 1, 6)
    # Made-up answers: (page_id, place, offset, minute, status, body), not in order.
    recorded = [
        (3, "A", 1, 5, 200, page(5, 2)), (1, "A", 1, 1, 503, ""), (9, "A", 1, 9, 200, page(99, 2)), (4, "A", 3, 6, 429, ""),
        (5, "A", 5, 6, 200, "{}"), (6, "B", 1, 1, 503, ""), (7, "C", 1, 1, 500, ""), (8, "C", 1, 1, 500, ""), (10, "C", 1, 2, 500, ""),
        (11, "C", 1, 3, 200, page(9, 2)), (12, "E", 1, 1, 200, page(9, 0)), (13, "F", 1, 1, 200, page(4, 2)), (14, "Z", 1, 1, 200, "{}"),
    ]
    pages = spark.createDataFrame(
        [(i, place, day, offset, dt.datetime(2020, 5, 1, 0, minute), status, body) for i, place, offset, minute, status, body in recorded],
        WEATHER_PAGES,
    )
    wanted = spark.createDataFrame([(place, day) for place in "ABCDEF"], "location_id string, day date")
    stored = []

    def save(answers):
        stored.append(answers.count())
        return answers

    answers = fetch.all_weather_pages(wanted, lambda requests: fetch.recorded_weather_pages(requests, pages), save)
    assert len(stored) == 2
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in fetch.page_outcomes(answers).collect())
    assert got == [
        ("A", 1, 2, 200, 3),
        ("A", 3, 3, 429, None),
        ("A", 5, 1, 200, 5),
        ("B", 1, 3, 503, None),
        ("C", 1, 3, 500, None),
        ("D", 1, 3, None, None),
        ("E", 1, 1, 200, 12),
        ("F", 1, 1, 200, 13),
        ("F", 3, 3, None, None),
    ]


def test_weather_is_asked_in_metric_units(spark):
    def factory():
        class Echo:
            def get(self, path, params):
                return 200, json.dumps(params)

        return Echo()

    requests = spark.createDataFrame([("A", dt.date(2020, 1, 6), 1)], "location_id string, day date, page_offset int")
    asked = json.loads(fetch.fetch_weather_pages(requests, factory, requests_per_second=0).first()["body"])
    assert (asked["units"], asked["startdate"], asked["enddate"]) == ("metric", "2020-01-06", "2020-01-06")


def test_place_catalog_pages(spark, scratch):
    lines, failures = fetch.fetch_place_catalog(
        spark, make_weather_service({"CNTRY": 3, "CITY": 2500}, set()), _saver(spark, scratch), limit=1000, sleep=lambda s: None
    )
    typed = typed_catalog(lines.withColumn("line_no", F.monotonically_increasing_id()))
    per_kind = {r["kind"]: r["n"] for r in typed.groupBy("kind").agg(F.count_distinct("id").alias("n")).collect()}
    assert per_kind == {"CNTRY": 3, "CITY": 2500}
    assert failures.count() == 0
    assert typed.where(F.col("mindate").isNull()).count() == 0
