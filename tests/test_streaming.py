"""Streaming guarantees: restarts resume without double counting, replays add nothing."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pluvio.schemas import LOCATION_WEATHER, REPO_EVENTS, WEATHER_PAGES
from pluvio.streaming import daily_counts, weather_sink

LINKS_SCHEMA = "profile_location string, country string, country_nid string, city string, city_nid string"


def _events(spark, rows):
    data = [(i, "PushEvent", None, None, uid, f"user{uid}", None, None, None, ts) for i, uid, ts in rows]
    return spark.createDataFrame(data, REPO_EVENTS)


def test_restart_resumes_without_double_counting(spark, scratch):
    accounts = spark.createDataFrame([(7, "Bern"), (8, "Nowhere")], "id long, location string")
    links = spark.createDataFrame([("Bern", "SZ", "FIPS:SZ", "Bern", "CITY:SZ000001")], LINKS_SCHEMA)
    day1, day2 = dt.datetime(2020, 1, 6, 10), dt.datetime(2020, 1, 7, 10)
    source = f"{scratch}/events"
    _events(spark, [(1, "7", day1), (2, "7", day1), (3, "8", day1)]).write.parquet(f"{source}/part=1")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"

    def run():
        stream = spark.readStream.schema(REPO_EVENTS).option("maxFilesPerTrigger", 1).parquet(source)
        daily_counts.start_daily_counts(stream, accounts, links, sink, ckpt).awaitTermination()
        return {(r["day"], r["city_nid"]): r["count"] for r in daily_counts.current_daily_counts(spark, sink).collect()}

    assert run() == {(dt.date(2020, 1, 6), "CITY:SZ000001"): 2}
    assert run() == {(dt.date(2020, 1, 6), "CITY:SZ000001"): 2}
    # A late row for the first day and a row for a new day arrive after the restart.
    _events(spark, [(4, "7", day1), (5, "7", day2)]).write.parquet(f"{source}/part=2")
    assert run() == {(dt.date(2020, 1, 6), "CITY:SZ000001"): 3, (dt.date(2020, 1, 7), "CITY:SZ000001"): 1}


def test_replayed_batches_change_no_count(spark, scratch, monkeypatch):
    monkeypatch.setattr(daily_counts, "FULL_EVERY", 3)
    located = spark.createDataFrame([(7, "Bern"), (8, "CH")], "id long, location string")
    links = spark.createDataFrame([("Bern", None, None, "Bern", "B1"), ("Bern", None, None, "Bern", "B2"), ("CH", "CH", "C", None, None)], LINKS_SCHEMA)
    sink, expected = f"{scratch}/sink", {}
    for batch_id in range(8):
        day = dt.datetime(2020, 1, 6 + batch_id % 3, 5)
        events = _events(spark, [(1, "7", day), (2, "7", day), (3, "8" if batch_id < 2 else "9", day), (4, "07", day), (5, "7", None)])
        for _ in range(2):
            daily_counts.apply_batch(spark, events, located, links, sink, batch_id)
        for place, n in (("B1", 2), ("B2", 2), ("C", 1 if batch_id < 2 else 0)):
            expected[day.date(), place] = expected.get((day.date(), place), 0) + n
        found = {(r["day"], r["city_nid"] or r["country_nid"]): r["count"] for r in daily_counts.current_daily_counts(spark, sink).collect()}
        assert found == {key: n for key, n in expected.items() if n}


def test_events_are_counted_before_they_meet_accounts(spark):
    located = spark.createDataFrame([(7, "Bern")], "id long, location string")
    links = spark.createDataFrame([("Bern", None, None, "Bern", "B1")], LINKS_SCHEMA)
    plan = daily_counts.added_counts(_events(spark, [(1, "7", dt.datetime(2020, 1, 6))]), located, links)._jdf.queryExecution().optimizedPlan().toString()
    joins = [at for at, line in enumerate(plan.splitlines()) if "Join" in line]
    assert "Aggregate [day" in "".join(plan.splitlines()[joins[-1] :])


def test_weather_batches_replayed_or_repeated_add_nothing(spark, scratch):
    daily = spark.createDataFrame(
        [(dt.date(2020, 1, 6), 5, "Bern", "SZ", "FIPS:SZ", "Bern", "CITY:SZ000001")],
        "day date, count long, profile_location string, country string, country_nid string, city string, city_nid string",
    )
    body = json.dumps(
        {
            "metadata": {"resultset": {"offset": 1, "count": 2, "limit": 25}},
            "results": [
                {"date": "2020-01-06T00:00:00", "datatype": "TAVG", "station": "S1", "value": 1.5},
                {"date": "2020-01-06T00:00:00", "datatype": "PRCP", "station": "S1", "value": 2.675},
            ],
        }
    )
    pages = spark.createDataFrame(
        [(1, "CITY:SZ000001", dt.date(2020, 1, 6), 1, dt.datetime(2020, 4, 1), 200, body)], WEATHER_PAGES
    )
    stored = spark.createDataFrame(
        [(10, "PRCP", dt.datetime(2020, 1, 5), Decimal("0.00"), "Bern", "CITY:SZ000001", 1)], LOCATION_WEATHER
    )
    sink = f"{scratch}/weather"
    first, last = dt.date(2020, 1, 6), dt.date(2020, 1, 31)

    other_day = pages.withColumn("day", F.lit("2020-01-09").cast("date")).withColumn("page_id", F.lit(2).cast("long"))
    pages = weather_sink.readings_by_day(pages.union(other_day))
    assert len(pages.inputFiles()) == 2
    assert "PartitionFilters: [isnotnull(day" in pages.where(F.col("day") == first)._jdf.queryExecution().toString()

    def table():
        rows = weather_sink.current_weather(spark, stored, sink).collect()
        return sorted((r["id"], r["datatype"], r["value"], r["count"]) for r in rows)

    weather_sink.apply_batch(spark, daily, stored, pages, sink, 0, first, last)
    once = table()
    assert once == [(10, "PRCP", Decimal("0.00"), 1), (11, "PRCP", Decimal("2.68"), 5), (12, "TAVG", Decimal("1.50"), 5)]
    weather_sink.apply_batch(spark, daily, stored, pages, sink, 0, first, last)
    assert table() == once
    weather_sink.apply_batch(spark, daily.withColumn("count", F.lit(9).cast("long")), stored, pages, sink, 1, first, last)
    assert table() == once
