"""Jobs that store results: reruns, versions, per-kind replacement and per-day overwrite."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pluvio.plans import jobs
from pluvio.plans import queries as q
from pluvio.sources import day_log, runs
from pluvio.sources.tables import read_table


def test_enrich_weather_rerun_adds_nothing(spark, small, scratch):
    jobs.enrich_weather(spark, small, scratch)
    appended = spark.read.parquet(f"{scratch}/location_weather_appended")
    first = appended.count()
    stored = read_table(spark, small, "location_weather")
    expected = q.enrich_weather(spark, small).count() - stored.count()
    assert first == expected > 0
    jobs.enrich_weather(spark, small, scratch)
    assert spark.read.parquet(f"{scratch}/location_weather_appended").count() == first
    ids = appended.select("id").union(stored.select("id"))
    assert ids.distinct().count() == ids.count()


@pytest.fixture()
def own_tables(small, scratch):
    """A copy of the smallest tables that jobs may add results to, also where the tables are read-only."""
    own = f"{scratch}/own"
    os.makedirs(own)
    for name in os.listdir(small):
        shutil.copyfile(f"{small}/{name}", f"{own}/{name}")
    return own


def test_queries_see_stored_weather_and_events(spark, own_tables):
    before = q.precipitation_report(spark, own_tables).count()
    pending = q.pending_weather_days(spark, own_tables).count()
    jobs.enrich_weather(spark, own_tables, own_tables)
    assert q.precipitation_report(spark, own_tables).count() > before
    assert q.pending_weather_days(spark, own_tables).count() < pending
    events = read_table(spark, own_tables, "repo_events")
    n = events.count()
    events.limit(3).write.parquet(f"{own_tables}/repo_events_appended/batch=0")
    assert read_table(spark, own_tables, "repo_events").count() == n + 3


def test_answered_users_are_no_candidates_again(spark, own_tables):
    answered = {r["username"] for r in q.classify_profiles(spark, own_tables).where("code IS NOT NULL").collect()}
    jobs.enrich_users(spark, own_tables, own_tables)
    recorded = {r["username"] for r in read_table(spark, own_tables, "answered_users").collect()}
    again = {r["username"] for r in q.classify_profiles(spark, own_tables).collect()}
    assert answered and answered == recorded and not answered & again


def test_refresh_resumes_and_adds_nothing_again(spark, small, scratch, monkeypatch):
    root, store = f"{scratch}/archive", f"{scratch}/store"
    located = q.account_places(spark, small).join(read_table(spark, small, "accounts").select("id", "login"), "id").first()
    os.makedirs(f"{root}/new")
    with open(f"{root}/new/parsed_events.tsv", "w", encoding="utf-8") as out:  # made-up events of a stored account
        for day in range(6, 26):
            out.write(f"PushEvent\t2020-01-{day:02d} 01:00:00\t1\ta/b\t{located['id']}\t{located['login']}\t\t\t\n" * 5)

    def sizes(folder):
        names = ("repo_events", "accounts", "geocodes", "location_weather", "answered_users")
        return {name: read_table(spark, folder, name).count() for name in names}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.weather, "pending_days", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.refresh_weather_report(spark, small, root, store)
    assert runs.current_tables(spark, store, small) == small  # nothing is visible yet
    with monkeypatch.context() as patched:
        patched.setattr(jobs.users, "merge_accounts", stop)  # done before, so not done again
        report = jobs.refresh_weather_report(spark, small, root, store)
    first = runs.current_tables(spark, store, small)
    before, after = sizes(small), sizes(first)
    assert after["repo_events"] == before["repo_events"] + 100
    assert all(after[name] > before[name] for name in ("accounts", "geocodes", "location_weather", "answered_users"))
    rows = sorted(map(tuple, report.collect()))
    assert len(rows) > q.precipitation_report(spark, small).count()

    assert sorted(map(tuple, jobs.refresh_weather_report(spark, small, root, store).collect())) == rows
    second = runs.current_tables(spark, store, small)
    assert second != first and sizes(second) == after


def test_fetched_answers_are_recorded(spark, own_tables):
    def service():
        class Service:  # a made-up service that knows nobody and no weather
            def get(self, path, params):
                if path == "locations":
                    place = {"id": f"{params['locationcategoryid']}:1", "name": "Town"}
                    return 200, json.dumps({"metadata": {"resultset": {"count": 1}}, "results": [place]})
                return (200, "{}") if path == "data" else (404, "")

        return Service()

    assert q.weather_requests_needed(spark, own_tables).count() > 0
    jobs.fetch_weather(spark, own_tables, service, requests_per_second=0)
    assert q.weather_requests_needed(spark, own_tables).count() == 0
    assert q.profile_requests_needed(spark, own_tables).count() > 0
    jobs.fetch_users(spark, own_tables, service, requests_per_second=0)
    assert q.profile_requests_needed(spark, own_tables).count() == 0
    for name, key in (("weather_pages", "page_id"), ("profile_fetches", "fetch_id")):
        table = read_table(spark, own_tables, name)
        assert table.count() == table.select(key).distinct().count()
    jobs.fetch_places(spark, own_tables, service, requests_per_second=0)
    places = read_table(spark, own_tables, "place_catalog").orderBy("line_no").collect()
    assert [(r["line_no"], r["category"]) for r in places] == [(1, "CITY"), (2, "CNTRY")]


def test_enrich_users_writes_a_new_version(spark, small, scratch):
    first = jobs.enrich_users(spark, small, scratch)
    merged = spark.read.parquet(first)
    assert merged.count() == q.enrich_users(spark, small).count()
    assert merged.select("id").distinct().count() == merged.count()
    assert os.path.isdir(f"{scratch}/accounts_rejects") and os.path.isdir(f"{scratch}/profile_fetch_failures")
    second = jobs.enrich_users(spark, small, scratch)
    assert second != first and os.path.isdir(first)


def test_catalog_export_replaces_per_kind(spark, small, scratch):
    jobs.write_catalog_jsonl(spark, small, scratch)
    kinds = sorted(os.listdir(f"{scratch}/catalog_jsonl"))
    assert [k for k in kinds if k.startswith("kind=")] == ["kind=CITY", "kind=CNTRY"]
    total = spark.read.text(f"{scratch}/catalog_jsonl").count()
    assert total == read_table(spark, small, "place_catalog").count()
    jobs.write_catalog_jsonl(spark, small, scratch)
    assert spark.read.text(f"{scratch}/catalog_jsonl").count() == total


def test_refresh_jobs_write_tables(spark, small, scratch):
    jobs.refresh_place_catalog(spark, small, scratch)
    jobs.refresh_place_matches(spark, small, scratch)
    kinds = spark.read.parquet(f"{scratch}/countries").select("kind").distinct().collect()
    assert [r["kind"] for r in kinds] == ["CNTRY"]
    assert spark.read.parquet(f"{scratch}/cities_in_profiles").count() == q.cities_in_profiles(spark, small).count()


def test_conform_tables_quarantine(spark, small, scratch):
    jobs.conform_tables(spark, small, scratch)
    valid = spark.read.parquet(f"{scratch}/repositories").count()
    rejected = spark.read.parquet(f"{scratch}/quarantine/repositories").count()
    assert valid + rejected == read_table(spark, small, "repositories").count()
    assert rejected > 0


def test_replace_event_days_overwrites_only_those_days(spark, scratch):
    log_path = f"{scratch}/log"
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    rows = [(i + 1, "PushEvent", None, None, "7", "someone", None, None, None, dt.datetime.combine(d, dt.time(12))) for i, d in enumerate(days)]
    schema = (
        "id long, type string, repoid string, reponame string, userid string, username string, "
        "repolanguage string, forkid string, forkname string, createdat timestamp_ntz"
    )
    spark.createDataFrame(rows, schema).withColumn("day", F.to_date("createdat")).write.partitionBy("day").parquet(log_path)
    intake = f"{scratch}/intake/2020-01-02"
    os.makedirs(intake)
    with open(f"{intake}/parsed_events.tsv", "w", encoding="utf-8") as out:
        # Made-up intake records: two for the reloaded day, one for a day that is not reloaded.
        out.write("ForkEvent\t2020-01-02 08:00:00\t1\ta/b\t7\tsomeone\t\t\t\n")
        out.write("WatchEvent\t2020-01-02 09:00:00\t1\ta/b\t7\tsomeone\t\t\t\n")
        out.write("WatchEvent\t2020-01-03 09:00:00\t1\ta/b\t7\tsomeone\t\t\t\n")
        out.write("WatchEvent\t2020-01-02")
    jobs.replace_event_days(spark, log_path, f"{scratch}/intake", [dt.date(2020, 1, 2)], scratch)
    rejects = spark.read.parquet(f"{scratch}/reload_rejects").collect()
    assert [(r["record_no"], r["problem"]) for r in rejects] == [(4, "field_count")]
    by_day = {}
    for r in day_log.read_days(spark, log_path).collect():
        by_day.setdefault(r["createdat"].date(), []).append((r["id"], r["type"]))
    assert by_day[dt.date(2020, 1, 1)] == [(1, "PushEvent")]
    assert by_day[dt.date(2020, 1, 3)] == [(3, "PushEvent")]
    assert sorted(by_day[dt.date(2020, 1, 2)]) == [(4, "ForkEvent"), (5, "WatchEvent")]

    # The files have no rows of the first day, so reloading it empties it; the others stay.
    jobs.replace_event_days(spark, log_path, f"{scratch}/intake", [dt.date(2020, 1, 1), dt.date(2020, 1, 3)], scratch)
    ids = lambda **bounds: sorted(r["id"] for r in day_log.read_days(spark, log_path, **bounds).collect())
    assert ids() == [4, 5, 6]
    assert ids(last_day=dt.date(2020, 1, 2)) == [4, 5] and ids(first_day=dt.date(2020, 1, 3)) == [6]
    jobs.replace_event_days(spark, log_path, f"{scratch}/intake", [dt.date(2020, 1, d) for d in (2, 3)], f"{scratch}/again")
    assert len(ids()) == 3


def test_snapshot_round_trip(spark, small, scratch):
    from pluvio.sources.snapshot import SNAPSHOT_TABLES

    rows = {r["table_name"]: r for r in q.snapshot_roundtrip(spark, small, f"{scratch}/snap").collect()}
    assert set(rows) == set(SNAPSHOT_TABLES)
    for name, r in rows.items():
        assert r["equal"] is True
        assert r["row_count"] == r["restored_count"] == read_table(spark, small, name).count()
    manifest = {r["table_name"]: r["row_count"] for r in spark.read.json(f"{scratch}/snap/_manifest").collect()}
    assert manifest == {n: rows[n]["row_count"] for n in SNAPSHOT_TABLES}
    assert q.account_status_summary(spark, f"{scratch}/snap/restored").count() > 0  # a tables folder like any other


def test_fingerprints_tell_tables_apart(spark):
    from pluvio.sources.snapshot import fingerprint

    schema = "a string, b string, c array<long>, d struct<x: int>, e timestamp_ntz, f map<string, int>"
    when = dt.datetime(2020, 1, 1, microsecond=1)
    row = ("x", None, [1, None], (None,), when, {"k": 1})
    others = [
        (None, "x", *row[2:]), (*row[:2], [None, 1], *row[3:]), (*row[:2], [1], *row[3:]), (*row[:2], None, *row[3:]), (*row[:3], None, *row[4:]),
        (*row[:4], when.replace(microsecond=2), row[5]), (*row[:5], {"k": None}), (*row[:5], {}), (*row[:2], [], *row[3:]),
    ]
    of = lambda *rows: fingerprint(spark.createDataFrame(list(rows), schema))
    assert len({of(r) for r in [row, *others]}) == 10
    assert of(row, others[0], row) == of(others[0], row, row) != of(others[0], others[0], row)
    assert of() == (0, 0, 0)


def test_load_new_files_job(spark, scratch):
    tables = f"{scratch}/tables"
    schema = (
        "id long, type string, repoid string, reponame string, userid string, username string, "
        "repolanguage string, forkid string, forkname string, createdat timestamp_ntz"
    )
    spark.createDataFrame(
        [(41, "PushEvent", None, None, "7", "someone", None, None, None, dt.datetime(2020, 1, 1))], schema
    ).write.parquet(f"{tables}/repo_events.parquet")
    root = f"{scratch}/archive"
    # Made-up intake files: one good, one with a malformed record, one already loaded, one other name.
    files = {
        "2020-01-02/b00/parsed_events.tsv": 'PushEvent\t2020-01-02 01:00:00\t1\t"a/b"\t7\tsomeone\tGo\t\t\n'
        'IssuesEvent\t2020-01-02 02:00:00.5\t1\ta/b\t7\t""\t\t\t',
        "2020-01-03/b00/parsed_events.tsv": "PushEvent\t2020-01-03 01:00:00\t1\ta/b\t7\tsomeone\t\t\t\nPushEvent\t2020-01-03",
        "2020-01-04/b00/parsed_events.done.tsv": "PushEvent\t2020-01-04 01:00:00\t1\ta/b\t7\tsomeone\t\t\t",
        "2020-01-04/b00/notes.txt": "nothing to load",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{rel}"), exist_ok=True)
        with open(f"{root}/{rel}", "w", encoding="utf-8") as out:
            out.write(text)
    out = f"{scratch}/out"
    for _ in range(2):
        jobs.load_new_files(spark, tables, root, out)
    loaded = spark.read.parquet(f"{out}/repo_events_appended").orderBy("record_no").collect()
    assert [(r["path"], r["record_no"], r["id"]) for r in loaded] == [
        ("2020-01-02/b00/parsed_events.tsv", 1, 42),
        ("2020-01-02/b00/parsed_events.tsv", 2, 43),
    ]
    assert loaded[0]["reponame"] == "a/b" and loaded[1]["username"] == "" and loaded[1]["repolanguage"] is None
    assert loaded[1]["createdat"] == dt.datetime(2020, 1, 2, 2, 0, 0, 500000)
    rejects = spark.read.parquet(f"{out}/intake_rejects").collect()
    assert [(r["path"], r["record_no"], r["problem"]) for r in rejects] == [("2020-01-03/b00/parsed_events.tsv", 2, "field_count")]
    os.makedirs(f"{root}/2020-01-05/b00")
    with open(f"{root}/2020-01-05/b00/parsed_events.tsv", "w", encoding="utf-8") as out_file:
        out_file.write("PushEvent\t2020-01-05 01:00:00\t1\ta/b\t7\tsomeone\t\t\t")
    jobs.load_new_files(spark, tables, root, out)
    ids = sorted(r["id"] for r in spark.read.parquet(f"{out}/repo_events_appended").collect())
    assert ids == [42, 43, 44]


def test_repair_is_a_run_of_its_own_and_changes_nothing_again(spark, own_tables, scratch):
    log = read_table(spark, own_tables, "repo_events")
    log.where("id % 3 = 0").withColumn("id", F.col("id") + 10_000_000).write.parquet(f"{own_tables}/repo_events_appended")
    expected = sorted(map(tuple, q.repair_repeated_loads(spark, own_tables).collect()))
    store = f"{scratch}/store"
    for _ in range(2):
        jobs.repair_repeated_loads(spark, own_tables, store)
        now = runs.current_tables(spark, store, own_tables)
        events = read_table(spark, now, "repo_events")
        assert events.count() == log.drop("id").distinct().count() and events.agg(F.max("id")).first()[0] < 10_000_000
        assert sorted(map(tuple, read_table(spark, now, "location_weather").collect())) == expected
    runs.open_run(spark, store, own_tables, "another")
    with pytest.raises(RuntimeError, match="has not finished"):
        jobs.repair_repeated_loads(spark, own_tables, store)


def test_archived_pushes_are_imported_once(spark, own_tables):
    added = q.import_archive_pushes(spark, own_tables)
    before = read_table(spark, own_tables, "repo_events")
    n, top = before.count(), before.agg(F.max("id")).first()[0]
    rows = added.collect()
    assert rows and min(r["id"] for r in rows) == top + 1 and len({r["id"] for r in rows}) == len(rows)
    jobs.import_archive_pushes(spark, own_tables, own_tables)
    assert read_table(spark, own_tables, "repo_events").count() == n + len(rows)
    assert q.import_archive_pushes(spark, own_tables).count() == 0


def test_merge_geocodes_fills_pending_locations(spark, scratch):
    from pluvio.schemas import GEOCODES

    cache = f"{scratch}/geocodes"
    when = dt.datetime(2020, 5, 1)
    # Made-up geocoder cache rows and results.
    spark.createDataFrame(
        [("Bern", when, "[]", None, None, None), ("Thun", when, None, None, None, None)], GEOCODES
    ).write.parquet(cache)
    results = spark.createDataFrame(
        [
            ("Bern", when, '[{"address_components": []}]', None, None, None),
            ("Thun", when, "[]", None, None, None),
            ("Basel", when, "[]", None, None, None),
            ("Basel", dt.datetime(2020, 4, 1), '["older"]', None, None, None),
        ],
        GEOCODES,
    )
    merged = jobs.merge_geocodes(spark, cache, results, scratch)
    rows = sorted((r["location"], r["data"]) for r in spark.read.parquet(merged).collect())
    assert rows == [("Basel", "[]"), ("Bern", "[]"), ("Thun", "[]")]
    again = jobs.merge_geocodes(spark, merged, results, scratch)
    assert sorted((r["location"], r["data"]) for r in spark.read.parquet(again).collect()) == rows
