"""Jobs that store results: each reads a tables folder and writes below an output folder.

Stored tables are never overwritten in place while a plan reads them: keyed merges
write a new version folder (``<out>/<table>/version=<n>``), appends add a batch
folder, and refreshes replace a derived table that no input reads.  Jobs go on from what
earlier runs stored below ``out``.  With the tables folder as ``out``, the default, every
query sees the results too.

Run one from the command line::

    python -m pluvio.plans.jobs enrich_weather --tables /data/tables \
        --first-day 2020-01-06 --last-day 2020-01-31
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.operators import conform, eventlog_upkeep, geocoding, places, renames, users, weather
from pluvio.plans import queries
from pluvio.operators.ordering import next_ids, with_positions
from pluvio.operators.sizing import checked_broadcast
from pluvio.schemas import GEOCODES, PLACE_CATALOG
from pluvio.session import build_session, materialize
from pluvio.sources import archive, catalog, day_log, fetch, intake, runs, tsv
from pluvio.sources.buckets import merge_rows
from pluvio.sources.tables import new_version_path, read_table, table_folders


CATALOG_FOLDERS = {"CNTRY": "countries", "CITY": "cities"}


def refresh_place_catalog(
    spark: SparkSession, tables: str, out: str, categories: Sequence[str] = tuple(CATALOG_FOLDERS)
) -> None:
    """Reload the typed catalogues of ``categories`` from the downloaded lines, replacing earlier versions."""
    typed = catalog.typed_catalog(read_table(spark, tables, "place_catalog"))
    for kind in categories:
        typed.where(F.col("kind") == kind).write.mode("overwrite").parquet(f"{out}/{CATALOG_FOLDERS[kind]}")


def refresh_place_matches(spark: SparkSession, tables: str, out: str) -> None:
    """Recompute and replace the matched-spelling tables countries_in_profiles and cities_in_profiles."""
    geocodes = read_table(spark, tables, "geocodes")
    cat = read_table(spark, tables, "place_catalog")
    places.countries_in_profiles(geocodes, cat).write.mode("overwrite").parquet(f"{out}/countries_in_profiles")
    places.cities_in_profiles(geocodes, cat).write.mode("overwrite").parquet(f"{out}/cities_in_profiles")


def write_catalog_jsonl(spark: SparkSession, tables: str, out: str) -> None:
    """Export the typed catalogues as JSON lines, one folder per kind; a kind's earlier lines are replaced."""
    lines = catalog.catalog_json_lines(catalog.typed_catalog(read_table(spark, tables, "place_catalog")))
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind")
        .text(f"{out}/catalog_jsonl")
    )


def _merge_accounts(spark: SparkSession, tables: str, out: str, accounts: DataFrame, changed: DataFrame) -> str:
    """Write a new accounts version that stores only the buckets of ``changed`` accounts anew; returns its folder."""
    return merge_rows(accounts, table_folders(spark, tables, "accounts", out), changed, "id", f"{out}/accounts")


def enrich_users(
    spark: SparkSession,
    tables: str,
    out: str,
    first_day: dt.date = users.DEFAULT_FIRST_DAY,
    last_day: dt.date = users.DEFAULT_LAST_DAY,
) -> str:
    """Classify recorded profiles of candidate actors and write a new accounts version.

    Rejects (non-integer ids, login clashes) and candidates whose fetches all failed are
    written beside it.  Answered usernames are recorded, so no later run has them as candidates,
    even if their answer gave no account.
    """
    accounts = read_table(spark, tables, "accounts", out)
    fetches = read_table(spark, tables, "profile_fetches")
    answered = read_table(spark, tables, "answered_users", out)
    cands = users.first_candidates(read_table(spark, tables, "repo_events"), accounts, first_day, last_day, answered)
    classified = materialize(users.classify_profiles(cands, fetches), "classified-profiles")
    changed, rejects = users.merge_accounts(accounts, users.profile_updates(classified), only_changed=True)
    target = _merge_accounts(spark, tables, out, accounts, changed)
    rejects.write.mode("overwrite").parquet(f"{out}/accounts_rejects")
    failed = users.failed_attempts(classified.where(F.col("code").isNull()).select("username", "event_userid", "day"), fetches)
    failed.write.mode("overwrite").parquet(f"{out}/profile_fetch_failures")
    newly_answered = classified.where(F.col("code").isNotNull()).select("username", F.col("code").alias("statuscode"), "fetched_at")
    newly_answered.write.mode("append").parquet(f"{out}/answered_users_appended")
    return target


def upsert_accounts(spark: SparkSession, tables: str, out: str) -> str:
    """Merge the latest successful recorded profile of every fetched login; write a new accounts version."""
    accounts = read_table(spark, tables, "accounts", out)
    updates = users.fetched_profile_updates(read_table(spark, tables, "profile_fetches"))
    changed, rejects = users.merge_accounts(accounts, updates, only_changed=True)
    target = _merge_accounts(spark, tables, out, accounts, changed)
    rejects.write.mode("overwrite").parquet(f"{out}/accounts_rejects")
    return target


def follow_renamed_accounts(spark: SparkSession, tables: str, out: str) -> str:
    """Write a new accounts version with the logins in use now; renames that cannot be done are listed beside it."""
    accounts = read_table(spark, tables, "accounts", out)
    planned = materialize(renames.planned_renames(accounts, read_table(spark, tables, "repo_events", out)), "renames")
    target = _merge_accounts(spark, tables, out, accounts, renames.renamed_accounts(accounts, planned, only_changed=True))
    planned.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/accounts_blocked_renames")
    return target


def enrich_weather(
    spark: SparkSession,
    tables: str,
    out: str,
    first_day: dt.date = queries.WEATHER_FIRST_DAY,
    last_day: dt.date = queries.WEATHER_LAST_DAY,
) -> None:
    """Append first-page PRCP and TAVG for pending active place-days; a rerun adds nothing."""
    stored = read_table(spark, tables, "location_weather", out)
    daily = queries.daily_geo_activity(spark, tables, first_day, last_day)
    pending = weather.pending_days(daily, stored)
    values = weather.first_page_values(read_table(spark, tables, "weather_pages"))
    new_rows = weather.absent_rows(stored, weather.weather_rows(pending, values))
    new_rows.write.mode("append").parquet(f"{out}/location_weather_appended")


def insert_weather_if_absent(spark: SparkSession, tables: str, out: str) -> None:
    """Append first-page PRCP and TAVG of all recorded responses for keys not stored yet."""
    stored = read_table(spark, tables, "location_weather", out)
    firsts = weather.first_measurements(read_table(spark, tables, "weather_pages"), 25).where(
        F.col("datatype").isin(*weather.MEASURES)
    )
    cat = read_table(spark, tables, "place_catalog")
    names = checked_broadcast(catalog.catalog_place_names(cat), bound=cat)
    rows = firsts.join(names, "location_id", "left").select(
        F.col("day").cast("timestamp_ntz").alias("day"),
        "datatype",
        F.col("value").cast("decimal(7,2)").alias("value"),
        "location_name",
        "location_id",
        F.lit(0).cast("bigint").alias("count"),
    )
    weather.absent_rows(stored, rows).write.mode("append").parquet(f"{out}/location_weather_appended")


def conform_tables(spark: SparkSession, tables: str, out: str) -> None:
    """Split repositories into valid rows and a quarantine; quarantine violating events, accounts and weather."""
    repos = materialize(conform.conform_repositories(read_table(spark, tables, "repositories")), "conformed-repositories")
    repos.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/repositories")
    repos.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine/repositories")
    checks = {
        "repo_events": conform.conform_events,
        "accounts": conform.conform_accounts,
        "location_weather": conform.conform_location_weather,
    }
    for name, check in checks.items():
        table = read_table(spark, tables, name)
        violations = check(table)
        violations.write.mode("overwrite").parquet(f"{out}/violations/{name}")
        bad_ids = violations.select("id").distinct()
        table.join(bad_ids, table["id"].eqNullSafe(bad_ids["id"]), "left_semi").write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    lookups = {"geocodes": "location", "org_members": "organization"}
    found = materialize(conform.conform_lookup_tables(*(read_table(spark, tables, name) for name in lookups)), "lookup-violations")
    found.write.mode("overwrite").parquet(f"{out}/violations/lookup_tables")
    for name, key in lookups.items():
        table = read_table(spark, tables, name)
        bad = found.where(F.col("table_name") == name).select("row_key").distinct()
        held = table.join(bad, table[key].cast("string").eqNullSafe(bad["row_key"]), "left_semi")
        held.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")


def replace_event_days(spark: SparkSession, log: str, intake_root: str, days: list[dt.date], out: str) -> None:
    """Reload ``days`` of an event log stored by day from intake files; other days stay untouched.

    A day without intake rows becomes empty.  Readers (:func:`pluvio.sources.day_log.read_days`)
    see all days switch at once.  Malformed records are stored below ``out``.
    """
    rows, rejects = tsv.load_events_tsv(spark, intake_root)
    rejects.write.mode("append").parquet(f"{out}/reload_rejects")
    chosen = rows.where(F.to_date("createdat").isin(*(F.lit(str(day)).cast("date") for day in days)))
    fresh = eventlog_upkeep.assign_row_ids(chosen, day_log.read_days(spark, log))
    day_log.replace_days(spark, log, tsv.event_log_rows(fresh), days)


def load_new_files(spark: SparkSession, tables: str, root: str, out: str, checkpoint: str | None = None) -> None:
    """Load every not-yet-loaded intake file below ``root``; the checkpoint, by default below ``out``, remembers files."""
    query = intake.start_intake(
        spark,
        root,
        read_table(spark, tables, "repo_events"),
        f"{out}/repo_events_appended",
        f"{out}/intake_rejects",
        checkpoint or f"{out}/_intake_checkpoint",
    )
    query.awaitTermination()


def refresh_weather_report(spark: SparkSession, tables: str, root: str, store: str) -> DataFrame:
    """Bring everything up to date, from new intake files below ``root`` to stored weather, and return the report.

    ``tables`` is never changed: results go to ``store``, where they become visible together when
    all jobs are done.  Another run goes on from there, or from the job where this one stopped.
    """
    run = runs.open_run(spark, store, tables, "refresh_weather_report")
    steps: dict[str, Callable[[], object]] = {
        "load_new_files": lambda: load_new_files(spark, run, root, run, f"{store}/_intake_checkpoint")
    }
    for job in (enrich_users, geocode_locations, refresh_place_catalog, refresh_place_matches, enrich_weather):
        steps[job.__name__] = partial(job, spark, run, run)
    for name, step in steps.items():
        if not runs.is_done(spark, run, name):
            step()
            runs.mark_done(spark, run, name)
    runs.finish(spark, run)
    return queries.precipitation_report(spark, run)


def import_archive_pushes(spark: SparkSession, tables: str, out: str) -> None:
    """Append the raw archive's push events that the event log lacks; unreadable documents are listed beside them."""
    rows = materialize(queries.import_archive_pushes(spark, tables), "archive-pushes")
    _, rejects = archive.push_events(read_table(spark, tables, "archive_events"))
    rejects.write.mode("overwrite").parquet(f"{out}/archive_rejects")
    rows.drop("archive_id").write.mode("append").parquet(f"{out}/repo_events_appended")


def repair_repeated_loads(spark: SparkSession, tables: str, store: str) -> None:
    """Remove events loaded more than once and count the stored place-days again, as one run in ``store``."""
    run = runs.open_run(spark, store, tables, "repair_repeated_loads")
    repaired = new_version_path(f"{run}/repo_events")
    eventlog_upkeep.without_repeats(read_table(spark, runs.current_tables(spark, store, tables), "repo_events")).write.parquet(repaired)
    weather_rows = materialize(queries.recounted_weather(spark, run, read_table(spark, run, "repo_events")), "recounted-weather")
    weather_rows.write.parquet(new_version_path(f"{run}/location_weather"))
    runs.finish(spark, run)


def merge_geocodes(spark: SparkSession, cache: str, results: DataFrame, out: str) -> str:
    """Write a new version of the geocoder cache with new results merged in; returns its folder.

    ``results`` has the cache's columns (location, fetched, data, city, state, country).
    A result is taken for a location that is not cached or whose cached data is null
    (not yet geocoded); a cached result with data is kept.  The location stays the key; of
    several results for one, the latest counts.
    """
    latest = results.groupBy("location").agg(F.max(F.struct(*GEOCODES.fieldNames()[1:])).alias("result"))
    target = new_version_path(f"{out}/geocodes")
    geocoding.merged(spark.read.schema(GEOCODES).parquet(cache), latest.select("location", "result.*")).write.parquet(target)
    return target


def geocode_locations(spark: SparkSession, tables: str, out: str) -> str:
    """Write a new version of the geocoder cache with the recorded answers merged in.

    Locations still without an answer are listed beside it.
    """
    target = new_version_path(f"{out}/geocodes")
    merged = materialize(queries.geocode_locations(spark, tables), "geocodes")
    merged.write.parquet(target)
    pending = queries.pending_geocode_locations(spark, tables)
    left = pending.join(merged.where("data IS NOT NULL"), "location", "left_anti")
    materialize(left, "unanswered").write.mode("overwrite").parquet(f"{out}/geocode_unanswered")
    return target


def refresh_best_places(spark: SparkSession, tables: str, out: str) -> None:
    """Replace the best place of each profile location and the crosswalk of country codes that follows from them."""
    best = materialize(
        geocoding.best_places(read_table(spark, tables, "geocodes"), read_table(spark, tables, "place_catalog")), "best-places"
    )
    best.select("location", "location_id").write.mode("overwrite").parquet(f"{out}/best_places")
    codes = best.select("geocoder_code", "catalog_code").distinct()
    codes.write.mode("overwrite").parquet(f"{out}/country_codes")


def compact_push_events(spark: SparkSession, tables: str, out: str) -> None:
    """Write the archive's push events as one intake file a day below ``out``/push_events, and the rejects beside them."""
    rows, rejects = archive.push_events(read_table(spark, tables, "archive_events"))
    archive.write_day_files(rows, f"{out}/push_events")
    rejects.write.mode("overwrite").parquet(f"{out}/archive_rejects")


def _record(spark: SparkSession, tables: str, name: str, answers: DataFrame, id_col: str, order: list[str]) -> None:
    """Append fetched answers to the recorded table ``name`` with ids that continue its own."""
    stored = read_table(spark, tables, name)
    new_rows = next_ids(answers, stored, order, id_col).select(*stored.columns)
    new_rows.write.mode("append").parquet(f"{tables}/{name}_appended")


def fetch_weather(
    spark: SparkSession,
    tables: str,
    make_transport: Callable[[], fetch.Transport],
    first_day: dt.date = queries.WEATHER_FIRST_DAY,
    last_day: dt.date = queries.WEATHER_LAST_DAY,
    **options,
) -> None:
    """Request every page of the place-days whose weather is missing and record all answers below ``tables``."""
    requests = queries.weather_requests_needed(spark, tables, first_day, last_day).select("location_id", "day")
    pages = fetch.fetch_all_pages(requests, make_transport, lambda df: materialize(df, "fetched-pages"), **options)
    _record(spark, tables, "weather_pages", pages, "page_id", ["fetched_at", "location_id", "day", "page_offset"])


def fetch_users(spark: SparkSession, tables: str, make_transport: Callable[[], fetch.Transport], **options) -> None:
    """Request the profiles that candidates lack and record the answers below ``tables``."""
    logins = queries.profile_requests_needed(spark, tables).select(F.col("username").alias("login")).distinct()
    answers = materialize(fetch.fetch_profiles(logins, make_transport, **options), "fetched-profiles")
    _record(spark, tables, "profile_fetches", answers, "fetch_id", ["fetched_at", "login"])


def fetch_places(spark: SparkSession, tables: str, make_transport: Callable[[], fetch.Transport], **options) -> str:
    """Download the place catalogue as a new version below ``tables``; raises if a page is missing."""
    save = lambda df: materialize(df, "fetched-places")
    lines, failures = fetch.fetch_place_catalog(spark, make_transport, save, **options)
    if missing := failures.count():
        raise RuntimeError(f"{missing} pages of the place catalogue could not be fetched; the stored one stays")
    target = new_version_path(f"{tables}/place_catalog")
    with_positions(lines, ["category", "record"], "line_no").select(*PLACE_CATALOG.names).write.parquet(target)
    return target


FETCH_JOBS = {"fetch_weather": fetch_weather, "fetch_users": fetch_users, "fetch_places": fetch_places}

JOBS = {
    "refresh_place_catalog": refresh_place_catalog,
    "refresh_place_matches": refresh_place_matches,
    "write_catalog_jsonl": write_catalog_jsonl,
    "enrich_users": enrich_users,
    "upsert_accounts": upsert_accounts,
    "follow_renamed_accounts": follow_renamed_accounts,
    "enrich_weather": enrich_weather,
    "insert_weather_if_absent": insert_weather_if_absent,
    "conform_tables": conform_tables,
    "geocode_locations": geocode_locations,
    "refresh_best_places": refresh_best_places,
    "compact_push_events": compact_push_events,
    "import_archive_pushes": import_archive_pushes,
    "repair_repeated_loads": repair_repeated_loads,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one pluvio job over a tables folder.")
    parser.add_argument("job", choices=sorted([*JOBS, *FETCH_JOBS, "load_new_files", "refresh_weather_report", "replace_event_days"]))
    parser.add_argument("--tables", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="folder receiving the job's tables; by default the tables folder")
    parser.add_argument("--transport", help="package.module:factory of the service client (fetch jobs)")
    parser.add_argument("--first-day", type=dt.date.fromisoformat)
    parser.add_argument("--last-day", type=dt.date.fromisoformat)
    parser.add_argument("--root", help="archive root holding intake files (load_new_files, refresh_weather_report, replace_event_days)")
    parser.add_argument("--categories", nargs="+", choices=sorted(CATALOG_FOLDERS), help="kinds of places (refresh_place_catalog, fetch_places)")
    parser.add_argument("--log", help="day-partitioned event log to reload days of (replace_event_days)")
    parser.add_argument("--days", nargs="*", type=dt.date.fromisoformat, default=[], help="days to reload")
    args = parser.parse_args(argv)
    args.out = args.out or args.tables
    spark = build_session(f"pluvio-{args.job}")
    span = {name: day for name, day in {"first_day": args.first_day, "last_day": args.last_day}.items() if day}
    kinds = {"categories": tuple(args.categories)} if args.categories else {}
    if args.job == "load_new_files":
        load_new_files(spark, args.tables, args.root, args.out)
    elif args.job == "refresh_weather_report":
        refresh_weather_report(spark, args.tables, args.root, args.out).write.mode("overwrite").parquet(f"{args.out}/precipitation_report")
    elif args.job == "replace_event_days":
        replace_event_days(spark, args.log, args.root, args.days, args.out)
    elif args.job in FETCH_JOBS:
        module, factory = args.transport.split(":")
        span = {"fetch_weather": span, "fetch_places": kinds}.get(args.job, {})
        FETCH_JOBS[args.job](spark, args.tables, getattr(import_module(module), factory), **span)
    else:
        span = {"enrich_weather": span, "enrich_users": span, "refresh_place_catalog": kinds}.get(args.job, {})
        JOBS[args.job](spark, args.tables, args.out, **span)


if __name__ == "__main__":
    main()
