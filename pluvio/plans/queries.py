"""Named queries over a folder of stored tables.

Every function takes a session and the folder holding the tables (one Parquet
dataset per table, see :mod:`pluvio.sources.tables`), plus keyword parameters
with the pipeline's defaults, and returns a lazy DataFrame with the columns the
query promises.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions.json import canonical_json
from pluvio.functions.numeric import measurement_decimal
from pluvio.functions.text import exact_id_key, is_blank, prefer_non_empty
from pluvio.functions.time import weekday_sunday0
from pluvio.operators import activity, conform, eventlog, eventlog_upkeep, geocoding, graph, nearest, places, renames, users, weather
from pluvio.operators.ordering import next_ids, with_positions
from pluvio.operators.sizing import checked_broadcast, fits
from pluvio.session import materialize, scratch_path
from pluvio.sources.catalog import catalog_place_names
from pluvio.sources.snapshot import snapshot_roundtrip as roundtrip
from pluvio.sources import archive, catalog, fetch, pages
from pluvio.sources.tables import read_table

WEATHER_FIRST_DAY = dt.date(2020, 1, 6)
WEATHER_LAST_DAY = dt.date(2020, 1, 31)
ALL_DAYS = dt.date(1, 1, 1), dt.date(9999, 12, 30)


def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def _catalog_small(spark: SparkSession, tables: str) -> bool:
    """One size check of the place catalogue, shared by every side derived from it in a query."""
    return fits(_t(spark, tables, "place_catalog"))


def _links(
    spark: SparkSession,
    tables: str,
    spellings: str = "one",
    catalog_small: bool | None = None,
    crosswalk: Mapping[str, str] | None = None,
) -> DataFrame:
    """The place links, computed once and written to the checkpoint folder.

    Each query joins them twice (to keep matched accounts and to fan counts out to
    places); writing them once spares parsing the geocoder cache a second time.
    """
    links = places.profile_place_links(
        _t(spark, tables, "geocodes"), _t(spark, tables, "place_catalog"), spellings, catalog_small, crosswalk
    )
    return materialize(links, "place-links")


# --- places -----------------------------------------------------------------------------


def geocode_address_projection(spark: SparkSession, tables: str) -> DataFrame:
    """First geocoder result's components and first short name, per cached location."""
    return places.address_projection(_t(spark, tables, "geocodes")).select(
        "profile_location",
        F.col("comp_json").alias("comp"),
        F.col("n_components").cast("int").alias("n_components"),
        "shortname",
        "first_types",
    )


def classify_location_level(spark: SparkSession, tables: str) -> DataFrame:
    """Each cached location as 'country', 'city' or 'none' by its first geocoder result."""
    addr = places.address_projection(_t(spark, tables, "geocodes"))
    return addr.select(F.col("profile_location").alias("location"), places.location_level(F.col("comp")).alias("level"))


def countries_in_profiles(
    spark: SparkSession, tables: str, crosswalk: Mapping[str, str] | None = None
) -> DataFrame:
    """Profile spellings naming a catalogue country, one per country code."""
    catalogue = _t(spark, tables, "place_catalog")
    return places.countries_in_profiles(_t(spark, tables, "geocodes"), catalogue, crosswalk=crosswalk)


def cities_in_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Profile spellings naming a catalogue city, one per catalogue city id."""
    return places.cities_in_profiles(_t(spark, tables, "geocodes"), _t(spark, tables, "place_catalog"))


# --- activity ---------------------------------------------------------------------------


def daily_geo_activity(
    spark: SparkSession,
    tables: str,
    first_day=activity.DEFAULT_FIRST_DAY,
    last_day=activity.DEFAULT_LAST_DAY,
    spellings: str = "one",
    crosswalk: Mapping[str, str] | None = None,
) -> DataFrame:
    """Events per day and matched place, through the actor's stored profile location.

    ``crosswalk`` maps the geocoder's country codes to the catalogue's, such as CH to SZ.
    """
    small = _catalog_small(spark, tables)
    return activity.daily_geo_activity(
        _t(spark, tables, "repo_events"),
        _t(spark, tables, "accounts"),
        _links(spark, tables, spellings, small, crosswalk),
        first_day,
        last_day,
        places.links_bound(small, spellings),
    )


def daily_geo_activity_all_spellings(
    spark: SparkSession, tables: str, first_day=activity.DEFAULT_FIRST_DAY, last_day=activity.DEFAULT_LAST_DAY
) -> DataFrame:
    """Events per day and matched place, counting every profile spelling of a place."""
    return daily_geo_activity(spark, tables, first_day, last_day, spellings="all")


def daily_place_totals(
    spark: SparkSession,
    tables: str,
    spellings: str = "one",
    first_day=activity.DEFAULT_FIRST_DAY,
    last_day=activity.DEFAULT_LAST_DAY,
) -> DataFrame:
    """Events per day and resolved place (city preferred over country), summed over spellings."""
    daily = daily_geo_activity(spark, tables, first_day, last_day, spellings)
    return activity.place_totals(daily).select("day", "location_id", "location_name", "events")


def daily_best_place_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Events per day and best-fitting place, with countries found by name instead of by clashing codes."""
    best = geocoding.best_places(_t(spark, tables, "geocodes"), _t(spark, tables, "place_catalog"))
    return activity.best_place_activity(_t(spark, tables, "repo_events"), _t(spark, tables, "accounts"), best)


def organization_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Daily events and active members of each organisation, through its stored membership list."""
    return activity.organization_activity(_t(spark, tables, "repo_events"), _t(spark, tables, "org_members"))


def weekday_activity_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Events per weekday and resolved place, with the number of active days behind each figure."""
    totals = daily_place_totals(spark, tables)
    return (
        totals.withColumn("weekday", weekday_sunday0(F.col("day")))
        .groupBy("location_id", "weekday")
        .agg(
            F.min("location_name").alias("location_name"),
            F.sum("events").cast("bigint").alias("events"),
            F.count_distinct("day").alias("active_days"),
        )
    )


def top_active_places(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The ``n`` resolved places with the most events over the whole span.

    Planned as a per-partition top-n merged once (``TakeOrderedAndProject``); the
    numbering window then runs over at most ``n`` rows.
    """
    per_place = daily_place_totals(spark, tables).groupBy("location_id").agg(
        F.min("location_name").alias("location_name"), F.sum("events").cast("bigint").alias("events")
    )
    top = per_place.orderBy(F.desc("events"), F.asc("location_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("events"), F.asc("location_id")))
    return top.select(rank.cast("int").alias("position"), "location_id", "location_name", "events")


def language_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Events per country and repository language, for events whose actor resolves to a place."""
    small = _catalog_small(spark, tables)
    rows = activity.resolved_actor_rows(
        _t(spark, tables, "repo_events"),
        _t(spark, tables, "accounts"),
        _links(spark, tables, catalog_small=small),
        ["repolanguage"],
        links_bound=small,
    )
    return (
        rows.withColumn("country_code", F.substring("location_id", 6, 2))
        .groupBy("country_code", "repolanguage")
        .agg(F.sum("n").cast("bigint").alias("events"))
    )


def approx_active_users_by_place(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct active actors per day and resolved place.

    Events are counted per actor and day first and an actor has one location, so every row that
    reaches a place is another actor: counting them is exact and cheaper than a sketch.
    """
    events = activity.with_day(
        activity.events_in_range(_t(spark, tables, "repo_events"), activity.DEFAULT_FIRST_DAY, activity.DEFAULT_LAST_DAY)
    )
    bound = _catalog_small(spark, tables)
    links = _links(spark, tables, catalog_small=bound)
    per_actor = activity.actor_counts(events, ["day"])
    acc = activity.located_accounts(_t(spark, tables, "accounts"), links, bound)
    actor_places = per_actor.join(acc, per_actor["uid"] == acc["id"]).select("day", "uid", "location")
    resolved = (
        links.select(
            "profile_location",
            prefer_non_empty(F.col("city_nid"), F.col("country_nid")).alias("location_id"),
            prefer_non_empty(F.col("city"), F.col("country")).alias("location_name"),
        )
        .groupBy("profile_location", "location_id")
        .agg(F.min("location_name").alias("location_name"))
    )
    fan_out = checked_broadcast(resolved, bound=bound)
    rows = actor_places.join(fan_out, actor_places["location"] == fan_out["profile_location"])
    return rows.groupBy("day", "location_id").agg(
        F.min("location_name").alias("location_name"),
        F.count(F.lit(1)).alias("users"),
    )


def approx_place_activity_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each place's daily event totals.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per place; the rank
    error is at most ``active_days / accuracy``.
    """
    totals = daily_place_totals(spark, tables)
    q = F.percentile_approx("events", [0.5, 0.9], accuracy)
    return (
        totals.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("active_days"), q.alias("q"))
        .select(
            "location_id",
            F.col("active_days").cast("bigint").alias("active_days"),
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
        )
    )


# --- accounts and profiles --------------------------------------------------------------


def user_candidates(
    spark: SparkSession,
    tables: str,
    first_day=activity.DEFAULT_FIRST_DAY,
    last_day=activity.DEFAULT_LAST_DAY,
    include_unknown: bool = False,
) -> DataFrame:
    """Actors seen in a date range whose stored profile still lacks a location."""
    return users.user_candidates(
        _t(spark, tables, "repo_events"), _t(spark, tables, "accounts"), first_day, last_day, include_unknown
    )


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    cands = users.first_candidates(
        _t(spark, tables, "repo_events"), _t(spark, tables, "accounts"), answered=_t(spark, tables, "answered_users")
    )
    return users.classify_profiles(cands, _t(spark, tables, "profile_fetches"))


def classify_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Each candidate's recorded profile response as a stored-user update (200, 204 or 404)."""
    return _classified(spark, tables).select("username", "event_userid", "id", "login", "location", "code")


def profile_requests_needed(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates with no usable recorded profile response: the request list for the profile fetch."""
    pending = _classified(spark, tables).where(F.col("code").isNull()).select("username", "event_userid", "day")
    return users.failed_attempts(pending, _t(spark, tables, "profile_fetches"))


def profile_refetch_queue(
    spark: SparkSession, tables: str, as_of: dt.datetime = dt.datetime(2020, 5, 1), age_days: int = 14
) -> DataFrame:
    """Candidates whose latest profile answer is over ``age_days`` old at ``as_of``, most active first."""
    events = _t(spark, tables, "repo_events")
    candidates = users.first_candidates(events, _t(spark, tables, "accounts"))
    before = as_of - dt.timedelta(days=age_days)
    queue = users.refetch_queue(events, candidates, _t(spark, tables, "profile_fetches"), before)
    return with_positions(queue, [F.desc("events"), F.asc("username")]).select(
        "position", "username", "event_userid", "last_answer", "events"
    )


def enrich_users(spark: SparkSession, tables: str) -> DataFrame:
    """Stored accounts after merging every candidate's classified profile response."""
    merged, _ = users.merge_accounts(_t(spark, tables, "accounts"), users.profile_updates(_classified(spark, tables)))
    return merged


def upsert_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored accounts after merging the latest successful recorded profile of every body id."""
    accounts = _t(spark, tables, "accounts")
    merged, _ = users.merge_accounts(accounts, users.fetched_profile_updates(_t(spark, tables, "profile_fetches")))
    return merged.select("id", "login", "location", "statuscode", "name", "company", "bio", "type", "fetched")


def follow_renamed_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored accounts under the logins they use now, so that renamed people are not taken for missing."""
    accounts = _t(spark, tables, "accounts")
    return renames.renamed_accounts(accounts, renames.planned_renames(accounts, _t(spark, tables, "repo_events")))


def login_clashes(spark: SparkSession, tables: str) -> DataFrame:
    """Logins returned under an id other than the stored account holding that login."""
    return users.login_clashes(_t(spark, tables, "accounts"), _t(spark, tables, "profile_fetches"))


def account_places(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue places each stored account's profile location resolves to."""
    small = _catalog_small(spark, tables)
    links = checked_broadcast(_links(spark, tables, catalog_small=small), bound=small)
    acc = _t(spark, tables, "accounts").select("id", "location").where(F.col("location").isNotNull())
    j = acc.join(links, acc["location"] == links["profile_location"])
    return j.select(
        "id",
        "location",
        "country_nid",
        "city_nid",
        F.coalesce("city_nid", "country_nid").alias("location_id"),
        F.when(F.col("city_nid").isNotNull(), F.col("city")).otherwise(F.col("country")).alias("location_name"),
    )


def account_status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Stored accounts by status code and by the state of their location text."""
    loc = F.col("location")
    state = (
        F.when(loc.isNull(), "null")
        .when(loc == "", "empty")
        .when(is_blank(loc), "blank")
        .otherwise("text")
    )
    return (
        _t(spark, tables, "accounts")
        .groupBy("statuscode", state.alias("location_state"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def pending_geocode_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Profile location strings still to geocode, with how many accounts use each."""
    acc = _t(spark, tables, "accounts").where(F.col("location").isNotNull() & ~is_blank(F.col("location")))
    per_location = acc.groupBy("location").agg(F.count(F.lit(1)).alias("n_accounts"))
    done = _t(spark, tables, "geocodes").where(F.col("data").isNotNull()).select("location")
    return per_location.join(done, "location", "left_anti")


def geocode_locations(spark: SparkSession, tables: str) -> DataFrame:
    """The geocoder cache after merging the latest recorded answer of every location still to geocode."""
    pending = pending_geocode_locations(spark, tables).select("location")
    answers = geocoding.answered(_t(spark, tables, "geocoder_answers")).join(pending, "location", "left_semi")
    return geocoding.merged(_t(spark, tables, "geocodes"), answers)


def unmatched_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Locations of active accounts that match no catalogue place, with their activity."""
    per_actor = (
        _t(spark, tables, "repo_events")
        .select(exact_id_key(F.col("userid")).alias("id"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    links = _links(spark, tables).select("profile_location").distinct()
    acc = (
        _t(spark, tables, "accounts")
        .select("id", "location")
        .where(F.col("location").isNotNull() & ~is_blank(F.col("location")))
    )
    active = acc.join(per_actor, "id")
    unmatched = active.join(links, active["location"] == links["profile_location"], "left_anti")
    geocoded = _t(spark, tables, "geocodes").where(F.col("data").isNotNull()).select(
        "location", F.lit(True).alias("geocoded")
    )
    return (
        unmatched.groupBy("location")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("events").cast("bigint").alias("events"))
        .join(geocoded, "location", "left")
        .select("location", "accounts", "events", F.coalesce("geocoded", F.lit(False)).alias("geocoded"))
    )


# --- weather ----------------------------------------------------------------------------


def flatten_weather_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per reading of every successful weather response page, with its position."""
    return pages.flatten_pages(_t(spark, tables, "weather_pages"))


def first_measurements(spark: SparkSession, tables: str, max_readings: int | None = 25) -> DataFrame:
    """First reading per place, day and measure in response order, not averaged over stations."""
    return weather.first_measurements(_t(spark, tables, "weather_pages"), max_readings)


def preview_readings(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The first ``n`` readings of each place-day response, for inspection."""
    return weather.preview_readings(_t(spark, tables, "weather_pages"), n)


def pages_to_fetch(spark: SparkSession, tables: str) -> DataFrame:
    """Response pages still to request for each place-day."""
    return weather.pages_to_fetch(_t(spark, tables, "weather_pages"))


def stored_weather_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stored weather rows per calendar date and place id."""
    return (
        _t(spark, tables, "location_weather")
        .groupBy(F.to_date("day").alias("date"), "location_id")
        .agg(F.count(F.lit(1)).alias("stored"))
    )


def pending_weather_days(
    spark: SparkSession, tables: str, first_day=WEATHER_FIRST_DAY, last_day=WEATHER_LAST_DAY
) -> DataFrame:
    """Active place-days with nothing stored on that date for their city or country id."""
    daily = daily_geo_activity(spark, tables, first_day, last_day)
    return weather.pending_days(daily, _t(spark, tables, "location_weather"))


def weather_requests_needed(
    spark: SparkSession, tables: str, first_day=WEATHER_FIRST_DAY, last_day=WEATHER_LAST_DAY
) -> DataFrame:
    """Pending place-days without a recorded successful first page: the weather fetch's request list."""
    pending = pending_weather_days(spark, tables, first_day, last_day)
    per_request = pending.groupBy("location_id", "day").agg(F.sum("count").cast("bigint").alias("events"))
    have = (
        _t(spark, tables, "weather_pages")
        .where((F.col("status") == 200) & (F.col("page_offset") == 1))
        .select("location_id", "day")
    )
    return per_request.join(have, ["location_id", "day"], "left_anti")


def fetch_weather_pages(
    spark: SparkSession,
    tables: str,
    first_day=WEATHER_FIRST_DAY,
    last_day=WEATHER_LAST_DAY,
    service: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Outcome of requesting every response page of the place-days that still need weather.

    ``service`` answers page requests (see :func:`pluvio.sources.fetch.all_weather_pages`); by
    default the recorded answers do, in the order in which they came.
    """
    place_days = pending_weather_days(spark, tables, first_day, last_day).select("location_id", "day").distinct()
    recorded = _t(spark, tables, "weather_pages")
    answers = fetch.all_weather_pages(
        materialize(place_days, "place-days"),
        service or (lambda requests: fetch.recorded_weather_pages(requests, recorded)),
        lambda answers: materialize(answers, "page-answers"),
    )
    return fetch.page_outcomes(answers)


def densify_measurements(spark: SparkSession, tables: str) -> DataFrame:
    """One PRCP and one TAVG row per pending place-day, gaps filled with empty markers."""
    return weather.densify(pending_weather_days(spark, tables), first_measurements(spark, tables, 25))


def enrich_weather(
    spark: SparkSession, tables: str, first_day=WEATHER_FIRST_DAY, last_day=WEATHER_LAST_DAY
) -> DataFrame:
    """Stored weather after appending first-page PRCP and TAVG for every pending active place-day."""
    stored = _t(spark, tables, "location_weather")
    pending = pending_weather_days(spark, tables, first_day, last_day)
    values = weather.first_page_values(_t(spark, tables, "weather_pages"))
    return weather.append_absent(stored, weather.weather_rows(pending, values))


def insert_weather_if_absent(spark: SparkSession, tables: str) -> DataFrame:
    """Stored weather after inserting first-page PRCP and TAVG of all recorded responses, never overwriting."""
    firsts = first_measurements(spark, tables, 25).where(F.col("datatype").isin(*weather.MEASURES))
    cat = _t(spark, tables, "place_catalog")
    names = checked_broadcast(catalog_place_names(cat), bound=cat)
    rows = firsts.join(names, "location_id", "left").select(
        F.col("day").cast("timestamp_ntz").alias("day"),
        "datatype",
        measurement_decimal(F.col("value")).alias("value"),
        "location_name",
        "location_id",
        F.lit(0).cast("bigint").alias("count"),
    )
    return weather.append_absent(_t(spark, tables, "location_weather"), rows)


def nearest_weather_activity(spark: SparkSession, tables: str, max_km: float | None = None) -> DataFrame:
    """Daily events of every geocoded profile location beside the weather of the nearest city that has any that day.

    Locations without a catalogue match count too.  A day's precipitation and temperature may
    come from different cities; without one within ``max_km`` they are null.
    """
    geocodes = _t(spark, tables, "geocodes")
    points = geocoding.location_points(geocodes)
    cities = geocoding.city_points(points, geocoding.best_places(geocodes, _t(spark, tables, "place_catalog")))
    readings = first_measurements(spark, tables).where(F.col("datatype").isin(*weather.MEASURES) & F.col("value").isNotNull())
    reporting = readings.select("location_id", "day", "datatype", "value").join(cities, "location_id")
    active = activity.location_activity(_t(spark, tables, "repo_events"), _t(spark, tables, "accounts")).join(points, "location")
    asked = active.withColumn("datatype", F.explode(F.array(*map(F.lit, weather.MEASURES))))
    found = nearest.with_nearest(asked, materialize(reporting, "reporting-cities"), ["day", "datatype"], max_km)
    return found.select("day", "location", "datatype", "events", "location_id", "value", "distance_km")


def _stored_pivot(location_weather: DataFrame) -> DataFrame:
    """Per (date, location_id): prcp and tavg values and flags for stored rows."""
    is_p = F.col("datatype") == "PRCP"
    is_t = F.col("datatype") == "TAVG"
    return location_weather.groupBy(F.to_date("day").alias("day"), "location_id").agg(
        F.max(F.when(is_p, F.col("value"))).alias("prcp"),
        F.max(F.when(is_t, F.col("value"))).alias("tavg"),
        F.lit(True).alias("any_stored"),
    )


def activity_beside_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Daily events per resolved place next to the stored precipitation and mean temperature."""
    totals = daily_place_totals(spark, tables)
    stored = _stored_pivot(_t(spark, tables, "location_weather"))
    return totals.join(stored, ["day", "location_id"], "left").select(
        "day", "location_id", "location_name", "events", "prcp", "tavg"
    )


def weather_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, how many active resolved places have stored precipitation, temperature or any weather."""
    totals = daily_place_totals(spark, tables, first_day=WEATHER_FIRST_DAY, last_day=WEATHER_LAST_DAY)
    stored = _stored_pivot(_t(spark, tables, "location_weather"))
    j = totals.join(stored, ["day", "location_id"], "left")
    return j.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_places"),
        F.count_if(F.col("prcp").isNotNull()).alias("with_prcp"),
        F.count_if(F.col("tavg").isNotNull()).alias("with_tavg"),
        F.count_if(F.col("any_stored").isNotNull()).alias("with_any"),
    )


def precipitation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored daily precipitation beside event counts, best-covered place names first.

    location_count counts stored rows of any measure per non-null place name, so
    namesake cities are pooled.  position numbers the report order without moving
    the rows to one task.
    """
    lw = _t(spark, tables, "location_weather")
    per_name = lw.where(F.col("location_name").isNotNull()).groupBy("location_name").agg(
        F.count(F.lit(1)).alias("location_count")
    )
    rows = lw.where(F.col("datatype") == "PRCP").join(per_name, "location_name", "left").select(
        "day",
        weekday_sunday0(F.col("day")).alias("weekday"),
        "datatype",
        F.col("value").alias("measurement"),
        "location_name",
        F.col("count").alias("commit_count"),
        F.col("location_count").cast("bigint").alias("location_count"),
    )
    order = [
        F.col("location_count").desc_nulls_first(),
        F.col("location_name").asc_nulls_last(),
        F.col("measurement").asc_nulls_last(),
        F.col("day").asc(),
        F.col("commit_count").asc(),
    ]
    return with_positions(rows, order).select(
        "position", "day", "weekday", "datatype", "measurement", "location_name", "commit_count", "location_count"
    )


def rain_vs_dry_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per place, mean stored daily event count on days with precipitation versus dry days."""
    rows = _t(spark, tables, "location_weather").where(
        (F.col("datatype") == "PRCP") & F.col("value").isNotNull()
    )
    rainy = F.col("value") > 0
    dry = F.col("value") == 0
    return rows.groupBy("location_id").agg(
        F.count_if(rainy).alias("rainy_days"),
        F.count_if(dry).alias("dry_days"),
        F.avg(F.when(rainy, F.col("count").cast("double"))).alias("mean_count_rainy"),
        F.avg(F.when(dry, F.col("count").cast("double"))).alias("mean_count_dry"),
    )


def rain_activity_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Per place, the least-squares line of stored daily event count on stored precipitation."""
    rows = _t(spark, tables, "location_weather").where(
        (F.col("datatype") == "PRCP") & F.col("value").isNotNull()
    ).select("location_id", F.col("value").cast("double").alias("x"), F.col("count").cast("double").alias("y"))
    # Population moments never divide; slope and r2 divide only where the filter below keeps
    # places with two or more distinct values, and try_divide keeps other places error-free.
    stats = rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("x").alias("distinct_x"),
        F.covar_pop("y", "x").alias("cov"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )
    slope = F.try_divide(F.col("cov"), F.col("var_x"))
    r2 = F.when(F.col("var_y") > 0, F.try_divide(F.col("cov") * F.col("cov"), F.col("var_x") * F.col("var_y")))
    return stats.where((F.col("n") >= 5) & (F.col("distinct_x") >= 2)).select(
        "location_id",
        F.col("n").cast("bigint").alias("n"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        r2.alias("r2"),
    )


def weather_effect_on_activity(spark: SparkSession, tables: str) -> DataFrame:
    """How precipitation and mean temperature move daily activity over all places, place and weekday accounted for."""
    value = lambda measure: F.max(F.when(F.col("datatype") == measure, F.col("value")))
    measured = (
        first_measurements(spark, tables, 25)
        .groupBy("location_id", "day")
        .agg(value("PRCP").alias("prcp"), value("TAVG").alias("tavg"))
        .where("prcp IS NOT NULL AND tavg IS NOT NULL")
    )
    observed = daily_place_totals(spark, tables, "all").join(measured, ["location_id", "day"])
    return weather.effect_on_activity(observed.withColumn("weekday", weekday_sunday0(F.col("day"))))


# --- event log profiles -----------------------------------------------------------------


def daily_user_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Events per day and actor id over the whole log, the pre-aggregate for skewed place counts."""
    return eventlog.daily_user_activity(_t(spark, tables, "repo_events"))


def event_type_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Events per day and event type over the whole log, with distinct actors."""
    return eventlog.event_type_daily_counts(_t(spark, tables, "repo_events"))


def compact_push_events(spark: SparkSession, tables: str) -> DataFrame:
    """The raw archive's push events with the fields that the event log keeps."""
    return archive.push_events(_t(spark, tables, "archive_events"))[0].drop("event_id")


def import_archive_pushes(spark: SparkSession, tables: str) -> DataFrame:
    """Rows that the raw archive's push events add to the event log: each once, with the repository's language."""
    log = _t(spark, tables, "repo_events")
    pushes, _ = archive.push_events(_t(spark, tables, "archive_events"))
    new = materialize(eventlog_upkeep.pushes_to_add(pushes, log), "new-pushes")
    with_language = eventlog_upkeep.with_language(new, log, _t(spark, tables, "repositories"))
    return next_ids(with_language, log, ["archive_id"]).select(
        "archive_id", "id", "type", "createdat", "repoid", "reponame", "userid", "username", "repolanguage"
    )


def repair_repeated_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Stored weather with its counts taken again from the event log, with events loaded repeatedly counted once."""
    return recounted_weather(spark, tables, eventlog_upkeep.without_repeats(_t(spark, tables, "repo_events")))


def recounted_weather(spark: SparkSession, tables: str, events: DataFrame) -> DataFrame:
    """Stored weather with the counts that ``events`` give for its days and places."""
    kept = materialize(events.where(F.col("createdat").isNotNull()).select("userid", "createdat"), "kept-events")
    small = _catalog_small(spark, tables)
    links = _links(spark, tables, catalog_small=small)
    daily = activity.daily_geo_activity(kept, _t(spark, tables, "accounts"), links, *ALL_DAYS, places.links_bound(small))
    days = kept.select(F.to_date("createdat").alias("day")).distinct()
    return weather.recounted(_t(spark, tables, "location_weather"), activity.place_totals(daily), days)


def duplicate_event_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of event rows identical in everything but their id."""
    return eventlog.duplicate_loads(_t(spark, tables, "repo_events"))


def late_event_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How late events arrive relative to load order, per whole hour of lateness."""
    return eventlog.lateness_profile(_t(spark, tables, "repo_events"))


def actor_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Actor ids and usernames linked through events, grouped into connected components."""
    return graph.identity_groups(_t(spark, tables, "repo_events"))


# --- conformance ------------------------------------------------------------------------


def conform_repositories(spark: SparkSession, tables: str) -> DataFrame:
    """Repositories with declared defaults applied and the first failing rule as reason."""
    return conform.conform_repositories(_t(spark, tables, "repositories"))


def conform_events(spark: SparkSession, tables: str) -> DataFrame:
    """Every violation of the event log's declared lengths and key."""
    return conform.conform_events(_t(spark, tables, "repo_events"))


def conform_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Every violation of the accounts table's key, login presence, uniqueness and length."""
    return conform.conform_accounts(_t(spark, tables, "accounts"))


def conform_location_weather(spark: SparkSession, tables: str) -> DataFrame:
    """Every violation of the stored weather's key, lengths and value range."""
    return conform.conform_location_weather(_t(spark, tables, "location_weather"))


def conform_lookup_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Every violation of the geocoder cache's and the membership table's keys and JSON column."""
    return conform.conform_lookup_tables(_t(spark, tables, "geocodes"), _t(spark, tables, "org_members"))


# --- catalogue and geocoder cache -------------------------------------------------------


def refresh_place_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue lines typed: line_no, kind, id, name, mindate, maxdate."""
    return catalog.typed_catalog(_t(spark, tables, "place_catalog"))


def discover_catalog_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct top-level keys of the raw catalogue records, with how many records carry each."""
    return catalog.catalog_keys(_t(spark, tables, "place_catalog"))


def write_catalog_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """The typed catalogue as JSON lines in the catalogue's own record format, with their kind."""
    return catalog.catalog_json_lines(refresh_place_catalog(spark, tables))


def namesake_city_names(spark: SparkSession, tables: str) -> DataFrame:
    """City names held by several catalogue city ids."""
    typed = catalog.typed_catalog(_t(spark, tables, "place_catalog")).where(
        (F.col("kind") == "CITY") & (F.instr("name", ", ") > 0)
    )
    named = typed.select(F.substring_index("name", ", ", 1).alias("city_name"), "id").distinct()
    return (
        named.groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("ids"), F.count_distinct(F.substring("id", 6, 2)).alias("countries"))
        .where(F.col("ids") > 1)
    )


def places_without_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Active place-days outside the catalogue's recorded data period for that place."""
    cat = _t(spark, tables, "place_catalog")
    periods = checked_broadcast(
        catalog.typed_catalog(cat).select(F.col("id").alias("location_id"), "mindate", "maxdate").distinct(),
        bound=cat,
    )
    totals = daily_place_totals(spark, tables)
    j = totals.join(periods, "location_id")
    outside = (F.col("day") < F.to_date("mindate")) | (F.col("day") > F.to_date("maxdate"))
    return j.where(outside).select("day", "location_id", "mindate", "maxdate")


def geocode_result_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """How many profile strings share each identical geocoder result, most common first.

    Results are compared as parsed JSON, with numbers by value.
    """
    key = canonical_json("data")
    groups = (
        _t(spark, tables, "geocodes")
        .groupBy(key.alias("data"))
        .agg(F.min("location").alias("sample_location"), F.count(F.lit(1)).alias("locations"))
    )
    return with_positions(groups, [F.desc("locations"), F.asc("sample_location")]).select(
        "position", "sample_location", "locations", "data"
    )


def geocode_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """One-row funnel from cached profile strings to catalogue matches, with shares."""
    catalogue = _t(spark, tables, "place_catalog")
    return places.coverage(_t(spark, tables, "geocodes"), catalogue)


def fetch_failure_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Failed recorded requests to the profile and weather services per day and status."""
    prof = (
        _t(spark, tables, "profile_fetches")
        .where(~F.col("status").isin(200, 404))
        .groupBy(F.lit("profile").alias("source"), F.to_date("fetched_at").alias("date"), "status")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("login").alias("keys"))
    )
    wx = (
        _t(spark, tables, "weather_pages")
        .where(F.col("status") != 200)
        .groupBy(F.lit("weather").alias("source"), F.to_date("fetched_at").alias("date"), "status")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_distinct("location_id", "day").alias("keys"))
    )
    return prof.unionByName(wx)


# --- snapshots --------------------------------------------------------------------------


def snapshot_roundtrip(spark: SparkSession, tables: str, dest: str | None = None) -> DataFrame:
    """Export every stored table compressed with a manifest, restore it, and compare with the original.

    ``dest`` defaults to a new folder below the session's checkpoint folder.
    """
    return roundtrip(spark, tables, dest or scratch_path(spark, "snapshot"))


def station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per place-day, readings, stations and measures on the latest first response page, and the listed total."""
    return weather.station_coverage(_t(spark, tables, "weather_pages")).select(
        "location_id",
        "day",
        F.col("readings").cast("bigint").alias("readings"),
        F.col("stations").cast("bigint").alias("stations"),
        F.col("measures").cast("bigint").alias("measures"),
        F.col("listed").cast("int").alias("listed"),
    )
