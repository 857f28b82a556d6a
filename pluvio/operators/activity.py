"""Activity per day and place.

Events reach a place through their actor's stored account: the event's ``userid``
text must equal the account id written in decimal, and the account's profile
location must be a matched spelling of a catalogue place.

Plan shape, chosen for a log where one actor may hold a large share of the rows:

1. filter the day range in the Parquet scan and count events per (day, actor id);
   the partial aggregate collapses a busy actor's rows before any shuffle;
2. keep only accounts whose location is matched (semi-join to the bounded link
   table), then join the per-actor counts to them on a long key;
3. sum per (day, location) before joining the link table, so namesake-city
   fan-out happens on aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.text import exact_id_key, prefer_non_empty
from pluvio.functions.time import day_end, day_start
from pluvio.operators.sizing import checked_broadcast, fits

DEFAULT_FIRST_DAY = dt.date(2020, 1, 1)
DEFAULT_LAST_DAY = dt.date(2020, 3, 31)


def events_in_range(events: DataFrame, first_day, last_day) -> DataFrame:
    """Events with ``first_day <= createdat < last_day + 1 day`` (half-open days).

    When the log is stored partitioned by a ``day`` column, the same bounds on ``day``
    let the scan skip whole partitions.
    """
    cond = (F.col("createdat") >= day_start(first_day)) & (F.col("createdat") < day_end(last_day))
    if "day" in events.columns:
        cond = cond & (F.col("day") >= day_start(first_day).cast("date")) & (F.col("day") <= day_start(last_day).cast("date"))
    return events.where(cond)


def with_day(events: DataFrame) -> DataFrame:
    """Adds ``day``, the calendar date of createdat."""
    return events.withColumn("day", F.to_date("createdat"))


def located_accounts(accounts: DataFrame, links: DataFrame, links_bound: DataFrame | bool | None = None) -> DataFrame:
    """(id, location) of accounts whose location is a matched profile spelling.

    ``links_bound`` is a table with at least as many rows as ``links`` (see
    :func:`pluvio.operators.sizing.checked_broadcast`).
    """
    spellings = checked_broadcast(links.select("profile_location"), bound=links_bound)
    acc = accounts.select("id", "location").where(F.col("location").isNotNull())
    return acc.join(spellings, acc["location"] == spellings["profile_location"], "left_semi")


def actor_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    """Event rows per (keys, actor), the actor as a long account key; unmatched ids are dropped."""
    return (
        events.select(*keys, exact_id_key(F.col("userid")).alias("uid"))
        .where(F.col("uid").isNotNull())
        .groupBy(*keys, "uid")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def located_counts(
    events: DataFrame, accounts: DataFrame, links: DataFrame, keys: list[str], links_bound: DataFrame | bool | None = None
) -> DataFrame:
    """Event rows per (keys, profile location) for actors with a matched location."""
    per_actor = actor_counts(events, keys)
    acc = located_accounts(accounts, links, links_bound)
    joined = per_actor.join(acc, per_actor["uid"] == acc["id"])
    return joined.groupBy(*keys, "location").agg(F.sum("n").alias("n"))


def daily_geo_activity(
    events: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    first_day=DEFAULT_FIRST_DAY,
    last_day=DEFAULT_LAST_DAY,
    links_bound: DataFrame | bool | None = None,
) -> DataFrame:
    """Events per day and matched place.

    One row per day and distinct (profile_location, country, country_nid, city, city_nid);
    ``count`` counts every event row, and a location matching several namesake cities
    counts fully for each.
    """
    if links_bound is None:
        links_bound = fits(links)
    ev = with_day(events_in_range(events, first_day, last_day))
    per_location = located_counts(ev, accounts, links, ["day"], links_bound)
    fan_out = checked_broadcast(links, bound=links_bound)
    joined = per_location.join(fan_out, per_location["location"] == fan_out["profile_location"])
    return joined.select(
        "day",
        F.col("n").cast("bigint").alias("count"),
        "profile_location",
        "country",
        "country_nid",
        "city",
        "city_nid",
    )


def place_totals(daily: DataFrame) -> DataFrame:
    """Per (day, location_id): location_name and events, resolving city over country."""
    resolved = daily.select(
        "day",
        prefer_non_empty(F.col("city_nid"), F.col("country_nid")).alias("location_id"),
        prefer_non_empty(F.col("city"), F.col("country")).alias("location_name"),
        "count",
    )
    return resolved.groupBy("day", "location_id").agg(
        F.min("location_name").alias("location_name"), F.sum("count").cast("bigint").alias("events")
    )


def resolved_actor_rows(
    events: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    keys: list[str],
    first_day=DEFAULT_FIRST_DAY,
    last_day=DEFAULT_LAST_DAY,
    links_bound: DataFrame | bool | None = None,
) -> DataFrame:
    """Event counts per (keys, location_id, location_name), once per distinct resolved place.

    Used where a query needs event attributes beyond the day (language, actor) under
    the resolved place.
    """
    if links_bound is None:
        links_bound = fits(links)
    ev = with_day(events_in_range(events, first_day, last_day))
    per_location = located_counts(ev, accounts, links, keys, links_bound)
    resolved = (
        links.select(
            "profile_location",
            prefer_non_empty(F.col("city_nid"), F.col("country_nid")).alias("location_id"),
            prefer_non_empty(F.col("city"), F.col("country")).alias("location_name"),
        )
        .groupBy("profile_location", "location_id")
        .agg(F.min("location_name").alias("location_name"))
    )
    fan_out = checked_broadcast(resolved, bound=links_bound)
    return per_location.join(fan_out, per_location["location"] == fan_out["profile_location"]).drop(
        "profile_location"
    )


def best_place_activity(events: DataFrame, accounts: DataFrame, best_places: DataFrame) -> DataFrame:
    """Events per day and best place (location, location_id) of the actor's profile location, over the whole log."""
    per_actor = actor_counts(with_day(events.where(F.col("createdat").isNotNull())), ["day"])
    placed = accounts.select("id", "location").join(best_places, "location").select("id", "location_id").distinct()
    joined = per_actor.join(placed, per_actor["uid"] == placed["id"])
    return joined.groupBy("day", "location_id").agg(F.sum("n").cast("bigint").alias("events"))


def location_activity(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Events per day and exact profile location of the actor, over the whole log."""
    per_actor = actor_counts(with_day(events.where(F.col("createdat").isNotNull())), ["day"])
    located = accounts.where(F.col("location").isNotNull()).select("id", "location")
    joined = per_actor.join(located, per_actor["uid"] == located["id"])
    return joined.groupBy("day", "location").agg(F.sum("n").cast("bigint").alias("events"))


def organization_activity(events: DataFrame, org_members: DataFrame) -> DataFrame:
    """Events and active members per organization and day, over the whole log.

    Events are counted per actor first, so neither a busy member nor a long list moves
    single events to the join.
    """
    per_actor = actor_counts(with_day(events.where(F.col("createdat").isNotNull())), ["day"])
    members = org_members.select("organization", F.explode("members").alias("uid")).where(F.col("uid").isNotNull()).distinct()
    return per_actor.join(members, "uid").groupBy("organization", "day").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("active_members")
    )
