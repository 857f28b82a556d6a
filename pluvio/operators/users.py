"""Accounts that still need a profile, classification of recorded profiles, and keyed merges.

An actor is a candidate when its stored account has no location and has not been
marked missing (404) or empty (204).  Candidate search first reduces the event
log to distinct (day, username, userid) — a busy actor contributes one row per
day — and only then joins the accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.text import decimal_integer, exact_id_key, non_empty
from pluvio.operators.activity import DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY, events_in_range, with_day
from pluvio.sources.profiles import decoded_fetches, latest_answers

ACCOUNT_COLUMNS = [
    "id",
    "login",
    "name",
    "company",
    "location",
    "bio",
    "email",
    "blog",
    "type",
    "followers",
    "following",
    "created",
    "modified",
    "fetched",
    "statuscode",
]


def user_candidates(
    events: DataFrame,
    accounts: DataFrame,
    first_day=DEFAULT_FIRST_DAY,
    last_day=DEFAULT_LAST_DAY,
    include_unknown: bool = False,
) -> DataFrame:
    """Actors whose profile needs fetching, one per (day, username).

    Kept: events whose account has a null location and a status other than 404 and 204
    (a null status fails).  ``include_unknown`` also keeps events without an account and
    accounts with null location and null status.  Per (day, username) the row with the
    smallest userid text (nulls last) wins.
    """
    seen = (
        with_day(events_in_range(events, first_day, last_day))
        .select("day", "username", "userid")
        .distinct()
        .withColumn("uid", exact_id_key(F.col("userid")))
    )
    acc = accounts.select(
        F.col("id").alias("stored_userid"), F.col("login").alias("stored_login"), "location", "statuscode"
    )
    joined = seen.join(acc, seen["uid"] == acc["stored_userid"], "left")
    has_account = F.col("stored_userid").isNotNull()
    no_location = F.col("location").isNull()
    keep = has_account & no_location & ~F.col("statuscode").isin(404, 204)
    keep = F.coalesce(keep, F.lit(False))
    if include_unknown:
        keep = keep | ~has_account | (no_location & F.col("statuscode").isNull())
    best = F.min(
        F.struct(
            F.col("userid").isNull().alias("null_id"), "userid", "stored_login", "stored_userid", "location"
        )
    ).alias("b")
    return (
        joined.where(keep)
        .groupBy("day", "username")
        .agg(best)
        .select("day", "username", "b.userid", "b.stored_login", "b.stored_userid", "b.location")
    )


def first_candidates(
    events: DataFrame,
    accounts: DataFrame,
    first_day=DEFAULT_FIRST_DAY,
    last_day=DEFAULT_LAST_DAY,
    answered: DataFrame | None = None,
) -> DataFrame:
    """One candidate per non-null username over the whole span, at its earliest day: username, event_userid, day.

    Usernames in ``answered`` are left out.  Their answer may have given no account for the
    event's userid, so the accounts alone do not tell.
    """
    cands = user_candidates(events, accounts, first_day, last_day, include_unknown=True).where(F.col("username").isNotNull())
    if answered is not None:
        cands = cands.join(answered.select("username"), "username", "left_anti")
    first = F.min(F.struct("day", "userid")).alias("f")
    return cands.groupBy("username").agg(first).select(
        "username", F.col("f.userid").alias("event_userid"), F.col("f.day").alias("day")
    )


def classify_profiles(candidates: DataFrame, profile_fetches: DataFrame) -> DataFrame:
    """The update each candidate's latest answered profile response implies.

    404 gives (event id, username, null, 404); a 200 body with a null or empty location
    gives (event id, body login, body location, 204); another 200 gives (body id, body
    login, body location, 200); no answer gives nulls.  The event id is the candidate's
    userid read as a decimal integer.
    """
    answers = latest_answers(profile_fetches)
    c = candidates.withColumn("login_key", F.lower("username"))
    j = c.join(answers, "login_key", "left")
    event_id = decimal_integer(F.col("event_userid"))
    status = F.col("status")
    empty = ~non_empty(F.col("body_location"))
    code = F.when(status == 404, 404).when((status == 200) & empty, 204).when(status == 200, 200)
    return j.select(
        "username",
        "event_userid",
        "day",
        F.when(status == 404, event_id).when((status == 200) & empty, event_id).when(status == 200, F.col("body_id")).alias("id"),
        F.when(status == 404, F.col("username")).when(status == 200, F.col("body_login")).alias("login"),
        F.when(status == 200, F.col("body_location")).alias("location"),
        code.cast("int").alias("code"),
        "fetched_at",
        "fetch_id",
    )


def refetch_queue(events: DataFrame, candidates: DataFrame, profile_fetches: DataFrame, before) -> DataFrame:
    """Candidates last answered earlier than ``before``: username, event_userid, last_answer and all their events."""
    answers = latest_answers(profile_fetches).where(F.col("fetched_at") < F.lit(before).cast("timestamp_ntz"))
    stale = candidates.withColumn("login_key", F.lower("username")).join(answers, "login_key")
    active = events.groupBy("username").agg(F.count(F.lit(1)).alias("events"))
    return stale.join(active, "username").select("username", "event_userid", F.col("fetched_at").alias("last_answer"), "events")


def failed_attempts(candidates: DataFrame, profile_fetches: DataFrame) -> DataFrame:
    """Per candidate username, the number of recorded fetches of that login (any status)."""
    fetches = decoded_fetches(profile_fetches).groupBy("login_key").agg(F.count(F.lit(1)).alias("failed_attempts"))
    c = candidates.withColumn("login_key", F.lower("username"))
    return c.join(fetches, "login_key", "left").select(
        "username",
        "event_userid",
        "day",
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
    )


def merge_accounts(accounts: DataFrame, updates: DataFrame, only_changed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge keyed updates (id, login, location, statuscode, seen_at, seq) into accounts.

    Per id the latest update (seen_at, then seq) wins.  A known id gets only location and
    statuscode replaced, even to null.  A new id is inserted with id, login, location and
    statuscode, other columns null, unless its exact login is held by a stored account or
    by another inserted id.  Updates without an integer id and login clashes are
    returned as rejects (id, login, reason).  With ``only_changed``, accounts that the merge
    leaves as they are do not appear in the result.
    """
    rejects_no_id = updates.where(F.col("id").isNull()).select(
        "id", "login", F.lit("non_integer_id").alias("reason")
    )
    latest = (
        updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(F.struct("seen_at", "seq", "login", "location", "statuscode")).alias("u"))
        .select(
            "id",
            F.col("u.login").alias("u_login"),
            F.col("u.location").alias("u_location"),
            F.col("u.statuscode").alias("u_status"),
        )
    )
    stored_ids = accounts.select("id")
    known = latest.join(stored_ids, "id", "left_semi").withColumn("_known", F.lit(True))
    new = latest.join(stored_ids, "id", "left_anti")
    # A new login clashes with a stored login or with another new id's login.
    stored_logins = accounts.where(F.col("login").isNotNull()).select(F.col("login").alias("u_login")).distinct()
    holders = new.groupBy("u_login").agg(F.count(F.lit(1)).alias("holders"))
    flagged = (
        new.join(holders, "u_login", "left")
        .join(stored_logins.withColumn("held", F.lit(True)), "u_login", "left")
        .withColumn("clash", F.coalesce(F.col("held"), F.lit(False)) | (F.col("holders") > 1))
    )
    rejects_clash = flagged.where(F.col("clash")).select(
        "id", F.col("u_login").alias("login"), F.lit("login_clash").alias("reason")
    )
    replaced = {
        "location": F.when(F.col("_known"), F.col("u_location")).otherwise(F.col("location")),
        "statuscode": F.when(F.col("_known"), F.col("u_status")).otherwise(F.col("statuscode")),
    }
    stored = accounts.join(known, "id", "inner" if only_changed else "left")
    if only_changed:
        same = F.col("location").eqNullSafe(F.col("u_location")) & F.col("statuscode").eqNullSafe(F.col("u_status"))
        stored = stored.where(~same)
    updated = stored.select(
        *[replaced.get(c, F.col(c)).cast(accounts.schema[c].dataType).alias(c) for c in ACCOUNT_COLUMNS]
    )
    given = {"id": F.col("id"), "login": F.col("u_login"), "location": F.col("u_location"), "statuscode": F.col("u_status")}
    inserted = flagged.where(~F.col("clash")).select(
        *[given.get(c, F.lit(None)).cast(accounts.schema[c].dataType).alias(c) for c in ACCOUNT_COLUMNS]
    )
    return updated.unionByName(inserted), rejects_no_id.unionByName(rejects_clash)


def profile_updates(classified: DataFrame) -> DataFrame:
    """Answered classifications as merge updates (id, login, location, statuscode, seen_at, seq)."""
    return classified.where(F.col("code").isNotNull()).select(
        "id",
        "login",
        "location",
        F.col("code").alias("statuscode"),
        F.col("fetched_at").alias("seen_at"),
        F.col("fetch_id").alias("seq"),
    )


def fetched_profile_updates(profile_fetches: DataFrame) -> DataFrame:
    """Every successful recorded profile as a merge update keyed by the body id, status 200."""
    return (
        decoded_fetches(profile_fetches)
        .where(F.col("status") == 200)
        .select(
            F.col("body_id").alias("id"),
            F.col("body_login").alias("login"),
            F.col("body_location").alias("location"),
            F.lit(200).alias("statuscode"),
            F.col("fetched_at").alias("seen_at"),
            F.col("fetch_id").alias("seq"),
        )
    )


def login_clashes(accounts: DataFrame, profile_fetches: DataFrame) -> DataFrame:
    """Logins the profile service returned under an id other than the stored holder of that login."""
    pairs = (
        decoded_fetches(profile_fetches)
        .where(F.col("status") == 200)
        .groupBy(F.col("body_login").alias("login"), F.col("body_id").alias("fetched_id"))
        .agg(F.max("fetched_at").alias("last_seen"))
    )
    held = accounts.select("login", F.col("id").alias("stored_id"))
    return pairs.join(held, "login").where(
        ~F.col("stored_id").eqNullSafe(F.col("fetched_id"))
    ).select("login", "stored_id", "fetched_id", "last_seen")
