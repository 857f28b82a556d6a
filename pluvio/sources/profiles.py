"""Recorded profile-service responses.

Each row is one request for a login with its HTTP status and body.  A 200 body is
a JSON user object (``login``, ``id``, ``location`` and more); other bodies hold a
message or nothing.  Logins are compared ignoring case, as the service does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_BODY_SCHEMA = "login string, id bigint, location string"

# Statuses that answer a profile request: found, or not found.
ANSWERED = (200, 404)


def decoded_fetches(profile_fetches: DataFrame) -> DataFrame:
    """Fetch rows plus login_key (lower-cased login) and body_login, body_id, body_location."""
    body = F.from_json("body", PROFILE_BODY_SCHEMA)
    return profile_fetches.select(
        "fetch_id",
        "login",
        F.lower("login").alias("login_key"),
        "fetched_at",
        "status",
        body.getField("login").alias("body_login"),
        body.getField("id").alias("body_id"),
        body.getField("location").alias("body_location"),
    )


def latest_answers(profile_fetches: DataFrame) -> DataFrame:
    """Per login_key, the latest answered fetch (status 200 or 404) by fetched_at, then fetch_id.

    A partial and final aggregate, so a login fetched many times is reduced map-side.
    """
    answered = decoded_fetches(profile_fetches).where(F.col("status").isin(*ANSWERED))
    latest = F.max(
        F.struct("fetched_at", "fetch_id", "status", "body_login", "body_id", "body_location")
    ).alias("r")
    return answered.groupBy("login_key").agg(latest).select("login_key", "r.*")
