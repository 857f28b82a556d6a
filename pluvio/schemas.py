"""Declared tables: column types, keys, defaults and length limits.

Lengths are Unicode code points, as the stored columns declare them.
"""

from __future__ import annotations

from pyspark.sql import types as T

REPO_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("repoid", T.StringType()),
        T.StructField("reponame", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("repolanguage", T.StringType()),
        T.StructField("forkid", T.StringType()),
        T.StructField("forkname", T.StringType()),
        T.StructField("createdat", T.TimestampNTZType()),
    ]
)

# Column order of the intake TSV files, which differs from the table's.
EVENT_TSV_FIELDS = [
    "type",
    "createdat",
    "repoid",
    "reponame",
    "userid",
    "username",
    "repolanguage",
    "forkid",
    "forkname",
]

LOCATION_WEATHER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("datatype", T.StringType()),
        T.StructField("day", T.TimestampNTZType()),
        T.StructField("value", T.DecimalType(7, 2)),
        T.StructField("location_name", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("blog", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("followers", T.IntegerType()),
        T.StructField("following", T.IntegerType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("fetched", T.TimestampNTZType()),
        T.StructField("statuscode", T.IntegerType()),
    ]
)

# Declared maximum lengths, in code points.
EVENT_LENGTHS = {
    "type": 50,
    "repoid": 100,
    "reponame": 250,
    "userid": 100,
    "username": 250,
    "repolanguage": 50,
    "forkid": 100,
    "forkname": 250,
}
ACCOUNT_LOGIN_LENGTH = 200
REPOSITORY_LENGTHS = {"name": 200, "language": 50}
WEATHER_LENGTHS = {"datatype": 10, "location_name": 100, "location_id": 20}
WEATHER_VALUE_LIMIT = "99999.99"

REPOSITORIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("license", T.StringType()),
        T.StructField("homepage", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("stars", T.IntegerType()),
        T.StructField("forks", T.IntegerType()),
        T.StructField("topics", T.ArrayType(T.StringType())),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("parentid", T.LongType()),
        T.StructField("ownerid", T.LongType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("fetched", T.TimestampNTZType()),
        T.StructField("statuscode", T.IntegerType()),
    ]
)

# Declared defaults of the repositories table.
REPOSITORY_DEFAULTS = {"size": 0, "stars": 0, "forks": 0, "deleted": False}

EVENT_TSV = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

PROFILE_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

GEOCODES = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("fetched", T.TimestampNTZType()),
        T.StructField("data", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PLACE_CATALOG = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)

WEATHER_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

ORG_MEMBERS = T.StructType(
    [
        T.StructField("organization", T.LongType()),
        T.StructField("members", T.ArrayType(T.LongType())),
        T.StructField("fetched", T.TimestampNTZType()),
        T.StructField("statuscode", T.IntegerType()),
    ]
)

# Usernames whose profile was answered, whatever became of the answer.
ANSWERED_USERS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("statuscode", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Declared schema of every stored table, by table name.
TABLE_SCHEMAS = {
    "repo_events": REPO_EVENTS,
    "event_tsv": EVENT_TSV,
    "accounts": ACCOUNTS,
    "profile_fetches": PROFILE_FETCHES,
    "geocodes": GEOCODES,
    "place_catalog": PLACE_CATALOG,
    "weather_pages": WEATHER_PAGES,
    "location_weather": LOCATION_WEATHER,
    "repositories": REPOSITORIES,
    "org_members": ORG_MEMBERS,
    "answered_users": ANSWERED_USERS,
}
