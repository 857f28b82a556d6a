"""Checks of stored tables against their declared keys, lengths, defaults and ranges.

Each check returns one row per violation, so violating rows can be quarantined by
a semi-join and valid rows kept by an anti-join.  Key checks count per key with a
partial aggregate; lengths count Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.functions.json import is_json
from pluvio.schemas import (
    ACCOUNT_LOGIN_LENGTH,
    EVENT_LENGTHS,
    REPOSITORY_LENGTHS,
    WEATHER_LENGTHS,
    WEATHER_VALUE_LIMIT,
)


def code_points(text: F.Column) -> F.Column:
    """Number of Unicode code points of ``text``."""
    return F.char_length(text)


def _key_counts(df: DataFrame, key: list[str], name: str = "_key_rows") -> DataFrame:
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))


def conform_repositories(repositories: DataFrame) -> DataFrame:
    """Repositories with defaults applied and a reason for the first failing rule (null when valid)."""
    counts = _key_counts(repositories.where(F.col("id").isNotNull()), ["id"])
    r = repositories.join(counts, "id", "left")
    reason = (
        F.when(F.col("name").isNull(), "name_null")
        .when(code_points(F.col("name")) > REPOSITORY_LENGTHS["name"], "name_too_long")
        .when(code_points(F.col("language")) > REPOSITORY_LENGTHS["language"], "language_too_long")
        .when(F.col("_key_rows") > 1, "duplicate_id")
    )
    return r.select(
        "id",
        "name",
        "language",
        F.coalesce("size", F.lit(0)).cast("int").alias("size"),
        F.coalesce("stars", F.lit(0)).cast("int").alias("stars"),
        F.coalesce("forks", F.lit(0)).cast("int").alias("forks"),
        F.coalesce("deleted", F.lit(False)).alias("deleted"),
        reason.alias("reason"),
    )


def conform_events(events: DataFrame) -> DataFrame:
    """Violations of the event log: too-long columns, null ids and repeated ids."""
    def problem(holds: Column, field: str, name: str, length: Column) -> Column:
        return F.when(holds, F.struct(F.lit(field).alias("field"), F.lit(name).alias("problem"), length.cast("int").alias("length")))

    no_length = F.lit(None)
    found = F.array(
        problem(F.col("id").isNull(), "id", "id_null", no_length),
        *(problem(code_points(F.col(c)) > limit, c, "too_long", code_points(F.col(c))) for c, limit in EVENT_LENGTHS.items()),
    )
    in_rows = events.select("id", F.inline(F.filter(found, lambda x: x.isNotNull())))
    repeated = _key_counts(events.where(F.col("id").isNotNull()), ["id"]).where(F.col("_key_rows") > 1)
    return in_rows.union(
        repeated.select("id", F.lit("id"), F.lit("duplicate_id"), no_length.cast("int"))
    )


def conform_accounts(accounts: DataFrame) -> DataFrame:
    """Violations of the accounts table: login null, too long or shared; repeated ids."""
    logins = _key_counts(accounts.where(F.col("login").isNotNull()), ["login"], "_login_rows")
    ids = _key_counts(accounts.where(F.col("id").isNotNull()), ["id"], "_id_rows")
    a = accounts.select("id", "login").join(logins, "login", "left").join(ids, "id", "left")
    checks = [
        (F.col("login").isNull(), "login", "login_null"),
        (code_points(F.col("login")) > ACCOUNT_LOGIN_LENGTH, "login", "login_too_long"),
        (F.col("_login_rows") > 1, "login", "login_duplicate"),
        (F.col("_id_rows") > 1, "id", "duplicate_id"),
    ]
    arr = F.array(
        *[F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(problem).alias("problem"))) for cond, field, problem in checks]
    )
    return a.select("id", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("v")).select(
        "id", "v.field", "v.problem"
    )


def conform_location_weather(location_weather: DataFrame) -> DataFrame:
    """Violations of the stored weather: shared keys, too-long text, values out of range."""
    key = ["day", "location_id", "datatype"]
    keyed = location_weather.where(F.col("day").isNotNull() & F.col("location_id").isNotNull() & F.col("datatype").isNotNull())
    shared = _key_counts(keyed, key)
    w = location_weather.join(shared, key, "left")
    checks = [
        (F.col("_key_rows") > 1, "duplicate_key"),
        (code_points(F.col("datatype")) > WEATHER_LENGTHS["datatype"], "datatype_too_long"),
        (code_points(F.col("location_name")) > WEATHER_LENGTHS["location_name"], "location_name_too_long"),
        (code_points(F.col("location_id")) > WEATHER_LENGTHS["location_id"], "location_id_too_long"),
        (F.abs(F.col("value")) > F.lit(WEATHER_VALUE_LIMIT).cast("decimal(38,2)"), "value_out_of_range"),
    ]
    arr = F.array(*[F.when(cond, F.lit(problem)) for cond, problem in checks])
    return w.select("id", F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("problem"))


def conform_lookup_tables(geocodes: DataFrame, org_members: DataFrame) -> DataFrame:
    """Violations of the geocoder cache and the membership lists: null and repeated keys, data that is not JSON.

    One row for each table_name, row_key (as text) and problem.
    """
    def key_problems(table: DataFrame, name: str, key: str) -> DataFrame:
        problem = F.when(F.col(key).isNull(), "key_null").when(F.col("_key_rows") > 1, "key_duplicate")
        rows = _key_counts(table, [key]).select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), problem.alias("problem"))
        return rows.where("problem IS NOT NULL")

    broken = geocodes.where(F.col("data").isNotNull()).where(~is_json(F.col("data"))).select("location").distinct()
    return (
        key_problems(geocodes, "geocodes", "location")
        .union(key_problems(org_members, "org_members", "organization"))
        .union(broken.select(F.lit("geocodes"), "location", F.lit("data_not_json")))
    )


def conform_schema(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """``df`` in the declared column order and types.

    Columns the declaration adds later (absent from ``df``) are filled with their default
    or null; present columns are cast to the declared type (ANSI casts fail on bad values);
    a null in a column with a default takes the default; columns not declared are dropped.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        default = defaults.get(field.name)
        if field.name in present:
            value = F.col(field.name).cast(field.dataType)
            if default is not None:
                value = F.coalesce(value, F.lit(default).cast(field.dataType))
        else:
            value = F.lit(default).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def union_versions(frames: list[DataFrame], schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Rows of several versions of one table, each conformed to the current declaration."""
    out = None
    for frame in frames:
        conformed = conform_schema(frame, schema, defaults)
        out = conformed if out is None else out.unionByName(conformed)
    return out
