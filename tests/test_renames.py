"""Accounts take the logins that the event log shows, on a few accounts made up here."""

from __future__ import annotations

import datetime as dt

from pluvio.operators import renames
from pluvio.schemas import TABLE_SCHEMAS


def _planned(spark, accounts, events):
    """Reasons by account id, and all logins and status codes afterwards."""
    at = dt.datetime(2020, 1, 1)
    log = [(n, user, name, at + dt.timedelta(hours=hour) if hour is not None else None) for n, (user, name, hour) in enumerate(events)]
    schema = TABLE_SCHEMAS["accounts"]
    rows = [tuple(dict(zip(("id", "login", "statuscode"), row)).get(name) for name in schema.names) for row in accounts]
    stored = spark.createDataFrame(rows, schema)
    planned = renames.planned_renames(stored, spark.createDataFrame(log, "id long, userid string, username string, createdat timestamp_ntz"))
    after = renames.renamed_accounts(stored, planned)
    assert after.schema.names == schema.names
    return {r["id"]: r["reason"] for r in planned.collect()}, {r["id"]: (r["login"], r["statuscode"]) for r in after.collect()}


def test_swaps_go_through_and_missing_accounts_are_looked_up_again(spark):
    reasons, after = _planned(spark, [(1, "a", 404), (2, "b", 200), (3, "c", 404)], [("1", "b", 0), ("2", "a", 0)])
    assert reasons == {1: None, 2: None}
    assert after == {1: ("b", None), 2: ("a", 200), 3: ("c", 404)}


def test_the_newest_named_event_counts(spark):
    events = [("1", "old", 0), ("1", "new", 2), ("1", "", 3), ("1", None, 4), ("1", "undated", None), ("01", "other", 5), ("1", "New", 2)]
    assert _planned(spark, [(1, "a", None)], events)[1] == {1: ("New", None)}


def test_only_the_latest_user_takes_a_login(spark):
    reasons, after = _planned(spark, [(1, "a", 404), (2, "b", 404), (3, "c", 200)], [("1", "x", 0), ("2", "x", 1), ("3", "a", 2)])
    assert reasons == {1: "used_by_newer", 2: None, 3: "login_kept"}
    assert after == {1: ("a", 404), 2: ("x", None), 3: ("c", 200)}


def test_a_long_chain_waits_for_its_end(spark):
    accounts = [(n, f"u{n}", 200) for n in range(40)]
    moves = [(str(n), f"u{n + 1}", 0) for n in range(39)]
    reasons, after = _planned(spark, accounts, moves)
    assert set(reasons.values()) == {"login_kept"} and len(reasons) == 39
    assert after == {n: (login, status) for n, login, status in accounts}
    reasons, after = _planned(spark, accounts, [*moves, ("39", "free", 0)])
    assert set(reasons.values()) == {None}
    assert after == {**{n: (f"u{n + 1}", 200) for n in range(39)}, 39: ("free", 200)}


def test_nothing_to_rename(spark):
    assert _planned(spark, [], []) == ({}, {})
    assert _planned(spark, [(1, "a", 404)], [("1", "a", 0)]) == ({}, {1: ("a", 404)})
