"""Archived pushes and repeated loads on rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

from pluvio.operators import eventlog_upkeep as upkeep
from pluvio.operators import weather
from pluvio.schemas import REPO_EVENTS

PUSH = "archive_id long, event_id string, type string, createdat timestamp_ntz, repoid string, reponame string, userid string, username string"
NOON = dt.datetime(2020, 1, 6, 12)


def log_rows(spark, rows):
    """(id, type, repoid, userid, language, createdat) as event log rows."""
    full = [(i, kind, repo, None, user, None, language, None, None, when) for i, kind, repo, user, language, when in rows]
    return spark.createDataFrame(full, REPO_EVENTS)


def test_each_event_is_added_once(spark):
    pushes = [
        (5, "a", NOON, "1"), (3, "a", NOON, "1"), (4, None, NOON, "2"), (6, None, NOON, "2"), (7, "b", NOON, "logged"), (8, "c", NOON, None),
        (9, "d", NOON + dt.timedelta(seconds=1), "logged"),
    ]
    rows = [(archive_id, event, "PushEvent", when, None, None, user, None) for archive_id, event, when, user in pushes]
    log = log_rows(spark, [(1, "PushEvent", None, "logged", "Go", NOON), (2, "PushEvent", None, None, None, NOON), (3, "ForkEvent", None, "1", None, NOON)])
    found = upkeep.pushes_to_add(spark.createDataFrame(rows, PUSH), log).collect()
    assert sorted(r.archive_id for r in found) == [3, 4, 6, 9]


def test_languages_equal_a_search_through_all_events(spark):
    pick = random.Random(3)
    moment = lambda: dt.datetime(2020, 1, pick.randint(6, 9), pick.randint(0, 3))
    repos = ["r1", "r2", "r3", "77", "78", None]
    events = [(at, "ForkEvent", pick.choice(repos), "u", pick.choice([None, "", "Go", "C", "R", "D"]), pick.choice([None, moment(), moment()])) for at in range(40)]
    events = [event for event in events if event[2] not in ("77", "78", "r3")]
    pushes = [(at, "PushEvent", moment(), pick.choice(repos), None, "u", None) for at in range(60)]
    stored = spark.createDataFrame([(77, "Java"), (78, ""), (79, "Perl")], "id long, language string")

    def language(repo, when):
        named = [(time, i, text) for i, _, of, _, text, time in events if of == repo and repo and text and time]
        if before := [fact for fact in named if fact[0] <= when]:
            return max(before)[2]
        if named:
            return min(named, key=lambda fact: (fact[0], -fact[1]))[2]
        return "Java" if repo == "77" else None

    given = spark.createDataFrame(pushes, PUSH.replace("event_id string, ", ""))
    found = upkeep.with_language(given, log_rows(spark, events), stored)
    assert {r.archive_id: r.repolanguage for r in found.collect()} == {push[0]: language(push[3], push[2]) for push in pushes}
    assert found.count() == 60


def test_repeats_go_and_weather_is_counted_again(spark):
    rows = [(4, "A", None, "1", None, NOON), (2, "A", None, "1", None, NOON), (3, "A", "", "1", None, NOON), (5, "A", None, "1", None, None), (6, "A", None, "1", None, None)]
    assert sorted(r.id for r in upkeep.without_repeats(log_rows(spark, rows)).collect()) == [2, 3, 5]
    stored = [(1, NOON, "x", 9), (2, NOON, "y", 9), (3, NOON + dt.timedelta(1), "x", 9)]
    table = spark.createDataFrame(stored, "id long, day timestamp_ntz, location_id string, count long")
    totals = spark.createDataFrame([(NOON.date(), "x", 4), (NOON.date(), "z", 1)], "day date, location_id string, events long")
    found = weather.recounted(table, totals, totals.select("day"))
    assert sorted(map(tuple, found.select("id", "count").collect())) == [(1, 4), (2, 0), (3, 9)]
