"""Merging rows into a keyed table stored in buckets."""

from __future__ import annotations

import os

import pytest

from pluvio.plans import jobs
from pluvio.plans import queries as q
from pluvio.schemas import TABLE_SCHEMAS
from pluvio.sources.buckets import merge_rows
from pluvio.sources.tables import read_table, table_folders


def _accounts(spark, logins):
    schema = TABLE_SCHEMAS["accounts"]
    rows = [tuple({"id": key, "login": login}.get(name) for name in schema.names) for key, login in logins.items()]
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def merge(spark, scratch):
    """Merge logins by id into the accounts below ``scratch``; returns the folders that the merge wrote."""
    _accounts(spark, {n: f"u{n}" for n in range(200)}).write.parquet(f"{scratch}/accounts.parquet")

    def run(logins, **options):
        before = set(table_folders(spark, scratch, "accounts"))
        table = read_table(spark, scratch, "accounts")
        merge_rows(table, table_folders(spark, scratch, "accounts"), _accounts(spark, logins), "id", f"{scratch}/accounts", **options)
        return set(table_folders(spark, scratch, "accounts")) - before

    return run


def _logins(spark, folder):
    rows = read_table(spark, folder, "accounts").collect()
    assert len({row["id"] for row in rows}) == len(rows)
    return {row["id"]: row["login"] for row in rows}


def test_a_merge_writes_only_the_buckets_it_touches(spark, scratch, merge):
    assert len(merge({0: "first"})) == 16
    want = {**{n: f"u{n}" for n in range(200)}, 0: "first"}
    assert _logins(spark, scratch) == want
    assert 1 <= len(merge({5: "five", 900: "new"})) <= 2
    assert 1 <= len(merge({5: None})) <= 1
    assert _logins(spark, scratch) == {**want, 5: None, 900: "new"}
    assert merge({}) == set()
    assert _logins(spark, scratch) == {**want, 5: None, 900: "new"}


def test_a_grown_table_is_divided_again(spark, scratch, merge):
    merge({}, rows_per_bucket=100)
    assert len(merge({1: "one"}, rows_per_bucket=2)) > 16
    assert _logins(spark, scratch) == {**{n: f"u{n}" for n in range(200)}, 1: "one"}


def test_an_unfinished_version_is_not_read(spark, scratch, merge):
    merge({1: "one"})
    os.makedirs(f"{scratch}/accounts/version=99999999999999999-stopped/_shared")
    assert _logins(spark, scratch)[1] == "one"


def test_an_empty_table(spark, scratch):
    _accounts(spark, {}).write.parquet(f"{scratch}/accounts.parquet")
    for logins in ({}, {1: "a"}, {2: "b"}):
        table = read_table(spark, scratch, "accounts")
        merge_rows(table, table_folders(spark, scratch, "accounts"), _accounts(spark, logins), "id", f"{scratch}/accounts")
    assert _logins(spark, scratch) == {1: "a", 2: "b"}


def test_account_jobs_store_what_the_queries_return(spark, small, scratch):
    want = {tuple(row) for row in q.upsert_accounts(spark, small).collect()}
    jobs.upsert_accounts(spark, small, scratch)
    merged = read_table(spark, small, "accounts", scratch)
    columns = ["id", "login", "location", "statuscode", "name", "company", "bio", "type", "fetched"]
    assert {tuple(row) for row in merged.select(*columns).collect()} == want
    folders = table_folders(spark, small, "accounts", scratch)
    jobs.upsert_accounts(spark, small, scratch)
    assert sorted(table_folders(spark, small, "accounts", scratch)) == sorted(folders)  # nothing left to change
    jobs.follow_renamed_accounts(spark, small, f"{scratch}/renamed")
    renamed = {tuple(row) for row in read_table(spark, small, "accounts", f"{scratch}/renamed").collect()}
    assert renamed == {tuple(row) for row in q.follow_renamed_accounts(spark, small).collect()}
