"""Intake files: records split by quotes, over blocks of a file."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest

from pluvio.sources import tsv


def write(root: str, path: str, text: str) -> None:
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w", encoding="utf-8", newline="") as out:
        out.write(text)


LONG = 'l""' * 20_000
TAIL = "\t7\tsomeone\t\t\t"


def test_odd_records(spark, scratch):
    # Made-up records: blank lines, control characters, carriage returns, quotes within fields, a quote left open.
    records = [
        "", f"\x01\t2020-01-02 01:00:00\t \t\x01a{TAIL}", f'"a""b"\t2020-01-02T01:00:00.25\t"x\n\n\ty"\tq"u\to"te\r{TAIL}', "",
        f'""\t"2020-01-02 01:00:00"\t{"long " * 30_000}\t"{LONG}"{TAIL}', f"A\t2020-13-02 01:00:00\t1\ta{TAIL}", "A\tB",
        f'A\t2020-01-02 01:00:00\t1\t"a{TAIL}',
    ]
    write(scratch, "in/a+b %20/parsed_events.tsv", "\n".join(records))
    rows, rejects = tsv.load_events_tsv(spark, f"{scratch}/in")
    found = {r.record_no: (r.type, r.createdat, r.repoid, r.reponame, r.userid, r.forkid) for r in rows.collect()}
    when = dt.datetime(2020, 1, 2, 1)
    assert found == {
        2: ("\x01", when, " ", "\x01a", "7", None),
        3: ('a"b', when.replace(microsecond=250_000), "x\n\n\ty", "qu\tote\r", "7", None),
        5: ("", when, "long " * 30_000, 'l"' * 20_000, "7", None),
    }
    assert {r.path for r in rows.collect()} == {"a+b %20/parsed_events.tsv"}
    assert sorted((r.record_no, r.problem) for r in rejects.collect()) == [
        (1, "field_count"), (4, "field_count"), (6, "bad_time"), (7, "field_count"), (8, "field_count")
    ]


@pytest.fixture()
def small_blocks(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_file_is_read_by_several_tasks(spark, scratch, small_blocks):
    pick, expected = random.Random(4), {}
    for name in ("one", "two"):
        with_breaks = lambda: "".join(pick.choices(["a", '"', "\n", "\t", "é", " "], k=pick.randint(1, 40)))
        rows = [["T", "2020-01-02 01:00:00", with_breaks(), with_breaks(), str(at), "u", "x", "x", "x"] for at in range(300)]
        os.makedirs(f"{scratch}/in/{name}")
        with open(f"{scratch}/in/{name}/parsed_events.tsv", "w", encoding="utf-8", newline="") as out:
            csv.writer(out, delimiter="\t", lineterminator="\n").writerows(rows)
        expected |= {(f"{name}/parsed_events.tsv", at): (row[2], row[3], row[4]) for at, row in enumerate(rows, 1)}
    assert tsv.file_lines(spark.read, f"{scratch}/in").rdd.getNumPartitions() > 10
    found, rejects = tsv.load_events_tsv(spark, f"{scratch}/in")
    assert {(r.path, r.record_no): (r.repoid, r.reponame, r.userid) for r in found.collect()} == expected
    assert rejects.isEmpty()
