"""Row comparison of Spark results with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter


def normalise(value, json_text: bool = False):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if json_text and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def duck_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``tables`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, expected_cols, expected_rows, json_cols=(), ignore=()):
    """The Spark result equals the expected rows as a multiset, column by column name."""
    got_cols = [c for c in df.columns if c not in ignore]
    want_cols = [c for c in expected_cols if c not in ignore]
    assert sorted(got_cols) == sorted(want_cols), (got_cols, want_cols)
    order = sorted(got_cols)
    got = Counter(
        tuple(normalise(r[c], c in json_cols) for c in order) for r in df.select(*order).collect()
    )
    idx = {c: i for i, c in enumerate(expected_cols)}
    want = Counter(tuple(normalise(r[idx[c]], c in json_cols) for c in order) for r in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
