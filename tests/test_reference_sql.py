"""Every query that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_rows

from pluvio.plans import queries as q
from pluvio.plans.reference_sql import load_all

REFERENCE = load_all()
JSON_COLUMNS = ("comp", "data")
# New rows get ids above the stored maximum in an order the queries leave open.
IGNORED = {"enrich_weather": ("id",), "insert_weather_if_absent": ("id",)}


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_query_matches_reference_sql(spark, request, name, scale):
    tables = request.getfixturevalue(scale)
    cols, rows = duck_rows(tables, REFERENCE[name])
    ignore = IGNORED.get(name, ())
    assert_same_rows(getattr(q, name)(spark, tables), cols, rows, json_cols=JSON_COLUMNS, ignore=ignore)
