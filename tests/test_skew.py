"""Joins that spread frequent keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from pluvio.operators.skew import with_group_values


def test_every_row_gets_the_values_of_its_group(spark):
    keys = [None] * 400 + ["often"] * 1500 + [f"k{n}" for n in range(2000)] + ["k7"]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
    found = with_group_values(rows, groups, "key", "n")
    assert found.columns == ["id", "key", "last"]
    last = {key: at for at, key in enumerate(keys)}
    assert sorted(found.collect()) == [(at, key, last[key]) for at, key in enumerate(keys)]
    assert with_group_values(rows.limit(0), groups.limit(0), "key", "n").count() == 0
