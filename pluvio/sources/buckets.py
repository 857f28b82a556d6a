"""Merges into a keyed table that rewrite only the buckets of changed keys.

Rows are spread over buckets by a hash of their key.  A new version of the table stores the
buckets that a merge touches and lists the folders of all others, which it shares with the
versions before it.  A merge of ten rows thus rewrites ten buckets at most.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import materialize
from pluvio.sources.tables import BUCKET_COLUMNS, SHARED, new_version_path

#: Rows of a bucket when a table is divided; it is divided again when buckets hold four times as many.
ROWS_PER_BUCKET = 500_000
FEWEST_BUCKETS = 16
_BUCKET = re.compile(r"/of=(\d+)/bucket=(\d+)$")


def _division(folders: Sequence[str]) -> tuple[int, dict[int, str]]:
    """The number of buckets and the folder of each one that has rows; 0 for a table not stored in buckets."""
    places = [_BUCKET.search(folder) for folder in folders]
    counts = {int(place[1]) if place else 0 for place in places}
    if len(counts) != 1 or counts == {0}:
        return 0, {}
    return counts.pop(), {int(place[2]): folder for place, folder in zip(places, folders)}


def merge_rows(
    table: DataFrame, folders: Sequence[str], changed: DataFrame, key: str, base: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> str:
    """Store a new version of ``table`` below ``base`` with the rows of ``changed`` in it; returns its folder.

    ``folders`` are those that ``table`` is read from.  A row of ``changed`` replaces the one with
    its ``key``, or is added.  A table that is not stored in buckets yet is written whole once.
    """
    spark = table.sparkSession
    changed = materialize(changed.select(*table.columns), "changed-rows")
    count, stored = _division(folders)
    rows = table.count()
    if not count or rows > 4 * rows_per_bucket * count:
        count, stored = max(FEWEST_BUCKETS, -(-rows // rows_per_bucket)), {}
        before = table
    else:
        bucket_of_key = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
        touched = {row[0] for row in changed.select(bucket_of_key).distinct().collect()}
        opened = [stored.pop(bucket) for bucket in touched & stored.keys()]
        before = spark.read.schema(table.schema).parquet(*opened) if opened else table.limit(0)
    merged = before.join(changed.select(key), key, "left_anti").select(*table.columns).unionByName(changed)
    target = new_version_path(base)
    spark.createDataFrame([(folder,) for folder in stored.values()], "folder string").coalesce(1).write.text(f"{target}/{SHARED}")
    placed = merged.withColumns({"of": F.lit(count), "bucket": F.pmod(F.xxhash64(key), F.lit(count)).cast("int")})
    # The list is there already; this write marks the version as complete.
    placed.repartition("bucket").write.mode("append").partitionBy(*BUCKET_COLUMNS).parquet(target)
    return target
