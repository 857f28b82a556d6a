"""Joins that keep frequent keys from meeting in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is frequent when it has more than this share of all rows, so 1000 groups at most are.
FREQUENT_SHARE = 1 / 1000


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` and the columns of their group; a null ``key`` is a group too.

    ``groups`` has one row for each ``key`` of ``rows``, with the number of its rows in ``size``,
    which is left out of the result.  Frequent groups are broadcast.  Only rows of the others are
    moved to their group by its key; the rest are spread evenly in the same shuffle.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    values = [name for name in groups.columns if name not in (key, size)]
    frequent = groups.where(F.col(size) > total * FREQUENT_SHARE).select(F.col(key).alias("_key"), F.struct(*values).alias("_frequent"))
    others = groups.where(F.col(size) <= total * FREQUENT_SHARE).select(
        F.col(key).alias("_other_key"), F.lit(0).alias("_place"), F.struct(*values).alias("_other")
    )
    found = rows.join(F.broadcast(frequent), rows[key].eqNullSafe(F.col("_key")), "left")
    spread = found.withColumn("_spread", F.when(F.col("_frequent").isNull(), 0).otherwise(1 + (F.rand(1) * 100_000).cast("int")))
    joined = spread.join(others, (F.col("_spread") == F.col("_place")) & F.col(key).eqNullSafe(F.col("_other_key")), "left")
    value = F.coalesce("_frequent", "_other")
    return joined.select(*rows.columns, *(value[name].alias(name) for name in values))
