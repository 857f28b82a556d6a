"""Global positions and serial ids without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
Instead the rows are range-partitioned on the order, sorted within each
partition, numbered locally, and shifted by the row counts of the partitions
before them; only the per-partition counts (one row per partition) are
combined centrally.  The numbered rows are written once as a table in the shared
checkpoint folder first, so the counts and the numbers come from the same
materialised rows even if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import materialize


def with_positions(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", start: int | Column = 1
) -> DataFrame:
    """``df`` plus column ``name`` numbering rows ``start, start + 1, ...`` in ``order``.

    Rows tied on every order column get consecutive numbers in an arbitrary order.
    ``start`` may be a literal or a one-row scalar subquery column.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    numbered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id()),
        "positions",
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded side, safe to broadcast.
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_before") + F.col("_seq") - F.col("_first")).cast("bigint"))
        .drop("_part", "_seq", "_first", "_before")
    )


def next_ids(df: DataFrame, existing: DataFrame, order: Sequence[Column | str], id_col: str = "id") -> DataFrame:
    """``df`` with serial ids continuing after the largest ``id_col`` in ``existing``.

    Ids are contiguous and increase in ``order``; an empty ``existing`` starts at 1.
    """
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_max")).first()["_max"] + 1
    return with_positions(df, order, name=id_col, start=int(start))
