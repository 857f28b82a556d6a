"""Batch-keyed sink folders, which make ``foreachBatch`` writes idempotent.

Each micro-batch writes its rows to ``<sink>/batch=<id>`` with overwrite, so a batch
replayed after a restart replaces its own earlier output instead of adding to it.
Readers of a sink take every batch folder, or only those before a given batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.session import path_has_files


def write_batch(batch: DataFrame, sink: str, batch_id: int) -> None:
    """Write ``batch`` as the output of micro-batch ``batch_id``, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows written to ``sink`` (only batches < ``before`` when given); empty if none yet."""
    if not path_has_files(spark, sink):
        return spark.createDataFrame([], schema + ", batch bigint")
    rows = spark.read.schema(schema + ", batch bigint").option("basePath", sink).parquet(sink)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows
