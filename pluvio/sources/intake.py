"""Incremental intake of event files into the event log.

A file stream over an archive root picks up every file named ``parsed_events.tsv``
below it once; the stream's checkpoint records which files were taken, so a restart
or a second run skips them (files renamed ``parsed_events.done.tsv`` and other names
are never read).  Each micro-batch:

1. puts the lines together to records and numbers them within their files,
2. splits and types their fields,
3. rejects a whole file when any record has a wrong field count or time,
4. gives the accepted records serial ids after the largest id of the log and of
   earlier batches, increasing in (path, record_no),
5. writes accepted rows and rejects to batch-keyed folders (replays overwrite), and
6. records its largest id in a one-row table per batch.

The log's largest id is read once when the stream starts; later batches continue
from the per-batch maxima, so no batch rescans the ids appended before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators.ordering import next_ids
from pluvio.session import materialize
from pluvio.sources.tsv import INTAKE_FILE_NAME, file_lines, numbered_records, typed_records
from pluvio.streaming.batches import read_batches, write_batch

LOADED_SCHEMA = (
    "path string, record_no bigint, id bigint, type string, createdat timestamp_ntz, repoid string, "
    "reponame string, userid string, username string, repolanguage string, forkid string, forkname string"
)
REJECT_SCHEMA = "path string, record_no bigint, problem string"


def load_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, root: str, log_max_id: int, sink: str, rejects: str
) -> None:
    """Load one micro-batch of lines (see the module description)."""
    typed = materialize(typed_records(numbered_records(batch, root)), "intake-records")
    bad_files = typed.where(F.col("problem").isNotNull()).select("path").distinct()
    good = typed.join(bad_files, "path", "left_anti").drop("problem")
    earlier = read_batches(spark, f"{sink}/_ids", "id bigint", before=batch_id).select("id")
    existing = spark.createDataFrame([(log_max_id,)], "id bigint").unionByName(earlier)
    loaded = next_ids(good, existing, ["path", "record_no"])
    write_batch(loaded.select(*[c.split(" ")[0] for c in LOADED_SCHEMA.split(", ")]), sink, batch_id)
    written = spark.read.parquet(f"{sink}/batch={batch_id}")
    write_batch(written.agg(F.coalesce(F.max("id"), F.lit(log_max_id)).alias("id")), f"{sink}/_ids", batch_id)
    write_batch(typed.where(F.col("problem").isNotNull()).select("path", "record_no", "problem"), rejects, batch_id)


def start_intake(
    spark: SparkSession,
    root: str,
    event_log: DataFrame,
    sink: str,
    rejects: str,
    checkpoint: str,
    available_now: bool = True,
    file_name: str = INTAKE_FILE_NAME,
) -> StreamingQuery:
    """Start loading new intake files below ``root``; appended rows go to ``sink``, rejects to ``rejects``."""
    log_max_id = event_log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    writer = (
        file_lines(spark.readStream, root, file_name)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: load_batch(spark, batch, batch_id, root, log_max_id, sink, rejects))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def loaded_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Every row the intake appended, in its columns."""
    return read_batches(spark, sink, LOADED_SCHEMA).drop("batch")


def rejected_records(spark: SparkSession, rejects: str) -> DataFrame:
    """Every rejected record of the intake with its problem."""
    return read_batches(spark, rejects, REJECT_SCHEMA).drop("batch")
