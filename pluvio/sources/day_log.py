"""An event log stored by day, where chosen days can be replaced, also by nothing.

A list says which folder holds each day.  Replacing days writes their rows to new folders and then
a new list, so readers see either all old or all new days.  A log without a list yet is a plain
table partitioned by ``day``.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schemas import REPO_EVENTS
from pluvio.sources.tables import newest_version

_LIST = "day date, folder string"


def _partitions(spark: SparkSession, table: str) -> dict[dt.date | None, str]:
    """Folder of each day of a table partitioned by ``day``; rows without a time have the day None."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/day=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = {unquote(status.getPath().getName().removeprefix("day=")): status.getPath().toString() for status in found or ()}
    return {None if day.startswith("__") else dt.date.fromisoformat(day): folder for day, folder in folders.items()}


def day_folders(spark: SparkSession, log: str) -> dict[dt.date | None, str]:
    """The folder that holds each day of ``log`` now."""
    newest = newest_version(spark, f"{log}/_days")
    if newest is None:
        return _partitions(spark, log)
    return {row["day"]: row["folder"] for row in spark.read.schema(_LIST).json(newest).collect()}


def read_days(spark: SparkSession, log: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Events of ``log``; with bounds, only the folders of days from ``first_day`` to ``last_day`` are opened."""
    bounded = first_day or last_day
    within = lambda day: (first_day or dt.date.min) <= day <= (last_day or dt.date.max) if day else not bounded
    folders = [folder for day, folder in day_folders(spark, log).items() if within(day)]
    if not folders:
        return spark.createDataFrame([], REPO_EVENTS)
    return spark.read.schema(REPO_EVENTS).option("recursiveFileLookup", "true").parquet(*folders)


def replace_days(spark: SparkSession, log: str, rows: DataFrame, days: Collection[dt.date]) -> None:
    """Make the events in ``rows`` the only ones of ``days``; a day without rows becomes empty.

    Rows of other days are left out.
    """
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    load = f"{log}/_loads/{stamp}"
    chosen = [F.lit(day.isoformat()).cast("date") for day in days]
    rows.withColumn("day", F.to_date("createdat")).where(F.col("day").isin(*chosen)).write.partitionBy("day").parquet(load)
    kept = {day: folder for day, folder in day_folders(spark, log).items() if day not in days}
    listed = spark.createDataFrame(list((kept | _partitions(spark, load)).items()), _LIST)
    listed.coalesce(1).write.json(f"{log}/_days/version={stamp}")
