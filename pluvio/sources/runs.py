"""Runs of several jobs over stored tables, whose results become visible together.

A run has a folder below a store.  It can be read like any tables folder: it begins with the tables
as the last finished run left them, and each job sees what the earlier ones stored there.  Readers
of the store go on seeing the last finished run until this one is finished, which switches all
tables at once.  A run that stopped is continued after its last finished job.  A store has one
writer at a time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from pluvio.sources.tables import APPENDED, INPUTS, VERSIONED, table_folders


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the path on it."""
    on_it = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return on_it.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), on_it


def _newest_with(spark: SparkSession, store: str, mark: str) -> str | None:
    """The newest run folder that has the file or folder ``mark``."""
    files, pattern = _files(spark, f"{store}/run=*")
    runs = sorted((found.getPath().toString() for found in files.globStatus(pattern) or ()), reverse=True)
    return next((run for run in runs if files.exists(_files(spark, f"{run}/{mark}")[1])), None)


def current_tables(spark: SparkSession, store: str, tables: str) -> str:
    """The folder to read: that of the last finished run, or ``tables`` before there is one."""
    return _newest_with(spark, store, "_finished") or tables


def open_run(spark: SparkSession, store: str, tables: str, job: str) -> str:
    """The folder of the run of ``job`` that stopped last time, or of a new one over the current tables.

    Raises RuntimeError while a run of another job is unfinished, since finishing that one later
    would undo this one.
    """
    finished, newest = _newest_with(spark, store, "_finished"), _newest_with(spark, store, f"{INPUTS}/_SUCCESS")
    if newest != finished:
        if not newest.endswith(f"-{job}"):
            raise RuntimeError(f"run {newest} has not finished; run its job again first")
        return newest
    inputs = [("", tables)]
    if finished:
        inputs += [(name, folder) for name in (*VERSIONED, *APPENDED) for folder in table_folders(spark, finished, name)]
    run = f"{store}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}-{job}"
    spark.createDataFrame(inputs, "name string, folder string").coalesce(1).write.json(f"{run}/{INPUTS}")
    return run


def is_done(spark: SparkSession, run: str, job: str) -> bool:
    files, path = _files(spark, f"{run}/_done/{job}")
    return files.exists(path)


def mark_done(spark: SparkSession, run: str, job: str) -> None:
    files, path = _files(spark, f"{run}/_done/{job}")
    files.mkdirs(path)


def finish(spark: SparkSession, run: str) -> None:
    """Make the run's tables the current ones."""
    files, path = _files(spark, f"{run}/_finished")
    files.mkdirs(path)
