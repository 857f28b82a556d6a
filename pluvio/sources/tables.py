"""Stored tables.

Every table is one Parquet dataset named after the table below a tables folder.
Reading goes through the DataFrame reader, so Catalyst prunes columns and pushes
filters into the Parquet scan.

Jobs never change that dataset.  They store a merged table as a new version beside it
(``<name>/version=*``) and new rows in a folder of their own (``<name>_appended``).
Readers take the newest complete version and all appended rows.  A version may share buckets of
rows with earlier ones (:mod:`pluvio.sources.buckets`).  The folder of a run
(:mod:`pluvio.sources.runs`) names the folders that its tables start from instead of holding them.
"""

from __future__ import annotations

import functools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pluvio.schemas import TABLE_SCHEMAS
from pluvio.session import path_has_files

TABLES = (
    "repo_events",
    "event_tsv",
    "accounts",
    "profile_fetches",
    "geocodes",
    "place_catalog",
    "weather_pages",
    "location_weather",
    "repositories",
    "org_members",
)
#: Tables that jobs store new versions of, and those that jobs append rows to.
VERSIONED = ("accounts", "geocodes", "place_catalog")
#: Appended tables that a run may also rewrite; its version then replaces all rows before the run.
REWRITTEN = ("repo_events", "location_weather")
APPENDED = ("repo_events", "location_weather", "weather_pages", "profile_fetches", "answered_users")
#: Tables that only jobs write, so there are none at first.
FROM_JOBS = ("answered_users",)
#: Folder within a run's folder that lists where its tables start from.
INPUTS = "_inputs"
#: Folder within a version that lists the buckets it shares, and the columns that divide its own.
SHARED = "_shared"
BUCKET_COLUMNS = ("of", "bucket")


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` below the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def new_version_path(base: str) -> str:
    """A new, unique version folder below ``base``; names sort in creation order."""
    now = time.time()
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime(now)) + f"{int(now * 1000) % 1000:03d}"
    return f"{base}/version={stamp}-{uuid.uuid4().hex[:8]}"


def _matching(spark: SparkSession, pattern: str) -> list:
    """Paths of the files and folders that ``pattern`` names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath() for status in found or ()]


def newest_version(spark: SparkSession, base: str) -> str | None:
    """The latest version folder below ``base`` that was written to its end, if there is one."""
    return max((path.getParent().toString() for path in _matching(spark, f"{base}/version=*/_SUCCESS")), default=None)


def version_folders(spark: SparkSession, version: str) -> list[str]:
    """The folders that hold the rows of a version: its own buckets and those it shares, or just itself."""
    if not path_has_files(spark, f"{version}/{SHARED}"):
        return [version]
    own = [path.toString() for path in _matching(spark, f"{version}/of=*/bucket=*")]
    shared = [row["value"] for row in spark.read.text(f"{version}/{SHARED}").collect()]
    return own + shared or [version]


@functools.cache
def _run_inputs(spark: SparkSession, run: str) -> dict[str, list[str]]:
    """Folders by table name; those of all other tables lie in the folder under the empty name."""
    found: dict[str, list[str]] = {}
    for row in spark.read.schema("name string, folder string").json(f"{run}/{INPUTS}").collect():
        found.setdefault(row["name"] or "", []).append(row["folder"])
    return found


def table_folders(spark: SparkSession, tables: str, name: str, results: str | None = None) -> list[str]:
    """Folders that make up the table ``name`` as it stands, the oldest rows first."""
    is_run = path_has_files(spark, f"{tables.rstrip('/')}/{INPUTS}")
    inputs = _run_inputs(spark, tables.rstrip("/")) if is_run else {"": [tables]}
    found = inputs.get(name) or [table_path(inputs[""][0], name)]
    if name in FROM_JOBS and name not in inputs:
        found = []
    for folder in dict.fromkeys(folder.rstrip("/") for folder in (tables, results or tables)):
        if (name in VERSIONED or (is_run and name in REWRITTEN)) and (version := newest_version(spark, f"{folder}/{name}")):
            found = version_folders(spark, version)
        if name in APPENDED and path_has_files(spark, f"{folder}/{name}_appended"):
            found = [*found, f"{folder}/{name}_appended"]
    return found


def read_table(spark: SparkSession, tables: str, name: str, results: str | None = None) -> DataFrame:
    """The table ``name`` from the folder ``tables`` as it stands, read under its declared schema.

    Results that jobs stored below ``tables`` count, and so do those below ``results``, whose
    versions go first.  A declared schema spares the footer-reading job that schema inference
    would start and pins the column types; tables without a declaration are read as stored.
    """
    folders = table_folders(spark, tables, name, results)
    if name not in TABLE_SCHEMAS:
        return spark.read.parquet(*folders)
    schema = TABLE_SCHEMAS[name]
    if not folders:
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(folders[0])
    if len(folders) > 1:
        # Appended folders may be divided by batch; one scan reads all of them.
        added = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders[1:])
        table = table.select(*schema.names).union(added)
    return table
