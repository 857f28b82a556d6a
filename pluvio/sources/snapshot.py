"""Snapshots: every stored table written compressed with a row-count manifest, then restored and compared."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.sources.tables import read_table, table_path

SNAPSHOT_TABLES = (
    "repo_events",
    "accounts",
    "geocodes",
    "location_weather",
    "repositories",
    "org_members",
    "place_catalog",
)


def export_snapshot(
    spark: SparkSession, tables: str, dest: str, names: Sequence[str] = SNAPSHOT_TABLES, compression: str = "zstd"
) -> DataFrame:
    """Write each table compressed below ``dest`` and a manifest of row counts; returns the manifest."""
    def export(name: str) -> tuple[str, int]:
        read_table(spark, tables, name).write.mode("errorifexists").option("compression", compression).parquet(
            f"{dest}/{name}"
        )
        return name, spark.read.parquet(f"{dest}/{name}").count()

    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        counts = list(pool.map(export, names))
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{dest}/_manifest")
    return manifest


def restore_snapshot(spark: SparkSession, src: str, dest: str, names: Sequence[str] = SNAPSHOT_TABLES) -> None:
    """Write the tables of the snapshot ``src`` to the new tables folder ``dest``."""
    for name in names:
        spark.read.parquet(f"{src}/{name}").write.mode("errorifexists").parquet(table_path(dest, name))


def _exact(value: Column, kind: T.DataType) -> Column:
    """``value`` in a form whose hash also tells where nulls are, which Spark's hash leaves out."""
    if isinstance(kind, T.ArrayType):
        parts = F.struct(F.size(value), F.transform(value, lambda x: _exact(x, kind.elementType)))
    elif isinstance(kind, T.StructType):
        parts = F.struct(*(_exact(value[field.name], field.dataType) for field in kind))
    elif isinstance(kind, T.MapType):
        return _exact(F.array_sort(F.map_entries(value)), T.ArrayType(T.StructType().add("key", kind.keyType).add("value", kind.valueType)))
    else:
        parts = value
    return F.struct(value.isNull(), parts)


def fingerprint(table: DataFrame) -> tuple[int, int, int]:
    """Number of rows and two sums over 64-bit hashes of them.

    Tables with the same columns have equal fingerprints if they hold the same rows, in any order
    and as often, and different ones otherwise, but for a chance of about 2**-128.  No row
    is moved.
    """
    rows = [_exact(F.col(f"`{field.name}`"), field.dataType) for field in table.schema]
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), *rows).cast("decimal(20,0)")), F.lit(0)) for seed in (1, 2)]
    return tuple(map(int, table.agg(F.count(F.lit(1)), *sums).first()))


def compare_rows(original: DataFrame, restored: DataFrame) -> tuple[int, int, bool]:
    """(rows of ``original``, rows of ``restored``, whether columns and rows are equal, rows as often)."""
    columns = [[(field.name, field.dataType) for field in table.schema] for table in (original, restored)]
    before, after = fingerprint(original), fingerprint(restored)
    return before[0], after[0], before == after and columns[0] == columns[1]


def snapshot_roundtrip(
    spark: SparkSession, tables: str, dest: str, names: Sequence[str] = SNAPSHOT_TABLES
) -> DataFrame:
    """Per table: row_count of the original, restored_count, and whether the restored rows are equal.

    The snapshot goes to ``dest`` and is restored as new tables in ``dest``/restored.  Tables
    are compared concurrently, by fingerprint.
    """
    manifest = {row["table_name"]: row["row_count"] for row in export_snapshot(spark, tables, dest, names).collect()}
    restore_snapshot(spark, dest, f"{dest}/restored", names)

    def check(name: str) -> tuple:
        restored = spark.read.parquet(table_path(f"{dest}/restored", name))
        before, after, equal = compare_rows(read_table(spark, tables, name), restored)
        return name, before, after, equal and manifest[name] == before

    with ThreadPoolExecutor(max_workers=min(8, len(names))) as pool:
        results = list(pool.map(check, names))
    return spark.createDataFrame(results, "table_name string, row_count bigint, restored_count bigint, equal boolean")
