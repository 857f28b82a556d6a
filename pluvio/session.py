"""Session settings and shared scratch space.

Intermediate tables that cut lineage are written below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are planned for: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing) and a zone-less UTC wall clock.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.speculation": "false",
}


def build_session(app_name: str = "pluvio", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Raises when none is set: lineage cuts and job scratch tables must live on
    storage that every executor and a restarted driver can read.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name below the checkpoint folder for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/pluvio-{purpose}-{uuid.uuid4().hex[:12]}"


def path_has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system and is a non-empty folder or a file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and len(fs.listStatus(hpath)) > 0)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as a Parquet table below the checkpoint folder and read back.

    This cuts lineage like a reliable checkpoint, but computes ``df`` a single time
    (an eager RDD checkpoint of an unpersisted plan runs it twice), stores it
    columnar and compressed, and gives the planner the real size of the result.
    Every row, including values of non-deterministic columns, is fixed by the write.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    # The schema is known, so reading back needs no footer-reading inference job.
    return df.sparkSession.read.schema(df.schema).parquet(path)
