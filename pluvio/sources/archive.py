"""The raw activity archive: one JSON document for each event, reduced to what the event log keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.json import is_json
from pluvio.schemas import EVENT_TSV_FIELDS
from pluvio.session import scratch_path
from pluvio.sources.tsv import INTAKE_FILE_NAME

# Numbers read as strings keep their digits.
_DOCUMENT = (
    "id string, type string, created_at string, actor struct<id: string, login: string>, "
    "repo struct<id: string, name: string>, _corrupt string"
)


def push_events(archive_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the archive (archive_id, record).

    rows: archive_id, day, event_id and the event fields of every push.  rejects: archive_id and problem of
    records that are no whole JSON object ('not_an_object') and of pushes without a
    readable time ('bad_time').
    """
    document = F.from_json("record", _DOCUMENT, {"columnNameOfCorruptRecord": "_corrupt"})
    whole = F.col("record").rlike(r"^\s*\{") & F.col("d").isNotNull() & F.col("d._corrupt").isNull() & is_json(F.col("record"))
    read = archive_events.select("archive_id", "record", document.alias("d")).select(
        "archive_id",
        F.coalesce(whole, F.lit(False)).alias("whole"),
        F.col("d.id").alias("event_id"),
        "d.type",
        F.col("d.created_at").try_cast("timestamp_ntz").alias("createdat"),
        F.col("d.repo.id").alias("repoid"),
        F.col("d.repo.name").alias("reponame"),
        F.col("d.actor.id").alias("userid"),
        F.col("d.actor.login").alias("username"),
    )
    problem = F.when(~F.col("whole"), "not_an_object").when((F.col("type") == "PushEvent") & F.col("createdat").isNull(), "bad_time")
    rows = read.where("whole AND type = 'PushEvent' AND createdat IS NOT NULL").select(
        "archive_id", F.to_date("createdat").alias("day"), "event_id", "type", "createdat", "repoid", "reponame", "userid", "username"
    )
    return rows, read.select("archive_id", problem.alias("problem")).where("problem IS NOT NULL")


def write_day_files(rows: DataFrame, root: str) -> None:
    """One intake file for each day of ``rows`` below ``root``, replacing that day's earlier file.

    Spark names its files itself, so they are staged in the checkpoint folder and copied to
    ``<root>/<day>/``.  A day is one file and hence one task's work.
    """
    spark = rows.sparkSession
    staged = scratch_path(spark, "day-files")
    fields = [F.col(c).cast("string") if c in rows.columns else F.lit(None).cast("string").alias(c) for c in EVENT_TSV_FIELDS]
    (
        rows.repartition("day")
        .select("day", *fields)
        .write.partitionBy("day")
        .options(sep="\t", quote='"', escape='"', nullValue="", emptyValue='""', lineSep="\n")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(staged)
    )
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = path(staged).getFileSystem(conf)
    for file in source.globStatus(path(f"{staged}/day=*/part-*")) or ():  # one for each day
        day = file.getPath().getParent().getName().removeprefix("day=")
        target = path(f"{root}/{day}/{INTAKE_FILE_NAME}")
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
            source, file.getPath(), target.getFileSystem(conf), target, False, True, conf
        )
