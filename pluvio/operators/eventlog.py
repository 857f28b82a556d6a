"""Profiles of the event log itself: per-day counts, repeated loads and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.sizing import checked_broadcast
from pluvio.session import materialize

EVENT_CONTENT = [
    "type",
    "repoid",
    "reponame",
    "userid",
    "username",
    "repolanguage",
    "forkid",
    "forkname",
    "createdat",
]

# Largest average rows per id bucket when measuring lateness; one bucket is one task's sorted run.
LATENESS_BUCKET_ROWS = 2_000_000


def daily_user_activity(events: DataFrame) -> DataFrame:
    """Per (date of createdat, userid text): events, distinct usernames, first and last time."""
    return events.groupBy(F.to_date("createdat").alias("day"), "userid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("username").alias("usernames"),
        F.min("createdat").alias("first_seen"),
        F.max("createdat").alias("last_seen"),
    )


def event_type_daily_counts(events: DataFrame) -> DataFrame:
    """Per (date of createdat, type): events and distinct non-null userid texts."""
    return events.groupBy(F.to_date("createdat").alias("day"), "type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("userid").alias("actors")
    )


def duplicate_loads(events: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in everything but id (null equal to null).

    Only rows whose hash occurs again are compared, so few events are moved.
    """
    marked = events.select("id", *EVENT_CONTENT, F.xxhash64(*EVENT_CONTENT).alias("mark"))
    again = marked.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    return (
        marked.join(again, "mark", "left_semi")
        .groupBy(*EVENT_CONTENT)
        .agg(F.min("id").alias("min_id"), F.max("id").alias("max_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("min_id", "max_id", "copies", *EVENT_CONTENT)
    )


def lateness_profile(events: DataFrame, bucket_rows: int = LATENESS_BUCKET_ROWS) -> DataFrame:
    """How late rows arrive in id order, counted per whole hour of lateness.

    A row's lateness is the largest createdat among rows with smaller id minus its own
The running maximum is computed per bucket, a range of ids
    sorted within one task.  Ranges come from sampled ids, so they hold about as many rows
    each however the ids are spread.  Each bucket starts from the maximum of all earlier
    ones, taken from a one-row-per-bucket table.
    """
    rows = events.where(F.col("createdat").isNotNull()).select("id", "createdat")
    # Enough buckets to keep every core busy, and none above ``bucket_rows`` rows on average.
    parallel = 2 * rows.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallel, -(-rows.count() // bucket_rows))
    # Written once, so both uses below see the same ranges.
    bucketed = materialize(rows.repartitionByRange(buckets, "id").withColumn("bucket", F.spark_partition_id()), "id-ranges")
    within = Window.partitionBy("bucket").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    running = bucketed.withColumn("prior_max", F.max("createdat").over(within))
    per_bucket = bucketed.groupBy("bucket").agg(F.max("createdat").alias("bucket_max"))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = checked_broadcast(
        per_bucket.select("bucket", F.max("bucket_max").over(earlier).alias("carried_max"))
    )
    late = (
        running.join(carried, "bucket")
        .select(
            "createdat",
            F.greatest("prior_max", "carried_max").alias("before"),
        )
        .where(F.col("before") > F.col("createdat"))
        # A difference of zone-less times: no session time zone comes into it.
        .select(F.expr("CAST(CAST(before - createdat AS INTERVAL SECOND) AS DECIMAL(20, 6))").alias("seconds"))
    )
    return late.groupBy(F.floor(F.col("seconds") / F.lit(3_600)).cast("bigint").alias("lateness_hours")).agg(
        F.count(F.lit(1)).alias("events")
    )
