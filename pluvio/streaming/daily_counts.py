"""One-day event counts per matched place, from the event log read as a stream.

Accounts and place links are static and matched once, when the stream starts.  Each micro-batch
counts its events per actor and day first, so only those counts meet the accounts, then adds them
to the current counts of the same keys and writes the changed ones to a folder of its own.  There
is no watermark: every row counts however late it arrives.  A replayed batch starts from the
counts before it and replaces its own folder, so it changes nothing.

Every ``FULL_EVERY`` batches all counts are written, not only the changed ones, so readers never
look further back than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators.activity import actor_counts, located_accounts, with_day
from pluvio.session import materialize
from pluvio.streaming.batches import read_batches, write_batch

KEY = ["day", "profile_location", "country", "country_nid", "city", "city_nid"]
COUNT_SCHEMA = (
    "day date, profile_location string, country string, country_nid string, city string, city_nid string, count bigint"
)
FULL_EVERY = 100


def added_counts(events: DataFrame, located: DataFrame, links: DataFrame) -> DataFrame:
    """KEY and ``count`` of ``events``; ``located`` has the id and location of accounts with a matched location."""
    per_actor = actor_counts(with_day(events.where(F.col("createdat").isNotNull())), ["day"])
    per_location = per_actor.join(located, per_actor["uid"] == located["id"]).groupBy("day", "location").agg(F.sum("n").alias("count"))
    return per_location.join(links, per_location["location"] == links["profile_location"]).select(*KEY, "count")


def apply_batch(
    spark: SparkSession, events: DataFrame, located: DataFrame, links: DataFrame, sink: str, batch_id: int
) -> None:
    """Add the events of one micro-batch to the counts in ``sink``."""
    added = materialize(added_counts(events, located, links), "added-counts")
    before = current_daily_counts(spark, sink, before=batch_id)
    full = batch_id % FULL_EVERY == 0
    if not full:
        days = [row["day"] for row in added.select("day").distinct().collect()]
        before = before.where(F.col("day").isin(days))
    both = added.withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False)))
    counts = both.groupBy(*KEY).agg(F.sum("count").alias("count"), F.max("is_new").alias("is_new"))
    write_batch(counts.where(F.col("is_new") | F.lit(full)).select(*KEY, "count"), sink, batch_id)


def start_daily_counts(
    event_stream: DataFrame,
    accounts: DataFrame,
    links: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current counts of ``event_stream`` in the batch-keyed ``sink``."""
    spark = event_stream.sparkSession
    links = materialize(links, "place-links")
    located = materialize(located_accounts(accounts, links), "located-accounts")
    writer = event_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, located, links, sink, batch_id)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_daily_counts(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The latest count of every key in ``sink``, optionally as it was before a batch, in daily_geo_activity's columns."""
    rows = read_batches(spark, sink, COUNT_SCHEMA, before)
    newest = rows.agg(F.max("batch")).first()[0] or 0
    latest = Window.partitionBy(*KEY).orderBy(F.desc("batch"))
    return (
        rows.where(F.col("batch") >= newest - newest % FULL_EVERY)
        .withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("day", "count", "profile_location", "country", "country_nid", "city", "city_nid")
    )
