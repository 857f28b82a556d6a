"""Keeping the event log: ids for new records, reloading days, adding archived pushes and undoing repeated loads."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.ordering import next_ids
from pluvio.sources.tsv import event_log_rows


def assign_row_ids(new_rows: DataFrame, event_log: DataFrame) -> DataFrame:
    """New intake rows with serial ids after the log's largest id, increasing in (path, record_no)."""
    return next_ids(new_rows, event_log, ["path", "record_no"])


def replace_days(event_log: DataFrame, new_rows: DataFrame, days: Iterable) -> DataFrame:
    """The event log with the given days replaced by ``new_rows`` of those days.

    Rows of other days (and rows without a time) keep their ids; new rows get fresh ids
    above the log's largest.
    """
    day_list = [F.lit(str(d)).cast("date") for d in days]
    in_days = F.to_date("createdat").isin(*day_list)
    kept = event_log.where(~F.coalesce(in_days, F.lit(False)))
    fresh = assign_row_ids(new_rows.where(F.coalesce(in_days, F.lit(False))), event_log)
    return kept.select(*event_log.columns).unionByName(event_log_rows(fresh).select(*event_log.columns))


def without_repeats(event_log: DataFrame) -> DataFrame:
    """The log with only the smallest id of rows that are equal otherwise, null equal to null."""
    content = [name for name in event_log.columns if name != "id"]
    return event_log.groupBy(*content).agg(F.min("id").alias("id")).select(*event_log.columns)


SAME_EVENT = ("type", "createdat", "repoid", "reponame", "userid", "username")


def pushes_to_add(pushes: DataFrame, event_log: DataFrame) -> DataFrame:
    """Archived ``pushes`` (archive_id, event_id, ...) that the log lacks, each event once.

    An event archived again has the same event_id; the smallest archive_id stands for it.  The
    log has an event if all of SAME_EVENT are equal, null to null.
    """
    one_each = F.coalesce("event_id", F.concat(F.lit("row "), F.col("archive_id")))
    first = F.min(F.struct("archive_id", *SAME_EVENT)).alias("push")
    events = pushes.groupBy(one_each.alias("event")).agg(first).select("push.*")
    logged = event_log.where(F.col("type") == "PushEvent").select(*(F.col(name).alias(f"logged_{name}") for name in SAME_EVENT))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"logged_{name}")) for name in SAME_EVENT))
    return events.join(logged, same, "left_anti")


def with_language(pushes: DataFrame, event_log: DataFrame, repositories: DataFrame) -> DataFrame:
    """``pushes`` with ``repolanguage``, which their documents lack, from the repository's other events.

    The latest event up to the push that names a language counts, then the earliest one after
    it; at equal times the largest id.  Failing both, the stored repository's language does.
    Each day of a repository is looked through on its own and hands on one language to the others,
    so no task holds all events of a busy repository.
    """
    facts = event_log.where("repoid IS NOT NULL AND createdat IS NOT NULL AND repolanguage <> ''").select(
        "repoid", "createdat", F.col("id").alias("at_id"), F.col("repolanguage").alias("language")
    )
    both = pushes.withColumn("is_push", F.lit(True)).unionByName(facts.withColumn("is_push", F.lit(False)), allowMissingColumns=True)
    both = both.withColumn("day", F.to_date("createdat"))

    of_day = Window.partitionBy("repoid", "day")
    earlier = of_day.orderBy("createdat", "is_push", "at_id").rowsBetween(Window.unboundedPreceding, 0)
    later = of_day.orderBy(F.desc("createdat"), F.desc("is_push"), "at_id").rowsBetween(Window.unboundedPreceding, 0)
    last = lambda name, window: F.last(name, ignorenulls=True).over(window)
    within = both.withColumns({"before": last("language", earlier), "after": last("language", later)}).where("is_push")

    named = F.col("language").isNotNull()
    days = both.groupBy("repoid", "day").agg(
        F.max(F.when(named, F.struct("createdat", "at_id", "language")))["language"].alias("latest"),
        F.min(F.when(named, F.struct("createdat", (-F.col("at_id")).alias("back"), "language")))["language"].alias("earliest"),
    )
    by_day = Window.partitionBy("repoid").orderBy("day")
    days = days.select(
        F.col("repoid").alias("day_repoid"),
        F.col("day").alias("on_day"),
        last("latest", by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("days_before"),
        F.first("earliest", ignorenulls=True).over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("days_after"),
    )
    stored = repositories.select(F.col("id").cast("string").alias("stored_id"), F.nullif("language", F.lit("")).alias("stored"))
    found = within.join(days, (F.col("repoid") == F.col("day_repoid")) & (F.col("day") == F.col("on_day")), "left").join(
        stored, F.col("repoid") == F.col("stored_id"), "left"
    )
    language = F.coalesce("before", "days_before", "after", "days_after", "stored")
    return found.select(*pushes.columns, language.alias("repolanguage"))
