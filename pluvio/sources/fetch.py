"""Fetching weather pages and profiles from the services, as distributed Spark jobs.

The request list is a DataFrame (from ``weather_requests_needed``, ``pages_to_fetch`` or
``profile_requests_needed``).  Requests are spread over a fixed number of partitions
and each task calls the service for its rows through a *transport*, an object with
``get(path, params) -> (status, body)`` built on the executor by a picklable factory,
so no connection or token travels inside a DataFrame.  The output rows have the
shape of the recorded tables (``weather_pages``, ``profile_fetches``), so the rest of
the pipeline reads fetched and recorded responses alike; the caller saves them
before use, since Spark may run a task twice.

Pacing: each task waits between its requests, retries included, and there are no more tasks
than requests allowed per second, so all of them together stay within the budget.  A request is
repeated after an I/O error, and where the caller says so after a status that is no success, with a
doubling wait (100 ms, capped at 1 s, three attempts by default).  Every answer is a row.  A request
whose last attempt got none has one more row, with a null status and the error as its body, and
the other answers of the task are kept.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.operators.weather import later_offsets
from pluvio.sources.pages import decoded_pages

WEATHER_DATASET = "GHCND"
WEATHER_PAGE_LIMIT = 25
PLACE_PAGE_LIMIT = 1000

ANSWER = "fetched_at timestamp_ntz, status int, body string, attempts int"


class Transport(Protocol):
    """What a fetch task needs from a service client."""

    def get(self, path: str, params: dict) -> tuple[int, str]:
        """One GET request; returns (HTTP status, body text); raises OSError on I/O failure."""


class RetryPolicy:
    """Attempts, waits between them, and the statuses that end a request; by default any does."""

    def __init__(
        self, attempts: int = 3, first_delay: float = 0.1, max_delay: float = 1.0, until: tuple[int, ...] | None = None
    ):
        self.attempts = attempts
        self.first_delay = first_delay
        self.max_delay = max_delay
        self.until = until

    def answers(
        self, transport: Transport, path: str, params: dict, wait: Callable[[], None], sleep: Callable[[float], None]
    ) -> Iterator[tuple[int | None, str, int]]:
        """(status, body, attempts so far) of each answer; ``wait`` runs before every attempt."""
        delay = self.first_delay
        for attempt in range(1, self.attempts + 1):
            wait()
            try:
                status, body = transport.get(path, params)
                yield status, body, attempt
                if self.until is None or status in self.until:
                    return
            except OSError as failure:
                if attempt == self.attempts:
                    yield None, str(failure), attempt
            if attempt < self.attempts:
                sleep(delay)
                delay = min(delay * 2, self.max_delay)


def _paced(interval: float, sleep: Callable[[float], None]) -> Callable[[], None]:
    """Waits until ``interval`` seconds after the last call; the first call counts from now on."""
    last = [time.monotonic()]

    def wait() -> None:
        gap = last[0] + interval - time.monotonic()
        if gap > 0:
            sleep(gap)
        last[0] = time.monotonic()

    return wait


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _fetch(
    requests: DataFrame,
    address: Callable[[tuple], tuple[str, dict]],
    make_transport: Callable[[], Transport],
    partitions: int | None = None,
    requests_per_second: float = 4.0,
    retry: RetryPolicy | None = None,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """``requests`` with the columns of ANSWER; ``address`` gives the path and parameters for a row.

    A rate of 0 sets no limit.
    """
    retry = retry or RetryPolicy()
    if requests_per_second > 0:
        partitions = min(partitions or 1_000, max(1, int(requests_per_second)))
    partitions = partitions or 8
    interval = partitions / requests_per_second if requests_per_second > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport, wait = make_transport(), _paced(interval, sleep)
        for batch in batches:
            rows, answers = [], []
            for at, row in enumerate(batch.itertuples(index=False)):
                for answer in retry.answers(transport, *address(row), wait, sleep):
                    rows.append(at)
                    answers.append((_now(), *answer))
            fetched_at, status, body, attempts = zip(*answers) if answers else ((),) * 4
            yield batch.iloc[rows].assign(
                fetched_at=list(fetched_at), status=pd.array(status, "Int32"), body=list(body), attempts=list(attempts)
            )

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in requests.schema)
    return requests.repartition(partitions).mapInPandas(run, f"{columns}, {ANSWER}")


def fetch_weather_pages(
    requests: DataFrame, make_transport: Callable[[], Transport], limit: int = WEATHER_PAGE_LIMIT, **options
) -> DataFrame:
    """Fetch one page per request row (location_id, day, page_offset) of daily readings, until its status is 200.

    Returns every answer in ``weather_pages``' shape without page_id, plus the attempts so far.
    ``options`` are partitions, requests_per_second, retry and sleep.
    """
    options.setdefault("retry", RetryPolicy(until=(200,)))

    def address(row: tuple) -> tuple[str, dict]:
        day = pd.Timestamp(row.day).date().isoformat()
        return "data", {
            "datasetid": WEATHER_DATASET,
            "locationid": row.location_id,
            "startdate": day,
            "enddate": day,
            "units": "metric",
            "limit": limit,
            "offset": int(row.page_offset),
        }

    wanted = requests.select("location_id", "day", F.col("page_offset").cast("int").alias("page_offset"))
    return _fetch(wanted, address, make_transport, **options)


def recorded_weather_pages(requests: DataFrame, weather_pages: DataFrame, attempts: int = 3) -> DataFrame:
    """What :func:`fetch_weather_pages` would return if ``weather_pages`` were the service.

    The k-th attempt for a page gets its k-th recorded answer, by fetched_at, then page_id; an
    attempt beyond the last one gets none.  Keeps the page_id of each answer.
    """
    page = ["location_id", "day", "page_offset"]
    in_order = Window.partitionBy(*page).orderBy("fetched_at", "page_id")
    answers = weather_pages.withColumn("attempts", F.row_number().over(in_order)).where(F.col("attempts") <= attempts)
    tried = requests.select(*page, F.explode(F.sequence(F.lit(1), F.lit(attempts))).alias("attempts"))
    answered = tried.join(answers, [*page, "attempts"], "left")
    success = F.min(F.when(F.col("status") == 200, F.col("attempts"))).over(Window.partitionBy(*page))
    return answered.withColumn("_success", success).where("_success IS NULL OR attempts <= _success").drop("_success")


def all_weather_pages(
    place_days: DataFrame, service: Callable[[DataFrame], DataFrame], save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Every answer of ``service`` to requests for all pages of (location_id, day): first ones, then those their counts imply.

    ``service`` answers requests (location_id, day, page_offset) as :func:`fetch_weather_pages`
    does.  ``save`` stores answers and returns them read back; it runs after each round, so no
    answer is used before it is stored and a recomputed task repeats no request.
    """
    firsts = save(service(place_days.select("location_id", "day", F.lit(1).alias("page_offset"))))
    numbered = firsts if "page_id" in firsts.columns else firsts.withColumn("page_id", F.lit(None).cast("long"))
    later = decoded_pages(numbered).select("location_id", "day", F.explode(later_offsets()).alias("page_offset"))
    return firsts.unionByName(save(service(later)))


def page_outcomes(answers: DataFrame) -> DataFrame:
    """One row per requested page: requests sent, the last answer's status, and the page_id that succeeded."""
    answered, success = F.col("status").isNotNull(), F.col("status") == 200
    return answers.groupBy("location_id", "day", "page_offset").agg(
        F.max("attempts").alias("attempts"),
        F.max_by("status", F.when(answered, F.col("attempts"))).alias("status"),
        F.max(F.when(success, F.col("page_id"))).alias("page_id"),
    )


def fetch_all_pages(
    first_requests: DataFrame,
    make_transport: Callable[[], Transport],
    save: Callable[[DataFrame], DataFrame],
    **options,
) -> DataFrame:
    """:func:`all_weather_pages` from the live service."""
    return all_weather_pages(first_requests, lambda pages: fetch_weather_pages(pages, make_transport, **options), save)


def fetch_profiles(
    logins: DataFrame, make_transport: Callable[[], Transport], requests_per_second: float = 1.0, **options
) -> DataFrame:
    """Fetch the profile of each login (column ``login``); rows in ``profile_fetches``' shape without fetch_id."""
    address = lambda row: (f"users/{row.login}", {})
    return _fetch(logins.select("login"), address, make_transport, requests_per_second=requests_per_second, **options)


def fetch_place_catalog(
    spark,
    make_transport: Callable[[], Transport],
    save: Callable[[DataFrame], DataFrame],
    categories: tuple[str, ...] = ("CNTRY", "CITY"),
    limit: int = PLACE_PAGE_LIMIT,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Download every page of the place lists of ``categories``.

    The first page of each category gives the list's count; the later offsets
    1 + limit, 1 + 2 * limit, ... up to the count are planned from it on the executors.
    Returns (lines, failures): lines are (category, record) with each place as JSON
    text, ready for :func:`pluvio.sources.catalog.typed_catalog`; failures are pages
    whose status was not 200.
    """

    def address(row: tuple) -> tuple[str, dict]:
        offset = int(row.page_offset)
        return "locations", {
            "datasetid": WEATHER_DATASET, "locationcategoryid": row.category, "limit": limit, "offset": offset
        }

    firsts = spark.createDataFrame([(c, 1) for c in categories], "category string, page_offset int")
    first_pages = save(_fetch(firsts, address, make_transport, **options))
    count = F.from_json("body", "metadata struct<resultset: struct<count: int>>").getField("metadata").getField(
        "resultset"
    ).getField("count")
    later = first_pages.where(F.col("status") == 200).select(
        "category",
        F.explode(
            F.when(count >= limit + 1, F.sequence(F.lit(limit + 1), count, F.lit(limit))).otherwise(
                F.array().cast("array<int>")
            )
        ).alias("page_offset"),
    )
    pages = first_pages.unionByName(save(_fetch(later, address, make_transport, **options)))
    records = F.from_json("body", "results array<string>").getField("results")
    lines = pages.where(F.col("status") == 200).select("category", F.explode(records).alias("record"))
    failures = pages.where("NOT status <=> 200").select("category", "page_offset", "status")
    return lines, failures
