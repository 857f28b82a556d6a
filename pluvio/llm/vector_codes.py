"""Compresses vectors to short codes: one byte for each part, the number of its nearest codebook entry.

Codebooks are trained by ball k-means.  The parts of one entry form a ball around it.  Twice the
ball's radius bounds how far an entry can lie and still take a part from it: those are its
neighbours.  A part closer to its entry than half the way to the nearest neighbour is in the
stable core and stays without a comparison.  The others lie in rings, and the ring of a part says
how many of the neighbours, nearest first, it has to be compared with.

Components are integers, so distances and means are exact and no result depends on how the
vectors are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.session import materialize

#: Vectors compared at once, which bounds a task's memory.
AT_ONCE = 4_096


def nearest_entries(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each row of ``part`` the nearest of ``entries`` by squared distance, the first of equals."""
    best, found = np.full(len(part), np.iinfo(np.int64).max), np.zeros(len(part), np.uint8)
    for number, entry in enumerate(entries):
        distance = ((part - entry) ** 2).sum(axis=1)
        closer = distance < best
        best[closer], found[closer] = distance[closer], number
    return found


def moved_entries(part: np.ndarray, entries: np.ndarray, old: np.ndarray) -> np.ndarray:
    """The same as :func:`nearest_entries`, from the entries ``old`` that the rows had before ``entries`` moved.

    With squared distances, an entry can only be as near as the old one if its distance from that
    is at most four times the part's own.
    """
    own = ((part - entries[old]) ** 2).sum(axis=1)
    between = ((entries[:, None] - entries) ** 2).sum(axis=2)
    np.fill_diagonal(between, -1)  # an entry comes first in its own list, before others at the same place
    ordered = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, ordered, axis=1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, old, own)
    neighbours = (between <= 4 * radius[:, None]).sum(axis=1)

    best, found = own.copy(), old.copy()
    left = np.arange(len(part))
    for ring in range(1, len(entries)):
        left = left[neighbours[old[left]] > ring]
        left = left[between[old[left], ring] <= 4 * own[left]]
        if not len(left):
            break
        other = ordered[old[left], ring]
        distance = ((part[left] - entries[other]) ** 2).sum(axis=1)
        closer = (distance < best[left]) | ((distance == best[left]) & (other < found[left]))
        best[left[closer]], found[left[closer]] = distance[closer], other[closer]
    return found


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.int64)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), AT_ONCE):
            yield batch.iloc[start : start + AT_ONCE]


def _coded(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vectors`` (row, scaled, code) with the code and its ``error`` under ``codebooks``."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _slices(batches):
            codes, errors = [], np.zeros(len(batch), np.int64)
            old = None if batch["code"].isna().any() else np.stack([np.frombuffer(code, np.uint8) for code in batch["code"]])
            for at, (part, entries) in enumerate(zip(np.array_split(_matrix(batch["scaled"]), len(codebooks), axis=1), codebooks)):
                codes.append(nearest_entries(part, entries) if old is None else moved_entries(part, entries, old[:, at]))
                errors += ((part - entries[codes[-1]]) ** 2).sum(axis=1)
            yield batch.assign(code=[code.tobytes() for code in np.stack(codes, axis=1)], error=errors)

    schema = vectors.drop("error").schema.add("error", "long")
    return vectors.drop("error").mapInPandas(assign, schema)


def _means(coded: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay."""
    width = max(entries.shape[1] for entries in codebooks)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros((len(entries), width + 1), np.int64) for entries in codebooks]  # the last column counts
        for batch in _slices(batches):
            codes = np.stack([np.frombuffer(code, np.uint8) for code in batch["code"]])
            for at, part in enumerate(np.array_split(_matrix(batch["scaled"]), len(codebooks), axis=1)):
                np.add.at(sums[at][:, : part.shape[1]], codes[:, at], part)
                sums[at][:, width] += np.bincount(codes[:, at], minlength=len(sums[at]))
        for at, of_part in enumerate(sums):
            used = np.flatnonzero(of_part[:, width])
            yield pd.DataFrame({"part": at, "entry": used, **{f"sum{i}": of_part[used, i] for i in range(width + 1)}})

    names = [f"sum{i}" for i in range(width + 1)]
    partial = coded.select("scaled", "code").mapInPandas(add_up, ", ".join(["part int", "entry int", *(f"{name} long" for name in names)]))
    moved = [entries.copy() for entries in codebooks]
    for part, entry, *sums, count in partial.groupBy("part", "entry").agg(*map(F.sum, names)).collect():  # one row an entry
        moved[part][entry] = np.array(sums[: moved[part].shape[1]]) // count
    return moved


def compressed(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` (vec_id, embedding and others) with ``code`` (binary) and ``error``, and the codebook of each part.

    Components x become floor(``scale`` * x).  Vectors are cut into ``parts`` consecutive parts,
    equal ones if their length allows.  Codebooks start as the parts of the ``entries`` (256 at
    most) vectors with the smallest vec_ids, a null one last, and move ``rounds`` times.  The
    error is the squared distance of the scaled vector from what its code stands for.

    Vectors that are null, empty or hold null or non-finite components take no part, nor do those
    of another length than most, or so large that a distance might not fit a long.  Repeated rows
    count as often as they occur.  The columns ``code`` and ``error`` replace any of that name.
    Without vectors there are no rows and no codebooks.
    """
    usable = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
    given = vectors.drop("code", "error")
    finite = given.where(usable)
    common = finite.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return given.limit(0).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}), []
    largest = (2**63 / common["length"]) ** 0.5 / 2 - 1
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fitting = finite.where((F.size("embedding") == common["length"]) & F.forall("embedding", lambda x: F.abs(x) * scale < largest))
    coded = materialize(
        fitting.select(F.struct(*given.columns).alias("row"), scaled.alias("scaled"), F.lit(None).cast("binary").alias("code")), "scaled-vectors"
    )
    first = coded.orderBy(F.asc_nulls_last("row.vec_id"), "scaled").limit(entries).select("scaled").toPandas()
    codebooks = np.array_split(_matrix(first["scaled"]), parts, axis=1) if len(first) else []
    for _ in range(rounds):
        coded = materialize(_coded(coded, codebooks), "vector-codes")
        codebooks = _means(coded, codebooks)
    coded = materialize(_coded(coded, codebooks), "vector-codes")
    return coded.select("row.*", "code", "error"), codebooks
