"""Repeated passages removed line by line, by aligning documents that share lines.

Documents are compared by their runs of lines, each just long enough to count as a repeated block.
Every run that an earlier document also has proposes the first such document as a partner, so a
run in a million documents makes a million pairs, not their square.  Each pair is aligned with
patience diff, the aligned runs go from the later document, and what is left is aligned again until
the two have no block in common.  So passages go that moved or occur more than once, too.  The
first document to hold a block always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators.skew import with_group_values
from pluvio.session import materialize

#: Later documents that meet one copy of their partner.
PAIRS = 1_000


def _unique_matches(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Places of lines unique on both sides: the longest chain that rises on both."""
    count_left, count_right = Counter(left), Counter(right)
    place = {line: at for at, line in enumerate(right) if count_right[line] == 1}
    pairs = [(at, place[line]) for at, line in enumerate(left) if count_left[line] == 1 and line in place]
    tails: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for number, (_, at) in enumerate(pairs):
        length = bisect_left(tails, at)
        before.append(last[length - 1] if length else -1)
        tails[length : length + 1] = [at]
        last[length : length + 1] = [number]
    chain, number = [], last[-1] if last else -1
    while number >= 0:
        chain.append(pairs[number])
        number = before[number]
    return chain[::-1]


def patience_align(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Places (left, right) of aligned equal lines, rising on both sides.

    Equal lines at both ends of a stretch are matched first; lines unique on both sides then
    split the stretch, and each part is aligned in turn.  A stretch with neither has no match.
    """
    found, todo = [], [(0, len(left), 0, len(right))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and left[a] == right[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        for x, y in (chain := _unique_matches(left[a:b], right[c:d])):
            found.append((a + x, c + y))
        edges = [(a - 1, c - 1), *((a + x, c + y) for x, y in chain), (b, d)]
        if chain:
            todo += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(found)


def aligned_runs(later: list[int], earlier: list[int]) -> set[int]:
    """Runs of ``later`` that alignments with ``earlier`` find, until no common run is left.

    A repeated run stands at its first place and is found once for all of them.
    """
    common = set(later).intersection(earlier)
    here, there = ([run for run in dict.fromkeys(runs) if run in common] for runs in (later, earlier))
    found: set[int] = set()
    while here:
        found.update(here[at] for at, _ in patience_align(here, there))
        here, there = ([run for run in runs if run not in found] for runs in (here, there))
    return found


@F.pandas_udf(T.ArrayType(T.LongType()))
def _aligned(later: pd.Series, short: pd.Series, spans: pd.Series, earlier: pd.Series, common_lines: pd.Series) -> pd.Series:
    """Spans of the runs of ``later`` that its alignment with ``earlier`` finds; short lines count among ``common_lines`` only."""
    found = []
    for keys, is_short, places, others, lines in zip(later, short, spans, earlier, common_lines):
        counts = ~is_short.astype(bool) | np.isin(keys, lines)
        runs = aligned_runs(keys[counts].tolist(), others.tolist())
        found.append(places[counts & np.isin(keys, np.fromiter(runs, np.int64, len(runs)))])
    return pd.Series(found)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def block_runs(
    hashes: np.ndarray, sizes: np.ndarray, min_size: int, min_line: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, starts, ends (exclusive) and "is a short line" of the runs that decide what is repeated.

    These are the shortest runs of at least ``min_size`` characters from and up to every line.
    Any longer block is covered by those inside it.  Single lines of at least ``min_line``
    characters that are shorter than a block come along as short lines.
    """
    n, places = len(sizes), np.arange(len(sizes))
    reached = np.concatenate([[0], np.cumsum(sizes, dtype="int64")])
    ends = np.searchsorted(reached, reached[:-1] + min_size)
    ends = np.maximum(ends, places + 1)
    starts = np.minimum(np.searchsorted(reached, reached[1:] - min_size, "right") - 1, places)
    short = places[(sizes >= min_line) & (sizes < min_size)]
    forward, backward = ends <= n, starts >= 0
    spans = np.concatenate(
        [
            np.stack([places[forward], ends[forward]], 1),
            np.stack([starts[backward], places[backward] + 1], 1),
            np.stack([short, short + 1], 1),
        ]
    )
    start, end = np.unique(spans, axis=0).T if len(spans) else spans.T
    # Sums of hashes times rising powers of an odd number, shifted back to the start of the run.
    with np.errstate(over="ignore"):
        power, back = (np.cumprod(np.r_[np.uint64(1), np.full(n, x, "uint64")]) for x in (_BASE, _INVERSE))
        sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(hashes.astype("uint64") * power[:n])])
        keys = (sums[end] - sums[start]) * back[start] + (end - start).astype("uint64") * np.uint64(_INVERSE)
    return keys.astype("int64"), start, end, reached[end] - reached[start] < min_size


def _runs(min_size: int, min_line: int):
    @F.pandas_udf("keys array<long>, spans array<long>, short array<boolean>, again array<boolean>")
    def find(hashes: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = []
        for of_lines, lengths in zip(hashes, sizes):
            keys, start, end, short = block_runs(of_lines, lengths, min_size, min_line)
            again = np.ones(len(keys), bool)
            again[np.unique(keys, return_index=True)[1]] = False
            rows.append((keys, start.astype("i8") << 32 | end, short, again))
        return pd.DataFrame(rows, columns=["keys", "spans", "short", "again"])

    return find


def covered_places(spans: np.ndarray) -> np.ndarray:
    """Numbers, rising, of the lines in any of the spans."""
    starts, ends = spans >> 32, spans & 0xFFFFFFFF
    opened = np.bincount(starts, minlength=ends.max() + 1) - np.bincount(ends)
    return np.flatnonzero(opened.cumsum()).astype("i4")


def _places(spans: str) -> Column:
    @F.pandas_udf("array<int>")
    def places(of_documents: pd.Series) -> pd.Series:
        return of_documents.map(covered_places)

    return places(spans)


def lines(text: Column) -> Column:
    """Lines of ``text``, split at line feeds; a null text has none."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def _version(text: Column) -> Column:
    """Tells texts under one doc_id apart."""
    return F.xxhash64(text).alias("version")


def repeated_lines(docs: DataFrame, min_block: int = 40, min_line: int = 20, rare_at_most: int = 8) -> DataFrame:
    """doc_id, version and ``removed``: numbers (from 0) of lines in blocks that an earlier document has too.

    ``docs`` has doc_id and text; earlier means a smaller doc_id.  Only documents that lose
    lines are listed.  A block counts from ``min_block`` characters on, and a single line of at
    least ``min_line`` if more than ``rare_at_most`` documents have it.  Different texts under one
    id lose their own lines and never each other's; equal ones count once.  Rows without an
    id lose nothing.
    """
    hashed = docs.where("doc_id IS NOT NULL").select(
        "doc_id",
        _version(F.col("text")),
        F.transform(lines(F.col("text")), lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(lines(F.col("text")), lambda line: F.length(line)).alias("sizes"),
    )
    found = _runs(min_block, min_line)("hashes", "sizes").alias("runs")
    texts = materialize(hashed.dropDuplicates(["doc_id", "version"]).select("doc_id", "version", found).select("doc_id", "version", "runs.*"), "line-runs")

    runs = texts.select("doc_id", "version", F.expr("inline(arrays_zip(keys, short, again))"))
    holders = runs.groupBy("keys").agg(
        F.min(F.struct("doc_id", "version")).alias("partner"),
        F.count_if(~F.col("again")).alias("holders"),
        F.count(F.lit(1)).alias("size"),
    )
    held = with_group_values(runs, materialize(holders.where("holders > 1"), "shared-runs"), "keys", "size").where(
        f"partner.doc_id < doc_id AND (NOT short OR holders > {rare_at_most})"
    )
    common_lines = F.collect_set(F.when(F.col("short"), F.col("keys"))).alias("common_lines")
    pairs = materialize(held.groupBy("doc_id", "version", "partner").agg(common_lines), "line-partners")

    # The first holder of a common line is the partner of many, so it is sent to several tasks.
    asked = pairs.groupBy("partner").agg(F.count(F.lit(1)).alias("size"), F.ceil(F.count(F.lit(1)) / PAIRS).alias("parts"))
    dealt = with_group_values(pairs, asked, "partner", "size").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    partners = asked.select("partner.*", "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(
        texts.select("doc_id", "version", F.col("keys").alias("earlier")), ["doc_id", "version"]
    )
    return (
        dealt.join(texts, ["doc_id", "version"])
        .join(partners.select("partner", "part", "earlier"), ["partner", "part"])
        .select("doc_id", "version", F.explode(_aligned("keys", "short", "spans", "earlier", "common_lines")).alias("span"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("span").alias("spans"))
        .select("doc_id", "version", _places("spans").alias("removed"))
    )


def without_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with ``removed`` (see :func:`repeated_lines`) and ``remaining``, the text without those lines.

    A document that shares nothing has a null ``removed`` and its text as it was; a null text
    stays null.  Extra columns come back unchanged.
    """
    removed = repeated_lines(docs.select("doc_id", "text"), **options)
    row = docs.select(F.struct("*").alias("document"), "doc_id", _version(F.col("text")))
    left = F.filter(
        lines(F.col("document.text")), lambda line, at: ~F.array_contains("removed", at)
    )
    text = F.when(F.col("removed").isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n"))
    return row.join(removed, ["doc_id", "version"], "left").select("document", "removed", text.alias("remaining"))
