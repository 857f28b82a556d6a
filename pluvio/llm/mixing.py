"""Interleaving sources so that every stretch of the mixture meets the target weights.

Pfair scheduling: the documents of a source are dealt, in a shuffled order, into blocks of
equal size.  For a source of weight w, its block number j may not go before slot (j - 1) / w
and has to go by slot j / w, both rounded outwards.  Serving, in every slot, the released
block with the earliest deadline meets all deadlines, and keeps each source less than one
block from its share at any point.

Release times and deadlines are computed from the exact weights, so nothing adds up over a
long mixture or over many sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from heapq import heappop, heappush
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def schedule(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, np.ndarray]:
    """Slots (from 0) of the blocks of each source: earliest deadline first among released blocks.

    Once a source has run out, its slots are empty and the others go on at their rates.
    """
    if min(weights.values(), default=1) <= 0:
        raise ValueError("weights must be positive")
    exact = {source: Fraction(weights[source]) for source in blocks}
    unit = lcm(*(weight.denominator for weight in exact.values()))
    parts = {source: int(weight * unit) for source, weight in exact.items()}
    total = sum(parts.values())
    slots = {source: np.zeros(n, "int64") for source, n in blocks.items()}
    waiting = sorted((0, source, 0) for source, n in blocks.items() if n)
    released: list[tuple[int, str, int]] = []
    slot = 0
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, source, block = heappop(waiting)
            heappush(released, (-(-(block + 1) * total // parts[source]), source, block))
        _, source, block = heappop(released)
        slots[source][block] = slot
        if block + 1 < blocks[source]:
            heappush(waiting, ((block + 1) * total // parts[source], source, block + 1))
        slot += 1
    return slots


def mixed(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    block_chars: int = 100_000,
    parts: int = 1_024,
) -> DataFrame:
    """``docs`` (doc_id, source, text, ...) as ``document``, with ``source``, ``block``, ``slot`` and ``position``.

    Reading by slot, then position, gives the mixture; ``position`` numbers the documents of a
    source from 1 in their shuffled order.  All documents stay: once a source has run out, its
    slots are empty and the others go on at their rates.  Without ``weights``, each source
    weighs the square root of its characters, which lifts small sources without drowning the
    large ones.  A source missing from ``weights`` weighs as much as the lightest one.  A null
    source is a source of its own, named ''.  Null texts have no characters and go along with
    their neighbours.

    One row for each source reaches the driver, which works out one slot for every
    ``block_chars`` characters: 10 million for a terabyte.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(docs["source"], F.lit("")).alias("source"),
        F.coalesce(F.length(docs["text"]), F.lit(0)).cast("long").alias("chars"),
        F.xxhash64(docs["doc_id"], docs["text"]).alias("deal"),
    ).withColumn("part", F.pmod(F.shiftright("deal", 20), F.lit(parts)))

    # Running sizes in two steps, so that no task holds a whole source.
    sizes = rows.groupBy("source", "part").agg(F.sum("chars").alias("part_chars"), F.count(F.lit(1)).alias("part_docs"))
    totals = {r["source"]: r["chars"] for r in sizes.groupBy("source").agg(F.sum("part_chars").alias("chars")).collect()}
    if not totals:
        return rows.select("document", "source", *(F.lit(0).cast("long").alias(x) for x in ("block", "slot", "position")))
    if weights is None:
        weights = {source: max(1, chars) ** 0.5 for source, chars in totals.items()}
    lightest = min(weights.values())
    slots = schedule(
        {source: weights.get(source, lightest) for source in totals},
        {source: chars // block_chars + 1 for source, chars in totals.items()},
    )

    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "source",
        "part",
        F.coalesce(F.sum("part_chars").over(before), F.lit(0)).alias("offset"),
        F.coalesce(F.sum("part_docs").over(before), F.lit(0)).alias("docs_before"),
    )
    order = Window.partitionBy("source", "part").orderBy("deal", "document.doc_id")
    inside = order.rowsBetween(Window.unboundedPreceding, -1)
    dealt = (
        rows.withColumn("inside", F.coalesce(F.sum("chars").over(inside), F.lit(0)))
        .withColumn("number", F.row_number().over(order))
        .join(offsets, ["source", "part"])
        .withColumn("block", F.expr(f"(offset + inside) div {block_chars}"))
    )
    places = pa.table(
        {
            "source": pa.array([source for source, taken in slots.items() for _ in taken], pa.string()),
            "block": np.concatenate([np.arange(len(taken)) for taken in slots.values()]),
            "slot": np.concatenate(list(slots.values())),
        }
    )
    # One small row for every block_chars characters is broadcast.
    return dealt.join(F.broadcast(docs.sparkSession.createDataFrame(places)), ["source", "block"]).select(
        "document", "source", "block", "slot", F.expr("docs_before + number").alias("position")
    )
