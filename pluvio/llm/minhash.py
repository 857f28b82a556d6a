"""Near-duplicate documents by circulant MinHash.

Two permutations give the whole signature.  The first scatters a document's shingles over a
circle of places.  The second is a shuffled ring of numbers on that circle: turned by k places
it gives coordinate k, the smallest number at any shingle's place.  All coordinates of one
shingle are thus one slice of the ring.

Coordinates are grouped into bands.  Documents that share a band are candidates, and connected
candidates form a family.  Links are confirmed within families on the full shingle sets, so
false candidates do no harm; two documents at the threshold of 0.8 share no band with a
probability below one in a million.  Equal shingle sets are compared once.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pluvio.llm.components import components
from pluvio.session import materialize

#: A pair shares a band of 6 equal coordinates out of 50 with probability 1 - (1 - s**6)**50.
BANDS, ROWS = 50, 6
_CIRCLE_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 1024
#: Members of a family whose sets one task compares with those of as many others.
BLOCK = 512


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, with A-Z in lower case.

    A text with fewer words is one shingle as a whole; a text without words has none.
    """
    found = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = hashes[: len(found) - size + 1].copy()
    for shift in range(1, size):
        runs = runs * _MIX + hashes[shift : shift + len(runs)]
    return np.unique(runs)


@functools.cache
def _ring() -> np.ndarray:
    """Row p: the ring's numbers from place p on, one for each coordinate."""
    numbers = np.random.default_rng(1).permutation(1 << _CIRCLE_BITS).astype(np.uint32)
    around = np.concatenate([numbers, numbers[: BANDS * ROWS - 1]])
    return np.lib.stride_tricks.sliding_window_view(around, BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """All coordinates of a non-empty set of shingles."""
    places = (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - _CIRCLE_BITS)).astype(np.int64)
    parts = (places[start : start + _AT_ONCE] for start in range(0, len(places), _AT_ONCE))
    return np.minimum.reduce([_ring()[part].min(axis=0) for part in parts])


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band."""
    mixed = np.arange(BANDS, dtype=np.uint64)
    for column in coordinates.reshape(BANDS, ROWS).T.astype(np.uint64):
        mixed = (mixed ^ column) * _MIX
        mixed ^= mixed >> np.uint64(29)
    return mixed.astype(np.int64)


def _signed(text: Column, words: int) -> Column:
    @F.pandas_udf("n_shingles long, content binary, bands array<long>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text, words)
            rows.append((len(found), xxh3_128_digest(found), bands(signature(found)) if len(found) else None))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "bands"])

    return sign(text)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set in its group, by links of ``percent`` similarity.

    Common shingles are counted exactly, as products of membership matrices over a slice of
    the shared shingles at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders[shingle] > 1
    owner, shingle = owner[shared], np.unique(shingle[shared], return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        low, high = np.searchsorted(shingle, [start, start + width])
        members = np.zeros((len(sets), min(width, int(shingle[-1]) + 1 - start)), np.float32)
        members[owner[low:high], shingle[low:high] - start] = 1
        common += members @ members.T
    links = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    np.fill_diagonal(links, True)
    first = np.arange(len(sets))
    while True:
        lower = np.where(links, first, len(sets)).min(axis=1)
        if (lower == first).all():
            return first
        first = lower


def _links(groups: DataFrame, by: list[str], percent: int, words: int) -> DataFrame:
    """Links (a, b) that connect what is linked within each group of texts (doc_id, text)."""

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        first = linked([shingles(text, words) for text in group["text"]], percent)
        found = pd.DataFrame({"a": group["doc_id"], "b": group["doc_id"].to_numpy()[first]})
        return found[found["a"] != found["b"]]

    return groups.select(*by, "doc_id", "text").groupBy(*by).applyInPandas(confirm, "a long, b long")


def _dealt(size: Column) -> Column:
    """One of the blocks, BLOCK documents each on average, into which ``size`` documents are dealt."""
    return F.pmod(F.xxhash64("doc_id"), F.ceil(size / BLOCK))


def _family_links(members: DataFrame, percent: int, words: int) -> DataFrame:
    """Links that connect what is linked within each family (family, size, doc_id, text).

    A large family is dealt into blocks, and each block is compared together with block 0.
    That settles nearly all of it at a cost linear in its size.  Members still apart from the
    family's main group are then compared with every block.
    """
    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = members.withColumn("block", _dealt(F.col("size"))).withColumn("blocks", blocks)
    everywhere = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    links = materialize(_links(dealt.withColumn("block", F.explode(everywhere)), ["family", "block"], percent, words), "links")

    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = components(links)
    grouped = large.join(groups, large["doc_id"] == groups["node"], "left").select(
        "family", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    main = grouped.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", "count").alias("main"))
    apart = materialize(grouped.join(main, "family").where("component <> main").select("family", "doc_id").distinct(), "apart")
    parts = apart.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    rest = large.join(parts, "family")
    again = rest.join(apart, ["family", "doc_id"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    met = rest.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).unionByName(
        again.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return links.union(_links(met, ["family", "part", "block"], percent, words))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document (doc_id, text).

    Documents are linked when the shingles they share are at least ``percent`` of those that
    either has.  The component is the smallest doc_id reachable over links; that document is
    the one kept.  A document without words is linked with nothing.  Rows under one doc_id
    count as one document with the links of all of them; a null doc_id has no links, a null
    component and is kept.
    """
    signed = materialize(docs.select("doc_id", _signed(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "signed")
    known = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    equal = known.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = known.select("doc_id", "content").join(equal, "content").where("doc_id <> first").select("doc_id", "first")

    distinct = known.join(equal, (known["content"] == equal["content"]) & (known["doc_id"] == equal["first"]), "left_semi")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"))
    candidates = banded.join(buckets.where("lowest < highest"), "band").select("doc_id", "lowest").distinct()
    families = components(candidates)
    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = families.join(sizes, "component").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "size"
    )
    # Members grow with the corpus, so they are merged in and never broadcast, at any size.
    texts = materialize(docs.select("doc_id", "text").join(members.hint("merge"), "doc_id"), "family-texts")

    found = components(copies.union(_family_links(texts, percent, words)))
    component = F.coalesce("component", "doc_id")
    return signed.join(found, signed["doc_id"] == found["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
