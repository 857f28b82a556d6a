"""Passages that occur more than once in a corpus, found by sorting suffixes.

Sorting the suffixes from every byte would move each byte hundreds of times.  Instead each
window of ``length`` bytes names one anchor in it, the place whose next 32 bytes hash lowest,
so equal windows name the same place.  Only suffixes from anchors whose 32 bytes occur again
are sorted, about one for every 85 bytes of repeated text.

Spark samples splitters and deals the suffixes into ranges.  Each range is sorted in chunks of
bounded size by a multikey sort, on the text after the anchor and on the text before it; the
lengths that neighbours share then tell which windows are equal.  Windows whose suffixes reach
the edge of a chunk are compared across chunks by digest, so even a passage found in a third
of all documents is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pluvio.operators.skew import with_group_values
from pluvio.session import materialize

#: Bytes that an anchor is recognised by; a power of two.
GRAM = 32
#: Suffixes that are sorted and compared at once.
CHUNK = 40_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(31)  # no text in Spark is longer


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on, doubling the width in every step."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        hashes = (hashes[:-width] * _MIX) + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    return hashes * _MIX


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    to_right = np.minimum.accumulate(blocks, axis=1).ravel()
    to_left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_left[:n], to_right[width - 1 : width - 1 + n])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``length`` bytes: hash, place, and the first and last window start they serve."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    hashes = _gram_hashes(np.frombuffer(text, np.uint8))
    # Of equal hashes in a window the leftmost is lowest, so the choice depends on the window alone.
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    places = (_sliding_minimum(ranked, length - GRAM + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    last = np.concatenate([first[1:], [len(places)]]) - 1
    return hashes[places[first]].astype(np.int64), places[first], first, last


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order that sorts rows of bytes: by eight bytes at a time, each time only rows still tied."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(">u8")
    order = np.argsort(words[:, 0], kind="stable") if len(rows) else np.arange(0)
    tied = np.zeros(len(rows) + 1, bool)  # whether a row of the order ties with the one before it
    tied[1:-1] = words[order[1:], 0] == words[order[:-1], 0]
    for column in words.T[1:]:
        at = np.flatnonzero(tied[:-1] | tied[1:])
        if not len(at):
            break
        group = np.cumsum(~tied[:-1])[at]
        order[at] = order[at][np.lexsort((column[order[at]], group))]
        tied[at] &= column[order[at]] == column[order[at - 1]]
    return order


def _classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the rows in sorted order, and how many first bytes each row of that order shares with the one before."""
    order = multikey_order(rows)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    ordered = rows[order]
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = ordered[1:] != ordered[:-1]
    shared = differs.argmax(axis=1)
    shared[0] = -1
    return ranks, shared


def _matrix(texts: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(text.ljust(width, b"\0") for text in texts), np.uint8).reshape(-1, width)


def compare_suffixes(chunk: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated windows among the suffixes of a chunk, as byte ranges, and windows to compare across chunks.

    ``chunk`` has doc_id, tag, place, first, last, right (the text from the anchor on) and left
    (the text before it, backwards).  Ranges have no digest.  A window at an edge of the chunk
    has its digest and its range if it is single here; one of several equal ones has no range.
    """
    right_rank, right_shared = _classes(_matrix(chunk["right"], length))
    left_rank, left_shared = _classes(_matrix(chunk["left"], length - GRAM))
    place, first, last = (chunk[name].to_numpy() for name in ("place", "first", "last"))
    repeated = np.zeros((len(chunk), length - GRAM + 2), bool)  # by how far before the anchor a window starts
    edges: list[tuple[int, int, bool]] = []
    for before in range(length - GRAM + 1):
        rows = np.flatnonzero((place - last <= before) & (before <= place - first))
        if not len(rows):
            continue
        right = np.cumsum(right_shared < length - before)
        left = np.cumsum(left_shared < before)[left_rank[rows]]
        own = right[right_rank[rows]]
        _, one, number, count = np.unique(own * (len(chunk) + 1) + left, return_index=True, return_inverse=True, return_counts=True)
        several = count[number] > 1
        repeated[rows, before] = several
        at_edge = (own == right[0]) | (own == right[-1])
        speaks = np.zeros(len(rows), bool)
        speaks[one] = True
        edges += ((row, before, many) for row, many in zip(rows[at_edge & speaks], several[at_edge & speaks]))

    # Runs of repeated windows, which start ever earlier as ``before`` grows.
    steps = np.diff(np.pad(repeated, ((0, 0), (1, 0))).astype(np.int8), axis=1)
    row, latest = np.nonzero(steps == 1)
    earliest = np.nonzero(steps == -1)[1] - 1
    ids, tags = chunk["doc_id"].to_numpy(), chunk["tag"].to_numpy()
    found = pd.DataFrame(
        {"digest": None, "doc_id": ids[row], "tag": tags[row], "start": place[row] - earliest, "end": place[row] - latest + length}
    )
    lefts, rights = chunk["left"].to_numpy(), chunk["right"].to_numpy()
    open_ends = pd.DataFrame(
        [
            (
                xxh3_128_digest(lefts[r][:b][::-1] + rights[r][: length - b]),
                *((None, None, None, None) if many else (ids[r], tags[r], place[r] - b, place[r] - b + length)),
            )
            for r, b, many in edges
        ],
        columns=found.columns,
    )
    return pd.concat([found.astype(object), open_ends.astype(object)])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjoining (start, end) joined, in order."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return chain.from_iterable(batch.itertuples(index=False, name=None) for batch in batches)


def _portions(items: Iterable, size: Callable[..., int], least: int = 20_000) -> Iterator[list]:
    """Lists of consecutive items whose sizes add up to ``least`` or more; the last may be smaller."""
    portion, total = [], 0
    for item in items:
        portion.append(item)
        total += size(item)
        if total >= least:
            yield portion
            portion, total = [], 0
    if portion:
        yield portion


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, tag, ``n_removed``, ``n_spans`` and ``remaining`` of documents that hold repeated passages.

    A byte of a text in UTF-8 is removed if any string of ``length`` bytes that covers it also
    starts anywhere else, in the same document or another.  ``remaining`` is what is left, as
    bytes, since a cut may split a character.  All is judged on the texts as given.

    ``docs`` has doc_id and text.  ``tag`` (see :func:`tag`) tells texts under one doc_id
    apart.  Null and short texts have no passage; rows without a doc_id are not compared.  A row
    that occurs twice is a repeat of itself, so both lose their text from ``length`` bytes on.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", tag().alias("tag"), "text")

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = ((doc_id, mark, *anchors(text.encode(), length)[:2]) for doc_id, mark, text in _rows(batches))
        for some in _portions(found, lambda row: len(row[2])):
            ids, tags, grams, places = zip(*some)
            each = [len(gram) for gram in grams]
            yield pd.DataFrame(
                {
                    "gram": np.concatenate(grams), "doc_id": np.repeat(ids, each), "tag": np.repeat(tags, each),
                    "place": np.concatenate(places),
                }
            )

    named = materialize(texts.mapInPandas(name, "gram long, doc_id long, tag int, place int"), "anchors")
    counts = named.groupBy("gram").agg(F.count(F.lit(1)).alias("size"))
    again = materialize(counts.where("size > 1").withColumn("again", F.lit(True)), "repeated-anchors")
    # One phrase in a third of all documents is one hash: such hashes are broadcast.
    places = with_group_values(named, again, "gram", "size").where("again").groupBy("doc_id", "tag").agg(F.collect_set("place").alias("places"))
    # These grow with the corpus, so they are merged in and never broadcast, at any size.
    suspects = texts.join(places.hint("merge"), ["doc_id", "tag"]).select("doc_id", "tag", "text", "places")
    suspects = materialize(suspects, "suspects")

    def suffixes_of(doc_id: int, mark: int, text: str, wanted: np.ndarray) -> list[tuple]:
        text = text.encode()
        _, *found = anchors(text, length)
        place, first, last = (x[np.isin(found[0], wanted)].tolist() for x in found)
        return [
            (doc_id, mark, p, a, z, text[p : z + length], text[a:p][::-1]) for p, a, z in zip(place, first, last)
        ]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in _portions((suffixes_of(*row) for row in _rows(batches)), len):
            columns = ["doc_id", "tag", "place", "first", "last", "right", "left"]
            yield pd.DataFrame([suffix for suffixes in some for suffix in suffixes], columns=columns)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= CHUNK:
                yield compare_suffixes(pd.concat(waiting, ignore_index=True), length)
                waiting = []
        if sum(map(len, waiting)):
            yield compare_suffixes(pd.concat(waiting, ignore_index=True), length)

    suffixes = suspects.mapInPandas(
        cut, "doc_id long, tag int, place int, first int, last int, right binary, left binary"
    )
    ranges = suffixes.repartitionByRange("right", "doc_id", "place").sortWithinPartitions("right")
    found = materialize(ranges.mapInPandas(compare, "digest binary, doc_id long, tag int, start int, end int"), "ranges")

    # A digest has at most one row from each chunk.
    span = F.struct("doc_id", "tag", "start", "end")
    across = (
        found.where("digest IS NOT NULL").groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.collect_list(span).alias("spans"))
        .where("n > 1").select(F.inline("spans")).where("doc_id IS NOT NULL")
    )
    spans = found.where("digest IS NULL").drop("digest").union(across)
    spans = spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, mark, text, spans in batch.itertuples(index=False):
                text, runs = text.encode(), merged([(s["start"], s["end"]) for s in spans])
                ends = [0, *(end for _, end in runs)]
                left = b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(text)]))
                rows.append((doc_id, mark, len(text) - len(left), len(runs), left))
            yield pd.DataFrame(rows, columns=["doc_id", "tag", "n_removed", "n_spans", "remaining"])

    with_spans = suspects.select("doc_id", "tag", "text").join(spans.hint("merge"), ["doc_id", "tag"])
    return with_spans.mapInPandas(remove, "doc_id long, tag int, n_removed long, n_spans long, remaining binary").distinct()


def tag():
    """Tells texts under one doc_id apart."""
    return F.hash("text")
