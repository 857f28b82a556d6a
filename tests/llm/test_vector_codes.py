"""Vector codes against plain k-means that compares everything, on vectors made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pluvio.llm import queries, vector_codes


def plain(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks for vectors in order of their ids."""
    cut = np.array_split(np.floor(vectors * 256).astype(np.int64), parts, axis=1)
    books = [part[:entries].copy() for part in cut]
    for last in range(rounds + 1):
        distances = [((part[:, None] - book) ** 2).sum(axis=2) for part, book in zip(cut, books)]
        codes = [distance.argmin(axis=1) for distance in distances]
        if last < rounds:
            for part, book, code in zip(cut, books, codes):
                for entry in set(code.tolist()):
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    return np.stack(codes, axis=1), sum(distance.min(axis=1) for distance in distances), books


@pytest.mark.parametrize("spread", [0.02, 1.0, 300.0])
def test_moved_entries_equal_a_full_comparison(spread):
    random = np.random.default_rng(3)
    part = np.floor(random.normal(size=(3000, 4)) * spread * 8).astype(np.int64)
    entries = part[:64].copy()
    entries[5] = entries[9]  # equal entries: the first one wins
    old = vector_codes.nearest_entries(part, part[64:128])
    assert (vector_codes.moved_entries(part, entries, old) == vector_codes.nearest_entries(part, entries)).all()


@pytest.mark.parametrize("length, parts, entries, rounds", [(32, 16, 64, 2), (10, 4, 7, 3), (3, 4, 500, 1)])
def test_codes_equal_plain_k_means(spark, monkeypatch, length, parts, entries, rounds):
    monkeypatch.setattr(vector_codes, "AT_ONCE", 50)
    random = np.random.default_rng(length)
    values = np.round(random.normal(size=(6, length))[random.integers(0, 6, 240)] + random.normal(size=(240, length)) / 9, 2)
    entries = min(entries, 240)
    rows = [(at, v.tolist(), at % 3, b"old", "row") for at, v in enumerate(values)]
    odd = [None, [], [None] * length, [float("nan")] * length, [float("inf")] * length, [1.0], [1e200] * length]
    rows += [(1000 + at, v, 0, b"", "row") for at, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code binary, scaled string")
    coded, books = vector_codes.compressed(table, parts, entries, rounds)
    codes, errors, expected = plain(values, parts, entries, rounds)
    found = sorted((r.vec_id, list(r.code), r.error, r.scaled) for r in coded.collect())
    assert found == [(at, codes[at].tolist(), errors[at], "row") for at in range(240)]
    assert all((a == b).all() for a, b in zip(books, expected))


def test_query_sums_errors_by_label(spark, scratch):
    random = np.random.default_rng(8)
    values = random.normal(size=(90, 32))
    labels = [None if at % 4 == 0 else at % 3 for at in range(90)]
    rows = [(at, v.tolist(), label) for at, (v, label) in enumerate(zip(values, labels))]
    table = spark.createDataFrame([*rows, (90, None, 1)], "vec_id long, embedding array<double>, label int")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    codes, errors, books = plain(values, 16, 64, 2)
    seal = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    expected = [
        (at, codes[at].astype(np.uint8).tobytes().hex(), errors[at], sum(errors[i] for i in range(90) if labels[i] == labels[at]), seal)
        for at in range(90)
    ]
    assert sorted(map(tuple, queries.compressed_embeddings(spark, scratch).collect())) == expected
    table.limit(0).write.mode("overwrite").parquet(f"{scratch}/embeddings.parquet")
    assert queries.compressed_embeddings(spark, scratch).collect() == []
