"""Line dedup against a comparison of every run of lines, on documents made up here."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pluvio.llm import line_alignment


def lines_left(rows: list[tuple[int, str | None]], min_block: int, min_line: int, rare_at_most: int) -> list[list[str] | None]:
    """Lines that stay in each row, from all runs of lines of all rows."""
    holders = defaultdict(set)
    split = [text.split("\n") if text is not None else [] for _, text in rows]
    spans = [[(a, b) for a in range(len(of)) for b in range(a + 1, min(a + 8, len(of)) + 1)] for of in split]
    for (doc_id, _), of, runs in zip(rows, split, spans):
        for a, b in runs:
            if doc_id is not None:
                holders[tuple(of[a:b])].add(doc_id)
    left = []
    for (doc_id, text), of, runs in zip(rows, split, spans):
        gone = set()
        for a, b in runs:
            size, held = sum(map(len, of[a:b])), holders[tuple(of[a:b])]
            is_common = b - a == 1 and size >= min_line and len(held) > rare_at_most
            if doc_id is not None and min(held) < doc_id and (size >= min_block or is_common):
                gone.update(range(a, b))
        left.append(None if text is None else [line for at, line in enumerate(of) if at not in gone])
    return left


@pytest.mark.parametrize("pairs", [line_alignment.PAIRS, 2])
def test_what_stays_equals_a_comparison_of_all_runs(spark, monkeypatch, pairs):
    monkeypatch.setattr(line_alignment, "PAIRS", pairs)
    pick = random.Random(7)
    pool = ["x" * size + str(at) for at, size in enumerate([0, 1, 3, 5, 8, 9, 12, 14, 20, 25])] + [""]
    rows = [(at, "\n".join(pick.choices(pool, k=pick.randint(1, 7)))) for at in range(60)]
    rows += [(7, "\n".join(pool[6:9])), (7, "\n".join(pool[3:9])), (None, rows[0][1]), (61, None), (62, ""), rows[5], rows[5]]
    found = line_alignment.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_block=20, min_line=9, rare_at_most=4)
    expected = [(*row, None if left is None else "\n".join(left)) for row, left in zip(rows, lines_left(rows, 20, 9, 4))]
    assert sorted(((*r.document, r.remaining) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def test_nothing_goes_without_an_alignment(spark, monkeypatch):
    passage = "a passage of more than forty characters in one line"
    docs = spark.createDataFrame([(1, passage), (2, f"{passage}\nown")], "doc_id long, text string")
    assert {r.document.doc_id: r.remaining for r in line_alignment.without_repeated_lines(docs).collect()} == {1: passage, 2: "own"}
    assert line_alignment.aligned_runs([1, 2, 3, 1, 9], [3, 1, 2, 2]) == {1, 2, 3}
    assert line_alignment.aligned_runs([5], []) == set()
