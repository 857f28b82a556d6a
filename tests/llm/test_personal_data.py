"""Personal data: plain identifiers against their expressions, disguised ones by example. All are made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pluvio.llm import personal_data, queries

EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, found: str) -> bool:
    digits = [int(d) for d in found if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        total = sum(d if at % 2 == 0 else d * 2 - 9 * (d > 4) for at, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, match.start(), match.end())
        for kind, expression in EXPRESSIONS.items()
        for match in re.finditer(expression, text)
        if passes(kind, match.group())
    ]


def test_plain_spans_follow_the_expressions():
    pick = random.Random(6)
    parts = ["a", "B.", "@", "x.org", ".", "-", "+", "1", "23", "255", "256", "0001", " ", "(", ")", "4111111111111111", "%", "é", "\n", "192.168.1.1"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 14)))
        assert personal_data.plain_spans(text) == expected(text), text


@pytest.mark.parametrize(
    "kind, hidden",
    [
        ("email", "МАRІО@example.com"), ("email", "ΝΙΚΟΣ".replace("Σ", "") + "@example.com"), ("email", "jo\xadhn@exam\xadple.com"),
        ("email", "john@example。com"), ("email", "𝐣𝐨𝐡𝐧@example.com"), ("email", "ｊｏｈｎ＠example．com"),
        ("ip", "①⑨②.168.1.1"), ("ip", "192。168。1。1"), ("ip", "١٩٢.168.1.1"), ("phone", "+1 555 one two three 4567"),
    ],
)
def test_disguised_identifiers_are_found_whole(kind, hidden):
    text = f"é see {hidden} ok"
    spans = personal_data.disguised_spans(text, personal_data.plain_spans(text))
    assert (kind, 6, 6 + len(hidden)) in spans


def test_other_texts_have_no_disguised_identifiers():
    for text in ["Größe 10² — fünf", "Всё хорошо. Москва", "one two", "see note¹ at home dot", "x"]:
        assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []


def test_query_reports_every_document(spark, scratch):
    texts = [None, "", "mail a@b.co or +49 30 1234567", "jоhn@example.com", "10.0.0.1 " * 50]
    docs = spark.createDataFrame([*enumerate(texts), (2, texts[2])], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = sorted(queries.documents_personal_data(spark, scratch).collect())
    assert [r.doc_id for r in found] == [0, 1, 2, 2, 3, 4]
    for row in found:
        spans = expected(texts[row.doc_id] or "")
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in EXPRESSIONS]
        assert row.spans == (written if row.doc_id != 3 else "email:0:16,email:2:16")
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert queries.documents_personal_data(spark, scratch).collect() == []
