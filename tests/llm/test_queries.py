"""The corpus queries on small stored tables made up here: columns, digests and odd rows."""

from __future__ import annotations

import hashlib
import random

import pytest

from pluvio.llm import queries, weak_labels

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def prose(seed: int, n_words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(n_words))


PASSAGE = prose(1, 80)
DOCS = [
    (1, PASSAGE), (2, f"{prose(2, 60)} {PASSAGE}"), (3, prose(3, 90)), (4, prose(3, 90)), (5, None), (6, ""), (7, "one"), (8, prose(8, 70)), (8, prose(8, 70)),
    (None, prose(9, 60)),
]
COLUMNS = {
    "near_duplicate_documents": ["doc_id", "n_shingles", "component_id", "kept"],
    "unigram_token_counts": ["doc_id", "n_tokens"],
    "source_mixture": ["doc_id", "source", "block", "slot"],
    "sentencepiece_round_trip": ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    "documents_without_repeated_passages": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "classified_documents": ["doc_id", "good_chance", "kept"],
    "documents_personal_data": ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    "documents_without_repeated_lines": ["doc_id", "n_lines", "n_removed", "remaining_sha256"],
    "documents_by_quality_rules": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders with made-up documents, with none, and with documents that have no id."""
    folders = {}
    for name, rows in {"some": DOCS, "none": [], "nameless": [(None, text) for _, text in DOCS]}.items():
        folders[name] = str(tmp_path_factory.mktemp(name))
        docs = spark.createDataFrame([(*row, "en", "web", 1, 0) for row in rows], "doc_id long, text string, lang string, source string, n_chars long, size int")
        docs.write.parquet(f"{folders[name]}/documents.parquet")
        labels = spark.createDataFrame([(1, 1, 0), (3, 0, 0)], "doc_id long, quality int, toxic int")
        labels.write.parquet(f"{folders[name]}/labels.parquet")
    return folders


@pytest.mark.parametrize("name", COLUMNS)
def test_every_row_is_reported(spark, tables, name):
    query = getattr(queries, name)
    found = query(spark, tables["some"])
    assert found.columns == COLUMNS[name]
    assert sorted(map(str, (r.doc_id for r in found.collect()))) == sorted(str(doc_id) for doc_id, _ in DOCS)
    assert query(spark, tables["none"]).collect() == []
    assert query(spark, tables["nameless"]).count() == len(DOCS)


def test_repeated_passages_are_cut_from_all_holders(spark, tables):
    found = {r.doc_id: r for r in queries.documents_without_repeated_passages(spark, tables["some"]).collect() if r.doc_id}
    left = {1: "", 2: prose(2, 60) + " ", 3: "", 4: "", 5: "", 6: "", 7: "one", 8: ""}  # 8 occurs twice as a row
    whole = dict(DOCS)
    for doc_id, text in left.items():
        row, size = found[doc_id], len(whole[doc_id] or "")
        assert (row.n_bytes, row.n_removed, row.n_spans) == (size, size - len(text), int(size != len(text)))
        assert row.kept_sha256 == sha(text)


def test_near_duplicates_and_chances(spark, tables):
    found = {r.doc_id: (r.component_id, r.kept) for r in queries.near_duplicate_documents(spark, tables["some"]).collect()}
    assert found[3] == (3, True) and found[4] == (3, False) and found[2] == (2, True) and found[None] == (None, True)
    assert not weak_labels.fit_scorer(spark.read.parquet(f"{tables['nameless']}/documents.parquet")).any()
