"""The whole corpus pipeline on documents made up here."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept int, tag string"


def prose(seed: int, n_words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(n_words)]


def changed(words: list[str], seed: int, n: int) -> str:
    pick, words = random.Random(seed), list(words)
    for at in pick.sample(range(len(words)), n):
        words[at] = f"other{at}"
    return " ".join(words)


def store(spark, folder, rows):
    docs = spark.createDataFrame([(at, text, "en", "web", None if text is None else len(text), 1, "x") for at, text in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_near_copies_go_and_others_stay(spark, scratch):
    base = prose(1, 200)
    rows = [(at, " ".join(prose(10 + at, 120))) for at in range(1, 9)]
    rows += [(20, " ".join(base)), (21, changed(base, 1, 8)), (22, changed(base, 2, 8)), (23, " ".join(base))]
    rows += [(30, None), (31, ""), (32, "too short"), (1, rows[0][1])]
    store(spark, scratch, rows)
    found = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({r.doc_id for r in found}) == [*range(1, 9), 20]
    assert all(len(r.token_ids) > 100 for r in found)


def test_no_documents_give_no_tokens(spark, scratch):
    store(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_stages_keep_the_columns(spark, scratch):
    store(spark, scratch, [(at, " ".join(prose(at, 80))) for at in range(5)])
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
