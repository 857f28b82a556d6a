"""Corpus operators against brute-force versions and library results, on small rows made up here."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pluvio.llm import (
    components,
    line_alignment,
    minhash,
    mixing,
    neighbours,
    personal_data,
    quality_rules,
    repeated_passages,
    sentencepieces,
    text_stats,
    token_counts,
    weak_labels,
)
from pluvio.llm.queries import sentencepiece_model

ODD_TEXTS = [None, "", " ", "\n\t \n", "word", "  two  words ", "é😀 ü　ｆ▁x", "x" * 3000, "a b " * 4000, "nul\x00 byte"]


def prose(seed: int, n_words: int) -> str:
    """Made-up sentences."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 8))) for _ in range(n_words)]
    return ". ".join(" ".join(words[at : at + 12]).capitalize() for at in range(0, n_words, 12)) + "."


def changed(text: str, seed: int, n: int) -> str:
    """``text`` with ``n`` words replaced."""
    pick, words = random.Random(seed), text.split(" ")
    for at in pick.sample(range(len(words)), n):
        words[at] = f"other{pick.randint(0, 9999)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, copies, near copies, repeated and null ids, and columns named like the operators' own."""
    base = prose(1, 200)
    texts = [*ODD_TEXTS, base, base, *(changed(base, seed, 2 + seed) for seed in range(25)), prose(2, 300), prose(3, 60)]
    rows = [(at, text, None if at % 7 == 0 else f"s{at % 3}", 1, "k") for at, text in enumerate(texts)]
    rows += [(None, base, "s1", 1, "k"), (12, prose(4, 80), "s1", 1, "k"), rows[11]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int, family string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def test_components_match_union_find(spark):
    pick = random.Random(5)
    edges = [(pick.randint(0, 80), pick.randint(0, 80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(30)]
    found = dict(components.components(spark.createDataFrame([*edges, (None, 1)], "x long, y long")).collect())
    label = {node: node for edge in edges for node in edge}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    in_edges = {node for a, b in edges if a != b for node in (a, b)}
    assert found == {node: label[node] for node in in_edges}


@pytest.mark.parametrize("block", [minhash.BLOCK, 4])
def test_near_duplicates_match_all_pairs(docs, no_docs, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = [(r.doc_id, set(minhash.shingles(r.text, 2).tolist())) for r in docs.collect()]
    label = {i: i for i, _ in rows}
    label.pop(None)
    links = [
        (a, b) for a, x in rows for b, y in rows
        if None not in (a, b) and x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = minhash.near_duplicates(docs, words=2).collect()
    assert Counter((r.doc_id, r.n_shingles) for r in found) == Counter((i, len(s)) for i, s in rows)
    assert all(r.component_id == label.get(r.doc_id) and r.kept == (r.doc_id in (None, r.component_id)) for r in found)
    assert len(set(label.values())) < len(label) - 5
    assert minhash.near_duplicates(no_docs).count() == 0


def test_encoding_equals_the_library_and_round_trips(docs, no_docs):
    model = sentencepiece_model()
    library = sentencepieces.ChunkEncoder(model).processor
    for row in docs.select("text", sentencepieces.encode_and_decode(F.col("text"), model).alias("p")).collect():
        assert row.p.ids == library.encode(row.text or "")
        assert row.p.decoded == library.decode(row.p.ids)
    assert no_docs.select(sentencepieces.encode(F.col("text"), model)).count() == 0
    small = sentencepieces.ChunkEncoder(model, table_limit=3)
    assert all(small.encode(text).tolist() == library.encode(text) for text in map(prose, range(5), [40] * 5))


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("<unk>", 0.0), ("▁", -2.0), *((c, -3.0) for c in "abcx"), ("ab", -6.0), ("▁a", -5.0), ("bc", -5.5), ("xx", -5.0)]
    for vocabulary in (pieces, token_counts.vocabulary(sentencepiece_model())):
        library = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback=len(vocabulary) > 100))
        library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always")
        texts = ["abc abab", "cab  xxx", "a b c abcabc"] if vocabulary is pieces else [t for t in ODD_TEXTS if t]
        counter = token_counts.TokenCounter(vocabulary)
        assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    counted = docs.select("text", token_counts.count_tokens(F.col("text"), pieces).alias("n")).collect()
    assert all((r.n == 0) == (not r.text) for r in counted)


@pytest.mark.parametrize("chunk", [repeated_passages.CHUNK, 7])
def test_repeated_passages_match_every_window(spark, no_docs, monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    shared, base = prose(7, 60), prose(8, 200)
    texts = [*ODD_TEXTS, base, base, changed(base, 1, 3), f"{prose(9, 50)}{shared}é", f"ü{shared}{shared[:250]}", shared[:210]]
    docs = spark.createDataFrame([*enumerate(texts), (None, base)], "doc_id long, text string")
    data = {at: (text or "").encode() for at, text in enumerate(texts)}
    windows = Counter(text[s : s + 200] for text in data.values() for s in range(len(text) - 199))
    expected = {}
    for at, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for s in range(len(text) - 199):
            if windows[text[s : s + 200]] > 1:
                gone[s : s + 200] = True
        if gone.any():
            left = bytes(b for b, drop in zip(text, gone) if not drop)
            expected[at] = (int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), left)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.remaining)) for r in found} == expected
    assert len(expected) > 5 and repeated_passages.repeated_passages(no_docs).count() == 0


def test_patience_alignment_keeps_order_and_deletes_from_the_later_document(docs, no_docs, spark):
    assert line_alignment.patience_align([1, 2, 3, 9, 4], [7, 1, 2, 8, 3, 4]) == [(0, 1), (1, 2), (2, 4), (4, 5)]
    assert line_alignment.patience_align([], [1]) == []
    lines = [prose(seed, 12) for seed in range(9)]
    rows = [(5, "\n".join(lines[:6])), (7, "\n".join([lines[8], *lines[1:4], lines[7]])), (8, lines[7]), (9, "short\nshort"), (10, "short")]
    cleaned = line_alignment.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.document.doc_id: r.remaining for r in cleaned.collect()} == {
        5: rows[0][1], 7: f"{lines[8]}\n{lines[7]}", 8: "", 9: "short\nshort", 10: "short",
    }
    assert line_alignment.without_repeated_lines(docs).count() == docs.count()
    assert line_alignment.without_repeated_lines(no_docs).count() == 0


def test_repeated_lines_go_wherever_and_however_often_they_occur(spark):
    line, own = prose(20, 12), [prose(seed, 12) for seed in range(30, 50)]
    menu = [f"item {at}" for at in range(12)]
    texts = [
        [line, own[0], line, *menu, "a common line of words"],
        [line, own[1], line, own[2], line],
        [own[3], *menu, own[4], *menu],
        *([own[5 + at], "a common line of words", "short"] for at in range(9)),
        [own[15], "a rare line of some words"],
        [own[16], "a rare line of some words"],
    ]
    docs = spark.createDataFrame([(at, "\n".join(text)) for at, text in enumerate(texts)], "doc_id long, text string")
    left = {r.document.doc_id: r.remaining.split("\n") for r in line_alignment.without_repeated_lines(docs).collect()}
    assert left[0] == texts[0] and left[1] == own[1:3] and left[2] == own[3:5]
    assert all(left[3 + at] == [own[5 + at], "short"] for at in range(9))
    assert left[12] == texts[12] and left[13] == texts[13]


@pytest.mark.parametrize("seed", range(5))
def test_block_runs_cover_every_common_block(seed):
    pick = np.random.default_rng(seed)
    size_of = pick.integers(0, 30, 6)
    earlier, later = pick.integers(0, 6, 40), pick.integers(0, 6, 40)
    known = set(line_alignment.block_runs(earlier, size_of[earlier], 40, 40)[0].tolist())
    runs = zip(*line_alignment.block_runs(later, size_of[later], 40, 40)[:3])
    found = {at for key, start, end in runs if int(key) in known for at in range(start, end)}
    parts = {tuple(earlier[a:b].tolist()) for a in range(40) for b in range(a + 1, 41)}
    common = [(a, b) for a in range(40) for b in range(a + 1, 41) if tuple(later[a:b].tolist()) in parts]
    assert found == {at for a, b in common if size_of[later[a:b]].sum() >= 40 for at in range(a, b)}


def test_mixture_stays_within_a_block_of_its_targets(docs, no_docs):
    for weights in (
        {"a": 0.55, "b": 0.3, "c": 0.1, "d": 0.05},
        {"large": 0.5, **{f"s{at}": 0.5 / 19 for at in range(19)}},
        {"large": 0.9, **{f"s{at}": 0.1 / 1200 for at in range(1200)}},
    ):
        total, length = sum(weights.values()), 3000
        slots = mixing.schedule(weights, {source: int(length * w / total) + 2 for source, w in weights.items()})
        assert set(range(length)) <= set(np.concatenate(list(slots.values())).tolist())
        for source, weight in weights.items():
            served = np.bincount(slots[source], minlength=length)[:length]
            assert served.max() <= 1 and (abs(served.cumsum() - np.arange(1, length + 1) * weight / total) < 1 + 1e-9).all()
    placed = mixing.mixed(docs, {"s0": 2, "s1": 1}, block_chars=500).select("document.*", "block", "slot", "position").collect()
    assert len(placed) == docs.count() and {r.slot for r in placed} != {0}
    assert len({r.slot for r in placed}) == len({(r.source or "", r.block) for r in placed})
    assert mixing.mixed(no_docs).count() == 0


def test_personal_data_in_plain_and_disguised_form(docs):
    plain = "x a.b@mail.example.com 10.0.0.255 1.2.3.256, 4111 1111 1111 1111, +1 (212) 555-0100 @no.local a@b"  # made up
    spans = personal_data.plain_spans(plain)
    assert [(kind, plain[a:b]) for kind, a, b in spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100"),
    ]
    for text, hidden in {
        "write to jоhn (at) example [dot] com today": "jоhn (at) example [dot] com",  # with a Cyrillic letter
        "or jane at example dot org, ok": "jane at example dot org",
        "call plus one two one two five five five zero one zero zero now": "plus one two one two five five five zero one zero zero",
    }.items():
        assert [text[a:b] for _, a, b in personal_data.disguised_spans(text, [])] == [hidden]
    for text, hidden in {  # made up
        "host one nine two dot one six eight dot one dot one is up": "one nine two dot one six eight dot one dot one",
        "host 10.0.zero.seven is up": "10.0.zero.seven",
        "call +1 555 one two three 4567 now": "+1 555 one two three 4567",
        "call plus one (two one two) 555 0100 now": "plus one (two one two) 555 0100",
    }.items():
        assert [text[a:b] for _, a, b in personal_data.disguised_spans(text, personal_data.plain_spans(text))] == [hidden]
    assert personal_data.disguised_spans("We met at noon. The dot was one of three, at two.", []) == []
    for row in docs.select("text", personal_data.find_personal_data(F.col("text")).alias("f")).collect():
        assert row.f.plain == [] and row.f.disguised == []


def test_disguised_identifiers_are_whole_where_a_part_is_plain():
    for text, part, whole in [  # made up, with Cyrillic letters and a full-width digit
        ("to jоhn@example.com now", "hn@example.com", "jоhn@example.com"),
        ("to john@example.cоm now", "john@example.c", "john@example.cоm"),
        ("at 192.168.1.1５ now", "192.168.1.1", "192.168.1.1５"),
    ]:
        plain = personal_data.plain_spans(text)
        assert [text[a:b] for _, a, b in plain] == [part]
        assert [text[a:b] for _, a, b in personal_data.disguised_spans(text, plain)] == [whole]
    text = "ann@example.com, аnd 10.0.0.1"  # made up; the Cyrillic letter is in neither
    assert personal_data.disguised_spans(text, personal_data.plain_spans(text)) == []


def test_text_stats_match_plain_counting():
    for text in [*ODD_TEXTS, "a b c a b c d\na b\na b\n\n\n#$ A1.", prose(3, 50)]:
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text or "").split(" ") if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        found = dict(zip(text_stats.STATS, text_stats.text_stats(text)))
        assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
        assert (found["n_repeat_words"], found["n_dup_lines"]) == (len(inside), len(lines) - len(set(lines)))
        assert found["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean prose, and prose with a sign after every word or one line over and over."""
    rows = []
    for at in range(3000):
        text = prose(at, 60 + at % 90)
        text = text if at % 3 else text.replace(" ", "*** ") if at % 2 else "\n".join([text[:150]] * 20)
        rows.append((at, text, int(at % 3 > 0)))
    return spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, quality int")


def test_quality_rules_hold_on_documents_not_learned_from(labelled, docs, no_docs):
    learned, held_out = labelled.where("doc_id % 2 = doc_id div 6 % 2"), labelled.where("doc_id % 2 <> doc_id div 6 % 2")
    rules = quality_rules.learn_from_labels(learned.drop("quality"), learned.drop("text"))
    judged = quality_rules.judge(held_out, rules, "doc_id").join(held_out, "doc_id").collect()
    assert rules and np.mean([row.kept == (row.quality == 1) for row in judged]) > 0.95
    assert quality_rules.keep_good(docs, rules).columns == docs.columns
    assert quality_rules.learn_from_labels(no_docs, labelled.limit(0)) == []
    assert quality_rules.judge(docs.where("text IS NULL"), [], "doc_id").first().base_failed


def test_quality_rules_are_learned_from_few_bad_labels():
    pick = np.random.default_rng(4)
    values = pd.DataFrame(pick.random((400, 3)), columns=["signs", "repeats", "length"])
    bad = np.arange(400) < 60
    values.loc[:29, "signs"] += 2
    values.loc[30:59, "repeats"] += 2
    rules = quality_rules.learn_rules(values, bad)
    assert (np.any([quality_rules._covered(rule, values) for rule in rules], axis=0) == bad).all()
    assert quality_rules.learn_rules(values[["length"]], bad) == []


def test_weak_labels_find_quality_without_labels(labelled, docs, no_docs):
    scorer = weak_labels.fit_scorer(labelled.drop("quality"))
    scored = labelled.where("text IS NOT NULL").select("quality", weak_labels.good_chance(F.col("text"), scorer).alias("p"))
    assert np.mean([(row.p >= 0.5) == (row.quality == 1) for row in scored.collect()]) > 0.95
    assert docs.select(weak_labels.good_chance(F.col("text"), scorer).alias("p")).where("p BETWEEN 0 AND 1").count() == docs.count()
    assert not weak_labels.fit_scorer(no_docs).any()


def test_nearest_vectors(spark):
    random_vectors = np.random.default_rng(3).normal(size=(900, 16)).round(3)
    rows = [(at, vector.tolist()) for at, vector in enumerate(random_vectors)] + [(2000 + at, random_vectors[0].tolist()) for at in range(40)]
    odd = [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [1.0, None] * 8), (3200, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), leaf_size=50).toPandas()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    asked = ids % 50 == 0
    true = neighbours.top(ids[asked], matrix[asked], ids, matrix, 5)
    hits = set(zip(found.query_id, found.vec_id)) & set(zip(true.query_id, true.vec_id))
    assert len(hits) >= 0.9 * len(true) and len(found) == len(true)
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == [2000, 2001, 2002, 2003, 2004]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_pipeline_keeps_clean_documents(spark, small):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    tokens = corpus_pipeline.tokenize(spark, docs, small).toPandas()
    assert 50 < len(tokens) and tokens.doc_id.is_unique and tokens.token_ids.map(len).min() > 0
    placed = mixing.mixed(docs.repartition(3)).select("document.doc_id", "slot", "position").toPandas()
    in_order = [table.sort_values(["slot", "position"]).doc_id.tolist() for table in (tokens, placed)]
    assert in_order[0] == in_order[1] and not tokens.duplicated(["slot", "position"]).any()
