"""Byte-level BPE against the tiktoken library, on texts made up here."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from pluvio.llm import byte_pairs, queries

ODD = [None, "", " ", "\n\t \n", "it's  we'll", "<unk> ▁ Ā", "x" * 50_000, "ab1 " * 9_000, "\x00\x1c\x85", "é😀 日本　ü", "࢏\U00011de3 later letters"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(queries.tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("library", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(ranks, library):
    encoder, pick = byte_pairs.BytePairEncoder(ranks, table_limit=500), random.Random(2)
    pool = ["a", "th", "ing", " ", "  ", "\n", "'s", "'", "é", "日", "😀", "1", "２", "\x00", "́", " ", "-", "<unk>"]
    texts = ["".join(pick.choices(pool, k=pick.randint(0, 15))) for _ in range(4000)]
    texts += ["".join(chr(pick.choice((pick.randrange(0xD800), pick.randrange(0xE000, 0x110000)))) for _ in range(20)) for _ in range(2000)]
    for text in texts + ODD:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text or "")
        assert encoder.decode(ids) == (text or "").encode()


def test_every_token_is_segmented_as_itself(ranks):
    encoder = byte_pairs.BytePairEncoder(ranks)
    written = [byte_pairs._written(token) for token in ranks]
    assert [ids for ids in encoder._processor.encode(written, num_threads=1)] == [[rank] for rank in ranks.values()]


def test_vocabulary_with_gaps_in_its_ranks(ranks):
    with pytest.raises(ValueError, match="single bytes"):
        byte_pairs.BytePairEncoder({b"a": 0})
    few = {bytes([byte]): 3 * byte for byte in range(256)} | {b"ab": 1000, b"abc": 1002}
    assert byte_pairs.BytePairEncoder(few).encode("abcab").tolist() == [1002, 1000]


def test_query_reports_every_document(spark, scratch, library):
    docs = spark.createDataFrame([*enumerate(ODD), (3, ODD[3])], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc_id, text in [*enumerate(ODD), (3, ODD[3])]:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), sha(",".join(map(str, ids)).encode()), sha((text or "").encode())))
    assert sorted(map(tuple, queries.byte_pair_round_trip(spark, scratch).collect())) == sorted(expected)
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert queries.byte_pair_round_trip(spark, scratch).collect() == []
