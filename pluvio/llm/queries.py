"""The corpus operators applied to the stored tables, with production parameters.

Each query takes (spark, tables folder) and covers every row and every whole text.  Texts are
reported by digest, so results can be compared without storing the corpus again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import (
    byte_pairs,
    line_alignment,
    merkle,
    minhash,
    mixing,
    neighbours,
    personal_data,
    quality_rules,
    repeated_passages,
    sentencepieces,
    token_counts,
    vector_codes,
    weak_labels,
)
from pluvio.operators.skew import with_group_values
from pluvio.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def sha256(text: Column) -> Column:
    """Lowercase hex digest of a text in UTF-8; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The contents of a file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentencepiece_model(folder: str | None = None) -> bytes:
    """The serialized SentencePiece model."""
    return tokenizer_file(MODEL_FILE, folder)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 2-word shingles agree to 80 %, and the document that each group keeps."""
    return minhash.near_duplicates(read_table(spark, tables, "documents"), words=2, percent=80)


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document under the unigram vocabulary."""
    counted = token_counts.count_tokens(F.col("text"), token_counts.vocabulary(sentencepiece_model()))
    return read_table(spark, tables, "documents").select("doc_id", counted.alias("n_tokens"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in a mixture that holds each source at its target weight."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return mixing.mixed(docs).select("document.doc_id", "source", "block", "slot")


def sentencepiece_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number of SentencePiece ids of every document, with digests of the ids and of the text decoded from them."""
    pieces = sentencepieces.encode_and_decode(F.col("text"), sentencepiece_model())
    return (
        read_table(spark, tables, "documents")
        .select("doc_id", pieces.alias("pieces"))
        .select(
            "doc_id",
            F.size("pieces.ids").cast("long").alias("n_tokens"),
            sha256(F.array_join("pieces.ids", ",")).alias("ids_sha256"),
            sha256(F.col("pieces.decoded")).alias("decoded_sha256"),
        )
    )


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes of every document, how many lie in 200-byte strings found elsewhere too, and a digest of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    cut = repeated_passages.repeated_passages(docs, length=200).withColumn("left_sha256", F.sha2("remaining", 256))
    whole = docs.select(
        "doc_id",
        repeated_passages.tag().alias("tag"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        sha256(F.col("text")).alias("whole_sha256"),
    )
    return whole.join(cut.drop("remaining"), ["doc_id", "tag"], "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("left_sha256", "whole_sha256").alias("kept_sha256"),
    )


def classified_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that each document is of good quality, learned from disagreeing heuristics, and whether it stays."""
    docs = read_table(spark, tables, "documents")
    chance = weak_labels.good_chance(F.col("text"), weak_labels.fit_scorer(docs))
    return docs.select("doc_id", chance.alias("good_chance")).withColumn("kept", F.col("good_chance") >= 0.5)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every 50th vector, found among all."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain ones, and the places of all."""
    found = read_table(spark, tables, "documents").select(
        "doc_id", personal_data.find_personal_data(F.col("text")).alias("found")
    )
    plain, all_found = F.col("found.plain"), F.concat("found.plain", "found.disguised")
    order = F.array(*map(F.lit, personal_data.KINDS))
    by_kind = F.array_sort(
        F.transform(all_found, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"]))
    )
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(
            F.expr(f"size(filter(found.plain, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
            for kind in personal_data.KINDS
        ),
        sha256(written(plain)).alias("base_sha256"),
        written(by_kind).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, how many of them repeat an earlier document, and a digest of what remains."""
    cleaned = line_alignment.without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
    return cleaned.select(
        "document.doc_id",
        F.size(line_alignment.lines(F.col("document.text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        sha256(F.col("remaining")).alias("remaining_sha256"),
    )


def documents_by_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether the rules keep it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    rules = quality_rules.learn_from_labels(docs, read_table(spark, tables, "labels"))
    return quality_rules.judge(docs, rules, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def dataset_manifest(
    spark: SparkSession, tables: str, tampered: Callable[[Column], Column] = lambda doc_id: F.crc32(doc_id.cast("string")) % 7 == 0
) -> DataFrame:
    """Merkle proof of every document, and whether its row still gives the dataset's root.

    To show that a changed row is found out, the rows that ``tampered`` picks are verified with
    one character more in n_chars than the manifest was built from.
    """
    docs = read_table(spark, tables, "documents")
    digest = lambda n_chars: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang")), n_chars, F.col("text"))
    changed = F.when(tampered(F.col("doc_id")) & F.col("n_chars").isNotNull(), digest(F.col("n_chars") + 1))
    rows = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("digest"), changed.alias("changed"))
    seen = F.coalesce("row.changed", "leaf")
    return (
        merkle.manifest(rows, "digest", group="lang", order="doc_id")
        .withColumn("folded_root", merkle.folded(seen, F.col("path")))
        .select(
            "row.doc_id",
            "leaf",
            "subroot",
            "root",
            merkle.proof_digest(F.col("path")).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number of byte-level BPE tokens of every document, with digests of the ids and of the bytes decoded from them."""
    tokens = byte_pairs.encode_and_decode(F.col("text"), tokenizer_file(RANK_FILE))
    return (
        read_table(spark, tables, "documents")
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            F.size("tokens.ids").cast("long").alias("n_tokens"),
            sha256(F.array_join("tokens.ids", ",")).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen-byte code of every vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compressed(vectors, parts=16, entries=64, rounds=2)
    written = ",".join(str(component) for codebook in codebooks for entry in codebook for component in entry)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("size"))
    return with_group_values(coded, by_label, "label", "size").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"),
    )
