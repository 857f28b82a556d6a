"""Prepares a corpus for training: filter, remove repeats, mix the sources and tokenize.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is stored before the
next one reads it.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import line_alignment, minhash, mixing, quality_rules, sentencepieces
from pluvio.llm.queries import sentencepiece_model
from pluvio.session import materialize
from pluvio.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the labels."""
    rules = quality_rules.learn_from_labels(docs, read_table(spark, tables, "labels"))
    return quality_rules.keep_good(docs, rules)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier one has; those with no text left go."""
    cleaned = line_alignment.without_repeated_lines(docs).where(r"removed IS NULL OR remaining RLIKE '\\S'")
    text = F.col("remaining")
    changed = F.col("document").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return cleaned.select(F.when(F.col("removed").isNull(), F.col("document")).otherwise(changed).alias("document")).select(
        "document.*"
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares 80 % of its 2-word shingles.

    Shorter shingles than usual: line dedup has taken the longer repeats already, and a copy with
    a word changed here and there still shares these.
    """
    dropped = minhash.near_duplicates(docs, words=2, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, stored in an order that holds every source at its target weight."""
    placed = mixing.mixed(docs).repartitionByRange("slot").sortWithinPartitions("slot", "position")
    return placed.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id and source with the place in the mixture and the SentencePiece ids of every whole text.

    Stored files are not read back in order, so the mixture, which is the same for the same
    documents, is worked out again: ordering by slot, then position, gives it.
    """
    ids = sentencepieces.encode(F.col("document.text"), sentencepiece_model())
    placed = mixing.mixed(docs.select("doc_id", "source", "text"))
    return placed.select("document.doc_id", "document.source", "slot", "position", ids.alias("token_ids"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of the last stage over the stored documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
