"""Turns raw documents into packed training sequences.

Each stage gets the documents that the one before it kept, written as a table
and read again, and returns documents with the same columns; the last one
returns packed sequences.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import language, leaks, packing, personal, set_join
from rillet.llm.jobs import END_OF_DOCUMENT, tokenizer_text
from rillet.llm.tables import staged_side
from rillet.session import stage
from rillet.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str,
                   languages: Collection[str] | None = None, least_score: float = 0.0) -> DataFrame:
    """Drop documents without a language, in none of ``languages`` (default: all) or below ``least_score``.

    Documents that carry no ``lang`` are labelled with the one found.
    """
    return language.keep_identified(docs, language.learn_profiles(docs), languages, least_score)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by similar shingles keep the one with the smallest number.

    Rows that share only their ``doc_id`` are judged each by its own text; of
    rows that repeat number and text one stays.
    """
    row_key = F.xxhash64("doc_id", "text")
    rows = stage(docs.select(row_key.alias("row_key"), F.col("doc_id").alias("number")), "document-rows")
    found = set_join.join_similar_documents(docs.select(row_key.alias("doc_id"), "text"))
    found = stage(found.select(F.col("doc_id").alias("row_key"), "component_id").distinct(), "similar-rows")
    order = F.struct(F.col("number").isNull(), "number", "row_key")
    first = rows.join(found, "row_key").groupBy("component_id").agg(F.min(order)["row_key"].alias("row_key"))
    extra = found.join(first.select("row_key"), "row_key", "left_anti").select(F.col("row_key").alias("copy_key"))
    extra = staged_side(extra, "similar-documents")
    kept = docs.join(extra, row_key == extra["copy_key"], "left_anti")

    repeated = rows.groupBy("row_key").count().where("count > 1").select(F.col("row_key").alias("repeated_key"))
    repeated = staged_side(repeated, "repeated-rows")
    if repeated.isEmpty():
        return kept
    same = row_key == repeated["repeated_key"]
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(once)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, each judged by its own text."""
    row_key = F.xxhash64("doc_id", "text")
    found = leaks.find_leaks(docs.select(row_key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaked = staged_side(found.select(F.col("doc_id").alias("leaked_key")).distinct(), "leaked-documents")
    return docs.join(leaked, row_key == leaked["leaked_key"], "left_anti")


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    tokens = packing.tokenize_documents(docs, tokenizer_text(), END_OF_DOCUMENT)
    return packing.pack_documents(tokens, docs.count())


STAGES = [
    ("language", keep_languages),
    ("similar", drop_similar),
    ("leaks", drop_leaks),
    ("personal", mask_personal),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
