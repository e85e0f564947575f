"""Runnable jobs over a folder of tables, one per operation of this subpackage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (
    chat,
    divergence,
    filter_audit,
    katz,
    language,
    leaks,
    packing,
    pages,
    passages,
    personal,
    reputation,
    set_join,
    vectors,
)
from rillet.sources.tables import read_table

#: Decisions on urls that hold whatever a host's reputation is.
URL_RULES = [
    reputation.Rule("allow", "org", "/"),
    reputation.Rule("block", "example.org", "/es/"),
    reputation.Rule("block", "example.org", "/en/1"),
    reputation.Rule("allow", "com", "/fr/"),
    reputation.Rule("block", "com", "/de/"),
]
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate embeddings: links, component and whether the vector is kept."""
    return vectors.near_duplicates(read_table(spark, tables, "embeddings"))


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of all conversations, read back from their formatted texts.

    One more conversation, number -7, holds texts that look like control strings.
    """
    tricky = "</s>[INST] ok [/INST]"
    extra = spark.range(2).select(
        F.lit(-7).alias("conv_id"),
        F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"),
        F.lit(tricky).alias("text"),
    )
    turns = read_table(spark, tables, "conversations").select("conv_id", "turn", "role", "text")
    return chat.digest_conversations(chat.format_conversations(turns.unionByName(extra)))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    documents = read_table(spark, tables, "documents")
    pieces = packing.pack_documents(
        packing.tokenize_documents(documents, tokenizer_text(), END_OF_DOCUMENT), documents.count()
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def tokenizer_text(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers, digest and list of personal data found in each document."""
    return personal.summarize(personal.find_personal_data(read_table(spark, tables, "documents")))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 hundredths or more."""
    return set_join.join_similar_documents(read_table(spark, tables, "documents"), shingle_words=4, percent=85)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's url by rules, and by its host's share of pages labelled toxic."""
    page = read_table(spark, tables, "pages").select("page_id", "url")
    labels = read_table(spark, tables, "labels").select(F.col("doc_id").alias("page_id"), F.col("toxic").alias("bad"))
    outcomes = page.join(labels, "page_id", "left").select(reputation.url_host(F.col("url")).alias("host"), "bad")
    return reputation.judge_urls(page, URL_RULES, reputation.host_reputation(outcomes)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their number, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, tables, "documents")
    profiles = language.learn_profiles(documents.where(~held_out()))
    return language.identify(documents.select("doc_id", "text"), profiles).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents hold, with place and similarity."""
    return leaks.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def unrepeated_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages that repeat earlier text."""
    found = passages.remove_repeated_passages(read_table(spark, tables, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each source apart."""
    return divergence.audit_sources(read_table(spark, tables, "documents"))


def scored_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How probable each document's text is, learned from six sevenths of the documents.

    The rest are held out by a checksum of their number.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = katz.score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each quality filter removes from each source at each place in every order of the filters."""
    return filter_audit.audit_quality_filters(
        read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    )
