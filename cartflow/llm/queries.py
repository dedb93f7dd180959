"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``embeddings`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import (exact_copies, language, line_quality, page_text, personal_data, piece_codes, repeated_passages,
                          shingle_join, source_mix, toxicity, vector_links)
from cartflow.llm.store import table


def _share(doc_id: F.Column, parts: int) -> F.Column:
    """Which of ``parts`` equal shares of all ids a document falls into; rows without an id fall into the first."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)), F.lit(0))


def documents_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; the share of ids marked ``held_out`` takes no part in learning."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = _share(F.col("doc_id"), 3) == 1
    model = toxicity.fit(docs.filter(~held_out), labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def documents_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return exact_copies.copy_groups(table(spark, tables, "documents")).drop("text_key")


def documents_language(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; the share of ids marked ``held_out`` takes no part in learning."""
    docs = table(spark, tables, "documents")
    held_out = _share(F.col("doc_id"), 5) == 0
    model = language.fit(docs.filter(~held_out))
    return language.languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of those left."""
    return (repeated_passages.unrepeated(table(spark, tables, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def documents_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix with weights 5, 2, 1 takes from every document."""
    return source_mix.mixed_sizes(table(spark, tables, "documents"))


def documents_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Vocabulary pieces of every document, and a digest of the text that they decode to."""
    return piece_codes.encode(table(spark, tables, "documents"), digest=True)


def embeddings_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_links.linked_vectors(table(spark, tables, "embeddings"))


def documents_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose runs of four words have a Jaccard similarity of 0.85 or more."""
    return (shingle_join.similar_groups(table(spark, tables, "documents"), width=4, percent=85)
            .select("doc_id", "n_shingles", "component_id"))


def pages_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(table(spark, tables, "pages"))


def documents_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = table(spark, tables, "documents")
    return personal_data.personal_data(docs, personal_data.fit(docs))


def documents_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; the share of ids marked ``held_out`` takes no part in learning."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = _share(F.col("doc_id"), 5) == 0
    model = line_quality.fit(docs.filter(~held_out), labels.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), line_quality.quality(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
