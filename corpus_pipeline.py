"""Documents to training data: drop toxic texts, exact and near copies, mix the sources, encode.

Each stage takes ``(spark, docs, tables)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All stages but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.llm import exact_copies, piece_codes, shingle_join, source_mix, toxicity
from cartflow.llm.store import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents below the toxicity limit, judged by a lexicon learned from ``labels``."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, table(spark, tables, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document per text, white space aside."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 over runs of five words."""
    return shingle_join.without_similar(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return source_mix.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Vocabulary pieces of each document, and a digest of the text that they decode to."""
    return piece_codes.encode(docs, digest=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, tables)
