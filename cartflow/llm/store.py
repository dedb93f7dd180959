"""Intermediate tables in the cluster's shared folder, and column names that cannot clash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    What follows starts from files that survive the loss of any executor, and
    every later use sees the same rows.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def only_kept(docs: DataFrame, verdict: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdict`` keeps, with all their columns.

    ``verdict`` has a row for each row of ``docs``: ``doc_id``, ``text_key`` (the
    ``xxhash64`` of the text) and ``kept``.  Of rows that repeat both id and text
    one stays if any does.
    """
    stay = (verdict.groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
            .filter("kept").drop("kept"))
    own, key, times = names = [fresh(docs, f"stay_{c}") for c in stay.columns]
    stay = stay.toDF(*names)
    joined = docs.join(stay, docs["doc_id"].eqNullSafe(stay[own]) & (F.xxhash64(docs["text"]) == stay[key]))
    once = joined.filter(F.col(times) == 1)
    repeated = joined.filter(F.col(times) > 1).dropDuplicates([own, key])
    return once.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])
