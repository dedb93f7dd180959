"""Exact duplicates of texts, found by merging sorted runs of digests in a tree.

Every row gets a digest of its text without white space.  Rows are dealt over
runs; a run keeps one entry per digest, with the best row so far and a count.
Runs then meet in rounds: each round merges ``fan_in`` neighbouring runs into
one, until a single run is left, spread over the cluster by digest.  An entry
never outgrows one row, so a text with any number of copies costs each round at
most one entry per run.  The verdict returns down the same tree: the last run's
entries join the first runs' entries, and those join the rows by digest and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.store import WHITE_SPACE, only_kept, stored

IDENTITY = ["digest", "check", "body_chars"]


def _digest_columns(text: F.Column) -> list[F.Column]:
    """SHA-256 of the text without white space, with a second hash and the length to verify it."""
    body = F.regexp_replace(F.coalesce(text, F.lit("")), f"{WHITE_SPACE}+", "")
    return [F.unhex(F.sha2(body, 256)).alias("digest"), F.xxhash64(body).alias("check"),
            F.length(body).alias("body_chars")]


def copy_groups(docs: DataFrame, runs: int = 512, fan_in: int = 8) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``) the row that stays for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``
    and ``text_key``, a hash of the original text.  Texts are equal when they are identical
    without white space; a null text counts as empty.  The longest original text
    stays, then the smallest ``doc_id`` (null last).  Of fully repeated rows just
    one has ``kept`` true.  An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       *_digest_columns(F.col("text")))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id())
                  .withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int")), "exact-copies")
    rank = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = rows.groupBy(*IDENTITY, "run").agg(F.min(rank).alias("best"), F.count("*").alias("size"))
    merged, left = first, runs
    while left > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy(*IDENTITY, "run").agg(F.min("best").alias("best"), F.sum("size").alias("size")))
        left = -(-left // fan_in)
    verdict = merged.select(*IDENTITY, F.col("best").alias("keep"), F.col("size").alias("group_size"))
    by_run = first.select(*IDENTITY, "run").join(verdict, IDENTITY)
    return rows.join(by_run, [*IDENTITY, "run"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per text: the row that ``copy_groups`` keeps, with all its columns."""
    return only_kept(docs, copy_groups(docs))
