"""Maintenance of stored gold history: repairing replayed batches and compacting small batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one row are regenerated in chunks of this many, so a row repeated
# a billion times is spread over many tasks instead of exploding in one.
COPY_CHUNK = 4096


def replicate(df: DataFrame, copies: str, chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row of ``df`` repeated ``copies`` times (the column itself is dropped).

    Rows are first split into chunks of at most ``chunk`` copies; the chunks
    are hash-partitioned on the whole row and the chunk number before
    expansion, so neither one heavily repeated row nor one large group of
    rows lands in a single task.
    """
    cols = [c for c in df.columns if c != copies]
    n = F.col(copies)
    chunks = df.filter(n > 0).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_chunk")
    )
    sized = chunks.select(*cols, F.least(F.lit(chunk), F.col("_n") - F.col("_chunk") * chunk).alias("_size"), "_chunk")
    # An explicit partition count: the chunk rows are few and small, and adaptive
    # coalescing would otherwise merge them back into a handful of tasks even
    # though each expands to thousands of rows.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = sized.repartition(tasks, *[F.col(c) for c in cols], F.col("_chunk"))
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_size").cast("int"))).alias("_copy")).drop("_copy")


def replayed_rows(rows: DataFrame, batch: str = "batch_dir") -> DataFrame:
    """Distinct rows, with their number of copies ``_n``, of the batches that a rerun stored twice.

    In such a batch every distinct row occurs an even number of times, so the
    exclusive-or of its row hashes is 0.  Only batches where it is are shuffled
    and counted exactly; the digests need one small aggregation.
    """
    digest = F.bit_xor(F.xxhash64(*rows.columns)).alias("_digest")
    suspects = rows.groupBy(batch).agg(digest).filter("_digest = 0").select(batch)
    counted = rows.join(suspects, batch, "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    odd = counted.filter(F.col("_n") % 2 == 1).select(batch).distinct()
    return counted.join(odd, batch, "left_anti").select(*rows.columns, "_n")


def halved(replayed: DataFrame) -> DataFrame:
    """The rows of :func:`replayed_rows`, each half as often as it was stored."""
    return replicate(replayed.withColumn("_keep", (F.col("_n") / 2).cast("long")).drop("_n"), "_keep")


def repaired(rows: DataFrame, replayed: DataFrame, batch: str = "batch_dir") -> DataFrame:
    """``rows`` with the batches of ``replayed`` halved and all others as stored; adds ``replayed``."""
    names = replayed.select(batch).distinct()
    as_stored = rows.join(names, batch, "left_anti").withColumn("replayed", F.lit(False))
    return as_stored.unionByName(halved(replayed).withColumn("replayed", F.lit(True))).select(*rows.columns, "replayed")


def dedupe_replayed(rows: DataFrame, batch: str = "batch_dir") -> DataFrame:
    """Undo batches stored twice by a rerun.

    A batch is *replayed* when every distinct row in it occurs an even number
    of times; each of its distinct rows is then kept half as often.  Other
    batches, and rows without a batch, stay as stored.  Adds ``replayed``.
    """
    return repaired(rows, replayed_rows(rows, batch), batch)


def with_day(rows: DataFrame, day: Column) -> DataFrame:
    """``rows`` plus the ``day`` column the compacted layout is partitioned by."""
    return rows.withColumn("day", day)


def compaction_layout(rows: DataFrame) -> DataFrame:
    """Rows brought together by ``day``, so that each day becomes a few large files.

    Adaptive execution sizes the tasks: small days share one, and a day that holds
    a third of all rows is split over many.
    """
    return rows.hint("rebalance", "day")
