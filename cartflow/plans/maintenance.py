"""Repairs and compaction of the stored gold transaction lines."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.labels import label_day
from cartflow.functions.money import to_money
from cartflow.operators.maintenance import compaction_layout, halved, repaired, replayed_rows, with_day
from cartflow.schemas import FACT_TRANSACTION_COLUMNS, STORED_TRANSACTION_LINE
from cartflow.session import ensure_checkpoint_dir, run_dir
from cartflow.sources.tables import read_table

log = logging.getLogger(__name__)

STORED_COLUMNS = ("batch_dir", *FACT_TRANSACTION_COLUMNS)


def stored_lines_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Stored lines with their batch directory, money as ``decimal(18,2)``."""
    stored = read_table(spark, tables, "gold_transaction_lines", STORED_TRANSACTION_LINE)
    return stored.select(
        *[to_money(F.col(c)).alias(c) if c in ("unit_price", "total") else F.col(c) for c in STORED_COLUMNS]
    )


def dedupe_replayed_gold_batches(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Repair transaction history where a batch was stored twice, keeping one copy of it.

    Only the replayed batches' partitions are rewritten (dynamic partition
    overwrite below ``out``); their names are added to the ``replayed_batches``
    table there.  Returns every row after the repair with the ``replayed`` flag.
    """
    out = out or run_dir(spark, "repaired")
    # The checkpoint holds the replayed batches only.  The rewrite, the report and the
    # returned rows share it, and it survives the loss of an executor.
    ensure_checkpoint_dir(spark)
    rows = stored_lines_exact(spark, tables)
    replayed = replayed_rows(rows).checkpoint(eager=True)
    halved(replayed).hint("rebalance", "batch_dir").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_dir").parquet(f"{out}/fact_transactions")
    names = replayed.select("batch_dir").distinct().withColumn("repaired_at", F.current_timestamp())
    names.write.mode("append").parquet(f"{out}/replayed_batches")
    log.info("replayed batches rewritten; their names are in %s/replayed_batches", out)
    return repaired(rows, replayed)


def replayed_gold_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Names of the stored transaction batches that were stored twice by a rerun."""
    return replayed_rows(stored_lines_exact(spark, tables)).select("batch_dir").distinct()


def compact(rows: DataFrame, root: str) -> str:
    """Write ``rows`` (with ``day``) as a new compacted version below ``root`` and make it current.

    The new layout is complete -- Spark's commit protocol has published every
    file -- before an entry naming it is appended to the ``_versions`` log, so
    readers switch from the old layout to the new one in a single step and
    never see a partial one.  The log is append-only: there is no moment
    without a current version.
    """
    version = f"{root}/v-{uuid.uuid4().hex[:12]}"
    compaction_layout(rows).write.mode("errorifexists").partitionBy("day").parquet(version)
    spark = rows.sparkSession
    entry = spark.createDataFrame([(version,)], "version string").withColumn("committed_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").json(f"{root}/_versions")
    return version


def current_version(spark: SparkSession, root: str) -> str:
    """The most recently committed compacted version below ``root``."""
    log = spark.read.schema("version string, committed_at timestamp").json(f"{root}/_versions")
    return log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()["version"]


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The current compacted layout, ``day`` first."""
    version = current_version(spark, root)
    types = {"quantity": "bigint", "unit_price": "decimal(18,2)", "total": "decimal(18,2)"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in STORED_COLUMNS) + ", day date"
    df = spark.read.schema(schema).option("basePath", version).parquet(version)
    return df.select("day", *STORED_COLUMNS)


def compact_gold_batches(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rewrite the small per-batch gold directories into few large files per day; returns the rows read back."""
    out = out or run_dir(spark, "compacted")
    rows = with_day(stored_lines_exact(spark, tables), label_day(F.col("batch_dir")))
    compact(rows, out)
    return read_compacted(spark, out)
