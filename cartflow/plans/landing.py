"""Landing zone to gold: the transform job and its parts.

Every landing file is a batch; its id is the file's path without the leading
``landing/`` and trailing ``.json``.  A file that is not a valid JSON array
gives no rows and is counted as malformed (``[]`` is empty, not malformed).
Transaction envelopes become clean product lines, user-event envelopes clean
events, and both feed six per-batch dimensions.  Output tables are written
partitioned by ``batch_id`` with dynamic partition overwrite, so rerunning a
batch replaces its own partitions and adds no rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators import dimensions, envelopes, transform
from cartflow.operators.frames import has_rows
from cartflow.plans.dashboard import gold_events, gold_lines
from cartflow.schemas import LANDING_FILE
from cartflow.session import run_dir
from cartflow.sources import gold
from cartflow.sources.landing import list_array_files
from cartflow.sources.tables import read_table

log = logging.getLogger(__name__)


def landing_files(spark: SparkSession, tables: str) -> DataFrame:
    """The ``landing_files`` table: one row per landing file with its whole text."""
    return read_table(spark, tables, "landing_files", LANDING_FILE)


# --- reading the landing zone -------------------------------------------------

def read_landing_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """One envelope row per array element of every valid landing file, payload as JSON text."""
    return envelopes.explode_envelopes(landing_files(spark, tables))


def file_states(files: DataFrame) -> DataFrame:
    """``state, files``: how many landing files are ok, empty or malformed."""
    return envelopes.parse_files(files).groupBy("state").agg(F.count(F.lit(1)).alias("files"))


def landing_file_states(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files per state, so malformed files are counted apart from empty ones."""
    return file_states(landing_files(spark, tables))


def malformed_landing_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landing files that are not valid JSON arrays (a valid ``[]`` is empty, not malformed)."""
    parsed = envelopes.parse_files(landing_files(spark, tables))
    return parsed.filter(F.col("state") == envelopes.MALFORMED).select("path", "batch_id", "modified_at", "size_bytes")


def landing_batch_index(spark: SparkSession, tables: str) -> DataFrame:
    """One row per landing file: label, label minute, state and envelopes per topic."""
    return envelopes.index_files(landing_files(spark, tables))


def latest_file(files: DataFrame) -> DataFrame:
    """The most recently modified file (ties: greatest path); its content is not inspected."""
    newest = files.select("path", "modified_at").orderBy(F.col("modified_at").desc(), F.col("path").desc()).limit(1)
    return envelopes.with_batch_id(newest).select("path", "batch_id", "modified_at")


def latest_batch_in_folder(spark: SparkSession, landing_root: str) -> DataFrame:
    """The newest ``*.json`` file below a landing folder, by modification time (contents not read)."""
    return latest_file(list_array_files(spark, landing_root))


def latest_landing_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The landing file a one-off transform run would load."""
    return latest_file(landing_files(spark, tables))


# --- the transform ------------------------------------------------------------

def gold_frames(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean transaction lines and clean user events of landing files."""
    return facts_from_envelopes(envelopes.explode_envelopes(files))


@dataclass
class TransformReport:
    """What one transform run read and wrote."""

    out: str
    metrics: dict = field(default_factory=dict)


def transform_landing(files: DataFrame, out: str,
                      outputs=("transactions", "user_events", "dimensions")) -> TransformReport:
    """Write gold facts and per-batch dimensions of landing array ``files`` below ``out`` (``outputs`` picks which).

    Each file's text is parsed once: the parsed files are persisted and feed
    both facts (transaction and user-event envelopes are disjoint, so every
    payload is decoded once), and the facts are persisted and feed both their
    own writes and the dimensions.  Nothing is read back or collected to the
    driver except the run's few counters.  Persisted blocks spill to disk, and
    a lost executor's blocks are recomputed from the files.
    """
    # A file is parsed whole by one task.  Dealing files out by path keeps a stored block of
    # many large ones from becoming a single task; the text itself is not persisted.
    parsed = envelopes.parse_files(files.repartition("path")).select("batch_id", "state", "_items")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_gold(envelopes.explode_parsed(parsed), out, outputs, parsed.select("batch_id").distinct())
        report = TransformReport(out, run_counts(parsed))
    finally:
        parsed.unpersist()
    log.info("landing transform wrote %s: %s", out, report.metrics)
    return report


def transform_records(records: DataFrame, out: str,
                      outputs=("transactions", "user_events", "dimensions")) -> TransformReport:
    """Write gold facts and per-batch dimensions of landed bus records (``batch_id, topic, data``).

    This is the transform for the JSON Lines landing written by the streaming
    ingest: each record is one envelope of its batch, undecodable payloads
    included, so the same cleaning rules apply without a file parse.
    """
    env = records.select("batch_id", "topic", "data")
    write_gold(env, out, outputs, env.select("batch_id").distinct())
    return TransformReport(out, {})


def write_gold(env: DataFrame, out: str, outputs=("transactions", "user_events", "dimensions"),
               batches: DataFrame | None = None) -> None:
    """Write the facts and dimensions of ``batch_id, topic, data`` envelopes below ``out``.

    The clean lines and events are persisted and feed both their own writes
    and the dimensions, then released.  ``batches`` names the batches that were
    read: one without rows replaces what an earlier run stored for it, too.
    """
    lines, events = facts_from_envelopes(env)
    cached = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (lines, events)]
    try:
        if "transactions" in outputs:
            gold.write_batches(lines, out, gold.FACT_TRANSACTIONS, batches=batches)
        if "user_events" in outputs:
            gold.write_batches(events, out, gold.FACT_USER_EVENTS, batches=batches)
        if "dimensions" in outputs:
            gold.write_dimensions(dimensions.dimension_values(lines, events, keys=("batch_id",)), out, batches=batches)
    finally:
        for df in cached:
            df.unpersist()


def run_counts(parsed: DataFrame) -> dict:
    """Files by state and envelopes skipped (neither topic, or Data not an object), from parsed files."""
    per_file = parsed.select(
        F.col("state"),
        F.coalesce(F.size("_items"), F.lit(0)).alias("elements"),
        F.coalesce(
            F.size(
                F.filter(
                    "_items",
                    lambda e: F.try_variant_get(e, "$.Topic", "string").isin("transaction_events", "user_events")
                    & (F.schema_of_variant(F.try_variant_get(e, "$.Data", "variant")).startswith("OBJECT")),
                )
            ),
            F.lit(0),
        ).alias("routed"),
    )
    row = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("state") == envelopes.MALFORMED).alias("malformed_files"),
        F.count_if(F.col("state") == envelopes.EMPTY).alias("empty_files"),
        F.sum("elements").alias("envelopes"),
        F.sum(F.col("elements") - F.col("routed")).alias("skipped_envelopes"),
    ).first()
    return {k: int(v or 0) for k, v in row.asDict().items()}


def facts_from_envelopes(env: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean transaction lines and clean user events of ``batch_id, topic, data`` envelopes."""
    lines = transform.transaction_facts(envelopes.landing_transactions(env), keep=("batch_id",))
    events = transform.user_event_facts(envelopes.landing_user_events(env), keep=("batch_id",))
    return lines, events


def landing_to_gold(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Transform every landing file into gold facts and dimensions; returns the stored lines."""
    out = out or run_dir(spark, "gold")
    transform_landing(landing_files(spark, tables), out)
    return gold.read_fact_transactions(spark, out)


def landing_to_user_event_facts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Gold user-event facts of every landing file, stored per batch; returns the stored rows."""
    out = out or run_dir(spark, "gold")
    transform_landing(landing_files(spark, tables), out, outputs=("user_events",))
    return gold.read_fact_user_events(spark, out)


def landing_to_dimensions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Per-batch dimension values of every landing file; returns the stored dimension rows."""
    out = out or run_dir(spark, "gold")
    transform_landing(landing_files(spark, tables), out, outputs=("dimensions",))
    return gold.read_dimensions(spark, out)


def transform_latest_batch(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """One-off transform of only the newest landing file (by modification time).

    Nothing is written when there is no file or the file yields no rows.
    """
    out = out or run_dir(spark, "gold")
    files = landing_files(spark, tables)
    # A literal path reaches the scan, so the text of other files is not read.
    chosen = latest_file(files).first()
    newest = files.filter(F.col("path") == (chosen["path"] if chosen else None))
    lines, events = gold_frames(newest)
    if not has_rows(lines) and not has_rows(events):
        log.info("newest landing file has no rows; nothing written")
        return lines
    transform_landing(newest, out)
    return gold.read_fact_transactions(spark, out)


def upsert_global_dimensions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge the dimension values of the landing files into the global dimensions of the gold facts.

    Output ``dimension, value, is_new``; the merged tables are written
    partitioned by dimension, and a rerun with the same landing files writes
    the same rows again.
    """
    out = out or run_dir(spark, "dimensions")
    existing = dimensions.dimension_values(gold_lines(spark, tables), gold_events(spark, tables))
    lines, events = gold_frames(landing_files(spark, tables))
    incoming = dimensions.dimension_values(lines, events)
    merged = dimensions.merge_dimensions(existing, incoming)
    merged.write.mode("overwrite").partitionBy("dimension").parquet(f"{out}/global_dimensions")
    stored = spark.read.schema("value string, is_new boolean, dimension string").parquet(f"{out}/global_dimensions")
    return stored.select("dimension", "value", "is_new")
