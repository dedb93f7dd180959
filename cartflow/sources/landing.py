"""The landing zone.

Two layouts are read:

* **Array files** (written by a polling consumer): one indented JSON array of
  ``{"Topic": ..., "Data": {...}}`` per batch, named ``<label>.json``.  Each file
  is read whole (``wholetext``), so a file is one row ``(path, content, ...)``
  and :mod:`cartflow.operators.envelopes` splits it.
* **Record files** (written by :func:`write_landing`): JSON Lines with one
  bus record per line -- ``topic, partition, offset, data`` -- partitioned by
  ``batch_id``.  JSON Lines is splittable, payloads stay raw text so an
  undecodable message is landed and counted rather than aborting the batch,
  and the bus position travels with every record.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.schemas import LANDING_FILE, LANDING_RECORD


def _relative_path(root: str):
    """``landing/<path below root>`` for a file found below ``root``."""
    marker = root.rstrip("/").split(":", 1)[-1]
    full = F.col("_metadata.file_path")
    below = F.substring_index(full, marker + "/", -1)
    return F.concat(F.lit("landing/"), below)


def _array_files(reader, root: str) -> DataFrame:
    df = reader.format("text").option("wholetext", "true").option("pathGlobFilter", "*.json").option(
        "recursiveFileLookup", "true"
    ).load(root)
    return df.select(
        _relative_path(root).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("content"),
    )


def read_array_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` array file below ``root`` as ``path, modified_at, size_bytes, content``.

    A missing folder reads as an empty DataFrame of the same columns.
    """
    try:
        return _array_files(spark.read, root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], LANDING_FILE)


def list_array_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, modified_at, size_bytes`` of every ``*.json`` file below ``root``, without reading contents.

    The binary-file source prunes its ``content`` column when it is not
    selected, so only the file listing is touched.
    """
    try:
        found = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", "true")
            .load(root)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "path string, modified_at timestamp, size_bytes bigint")
    marker = root.rstrip("/").split(":", 1)[-1]
    return found.select(
        F.concat(F.lit("landing/"), F.substring_index(F.col("path"), marker + "/", -1)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


def stream_array_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New ``*.json`` array files below ``root`` as a stream of ``path, modified_at, size_bytes, content``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _array_files(reader, root)


def write_landing(records: DataFrame, root: str) -> None:
    """Write ``topic, partition, offset, data, batch_id`` rows as JSON Lines, replacing the batches they hold."""
    (records.select(*LANDING_RECORD.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").json(root))


def stream_landing(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records ``topic, partition, offset, data, batch_id`` as a stream of new files."""
    reader = spark.readStream.schema(LANDING_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(root).select(*LANDING_RECORD.fieldNames())


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed records ``topic, partition, offset, data, batch_id``.

    A folder written by a streaming ingest is read through its commit log, so
    files of an unfinished micro-batch are never seen.
    """
    return spark.read.schema(LANDING_RECORD).json(root).select(*LANDING_RECORD.fieldNames())
