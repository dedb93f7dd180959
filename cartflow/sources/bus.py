"""The message bus: subscribing to topics and publishing keyed records.

A live bus is read with Spark's Kafka source (the
``spark-sql-kafka-0-10`` package must be on the cluster).  An *archive* of
bus records -- Parquet files with the Kafka source's schema -- stands in for
the live bus when replaying history; it is read as a batch or as a file
stream, with the same columns, so every job downstream is unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.schemas import BUS_RECORD


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """A comma-separated topic list, each name trimmed; matching stays case-sensitive."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return [t.strip() for t in names if t.strip()]


def kafka_options(servers: str, topics: str | Iterable[str], starting: str = "latest",
                  max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> dict[str, str]:
    """Options subscribing the Kafka source to ``topics``.

    Records are keyed by user, so one busy user makes one busy bus partition;
    ``min_partitions`` lets Spark split large partitions' offset ranges over
    several tasks instead of reading each bus partition in one task.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topic_list(topics)),
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topics(spark: SparkSession, servers: str, topics: str | Iterable[str], starting: str = "latest",
                max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """A stream of bus records of ``topics`` from a live Kafka bus."""
    return spark.readStream.format("kafka").options(
        **kafka_options(servers, topics, starting, max_offsets_per_trigger, min_partitions)
    ).load()


def read_archive(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None,
                 glob: str | None = None) -> DataFrame:
    """Archived bus records (a batch), optionally only ``topics``."""
    reader = spark.read.schema(BUS_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    records = reader.parquet(path)
    return records if topics is None else records.filter(F.col("topic").isin(*topic_list(topics)))


def stream_archive(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None,
                   glob: str | None = None, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Archived bus records as a stream: files added to ``path`` later arrive as new records.

    A micro-batch is bounded by whole archive files (``max_files_per_trigger``
    and/or ``max_bytes_per_trigger``), the file-source counterpart of a live
    bus's per-trigger offset bound.
    """
    reader = spark.readStream.schema(BUS_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    records = reader.parquet(path)
    return records if topics is None else records.filter(F.col("topic").isin(*topic_list(topics)))


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key, value`` records to ``topic`` on a live Kafka bus."""
    records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def write_archive(records: DataFrame, path: str) -> None:
    """Append ``key, value, topic`` records to a bus archive."""
    records.select("key", "value", "topic").write.mode("append").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Records written by :func:`write_archive`."""
    return spark.read.schema("key binary, value binary, topic string").parquet(path)
