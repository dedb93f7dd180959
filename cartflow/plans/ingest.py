"""Landing ingest jobs over an archive of bus records.

The archive (``topic_messages``: records with the Kafka source's schema) is
read as a file stream from the earliest record, exactly as a live bus would be
read from its earliest offset; with a live bus, pass
:func:`cartflow.sources.bus.read_topics` to :mod:`cartflow.streaming.ingest`
instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cartflow.session import run_dir
from cartflow.sources.bus import stream_archive
from cartflow.sources.landing import read_landing
from cartflow.streaming.ingest import ingest_available

log = logging.getLogger(__name__)

EVENT_TOPIC_LIST = "transaction_events,user_events"


def archive(spark: SparkSession, tables: str, topics: str, **bounds) -> DataFrame:
    """The archived records of ``topics`` as a stream, whether the archive is one file or a folder of files.

    A stream reads a plain path as a folder; as a pattern it may also be a file.
    """
    return stream_archive(spark, f"{tables.rstrip('/')}/topic_messages.parque[t]", topics, **bounds)


def ingest_topics_to_landing(spark: SparkSession, tables: str, topics: str = EVENT_TOPIC_LIST,
                             out: str | None = None) -> DataFrame:
    """Land every archived record of ``topics`` as one labelled landing batch; returns the landed rows.

    Progress is kept in a checkpoint next to the landing folder and recorded
    only after the batch's files are committed.
    """
    out = out or run_dir(spark, "landing")
    records = archive(spark, tables, topics)
    landed = ingest_available(records, f"{out}/landing", f"{out}/checkpoint")
    log.info("landed %d records", landed)
    return read_landing(spark, f"{out}/landing")


def stream_topics_to_landing(spark: SparkSession, tables: str, topics: str = EVENT_TOPIC_LIST,
                             out: str | None = None, max_files_per_trigger: int = 1) -> DataFrame:
    """Land the event topics continuously in bounded micro-batches until caught up; returns the landed rows."""
    out = out or run_dir(spark, "landing-stream")
    records = archive(spark, tables, topics, max_files_per_trigger=max_files_per_trigger)
    landed = ingest_available(records, f"{out}/landing", f"{out}/checkpoint")
    log.info("landed %d records", landed)
    return read_landing(spark, f"{out}/landing")
