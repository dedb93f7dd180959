"""Publishing stored tables to the message bus as keyed JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.json_codec import json_value, utf8_key
from cartflow.plans.dashboard import gold_events
from cartflow.schemas import FACT_USER_EVENT_COLUMNS
from cartflow.session import run_dir
from cartflow.sources.bus import read_published, write_archive


def encode_records(rows: DataFrame, topic: str, key: str, fields) -> DataFrame:
    """``key, value, topic`` records: key as UTF-8 (null when empty), value a JSON object of ``fields``."""
    return rows.select(utf8_key(F.col(key)).alias("key"), json_value(*fields).alias("value"), F.lit(topic).alias("topic"))


def publish_events_to_topic(spark: SparkSession, tables: str, topic: str = "user_events",
                            out: str | None = None) -> DataFrame:
    """Publish stored user events as records keyed by ``user_id``; returns the records as published.

    Without a live bus the records go to a bus archive below ``out``; with one,
    pass the same records to :func:`cartflow.sources.bus.write_topic`.
    """
    out = out or run_dir(spark, "published")
    records = encode_records(gold_events(spark, tables), topic, "user_id", FACT_USER_EVENT_COLUMNS)
    write_archive(records, f"{out}/{topic}")
    return read_published(spark, f"{out}/{topic}")
