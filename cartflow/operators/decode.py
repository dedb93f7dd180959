"""Decoding of event payloads held as JSON text (bus records or landing envelopes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.json_codec import integer_text, is_json_object, iso_time, object_check, parse_object
from cartflow.schemas import EVENT_TOPICS, TRANSACTION, TRANSACTION_TOPIC, USER_EVENT, USER_EVENT_FIELDS, USER_EVENT_TOPIC

_TEXT = "_payload_text"
_PARSED = "_payload"


def decode_payloads(df: DataFrame, text: str, schema, keep: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``text`` column is a JSON object, as ``keep`` plus the payload fields.

    Field names match case-sensitively; a missing key, JSON null or wrongly
    typed value is null for that field only.
    """
    parsed = parse_once(df.select(*keep, F.col(text).alias(_TEXT)), _PARSED, parse_object(F.col(_TEXT), schema))
    objects = parsed.filter(is_json_object(F.col(_TEXT), F.col(_PARSED)))
    return objects.select(*keep, *[F.col(f"{_PARSED}.value.{f.name}").alias(f.name) for f in schema.fields])


def parse_once(df: DataFrame, name: str, parsed) -> DataFrame:
    """``df`` plus column ``name = parsed``, evaluated exactly once per row.

    The optimizer pushes filters below projections by substituting the
    projected expression, which would re-run an expensive parse once per
    reference in the filter.  A one-row ``explode`` is a generator, and filters
    on generated columns stay above it, so the parse runs once.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def record_text(records: DataFrame) -> DataFrame:
    """Bus records with their value as UTF-8 text in column ``data``."""
    return records.withColumn("data", F.col("value").cast("string"))


def decode_transactions(records: DataFrame) -> DataFrame:
    """Typed transactions from bus records of the transaction topic, one row per record.

    Repeated deliveries stay (they are distinct records).  ``event_time`` is the
    payload time parsed as a timestamp.
    """
    txns = record_text(records.filter(F.col("topic") == TRANSACTION_TOPIC))
    decoded = decode_payloads(txns, "data", TRANSACTION, ("partition", "offset"))
    return decoded.select(
        "partition",
        "offset",
        "transaction_id",
        "user_id",
        "transaction_type",
        "timestamp",
        iso_time(F.col("timestamp")).alias("event_time"),
        "status",
        "payment_method",
        "currency",
        "products",
        "subtotal",
        "tax",
        "total",
        "billing_address",
        "shipping_address",
        "original_transaction_id",
    )


def decode_user_events(records: DataFrame) -> DataFrame:
    """Typed user events from bus records of the user-event topic, one row per record.

    Every payload field is text; ``cart_quantity`` is the integer value of the
    text ``quantity`` of cart events.
    """
    events = record_text(records.filter(F.col("topic") == USER_EVENT_TOPIC))
    decoded = decode_payloads(events, "data", USER_EVENT, ("partition", "offset"))
    ordered = [f for f in USER_EVENT_FIELDS if f != "timestamp"]
    return decoded.select(
        "partition",
        "offset",
        *ordered[:4],
        "timestamp",
        iso_time(F.col("timestamp")).alias("event_time"),
        *ordered[4:],
        integer_text(F.col("quantity")).alias("cart_quantity"),
    )


def quarantine(records: DataFrame, topics: Sequence[str] = EVENT_TOPICS) -> DataFrame:
    """Records of ``topics`` whose value is not one valid JSON object, kept for inspection.

    Decoded plus quarantined records make up every record of those topics once:
    both sides use the same object test.
    """
    texts = record_text(records.filter(F.col("topic").isin(*topics)))
    return texts.filter(~F.coalesce(object_check(F.col("data")), F.lit(False))).select(
        "topic",
        "partition",
        "offset",
        F.col("data").alias("raw"),
        F.col("timestamp").alias("broker_time"),
    )


def first_deliveries(records: DataFrame, topics: Sequence[str] = EVENT_TOPICS) -> DataFrame:
    """Each message of ``topics`` once, as first delivered, with its number of ``deliveries``.

    Deliveries of one message agree in topic, key and value, byte for byte, in whatever
    partition and however far apart.  Records that are not one valid JSON object are left
    out, as :func:`quarantine` keeps them.  A message delivered very often is counted
    before the shuffle.
    """
    valid = records.filter(F.col("topic").isin(*topics) & object_check(F.col("value").cast("string")))
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    return valid.groupBy("topic", "key", "value").agg(first, F.count("*").alias("deliveries")).select(
        "topic", "first.partition", "first.offset", F.col("first.timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("data"), "deliveries")
