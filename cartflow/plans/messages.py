"""Jobs over raw message-bus records: decode, quarantine, clean, price and re-publish.

The records are read from an archive of bus records with the Kafka source's
schema (``key, value, topic, partition, offset, timestamp, timestampType``);
the same functions apply to a live Kafka stream.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.functions import money
from cartflow.functions.json_codec import iso_time, json_value, utf8_key
from cartflow.operators import decode, metrics, rankings, transform
from cartflow.schemas import BUS_RECORD, EVENT_TOPICS, TRANSACTION
from cartflow.session import run_dir
from cartflow.sources.bus import read_published, topic_list, write_archive
from cartflow.sources.tables import read_table

TAX_RATE = Decimal("0.08")
CLEAN_TOPIC = "transaction_events_clean"
TOP_N = 10


def bus_records(spark: SparkSession, tables: str) -> DataFrame:
    """The ``topic_messages`` table: bus records with the Kafka source's columns."""
    return read_table(spark, tables, "topic_messages", BUS_RECORD)


def decode_transaction_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every transaction record whose value is a JSON object, as a typed nested row."""
    return decode.decode_transactions(bus_records(spark, tables))


def decode_user_event_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every user-event record whose value is a JSON object, as a typed row."""
    return decode.decode_user_events(bus_records(spark, tables))


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the event topics whose value cannot be decoded, with position and raw text."""
    return decode.quarantine(bus_records(spark, tables), EVENT_TOPICS)


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """``topic, records``: how many records each topic set aside."""
    return quarantined.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def quarantine_counts_by_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Undecodable records per event topic, the quarantine's report."""
    return quarantine_counts(decode.quarantine(bus_records(spark, tables), EVENT_TOPICS))


def dedupe_redelivered_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid event message once, as first delivered, so that later facts count it once."""
    return decode.first_deliveries(bus_records(spark, tables))


def explode_transaction_products(spark: SparkSession, tables: str) -> DataFrame:
    """One row per basket element of every decodable transaction, before cleaning."""
    txns = decode.decode_transactions(bus_records(spark, tables))
    return transform.explode_products(txns, keep=("partition", "offset"), header=("transaction_id", "transaction_type"))


def transaction_lines_from_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Clean transaction-line facts straight from the transaction topic."""
    txns = decode.decode_transactions(bus_records(spark, tables))
    return transform.transaction_facts(txns, keep=("partition", "offset"))


def user_event_facts_from_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Clean user-event facts straight from the user-event topic."""
    events = decode.decode_user_events(bus_records(spark, tables))
    return transform.user_event_facts(events, keep=("partition", "offset"))


def top_products_from_messages(spark: SparkSession, tables: str, n: int = TOP_N) -> DataFrame:
    """Top products by signed revenue from raw messages: decode, explode, clean, price, rank."""
    txns = decode.decode_transactions(bus_records(spark, tables))
    lines = transform.transaction_facts(txns)
    return rankings.ranked(metrics.revenue_by_product(lines), "revenue", "product_name", n)


def transaction_lines_by_status(spark: SparkSession, tables: str) -> DataFrame:
    """Clean lines and line-grain sales per payment status and currency."""
    txns = decode.decode_transactions(bus_records(spark, tables))
    lines = transform.transaction_facts(txns, extra=("status",))
    return lines.groupBy("status", "currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total").alias("line_sales")
    )


def priced(txns: DataFrame, rate: Decimal | str | float = TAX_RATE) -> DataFrame:
    """Basket pricing: subtotal from the lines, tax at ``rate``, total and the sign rule."""
    subtotal = money.basket_subtotal(F.col("products"))
    out = txns.withColumn("subtotal", subtotal)
    out = out.withColumn("tax", money.tax(F.col("subtotal"), money.rate_literal(rate)))
    out = out.withColumn("total", (F.col("subtotal") + F.col("tax")).cast(money.MONEY))
    return out.withColumn("signed_total", money.signed_total(F.col("total"), F.col("transaction_type")))


def price_baskets(spark: SparkSession, tables: str, rate: Decimal | str | float = TAX_RATE) -> DataFrame:
    """Every decoded transaction's basket priced at ``rate``."""
    txns = decode.decode_transactions(bus_records(spark, tables)).select(
        "partition", "offset", "transaction_id", "transaction_type", "products"
    )
    return priced(txns, rate).drop("products")


def validate_transaction_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Flags for each decoded transaction whose stated amounts disagree with its basket or sign rule."""
    txns = decode.decode_transactions(bus_records(spark, tables))
    cent = F.lit(Decimal("0.01"))
    computed = money.basket_subtotal(F.col("products"))
    negative_type = F.col("transaction_type").isin(*money.NEGATIVE_TYPES)
    return txns.select(
        "partition",
        "offset",
        "transaction_id",
        computed.alias("computed_subtotal"),
        F.col("subtotal"),
        F.col("tax"),
        F.col("total"),
        negative_type.alias("_negative_type"),
    ).select(
        "partition",
        "offset",
        "transaction_id",
        "computed_subtotal",
        (F.abs(F.col("computed_subtotal") - F.col("subtotal")) <= cent).alias("subtotal_ok"),
        (F.abs(F.col("subtotal") + F.col("tax") - F.abs(F.col("total"))) <= cent).alias("total_ok"),
        ((F.col("total") < 0) == F.col("_negative_type")).alias("sign_ok"),
    )


def encode_transactions(txns: DataFrame, topic: str = CLEAN_TOPIC) -> DataFrame:
    """Decoded transactions as keyed JSON records ``key, value, topic`` (null fields omitted)."""
    fields = [f.name for f in TRANSACTION.fields]
    return txns.select(
        utf8_key(F.col("user_id")).alias("key"),
        json_value(*fields).alias("value"),
        F.lit(topic).alias("topic"),
    )


def republish_transactions(spark: SparkSession, tables: str, topic: str = CLEAN_TOPIC,
                           out: str | None = None) -> DataFrame:
    """Decoded transaction payloads re-encoded and written to the downstream topic; returns the records written.

    Without a live bus the records go to a bus archive below ``out``; with one,
    pass the same records to :func:`cartflow.sources.bus.write_topic`.
    """
    out = out or run_dir(spark, "republished")
    records = encode_transactions(decode.decode_transactions(bus_records(spark, tables)), topic)
    write_archive(records, f"{out}/{topic}")
    return read_published(spark, f"{out}/{topic}")


# Lag buckets: (name, upper bound in seconds, inclusive); the last bucket is open-ended.
LAG_BUCKETS = (("within_minute", 60), ("within_hour", 3600), ("within_day", 86400))


def arrival_lags(records: DataFrame) -> DataFrame:
    """Per event topic: how long after their payload time decodable records reached the bus.

    Lag is the broker time minus the payload's own time, for records whose
    value is a JSON object with a parseable ``timestamp``.  Records are
    counted in lag buckets (up to a minute, an hour, a day, and more), which
    is what sizing a streaming watermark needs; ``max_lag_seconds`` is the
    largest lag seen.
    """
    texts = decode.record_text(records.filter(F.col("topic").isin(*EVENT_TOPICS))).withColumnRenamed(
        "timestamp", "broker_time"
    )
    payload_time = T.StructType([T.StructField("timestamp", T.StringType())])
    timed = decode.decode_payloads(texts, "data", payload_time, ("topic", "broker_time"))
    lag = (F.unix_micros("broker_time") - F.unix_micros(iso_time(F.col("timestamp")))) / F.lit(1_000_000)
    with_lag = timed.select("topic", lag.alias("lag")).filter(F.col("lag").isNotNull())
    buckets = []
    lower = None
    for name, upper in LAG_BUCKETS:
        cond = F.col("lag") <= upper if lower is None else (F.col("lag") > lower) & (F.col("lag") <= upper)
        buckets.append(F.count_if(cond).alias(name))
        lower = upper
    buckets.append(F.count_if(F.col("lag") > lower).alias("over_a_day"))
    return with_lag.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), *buckets, F.max("lag").cast("double").alias("max_lag_seconds")
    )


def arrival_lag_by_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Records of each event topic by how late they reached the bus, to size a streaming watermark."""
    return arrival_lags(bus_records(spark, tables))


def ingest_message_count(spark: SparkSession, tables: str,
                         topics: str = "transaction_events,user_events") -> DataFrame:
    """Messages an ingest of ``topics`` consumes, per topic."""
    return metrics.message_count(bus_records(spark, tables), topic_list(topics))


def user_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, cart events against purchase lines, and how many products got from one to the other.

    Both topics are first summed per user and product, so a user with very many
    events moves as a few partial rows.
    """
    records = bus_records(spark, tables)
    events = decode.decode_user_events(records)
    carts = events.select("user_id", "product_id", (F.col("event_type") == "add_to_cart").cast("bigint").alias("adds"),
                          (F.col("event_type") == "remove_from_cart").cast("bigint").alias("removes"), F.lit(0).alias("lines"))
    bought = decode.decode_transactions(records).filter(F.col("transaction_type") == "purchase").select(
        "user_id", F.explode("products.product_id").alias("product_id"), F.lit(0).alias("adds"), F.lit(0).alias("removes"),
        F.lit(1).alias("lines"))
    steps = carts.filter("adds + removes > 0").unionByName(bought).dropna(subset=["user_id", "product_id"])
    products = steps.groupBy("user_id", "product_id").agg(*[F.sum(c).alias(c) for c in ("adds", "removes", "lines")])
    return products.groupBy("user_id").agg(
        F.sum("adds").alias("cart_adds"), F.sum("removes").alias("cart_removes"), F.sum("lines").alias("purchase_lines"),
        F.count_if(F.col("adds") > 0).alias("products_added"), F.count_if(F.col("lines") > 0).alias("products_bought"),
        F.count_if((F.col("adds") > 0) & (F.col("lines") > 0)).alias("products_added_and_bought"))
