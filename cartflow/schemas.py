"""Schemas of the event payloads, the message-bus records and the gold tables.

Payload schemas are explicit so that a batch holding only one topic still
analyses (schema inference would lack the other topic's fields), and so that
money is read as exact decimals rather than inferred doubles.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

TRANSACTION_TOPIC = "transaction_events"
USER_EVENT_TOPIC = "user_events"
EVENT_TOPICS = (TRANSACTION_TOPIC, USER_EVENT_TOPIC)

ADDRESS = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("street", "city", "state", "zip_code", "country")]
)

PRODUCT_LINE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]
)

TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("products", T.ArrayType(PRODUCT_LINE)),
        T.StructField("subtotal", MONEY),
        T.StructField("tax", MONEY),
        T.StructField("total", MONEY),
        T.StructField("billing_address", ADDRESS),
        T.StructField("shipping_address", ADDRESS),
        T.StructField("original_transaction_id", T.StringType()),
    ]
)

# Every user-event field is text; cart events carry quantity as a string such as "3".
USER_EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "timestamp",
    "page",
    "device",
    "browser",
    "ip_address",
    "country",
    "city",
    "search_query",
    "element_id",
    "product_id",
    "quantity",
)
USER_EVENT = T.StructType([T.StructField(name, T.StringType()) for name in USER_EVENT_FIELDS])

# A record as a streaming message-bus source returns it.
BUS_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One landing-zone file: its path and its whole text (a JSON array of envelopes).
LANDING_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

# Rows written by the landing ingest: one per bus record, payload kept as text.
LANDING_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)

# The twelve fields a transaction line must carry to enter the gold fact.
LINE_REQUIRED = (
    "transaction_id",
    "user_id",
    "transaction_type",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "country",
    "payment_method",
    "currency",
    "total",
    "timestamp",
)

FACT_TRANSACTION_COLUMNS = (
    "transaction_id",
    "user_id",
    "product_name",
    "country",
    "currency",
    "payment_method",
    "quantity",
    "unit_price",
    "total",
    "transaction_type",
    "timestamp",
)

FACT_USER_EVENT_COLUMNS = ("user_id", "event_type", "browser", "device", "session_id")

# Dimension name -> (fact it comes from, column).
DIMENSIONS = {
    "users": ("user_events", "user_id"),
    "products": ("transactions", "product_name"),
    "country": ("transactions", "country"),
    "currency": ("transactions", "currency"),
    "payment_method": ("transactions", "payment_method"),
    "browser": ("user_events", "browser"),
}

# Stored gold tables as earlier transform runs wrote them (money inferred as double).
STORED_TRANSACTION_LINE = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("batch_dir", T.StringType()),
    ]
)

STORED_USER_EVENT = T.StructType(
    [T.StructField(name, T.StringType()) for name in FACT_USER_EVENT_COLUMNS]
    + [T.StructField("batch_dir", T.StringType())]
)
