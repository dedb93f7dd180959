"""Transaction lines and user-event facts from decoded payloads.

A transaction explodes into one row per basket element (a null or empty
basket gives none), is flattened to the twelve line fields, and a line
survives cleaning only when all twelve are present.  ``product_id`` is part
of the cleaning rule but not of the fact.  Empty strings are values, not
missing data; nothing is trimmed or recased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.schemas import FACT_TRANSACTION_COLUMNS, FACT_USER_EVENT_COLUMNS, LINE_REQUIRED


def explode_products(txns: DataFrame, keep: Sequence[str] = (), header: Sequence[str] = ()) -> DataFrame:
    """One row per basket element with its zero-based ``position`` and the element's fields."""
    exploded = txns.select(*keep, *header, F.posexplode("products").alias("position", "_line"))
    return exploded.select(
        *keep,
        "position",
        *header,
        *[F.col(f"_line.{name}").alias(name) for name in ("product_id", "product_name", "category", "quantity", "unit_price")],
    )


def flatten_lines(txns: DataFrame, keep: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Transactions flattened to one row per basket element with the twelve line fields.

    ``country`` is the billing country; ``total`` is the whole transaction's,
    repeated on each of its lines; ``timestamp`` stays the payload text.
    """
    header = txns.select(
        *keep,
        *extra,
        "transaction_id",
        "user_id",
        "transaction_type",
        F.col("billing_address.country").alias("country"),
        "payment_method",
        "currency",
        "total",
        "timestamp",
        F.explode("products").alias("_line"),
    )
    return header.select(
        *keep,
        *extra,
        "transaction_id",
        "user_id",
        "transaction_type",
        F.col("_line.product_id").alias("product_id"),
        F.col("_line.product_name").alias("product_name"),
        F.col("_line.quantity").alias("quantity"),
        F.col("_line.unit_price").alias("unit_price"),
        "country",
        "payment_method",
        "currency",
        "total",
        "timestamp",
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with every one of the twelve line fields present."""
    return lines.dropna(how="any", subset=list(LINE_REQUIRED))


def transaction_facts(txns: DataFrame, keep: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """The gold transaction-line fact: clean lines in fact column order, after ``keep``."""
    return clean_lines(flatten_lines(txns, keep, extra)).select(*keep, *extra, *FACT_TRANSACTION_COLUMNS)


def user_event_facts(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The gold user-event fact: events with all five fact fields present; duplicates stay."""
    return events.select(*keep, *FACT_USER_EVENT_COLUMNS).dropna(how="any", subset=list(FACT_USER_EVENT_COLUMNS))
