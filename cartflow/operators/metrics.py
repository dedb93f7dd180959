"""Sums and counts behind the dashboard's KPIs and charts.

Each function documents both readings where the dashboard's label and its
arithmetic disagree.  The default is what the dashboard computes; the
corrected reading is a keyword argument:

* ``grain="line"`` sums a transaction's ``total`` once per stored line (the
  dashboard's reading, which counts an n-line transaction n times);
  ``grain="transaction"`` counts each ``(transaction_id, user_id, total)`` once.
* ``negate`` lists the transaction types whose line revenue is subtracted:
  refunds only on the dashboard, refunds and chargebacks when corrected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.money import DASHBOARD_NEGATED, line_revenue, signed

LINE, TRANSACTION = "line", "transaction"


def _grain(fact: DataFrame, grain: str) -> DataFrame:
    if grain == LINE:
        return fact
    if grain == TRANSACTION:
        return fact.select("transaction_id", "user_id", "total").distinct()
    raise ValueError(f"grain must be {LINE!r} or {TRANSACTION!r}, not {grain!r}")


def total_sales(fact: DataFrame, grain: str = LINE) -> DataFrame:
    """One row ``total_sales``: the sum of ``total``; no row for an empty fact."""
    summed = _grain(fact, grain).agg(F.sum("total").alias("total_sales"))
    return summed.filter(F.col("total_sales").isNotNull())


def spend_by_user(fact: DataFrame, grain: str = LINE) -> DataFrame:
    """``user_id, spend``: the sum of ``total`` per user."""
    return _grain(fact, grain).groupBy("user_id").agg(F.sum("total").alias("spend"))


def lines_by_product(fact: DataFrame) -> DataFrame:
    """``product_name, lines``: stored lines per product name, of every transaction type."""
    return fact.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"))


def purchases_by_country(fact: DataFrame, grain: str = LINE) -> DataFrame:
    """``country, purchases``.

    Line grain counts every stored line, refunds and chargebacks included;
    transaction grain counts distinct purchase transactions per country.
    """
    if grain == LINE:
        return fact.groupBy("country").agg(F.count(F.lit(1)).alias("purchases"))
    if grain == TRANSACTION:
        purchases = fact.filter(F.col("transaction_type") == "purchase").select("country", "transaction_id").distinct()
        return purchases.groupBy("country").agg(F.count(F.lit(1)).alias("purchases"))
    raise ValueError(f"grain must be {LINE!r} or {TRANSACTION!r}, not {grain!r}")


def with_signed_revenue(fact: DataFrame, negate: Iterable[str] = DASHBOARD_NEGATED) -> DataFrame:
    """``fact`` plus ``revenue``: quantity x unit price, negated for the ``negate`` types."""
    revenue = signed(line_revenue(F.col("quantity"), F.col("unit_price")), F.col("transaction_type"), negate)
    return fact.withColumn("revenue", revenue)


def revenue_by_product(fact: DataFrame, negate: Iterable[str] = DASHBOARD_NEGATED) -> DataFrame:
    """``product_name, revenue``: summed signed line revenue; can be negative."""
    return with_signed_revenue(fact, negate).groupBy("product_name").agg(F.sum("revenue").alias("revenue"))


def count_by(events: DataFrame, column: str, name: str = "events") -> DataFrame:
    """``column, name``: rows per distinct value of ``column``."""
    return events.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def events_by_browser(events: DataFrame) -> DataFrame:
    """``browser, events``: events per browser."""
    return count_by(events, "browser", "events")


def events_by_user(events: DataFrame) -> DataFrame:
    """``user_id, events``: events per user."""
    return count_by(events, "user_id", "events")


def events_by_type(events: DataFrame) -> DataFrame:
    """``event_type, count``: the frequency table of event types."""
    return count_by(events, "event_type", "count")


def message_count(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """``topic, messages``: records per listed topic, undecodable and repeated ones included."""
    return records.filter(F.col("topic").isin(*list(topics))).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
