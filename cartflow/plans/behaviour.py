"""Jobs on shoppers' behaviour, from raw bus records and from the stored gold facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import behaviour, decode
from cartflow.plans.dashboard import gold_lines
from cartflow.plans.messages import bus_records


def user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's visits, rebuilt from the times of their events (a session id is new for every event)."""
    return behaviour.sessions(decode.decode_user_events(bus_records(spark, tables)))


def abandoned_carts(spark: SparkSession, tables: str) -> DataFrame:
    """Products that users put in the cart and then neither removed nor bought."""
    records = bus_records(spark, tables)
    return behaviour.abandoned(decode.decode_user_events(records), decode.decode_transactions(records))


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Which products are bought in the same transaction, how often, and how much more often than by chance."""
    return behaviour.bought_together(gold_lines(spark, tables))
