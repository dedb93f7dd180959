"""What shoppers do: visits, carts left behind, and products bought together.

One user, product or basket may hold a large part of all rows.  Each operator first
sums them under keys that bound what is left of such a user, so that only small
partial results meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADD, REMOVE, PURCHASE = "add_to_cart", "remove_from_cart", "purchase"
PAUSE_SECONDS = 30 * 60


def sessions(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Visits of each user: runs of events at most ``pause_seconds`` apart.

    ``events`` has ``user_id``, ``event_time``, ``event_type`` and ``page``; rows without
    a user or time are ignored.  Events in one slot of that length are never further apart,
    so a slot belongs to one visit as a whole.  Users are therefore summed by slot
    first, and only their slots, whose number time bounds, are put in order.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(pause_seconds * 1_000_000))
    pages = (events.filter("user_id is not null and event_time is not null")
             .groupBy("user_id", slot.alias("slot"), "page")
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("events"),
                  F.count_if(F.col("event_type") == ADD).alias("cart_adds")))
    slots = pages.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > pause_seconds * 1_000_000), F.col("first"))
    visit = slots.select("user_id", "slot", begins.alias("begins")).select(
        "user_id", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("session_start"))
    return pages.join(visit, ["user_id", "slot"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.sum("cart_adds").alias("cart_adds"),
        F.count_distinct("page").alias("pages"))


def abandoned(events: DataFrame, txns: DataFrame) -> DataFrame:
    """Products whose latest addition to a user's cart is later than every removal and purchase by that user.

    ``events`` and ``txns`` are decoded user events and transactions.  Both become steps
    of one kind, so that a single aggregation per user and product finds the latest of
    each; neither repeated deliveries nor the order of arrival matter.
    """
    cart = events.filter(F.col("event_type").isin(ADD, REMOVE)).select(
        "user_id", "product_id", "event_time", (F.col("event_type") == ADD).alias("adds"), F.col("cart_quantity").alias("quantity"))
    bought = txns.filter(F.col("transaction_type") == PURCHASE).select(
        "user_id", F.explode("products.product_id").alias("product_id"), "event_time", F.lit(False).alias("adds"),
        F.lit(None).cast("bigint").alias("quantity"))
    steps = cart.unionByName(bought).dropna(subset=["user_id", "product_id", "event_time"])
    latest = steps.groupBy("user_id", "product_id").agg(
        F.max(F.when(F.col("adds"), F.struct("event_time", "quantity"))).alias("added"),
        F.max(F.when(~F.col("adds"), F.col("event_time"))).alias("settled"))
    return (latest.filter(F.col("added").isNotNull() & (F.col("settled").isNull() | (F.col("added.event_time") > F.col("settled"))))
            .select("user_id", "product_id", F.col("added.event_time").alias("added_at"), F.col("added.quantity").alias("quantity")))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of product names that share a purchase: in how many baskets, and how much more often than by chance.

    A basket is the set of names under one ``transaction_id``.  Pairs are made by a join,
    which adaptive execution splits where a basket is very large, and summed before they
    are shuffled, so a popular product moves as partial counts.
    """
    baskets = lines.filter(F.col("transaction_type") == PURCHASE).select("transaction_id", "product_name").distinct()
    a, b = baskets.withColumnRenamed("product_name", "product_a"), baskets.withColumnRenamed("product_name", "product_b")
    pairs = (a.join(b, "transaction_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets")))
    names = baskets.groupBy("product_name").agg(F.count("*").alias("n"))
    everything = baskets.agg(F.count_distinct("transaction_id").cast("double").alias("all_baskets")).scalar()
    counted = pairs.join(names.toDF("product_a", "n_a"), "product_a").join(names.toDF("product_b", "n_b"), "product_b")
    lift = F.col("baskets") * everything / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("product_a", "product_b", "baskets", lift.alias("lift"))
