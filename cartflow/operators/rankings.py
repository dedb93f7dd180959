"""Top-k rankings with deterministic ties.

Every ranking orders by its measure and breaks ties by key ascending in
binary string order.  ``orderBy(...).limit(k)`` plans as Spark's
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so no full sort or single-task gather happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators import metrics


def _order(measure: str, key: str, descending: bool):
    return [F.col(measure).desc() if descending else F.col(measure).asc(), F.col(key).asc()]


def top(df: DataFrame, measure: str, key: str, n: int = 1, descending: bool = True) -> DataFrame:
    """The ``n`` best rows by ``measure`` (ties: smallest ``key`` first)."""
    return df.orderBy(*_order(measure, key, descending)).limit(n)


def ranked(df: DataFrame, measure: str, key: str, n: int = 10, descending: bool = True) -> DataFrame:
    """``rank, key, measure`` for the ``n`` best rows, rank 1..n (all rows when fewer)."""
    best = top(df, measure, key, n, descending)
    # The window sees at most n rows, after the limit.
    rank = F.row_number().over(Window.orderBy(*_order(measure, key, descending))).cast("int")
    return best.select(rank.alias("rank"), key, measure)


def first_by_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the smallest ``key``, whatever its measure."""
    return df.orderBy(F.col(key).asc()).limit(1)


# --- the dashboard's rankings over any fact DataFrame ---------------------------

def top_spender(fact: DataFrame, grain: str = "line") -> DataFrame:
    """``user_id, spend`` of the user with the largest spend (see :func:`metrics.spend_by_user`)."""
    return top(metrics.spend_by_user(fact, grain), "spend", "user_id")


def most_bought_product(fact: DataFrame, order: str = "name") -> DataFrame:
    """``product_name, lines``: the dashboard's first product by name, or with ``order="count"`` the most lines."""
    counts = metrics.lines_by_product(fact)
    if order == "name":
        return first_by_key(counts, "product_name")
    if order == "count":
        return top(counts, "lines", "product_name")
    raise ValueError(f"order must be 'name' or 'count', not {order!r}")


def top_country(fact: DataFrame, grain: str = "line") -> DataFrame:
    """``country, purchases`` of the country with the most lines (or distinct purchases)."""
    return top(metrics.purchases_by_country(fact, grain), "purchases", "country")


def top_products(fact: DataFrame, n: int = 10, negate=("refund",)) -> DataFrame:
    """``rank, product_name, revenue`` of the ``n`` highest signed revenues."""
    return ranked(metrics.revenue_by_product(fact, negate), "revenue", "product_name", n)


def bottom_products(fact: DataFrame, n: int = 10, negate=("refund",)) -> DataFrame:
    """``rank, product_name, revenue`` of the ``n`` lowest signed revenues (possibly negative)."""
    return ranked(metrics.revenue_by_product(fact, negate), "revenue", "product_name", n, descending=False)


def most_used_browser(events: DataFrame) -> DataFrame:
    """``browser, events`` of the most frequent browser."""
    return top(metrics.events_by_browser(events), "events", "browser")


def most_active_user(events: DataFrame) -> DataFrame:
    """``user_id, events`` of the user with the most events."""
    return top(metrics.events_by_user(events), "events", "user_id")


def top_event_type(events: DataFrame) -> DataFrame:
    """``event_type, count`` of the most frequent event type."""
    return top(metrics.events_by_type(events), "count", "event_type")


def top_event_types(events: DataFrame, n: int = 10) -> DataFrame:
    """``rank, event_type, count`` of up to ``n`` most frequent event types."""
    return ranked(metrics.events_by_type(events), "count", "event_type", n)
