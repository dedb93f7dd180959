"""Visits, abandoned carts, repeated deliveries and products bought together, on small made-up rows worked out by hand."""

import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from cartflow.operators import behaviour, decode

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def records(spark, *payloads):
    """Bus records of ``(topic, payload)`` in the order given, one second apart."""
    rows = [(None, json.dumps(data).encode(), topic, i % 2, i, dt.datetime(2026, 3, 2, 0, 0, i)) for i, (topic, data) in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMA)


def event(user, time, kind="page_view", **more):
    return "user_events", {"user_id": user, "timestamp": f"2026-03-02T{time}Z", "event_type": kind, **more}


def purchase(user, time, *products, kind="purchase"):
    lines = [{"product_id": p} for p in products]
    return "transaction_events", {"user_id": user, "timestamp": f"2026-03-02T{time}Z", "transaction_type": kind, "products": lines}


def test_a_pause_of_thirty_minutes_stays_in_the_session(spark):
    rows = [event("u", "10:30:00", page="/a"), event("u", "10:00:00", "add_to_cart", page="/b"), event("u", "10:30:00", page="/a"),
            event("u", "11:00:00.000001"), event("u", "11:30:00", page="/c"), event("", "09:00:00"), event(None, "09:00:00"),
            ("user_events", {"user_id": "u", "timestamp": "10:15:00"})]
    expected = [("", "09:00:00", "09:00:00", 1, 0, 0), ("u", "10:00:00", "10:30:00", 3, 1, 2), ("u", "11:00:00", "11:30:00", 2, 0, 1)]
    for order in (rows, rows[::-1]):
        found = behaviour.sessions(decode.decode_user_events(records(spark, *order))).select(
            "user_id", F.date_format("session_start", "HH:mm:ss"), F.date_format("session_end", "HH:mm:ss"), "events", "cart_adds", "pages")
        assert sorted(map(tuple, found.collect())) == expected


def test_a_long_row_of_close_events_is_one_session(spark):
    times = [f"{h:02}:{m:02}:59" for h, m in itertools.product(range(8), (0, 29, 58))]
    found = behaviour.sessions(decode.decode_user_events(records(spark, *[event("u", t) for t in times]))).collect()
    assert [r["events"] for r in found] == [24]


@pytest.mark.parametrize("later, left", [
    ([], True), ([event("u", "10:00:00", "remove_from_cart", product_id="P")], False),
    ([event("u", "09:59:59", "remove_from_cart", product_id="P")], True), ([purchase("u", "10:00:01", "Q", "P")], False),
    ([purchase("u", "10:00:00", "P")], False), ([purchase("u", "10:00:01", "P", kind="refund")], True),
    ([purchase("v", "10:00:01", "P")], True), ([purchase("u", "09:00:00", "P")], True)])
def test_a_cart_is_abandoned_unless_something_settles_it(spark, later, left):
    adds = [event("u", "08:00:00", "add_to_cart", product_id="P", quantity="9"), event("u", "10:00:00", "add_to_cart", product_id="P", quantity="2"),
            event("u", "10:00:00", "add_to_cart", product_id="P", quantity="4"), event("u", "10:00:00", "add_to_cart", product_id="P", quantity="x")]
    all_records = records(spark, *later, *adds, *adds)
    found = behaviour.abandoned(decode.decode_user_events(all_records), decode.decode_transactions(all_records)).collect()
    assert [(r["user_id"], r["product_id"], r["quantity"]) for r in found] == [("u", "P", 4)] * left


def test_repeated_deliveries_become_one_message(spark):
    a, b = event("u", "10:00:00"), event("u", "10:00:01")
    log = records(spark, a, b, a, b, a, ("inventory_updates", {}), ("transaction_events", a[1])).union(spark.createDataFrame(
        [(b"k", json.dumps(a[1]).encode(), "user_events", 0, 9, dt.datetime(2026, 3, 1)), (None, b"ping", "user_events", 0, 10, None)], SCHEMA))
    found = decode.first_deliveries(log)
    assert sorted((r["topic"], r["partition"], r["offset"], r["deliveries"]) for r in found.collect()) == [
        ("transaction_events", 0, 6, 1), ("user_events", 0, 0, 3), ("user_events", 0, 9, 1), ("user_events", 1, 1, 2)]
    kept = log.join(found.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_semi")
    assert decode.first_deliveries(kept).filter("deliveries > 1").isEmpty()


def test_lift_of_products_bought_together(spark):
    baskets = {"1": "ab", "2": "ab", "3": "bc", "4": "a", "5": "c"}
    rows = [(t, p, "purchase") for t, names in baskets.items() for p in names] * 2 + [("6", "a", "refund"), ("6", "c", "refund")]
    found = behaviour.bought_together(spark.createDataFrame(rows, "transaction_id string, product_name string, transaction_type string"))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 2, pytest.approx(2 * 5 / 9)), ("b", "c", 1, pytest.approx(5 / 6))]
