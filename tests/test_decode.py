"""Decoding bus records: strict JSON, case-sensitive fields, per-field nulls, and quarantine."""

import datetime as dt
from decimal import Decimal

from cartflow.operators import decode

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"

# Payloads made up for the test, including deliberately broken ones.
VALUES = [
    ("transaction_events", '{"transaction_id": "a", "user_id": "u", "transaction_type": "purchase", "total": 12.5, '
     '"products": [{"product_id": "P1", "quantity": "3", "unit_price": 2.5}, {"product_id": "P2", "quantity": 2, "unit_price": 1}]}'),
    ("transaction_events", '{"Transaction_Id": "b", "USER_ID": "u"}'),
    ("transaction_events", "{'transaction_id': 'c'}"),
    ("transaction_events", '{"transaction_id": "d", "products": ['),
    ("transaction_events", '[{"transaction_id": "e"}]'),
    ("transaction_events", "ping"),
    ("transaction_events", "42"),
    ("transaction_events", '{"transaction_id": "f", "products": null, "timestamp": "2026-03-02T08:32:40Z"}'),
    ("transaction_events", '{"transaction_id": "g", "products": [], "timestamp": "2026-03-02T08:32:40.123456Z"}'),
    ("user_events", '{"user_id": "u", "event_type": "add_to_cart", "quantity": "3", "timestamp": "not a time"}'),
    ("user_events", '{"user_id": "u", "event_type": "add_to_cart", "quantity": "x3"}'),
    ("user_events", '{"user_id": "u", '),
    ("inventory_updates", '{"sku": 1}'),
]


def records(spark):
    rows = [(None, v.encode(), t, 0, i, dt.datetime(2026, 3, 2, 0, 0, i), 0) for i, (t, v) in enumerate(VALUES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_transactions_decode_only_objects_with_per_field_nulls(spark):
    got = {r.offset: r for r in decode.decode_transactions(records(spark)).collect()}
    assert sorted(got) == [0, 1, 7, 8]
    first = got[0]
    assert first.transaction_id == "a" and first.total == Decimal("12.50")
    assert first.products[0].quantity is None and first.products[0].unit_price == Decimal("2.50")
    assert first.products[1].quantity == 2 and first.products[1].unit_price == Decimal("1.00")
    assert got[1].transaction_id is None and got[1].user_id is None
    assert got[7].products is None and got[7].event_time == dt.datetime(2026, 3, 2, 8, 32, 40)
    assert got[8].products == [] and got[8].event_time == dt.datetime(2026, 3, 2, 8, 32, 40, 123456)


def test_user_events_cart_quantity_and_times(spark):
    got = {r.offset: r for r in decode.decode_user_events(records(spark)).collect()}
    assert sorted(got) == [9, 10]
    assert got[9].quantity == "3" and got[9].cart_quantity == 3 and got[9].event_time is None
    assert got[10].cart_quantity is None


def test_decoded_and_quarantined_partition_the_event_topics(spark):
    recs = records(spark)
    decoded = {(r.partition, r.offset) for r in decode.decode_transactions(recs).collect()}
    decoded |= {(r.partition, r.offset) for r in decode.decode_user_events(recs).collect()}
    bad = decode.quarantine(recs).collect()
    quarantined = {(r.partition, r.offset) for r in bad}
    assert not decoded & quarantined
    assert decoded | quarantined == {(0, i) for i, (t, _) in enumerate(VALUES) if t != "inventory_updates"}
    assert {r.offset for r in bad} == {2, 3, 4, 5, 6, 11}
    assert {r.raw for r in bad if r.offset == 5} == {"ping"}


def test_leading_json_whitespace_is_allowed(spark):
    rows = [(None, b'\n\t {"user_id": "u", "event_type": "login"}', "user_events", 0, 0, dt.datetime(2026, 3, 2), 0)]
    got = decode.decode_user_events(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.user_id, r.event_type) for r in got] == [("u", "login")]
