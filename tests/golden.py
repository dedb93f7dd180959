"""A hand-written landing batch on which the dashboard's and the corrected readings differ.

The ids, names and amounts are made up for the tests.
"""

import json

ENVELOPES = [
    {"Topic": "transaction_events", "Data": {"transaction_id": "t1", "user_id": "u1", "transaction_type": "purchase", "status": "completed", "timestamp": "2026-04-05T10:00:01.500000Z", "payment_method": "credit_card", "currency": "USD", "total": 44.00, "billing_address": {"country": "US"}, "products": [{"product_id": "PROD_1000", "product_name": "Zeta Toys", "quantity": 2, "unit_price": 10.00}, {"product_id": "PROD_1001", "product_name": "Alpha Books", "quantity": 1, "unit_price": 20.00}]}},
    {"Topic": "transaction_events", "Data": {"transaction_id": "t2", "user_id": "u2", "transaction_type": "purchase", "status": "failed", "timestamp": "2026-04-05T10:00:02Z", "payment_method": "paypal", "currency": "EUR", "total": 66.00, "billing_address": {"country": "DE"}, "products": [{"product_id": "PROD_1002", "product_name": "Zeta Toys", "quantity": 3, "unit_price": 20.00}]}},
    {"Topic": "transaction_events", "Data": {"transaction_id": "t3", "user_id": "u2", "transaction_type": "refund", "status": "completed", "timestamp": "2026-04-05T10:00:03Z", "payment_method": "paypal", "currency": "EUR", "total": -11.00, "billing_address": {"country": "DE"}, "products": [{"product_id": "PROD_1000", "product_name": "Zeta Toys", "quantity": 1, "unit_price": 10.00}]}},
    {"Topic": "transaction_events", "Data": {"transaction_id": "t4", "user_id": "u3", "transaction_type": "chargeback", "status": "completed", "timestamp": "2026-04-05T10:00:04Z", "payment_method": "credit_card", "currency": "USD", "total": -33.00, "billing_address": {"country": "US"}, "products": [{"product_id": "PROD_1003", "product_name": "Mid Home", "quantity": 1, "unit_price": 30.00}]}},
    {"Topic": "transaction_events", "Data": {"transaction_id": "t5", "user_id": "u3", "transaction_type": "purchase", "status": "completed", "timestamp": "2026-04-05T10:00:05Z", "payment_method": "apple_pay", "currency": "GBP", "total": 11.00, "billing_address": {"country": None}, "products": [{"product_id": "PROD_1003", "product_name": "Mid Home", "quantity": 1, "unit_price": 10.00}]}},
    {"Topic": "transaction_events", "Data": {"transaction_id": "t6", "user_id": "u1", "transaction_type": "purchase", "status": "completed", "timestamp": "2026-04-05T10:00:06Z", "payment_method": "paypal", "currency": "CAD", "total": 0.00, "billing_address": {"country": "CA"}, "products": []}},
    {"Topic": "transaction_events", "Data": {"transaction_id": "t7", "user_id": "u3", "transaction_type": "purchase", "status": "completed", "timestamp": "2026-04-05T10:00:07Z", "payment_method": "credit_card", "currency": "USD", "total": 22.00, "billing_address": {"country": "US"}, "products": [{"product_id": "PROD_1003", "product_name": "Mid Home", "quantity": 1, "unit_price": 10.00}, {"product_id": None, "product_name": "Beta Food", "quantity": 1, "unit_price": 10.00}]}},
    {"Topic": "user_events", "Data": {"event_id": "e1", "user_id": "u1", "session_id": "s1", "event_type": "login", "browser": "Chrome", "device": "desktop"}},
    {"Topic": "user_events", "Data": {"event_id": "e2", "user_id": "u1", "session_id": "s2", "event_type": "add_to_cart", "browser": "Chrome", "device": "mobile", "product_id": "PROD_1000", "quantity": "2"}},
    {"Topic": "user_events", "Data": {"event_id": "e3", "user_id": "u2", "session_id": "s3", "event_type": "add_to_cart", "browser": "Firefox", "device": "mobile", "product_id": "PROD_1002", "quantity": "3"}},
    {"Topic": "user_events", "Data": {"event_id": "e3", "user_id": "u2", "session_id": "s3", "event_type": "add_to_cart", "browser": "Firefox", "device": "mobile", "product_id": "PROD_1002", "quantity": "3"}},
    {"Topic": "user_events", "Data": {"event_id": "e4", "user_id": "u1", "session_id": "s4", "event_type": "search", "browser": "Chrome", "device": "tablet", "search_query": "toys"}},
    {"Topic": "user_events", "Data": {"event_id": "e5", "user_id": "u3", "session_id": "s5", "event_type": "click", "browser": None, "device": "desktop"}},
    {"Topic": "other", "Data": {"user_id": "u9"}},
]

PATH = "landing/ingest-000/2026-04-05_10-00_batch.json"


def content(envelopes=ENVELOPES) -> str:
    return json.dumps(envelopes, indent=2)


def landing_files(spark, files=None):
    """A landing_files-shaped DataFrame: ``[(path, content)]`` plus times and sizes."""
    import datetime as dt

    files = files or [(PATH, content())]
    rows = [(p, dt.datetime(2026, 4, 5, 10, i), len(c.encode()), c) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, size_bytes bigint, content string")


def bus_records(spark, envelopes=ENVELOPES):
    """The same payloads as bus records, one partition, consecutive offsets."""
    import datetime as dt

    rows = []
    for i, env in enumerate(envelopes):
        value = json.dumps(env["Data"]).encode()
        key = (env["Data"].get("user_id") or "").encode() or None
        rows.append((key, value, env["Topic"], 0, i, dt.datetime(2026, 4, 5, 10, 0, i), 0))
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
