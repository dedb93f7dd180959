"""Decoding and cleaning transaction lines agree with a plain-Python reading of the same payloads."""

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartflow.operators import decode, transform

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"

# Made-up payloads with the kinds of dirt the feeds carry: missing keys, nulls, quantities as text.


def maybe(values):
    """A value from ``values``, JSON null, or a key left out."""
    return st.one_of(st.none(), st.just("__missing__"), values)


line = st.fixed_dictionaries({
    "product_id": maybe(st.sampled_from(["PROD_1000", "PROD_1001", ""])),
    "product_name": maybe(st.sampled_from(["Zeta Toys", "zeta toys ", "Ärger Home"])),
    "quantity": maybe(st.one_of(st.integers(1, 5), st.sampled_from(["3", "x"]))),
    "unit_price": maybe(st.sampled_from([9.99, 10, 499.99, 0.5])),
})
payload = st.fixed_dictionaries({
    "transaction_id": maybe(st.sampled_from(["t1", "t2", ""])),
    "user_id": maybe(st.sampled_from(["u1", "u2"])),
    "transaction_type": maybe(st.sampled_from(["purchase", "refund", "REFUND"])),
    "timestamp": maybe(st.just("2026-03-02T08:30:00Z")),
    "payment_method": maybe(st.just("paypal")),
    "currency": maybe(st.sampled_from(["USD", "EUR"])),
    "total": maybe(st.sampled_from([12.5, -3, 0])),
    "billing_address": maybe(st.fixed_dictionaries({"country": maybe(st.sampled_from(["US", "us", ""]))})),
    "products": maybe(st.lists(line, max_size=3)),
})


def strip_missing(value):
    if isinstance(value, dict):
        return {k: strip_missing(v) for k, v in value.items() if v != "__missing__"}
    if isinstance(value, list):
        return [strip_missing(v) for v in value]
    return value


def python_lines(payloads):
    """Clean lines by hand: typed fields, one row per basket element, all twelve fields present."""
    def text(d, k):
        v = d.get(k)
        return v if isinstance(v, str) else None

    def money(v):
        return Decimal(str(v)).quantize(Decimal("0.01")) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    out = []
    for p in payloads:
        address = p.get("billing_address") if isinstance(p.get("billing_address"), dict) else {}
        header = (text(p, "transaction_id"), text(p, "user_id"), text(p, "transaction_type"))
        rest = (text(address, "country"), text(p, "payment_method"), text(p, "currency"), money(p.get("total")), text(p, "timestamp"))
        for item in p.get("products") or []:
            q = item.get("quantity")
            quantity = q if isinstance(q, int) and not isinstance(q, bool) else None
            fields = (*header, text(item, "product_id"), text(item, "product_name"), quantity, money(item.get("unit_price")), *rest)
            if all(f is not None for f in fields):
                tid, uid, ttype, _pid, name, qty, price, country, method, currency, total, ts = fields
                out.append((tid, uid, name, country, currency, method, qty, price, total, ttype, ts))
    return sorted(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(payload, min_size=1, max_size=12))
def test_clean_lines_match_python(spark, payloads):
    payloads = [strip_missing(p) for p in payloads]
    rows = [(None, json.dumps(p).encode(), "transaction_events", 0, i, dt.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in transform.transaction_facts(decode.decode_transactions(records)).collect())
    assert got == python_lines(payloads)


event = st.fixed_dictionaries({
    "user_id": maybe(st.sampled_from(["u1", "", " u2"])),
    "event_type": maybe(st.sampled_from(["add_to_cart", "SEARCH"])),
    "browser": maybe(st.sampled_from(["Chrome", " chrome"])),
    "device": maybe(st.sampled_from(["mobile"])),
    "session_id": maybe(st.sampled_from(["s1"])),
    "quantity": maybe(st.sampled_from(["3", " 4 ", "+2", "2.5", "x", ""])),
})


def python_quantity(text):
    try:
        return int(text) if isinstance(text, str) else None
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(event, min_size=1, max_size=12))
def test_user_events_match_python(spark, payloads):
    payloads = [strip_missing(p) for p in payloads]
    rows = [(None, json.dumps(p).encode(), "user_events", 0, i, dt.datetime(2026, 3, 2), 0) for i, p in enumerate(payloads)]
    decoded = decode.decode_user_events(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.offset, r.user_id, r.quantity, r.cart_quantity) for r in decoded.collect())
    assert got == sorted((i, p.get("user_id"), p.get("quantity"), python_quantity(p.get("quantity"))) for i, p in enumerate(payloads))
    facts = transform.user_event_facts(decoded).count()
    keys = ("user_id", "event_type", "browser", "device", "session_id")
    assert facts == sum(all(p.get(k) is not None for k in keys) for p in payloads)


basket_line = st.tuples(st.integers(1, 5), st.integers(999, 49999).map(lambda cents: Decimal(cents) / 100))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=st.lists(st.tuples(st.sampled_from(["purchase", "refund", "chargeback", "Refund"]),
                                  st.lists(basket_line, max_size=5)), min_size=1, max_size=10),
       rate=st.sampled_from(["0.05", "0.075", "0.08", "0.1"]))
def test_pricing_matches_decimal_arithmetic(spark, baskets, rate):
    from decimal import ROUND_HALF_UP

    from cartflow.plans.messages import priced

    schema = ("id int, transaction_type string, "
              "products array<struct<product_id:string,product_name:string,category:string,quantity:bigint,unit_price:decimal(18,2)>>")
    rows = [(i, t, [("p", "n", "c", q, price) for q, price in lines]) for i, (t, lines) in enumerate(baskets)]
    got = {r.id: (r.subtotal, r.tax, r.total, r.signed_total) for r in priced(spark.createDataFrame(rows, schema), rate).collect()}
    for i, (t, lines) in enumerate(baskets):
        subtotal = sum((q * price for q, price in lines), Decimal("0.00"))
        tax = (subtotal * Decimal(rate)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        total = subtotal + tax
        signed = -total if t in ("refund", "chargeback") else total
        assert got[i] == (subtotal, tax, total, signed)
