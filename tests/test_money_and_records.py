"""Basket pricing, amount checks and the JSON record round trip."""

from decimal import Decimal

from pyspark.sql import functions as F

from cartflow.functions import money
from cartflow.operators import decode
from cartflow.plans.messages import encode_transactions, priced
from cartflow.plans.publish import encode_records
from cartflow.schemas import TRANSACTION
from tests import golden

BASKETS = "id int, transaction_type string, products array<struct<product_id:string,product_name:string,category:string,quantity:bigint,unit_price:decimal(18,2)>>"


def test_basket_pricing_rules(spark):
    rows = [
        (1, "purchase", [("p", "n", "c", 2, Decimal("10.00")), ("q", "m", "c", 1, Decimal("0.25"))]),
        (2, "refund", []),
        (3, "chargeback", None),
        (4, "purchase", [("p", "n", "c", None, Decimal("10.00"))]),
        (5, "refund", [("p", "n", "c", 1, Decimal("31.25"))]),
    ]
    got = {r.id: r for r in priced(spark.createDataFrame(rows, BASKETS), "0.08").collect()}
    assert (got[1].subtotal, got[1].tax, got[1].total, got[1].signed_total) == (
        Decimal("20.25"), Decimal("1.62"), Decimal("21.87"), Decimal("21.87"))
    assert (got[2].subtotal, got[2].signed_total) == (Decimal("0.00"), Decimal("0.00"))
    assert got[3].subtotal is None and got[3].signed_total is None
    assert got[4].subtotal is None
    # 31.25 x 0.08 = 2.5 exactly: halves round away from zero.
    assert (got[5].tax, got[5].signed_total) == (Decimal("2.50"), Decimal("-33.75"))


def test_signed_revenue_negates_only_listed_types(spark):
    df = spark.createDataFrame([("refund", 3), ("chargeback", 3), ("REFUND", 3)], "t string, x int")
    got = df.select(money.signed(F.col("x"), F.col("t")).alias("v")).collect()
    assert [r.v for r in got] == [-3, 3, 3]


def test_republished_transactions_decode_to_the_same_rows(spark):
    decoded = decode.decode_transactions(golden.bus_records(spark))
    records = encode_transactions(decoded)
    again = records.select(F.from_json(F.col("value").cast("string"), TRANSACTION).alias("p")).select("p.*")
    fields = [f.name for f in TRANSACTION.fields]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, decoded.select(*fields).collect()))
    keys = {r.key for r in records.collect()}
    assert keys == {b"u1", b"u2", b"u3"}


def test_published_events_round_trip_and_empty_keys(spark):
    rows = [("u1", "login", "Chrome", "desktop", "s1"), ("", "click", " chrome", "mobile", "s2"), ("ü", "search", "Edge", "tablet", "s3")]
    events = spark.createDataFrame(rows, "user_id string, event_type string, browser string, device string, session_id string")
    records = encode_records(events, "user_events", "user_id", events.columns).collect()
    assert [r.key for r in records] == [b"u1", None, "ü".encode()]
    schema = ", ".join(f"{c} string" for c in events.columns)
    back = spark.createDataFrame([(bytes(r.value),) for r in records], "v binary").select(
        F.from_json(F.col("v").cast("string"), schema).alias("p")).select("p.*")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
