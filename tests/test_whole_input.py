"""Valid input is never lost, and invalid input never passes, whatever its size, layout or history."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cartflow.functions.money import basket_subtotal
from cartflow.functions.json_codec import iso_time
from cartflow.operators import decode, envelopes
from cartflow.plans import dashboard, ingest, landing
from cartflow.schemas import LANDING_FILE, TRANSACTION
from cartflow.sources import gold
from cartflow.sources.landing import read_landing, write_landing

EVENT = {"Topic": "user_events", "Data": {"user_id": "u1", "event_type": "click", "browser": "Edge",
                                          "device": "mobile", "session_id": "s1"}}


def files(spark, **contents):
    rows = [(f"landing/run/{name}_batch.json", None, len(text), text) for name, text in contents.items()]
    return spark.createDataFrame(rows, LANDING_FILE)


@pytest.mark.parametrize("text, state", [
    ('[{"Topic": "a"}]', "ok"), ('[{"Topic": "a", "Topic": "b"}]', "ok"), (" [] ", "empty"), ('[{"Topic": "a"}] xyz', "malformed"),
    ("[1][2]", "malformed"), ("[1],[2]", "malformed"), ('{"Topic": "a"}', "malformed"), ('[{"Topic": ', "malformed"), ("", "malformed"),
    ('[{"Topic": "a"}],"end":1} y', "malformed"), ("[1],1] x", "malformed"), ("[1]] x", "malformed")])  # these close the wrapper
def test_state_of_a_landing_file(spark, text, state):
    assert envelopes.parse_files(files(spark, one=text)).select("state").first()[0] == state


def test_a_file_beyond_one_variant_is_read_whole(spark):
    filler = "x" * 1_000_000
    text = F.concat(F.lit('[{"Topic":"first"}'), F.repeat(F.lit(f',{{"Topic":"{filler}"}}'), 140), F.lit(',{"Topic":"last"}]'))
    items = spark.range(1).select(envelopes.elements(text).alias("items"))
    assert items.select(F.size("items")).first()[0] == 142


def test_an_archive_may_be_a_folder_of_files(spark, smallest, scratch):
    records = spark.read.parquet(f"{smallest}/topic_messages.parquet")
    records.repartition(3).write.parquet(f"{scratch}/topic_messages.parquet")
    landed = ingest.ingest_topics_to_landing(spark, scratch)
    assert landed.count() == records.filter(F.col("topic").isin("transaction_events", "user_events")).count() > 0


def test_a_rerun_without_rows_replaces_the_batch(spark, scratch):
    both = {"one": json.dumps([EVENT]), "two": json.dumps([EVENT])}
    landing.transform_landing(files(spark, **both), scratch)
    assert gold.read_fact_user_events(spark, scratch).count() == 2
    landing.transform_landing(files(spark, one="[]"), scratch)
    left = gold.read_fact_user_events(spark, scratch).select("batch_id").collect()
    assert [r[0] for r in left] == ["run/two_batch"]
    assert {r["batch_id"] for r in gold.read_dimensions(spark, scratch).collect()} == {"run/two_batch"}


def test_stored_tables_hold_only_real_rows(spark, scratch):
    landing.transform_landing(files(spark, one=json.dumps([EVENT]), two="[]"), scratch)
    landing.transform_landing(files(spark, one="[]", two="[]"), scratch)
    landing.transform_landing(files(spark, three=json.dumps([EVENT])), scratch)
    # Read as any other reader would, without this library.
    assert [r["user_id"] for r in spark.read.parquet(f"{scratch}/fact_user_events").collect()] == ["u1"]
    assert sorted(r["value"] for r in spark.read.parquet(f"{scratch}/dimensions").collect()) == ["Edge", "u1"]


def test_landing_a_batch_again_replaces_it(spark, scratch):
    rows = spark.createDataFrame([("user_events", 0, 1, "{}", "a"), ("user_events", 0, 2, "{}", "b")],
                                 "topic string, partition int, offset long, data string, batch_id string")
    write_landing(rows, scratch)
    write_landing(rows.filter("batch_id = 'a'"), scratch)
    assert read_landing(spark, scratch).count() == 2


# Made-up record values, partly broken on purpose.
@pytest.mark.parametrize("value, good", [
    (b'{"user_id": "a"}', True), (b'{"user_id": "a"} trailing', False), (b'{"user_id": "a"}{"user_id": "b"}', False),
    (b'{"user_id": "\xff"}', False), (b"[1]", False), (b"ping", False), (b"{}", True),
    (b'{"user_id": "a"},"x":1', False), (b'{"user_id": "a"},"end":1} g', False), (b'{"user_id": "a"}] g', False)])
def test_only_one_whole_object_decodes(spark, value, good):
    records = spark.createDataFrame([("transaction_events", 0, 1, bytearray(value), None)],
                                    "topic string, partition int, offset long, value binary, timestamp timestamp")
    assert decode.decode_transactions(records).count() == int(good)
    assert decode.quarantine(records).count() == int(not good)


def test_values_of_another_type_are_null_on_both_paths(spark):
    # Made-up payload with wrongly typed values.
    data = {"user_id": 7, "transaction_id": "t", "total": "12.50", "tax": 1.5, "status": True, "currency": ["EUR"],
            "products": [{"product_id": 5, "quantity": 3.0, "unit_price": 2}, {"product_id": "p", "quantity": "3", "unit_price": "2"}],
            "billing_address": {"country": 3, "city": "x"}, "shipping_address": "none"}
    record = spark.createDataFrame([("transaction_events", 0, 1, bytearray(json.dumps(data).encode()), None)],
                                   "topic string, partition int, offset long, value binary, timestamp timestamp")
    envelope = files(spark, one=json.dumps([{"Topic": "transaction_events", "Data": data}]))
    for found in (decode.decode_transactions(record), envelopes.landing_transactions(envelopes.explode_envelopes(envelope))):
        row = found.first().asDict(recursive=True)
        lines = [(p["product_id"], p["quantity"], p["unit_price"]) for p in row["products"]]
        assert lines == [(None, 3, 2), ("p", None, None)]
        assert [row[c] for c in ("user_id", "transaction_id", "total", "status", "currency", "shipping_address")] == [
            None, "t", None, None, None, None]
        assert row["tax"] == 1.5 and (row["billing_address"]["country"], row["billing_address"]["city"]) == (None, "x")


def test_times_without_a_date_and_amounts_beyond_range_are_null(spark):
    basket = F.from_json(F.lit('[{"quantity": 9000000000000000000, "unit_price": 499.99}]'),
                         TRANSACTION["products"].dataType)
    row = spark.range(1).select(iso_time(F.lit("T12:30")).alias("t"), basket_subtotal(basket).alias("m")).first()
    assert row["t"] is None and row["m"] is None


def test_each_source_has_a_row_when_a_table_is_empty(spark, smallest, scratch):
    shutil.copy(f"{smallest}/gold_transaction_lines.parquet", scratch)
    spark.read.parquet(f"{smallest}/gold_user_events.parquet").limit(0).write.parquet(
        os.path.join(scratch, "gold_user_events.parquet"))
    found = {r["source"]: r["users"] for r in dashboard.approx_distinct_users(spark, scratch).collect()}
    assert found["user_events"] == 0 and found["transactions"] == found["all"] > 0
