"""Jobs without an SQL statement, checked against brute force or round trips over the odd tables."""

import json
from collections import Counter

from pyspark.sql import functions as F

from cartflow.plans import dashboard, ingest, landing, messages, publish
from cartflow.schemas import FACT_USER_EVENT_COLUMNS, TRANSACTION
from cartflow.sources.tables import read_table


def python_envelopes(files):
    """Every element of every valid landing file, decoded with Python's json module."""
    out = []
    for row in files:
        try:
            items = json.loads(row.content)
        except ValueError:
            continue
        if not isinstance(items, list):
            continue
        batch = row.path.removeprefix("landing/").removesuffix(".json")
        for position, item in enumerate(items):
            topic = item.get("Topic") if isinstance(item, dict) else None
            data = item.get("Data") if isinstance(item, dict) else None
            out.append((batch, position, topic if isinstance(topic, str) else None, data))
    return out


def position(row):
    return row[0], row[1]


def test_landing_envelopes_match_python_json(spark, odd):
    expected = python_envelopes(read_table(spark, odd, "landing_files").collect())
    got = [
        (r.batch_id, r.position, r.topic, None if r.data is None else json.loads(r.data))
        for r in landing.read_landing_envelopes(spark, odd).collect()
    ]
    assert sorted(got, key=position) == sorted(expected, key=position)


def test_ingest_lands_every_listed_record_once(spark, odd):
    records = read_table(spark, odd, "topic_messages").filter(F.col("topic").isin("transaction_events", "user_events"))
    expected = Counter((r.topic, None if r.value is None else bytes(r.value).decode()) for r in records.collect())
    landed = ingest.ingest_topics_to_landing(spark, odd).collect()
    assert Counter((r.topic, r.data) for r in landed) == expected
    assert len({(r.topic, r.partition, r.offset) for r in landed}) == len(landed)
    assert len({r.batch_id for r in landed}) == 1


def test_published_events_decode_to_the_stored_rows(spark, odd):
    stored = dashboard.gold_events(spark, odd).select(*FACT_USER_EVENT_COLUMNS)
    records = publish.publish_events_to_topic(spark, odd)
    schema = ", ".join(f"{c} string" for c in FACT_USER_EVENT_COLUMNS)
    back = records.select(F.from_json(F.col("value").cast("string"), schema).alias("p")).select("p.*")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, stored.collect()))
    keys = Counter(None if r.key is None else bytes(r.key).decode() for r in records.collect())
    users = Counter(r.user_id or None for r in stored.collect())
    assert keys == users


def test_republished_transactions_decode_to_the_same_rows(spark, odd):
    fields = [f.name for f in TRANSACTION.fields]
    decoded = messages.decode_transaction_messages(spark, odd).select(*fields)
    records = messages.republish_transactions(spark, odd)
    again = records.select(F.from_json(F.col("value").cast("string"), TRANSACTION).alias("p")).select("p.*")
    assert Counter(map(repr, again.collect())) == Counter(map(repr, decoded.collect()))
    assert {r.topic for r in records.collect()} == {"transaction_events_clean"}


def test_streamed_ingest_lands_every_listed_record_once(spark, odd):
    records = read_table(spark, odd, "topic_messages").filter(F.col("topic").isin("transaction_events", "user_events"))
    expected = Counter((r.topic, r.partition, r.offset) for r in records.collect())
    landed = ingest.stream_topics_to_landing(spark, odd).collect()
    assert Counter((r.topic, r.partition, r.offset) for r in landed) == expected


def test_encoded_times_are_iso_utc(spark):
    from cartflow.functions.json_codec import json_value

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([("u1",)], "user_id string").withColumn(
            "at", F.lit("2026-03-02T08:30:00.5Z").cast("timestamp"))
        value = bytes(df.select(json_value("user_id", "at")).first()[0]).decode()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert json.loads(value) == {"user_id": "u1", "at": "2026-03-02T08:30:00.500000Z"}


def test_rerunning_the_dimension_upsert_adds_no_rows(spark, odd, scratch):
    first = sorted(map(tuple, landing.upsert_global_dimensions(spark, odd, out=scratch).collect()))
    again = sorted(map(tuple, landing.upsert_global_dimensions(spark, odd, out=scratch).collect()))
    assert first == again
    assert len({(d, v) for d, v, _ in first}) == len(first)


def test_latest_batch_transform_writes_nothing_for_an_unusable_newest_file(spark, scratch):
    import os

    from tests import golden

    files = golden.landing_files(spark, [
        ("landing/a/2026-04-05_10-00_batch.json", golden.content()),
        ("landing/a/2026-04-05_10-03_batch.json", "[{"),
    ])
    tables = os.path.join(scratch, "tables")
    files.write.parquet(os.path.join(tables, "landing_files.parquet"))
    out = os.path.join(scratch, "gold")
    assert landing.transform_latest_batch(spark, tables, out=out).count() == 0
    assert not os.path.exists(out)
