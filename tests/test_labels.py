"""Batch labels and label times are UTC whatever the session's time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartflow.functions.labels import batch_label, gold_batch_id, label_day, label_minute, landing_batch_id


@pytest.fixture()
def session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_labels_are_utc_in_any_session_zone(session_zone):
    spark = session_zone
    df = spark.createDataFrame([("2026-03-02T08:30:59Z",)], "t string").select(F.col("t").cast("timestamp").alias("ts"))
    assert df.select(batch_label(F.col("ts"))).first()[0] == "2026-03-02_08-30_batch"
    name = spark.createDataFrame([("landing/ingest-000/2026-03-02_08-30_batch.json",)], "p string")
    minute = name.select(F.unix_timestamp(label_minute(F.col("p")))).first()[0]
    assert minute == int(dt.datetime(2026, 3, 2, 8, 30, tzinfo=dt.timezone.utc).timestamp())


def test_batch_ids_and_days(spark):
    row = spark.createDataFrame(
        [("landing/ingest-000/2026-03-02_08-30_batch.json", "gold/ingest-000/2026-03-02_00-21_batch_transformed")],
        "p string, d string",
    ).select(landing_batch_id(F.col("p")), gold_batch_id(F.col("d")), label_day(F.col("d")).cast("string")).first()
    assert tuple(row) == ("ingest-000/2026-03-02_08-30_batch", "ingest-000/2026-03-02_00-21_batch", "2026-03-02")
