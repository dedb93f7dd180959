"""The scheduled run, backfills and hourly sales, on the small tables and on made-up records."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cartflow.operators import kpis
from cartflow.plans.landing import gold_frames, landing_files
from cartflow.schemas import BUS_RECORD
from cartflow.sources.bus import stream_archive
from cartflow.streaming import aggregates as agg
from cartflow.streaming.sales import read_hourly_sales, read_late, start_hourly_sales


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_late_sales_are_set_aside_across_a_restart(spark, scratch):
    def record(offset, arrived, total, currency="EUR"):
        value = {"timestamp": "2026-03-02T10:30:00Z", "total": total, "currency": currency}  # made up
        return None, json.dumps(value).encode(), "transaction_events", 0, offset, arrived, 0

    day = dt.datetime(2026, 3, 3, 10, 30, tzinfo=dt.timezone.utc)
    steps = [[record(0, day + dt.timedelta(seconds=1), 5), record(1, day, 7.25)], [record(2, day, -2), record(3, day, "9"), record(4, day, 1, None)]]
    for step in steps:
        spark.createDataFrame(step, BUS_RECORD).coalesce(1).write.mode("append").parquet(f"{scratch}/bus")
        start_hourly_sales(stream_archive(spark, f"{scratch}/bus"), f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    found = read_hourly_sales(spark, f"{scratch}/out").select(F.date_format("hour", "dd HH:mm"), "currency", "transactions", F.col("sales").cast("string"))
    assert rows(found) == [("02 10:00", "EUR", 2, "5.25")]
    assert [r["offset"] for r in read_late(spark, f"{scratch}/out").collect()] == [0]


def test_charts_from_running_totals_equal_the_batch_charts(spark, odd):
    lines, events = gold_frames(landing_files(spark, odd))
    expected = kpis.panels(lines, events).filter("panel in ('top_products', 'bottom_products', 'top_event_types')")
    assert rows(agg.charts_from_totals(agg.chart_totals(lines, events))) == rows(expected)
