"""Streaming jobs equal their batch counterparts and survive restarts without loss or repeats."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.operators import metrics
from cartflow.plans.landing import gold_frames
from cartflow.schemas import BUS_RECORD, LANDING_FILE
from cartflow.sources import gold
from cartflow.sources.bus import stream_archive
from cartflow.sources.landing import read_landing
from cartflow.streaming import aggregates as agg
from cartflow.streaming.gold import start_gold
from cartflow.streaming.ingest import ingest_available
from tests import golden


def arrivals(spark):
    """Two deliveries of landing files; the second repeats an envelope of the first."""
    first = golden.landing_files(spark, [("landing/s/2026-04-05_10-00_batch.json", golden.content(golden.ENVELOPES[:8]))])
    second = golden.landing_files(spark, [
        ("landing/s/2026-04-05_10-03_batch.json", golden.content(golden.ENVELOPES[6:])),
        ("landing/s/2026-04-05_10-06_batch.json", golden.content()[:-40]),
    ])
    return first, second


def run_in_steps(spark, scratch, start):
    stage, out, checkpoint = (os.path.join(scratch, d) for d in ("stage", "out", "checkpoint"))
    for step in arrivals(spark):
        step.write.mode("append").parquet(stage)
        stream = spark.readStream.schema(LANDING_FILE).option("maxFilesPerTrigger", "1").parquet(stage)
        start(stream, out, checkpoint).awaitTermination()
    return out


def batch_facts(spark):
    first, second = arrivals(spark)
    return gold_frames(first.unionByName(second))


def test_stream_to_gold_equals_batch_across_a_restart(spark, scratch):
    out = run_in_steps(spark, scratch, start_gold)
    streamed = sorted(map(tuple, gold.read_fact_transactions(spark, out).collect()))
    lines, _ = batch_facts(spark)
    assert streamed == sorted(map(tuple, lines.collect()))
    assert len(streamed) == 7


def test_running_counts_equal_batch_counts(spark, scratch):
    def start(stream, out, checkpoint):
        _, events = agg.clean_frames(stream)
        return agg.start_running(agg.running_events_by(events, "user_id", "events"), out, checkpoint, mode="update")

    out = run_in_steps(spark, scratch, start)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("events", T.LongType())])
    got = sorted(map(tuple, agg.read_running(spark, out, schema, ["user_id"]).collect()))
    _, events = batch_facts(spark)
    assert got == sorted(map(tuple, metrics.events_by_user(events).collect()))
    assert dict(got) == {"u1": 4, "u2": 2}


def test_running_kpis_equal_batch_kpis(spark, scratch):
    from cartflow.operators.kpis import kpi_summary

    def start(stream, out, checkpoint):
        lines, events = agg.clean_frames(stream)
        return agg.start_running(agg.kpi_totals(lines, events), out, checkpoint, mode="update")

    out = run_in_steps(spark, scratch, start)
    schema = T.StructType([T.StructField("kind", T.StringType()), T.StructField("key", T.StringType()),
                           T.StructField("amount", T.DecimalType(28, 2)), T.StructField("n", T.LongType())])
    streamed = agg.kpis_from_totals(agg.read_running(spark, out, schema, ["kind", "key"]))
    lines, events = batch_facts(spark)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, kpi_summary(lines, events).collect()))


def test_ingest_resumes_after_restart_exactly_once(spark, scratch):
    stage, landing, checkpoint = (os.path.join(scratch, d) for d in ("bus", "landing", "checkpoint"))
    rows = [
        (None, json.dumps({"n": i}).encode() if i != 3 else b"{broken", "user_events" if i % 3 else "transaction_events",
         i % 2, i, dt.datetime(2026, 3, 2, 0, i), 0)
        for i in range(12)
    ] + [(None, b"{}", "inventory_updates", 0, 99, dt.datetime(2026, 3, 2), 0)]
    records = spark.createDataFrame(rows, BUS_RECORD)
    cut = F.col("timestamp") < F.lit(dt.datetime(2026, 3, 2, 0, 6))
    landed_counts = []
    for part in (cut, ~cut):
        records.filter(part).write.mode("append").parquet(stage)
        landed_counts.append(ingest_available(stream_archive(spark, stage, " transaction_events , user_events"), landing, checkpoint))
    assert landed_counts == [6, 6]
    got = read_landing(spark, landing).collect()
    assert sorted((r.partition, r.offset) for r in got) == sorted((i % 2, i) for i in range(12))
    assert {r.data for r in got if r.offset == 3} == {"{broken"}
    assert all(r.batch_id.endswith("_batch") and len(r.batch_id) == len("2026-04-05_10-00_batch") for r in got)


def test_ingest_for_a_time_window_then_resume(spark, scratch):
    from cartflow.streaming.ingest import ingest_for

    stage, landing, checkpoint = (os.path.join(scratch, d) for d in ("bus", "landing", "checkpoint"))
    rows = [(None, b'{"n": %d}' % i, "user_events", 0, i, dt.datetime(2026, 3, 2, 0, i), 0) for i in range(5)]
    spark.createDataFrame(rows, BUS_RECORD).write.parquet(stage)
    first = ingest_for(stream_archive(spark, stage, "user_events"), landing, checkpoint, seconds=8, processing_time="1 second")
    again = ingest_available(stream_archive(spark, stage, "user_events"), landing, checkpoint)
    assert (first, again) == (5, 0)
    assert sorted(r.offset for r in read_landing(spark, landing).collect()) == list(range(5))


def forget_last_commit(checkpoint):
    """Drop the newest commit marker of a checkpoint this test wrote, so its last micro-batch runs again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_a_replayed_micro_batch_changes_no_gold_row(spark, scratch):
    stage, out, checkpoint = (os.path.join(scratch, d) for d in ("stage", "out", "checkpoint"))
    first, _ = arrivals(spark)
    first.write.parquet(stage)

    def run():
        stream = spark.readStream.schema(LANDING_FILE).parquet(stage)
        start_gold(stream, out, checkpoint).awaitTermination()

    run()
    before = sorted(map(tuple, gold.read_fact_transactions(spark, out).collect()))
    forget_last_commit(checkpoint)
    run()
    assert sorted(map(tuple, gold.read_fact_transactions(spark, out).collect())) == before
    assert len(before) == 6


def test_a_replayed_trigger_changes_no_running_total(spark, scratch):
    stage, out, checkpoint = (os.path.join(scratch, d) for d in ("stage", "out", "checkpoint"))
    first, _ = arrivals(spark)
    first.write.parquet(stage)
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("spend", T.DecimalType(28, 2))])

    def run():
        stream = spark.readStream.schema(LANDING_FILE).parquet(stage)
        lines, _ = agg.clean_frames(stream)
        agg.start_running(agg.running_spend_by_user(lines), out, checkpoint, mode="update").awaitTermination()
        return sorted(map(tuple, agg.read_running(spark, out, schema, ["user_id"]).collect()))

    before = run()
    forget_last_commit(checkpoint)
    assert run() == before
    assert dict(before)["u1"] == 88


def test_ingested_records_flow_to_gold(spark, scratch):
    from cartflow.plans.landing import transform_records
    from cartflow.sources.landing import stream_landing

    bus, landing, ck, out, out2 = (os.path.join(scratch, d) for d in ("bus", "landing", "ck", "gold", "gold2"))
    golden.bus_records(spark).write.parquet(bus)
    ingest_available(stream_archive(spark, bus, "transaction_events,user_events"), landing, os.path.join(ck, "ingest"))
    transform_records(read_landing(spark, landing), out)
    lines = gold.read_fact_transactions(spark, out).drop("batch_id")
    batch_lines, _ = batch_facts(spark)
    assert lines.count() == 6 and gold.read_fact_user_events(spark, out).count() == 5
    start_gold(stream_landing(spark, landing), out2, os.path.join(ck, "gold"), landing=landing).awaitTermination()
    assert sorted(map(tuple, gold.read_fact_transactions(spark, out2).drop("batch_id").collect())) == sorted(
        map(tuple, lines.collect()))
    assert gold.read_dimension(spark, out2, "users").count() == 2
    assert batch_lines.count() == 7


def test_snapshots_fold_old_epochs_without_changing_results(spark, scratch):
    stage, out, checkpoint = (os.path.join(scratch, d) for d in ("stage", "out", "checkpoint"))
    schema = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("events", T.LongType())])

    def start(stream, out, checkpoint):
        _, events = agg.clean_frames(stream)
        return agg.start_running(agg.running_events_by(events, "user_id", "events"), out, checkpoint, mode="update")

    first, second = arrivals(spark)
    first.write.parquet(stage)
    start(spark.readStream.schema(LANDING_FILE).parquet(stage), out, checkpoint).awaitTermination()
    assert agg.snapshot_running(spark, out, schema, ["user_id"]) is not None
    second.write.mode("append").parquet(stage)
    start(spark.readStream.schema(LANDING_FILE).parquet(stage), out, checkpoint).awaitTermination()
    got = agg.read_running(spark, out, schema, ["user_id"])
    assert dict(map(tuple, got.collect())) == {"u1": 4, "u2": 2}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(epoch" in plan and "(epoch#" in plan
