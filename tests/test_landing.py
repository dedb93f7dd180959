"""Landing files: malformed versus empty, odd elements, reading real files, and rerunning a batch."""

import json
import os

from cartflow.operators import envelopes
from cartflow.plans.landing import gold_frames, transform_landing
from cartflow.sources import gold, landing
from tests import golden

ODD_ELEMENTS = [
    {"Topic": "user_events", "Data": {"user_id": "u1", "event_type": "login", "browser": "Chrome", "device": "desktop", "session_id": "s"}},
    {"Topic": "user_events", "Data": "not an object"},
    42,
    {"Topic": 7, "Data": {"user_id": "u2"}},
    {"Data": {"user_id": "u3"}},
    {"Topic": "user_events", "Data": None},
    {"Topic": "inventory_updates", "Data": {"sku": 1}},
]


def files(spark):
    return golden.landing_files(
        spark,
        [
            ("landing/a/2026-04-05_10-00_batch.json", json.dumps(ODD_ELEMENTS)),
            ("landing/a/2026-04-05_10-03_batch.json", "[]"),
            ("landing/a/2026-04-05_10-06_batch.json", json.dumps(ODD_ELEMENTS)[:-30]),
        ],
    )


def test_file_states_and_counts(spark):
    index = {r.batch_id: r for r in envelopes.index_files(files(spark)).collect()}
    ok, empty, bad = (index[f"a/2026-04-05_10-0{m}_batch"] for m in (0, 3, 6))
    assert (ok.state, ok.envelopes, ok.user_event_envelopes, ok.transaction_envelopes) == ("ok", 7, 3, 0)
    assert (empty.state, empty.envelopes) == ("empty", 0)
    assert (bad.state, bad.envelopes, bad.user_event_envelopes) == ("malformed", None, None)
    assert str(ok.batch_minute) == "2026-04-05 10:00:00"


def test_one_odd_element_never_drops_the_others(spark):
    env = envelopes.explode_envelopes(files(spark)).orderBy("position").collect()
    assert [r.position for r in env] == list(range(7))
    assert env[1].data == '"not an object"' and json.loads(env[1].data) == "not an object"
    assert env[3].topic is None and env[4].topic is None and env[5].data is None
    lines, events = gold_frames(files(spark))
    assert [r.user_id for r in events.collect()] == ["u1"]
    assert lines.count() == 0


def test_reads_array_files_from_a_folder(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "ingest-000"))
    with open(os.path.join(root, "ingest-000", "2026-04-05_10-00_batch.json"), "w") as fh:
        fh.write(golden.content())
    found = landing.read_array_files(spark, root).collect()
    assert [r.path for r in found] == ["landing/ingest-000/2026-04-05_10-00_batch.json"]
    lines, events = gold_frames(landing.read_array_files(spark, root))
    assert lines.count() == 6 and events.count() == 5
    assert {r.batch_id for r in lines.collect()} == {"ingest-000/2026-04-05_10-00_batch"}


def test_rerunning_a_batch_adds_no_rows_and_keeps_other_batches(spark, scratch):
    first = golden.landing_files(spark, [("landing/x/2026-04-05_10-00_batch.json", golden.content())])
    second = golden.landing_files(spark, [("landing/x/2026-04-05_10-03_batch.json", golden.content(golden.ENVELOPES[7:]))])
    report = transform_landing(first, scratch)
    transform_landing(second, scratch)
    transform_landing(first, scratch)
    assert report.metrics["files"] == 1 and report.metrics["skipped_envelopes"] == 1
    stored = gold.read_fact_transactions(spark, scratch)
    assert stored.count() == 6
    events = gold.read_fact_user_events(spark, scratch).groupBy("batch_id").count().collect()
    assert sorted((r.batch_id, r["count"]) for r in events) == [("x/2026-04-05_10-00_batch", 5), ("x/2026-04-05_10-03_batch", 5)]
    dims = gold.read_dimension(spark, scratch, "users").collect()
    assert sorted((r.batch_id, r.user_id) for r in dims) == [
        ("x/2026-04-05_10-00_batch", "u1"), ("x/2026-04-05_10-00_batch", "u2"),
        ("x/2026-04-05_10-03_batch", "u1"), ("x/2026-04-05_10-03_batch", "u2"),
    ]


def test_a_one_topic_batch_writes_that_topics_tables(spark, scratch):
    only_events = golden.landing_files(spark, [("landing/y/2026-04-05_11-00_batch.json", golden.content(golden.ENVELOPES[7:]))])
    transform_landing(only_events, scratch)
    assert gold.read_fact_user_events(spark, scratch).count() == 5
    assert gold.read_fact_transactions(spark, scratch).count() == 0


def test_written_landing_records_read_back(spark, scratch):
    rows = [("user_events", 0, 1, '{"user_id": "u"}', "2026-04-05_10-00_batch"), ("user_events", 0, 2, "ping", "2026-04-05_10-00_batch")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, data string, batch_id string")
    landing.write_landing(df, scratch)
    back = landing.read_landing(spark, scratch).orderBy("offset").collect()
    assert [(r.offset, r.data, r.batch_id) for r in back] == [(1, '{"user_id": "u"}', "2026-04-05_10-00_batch"), (2, "ping", "2026-04-05_10-00_batch")]


def test_missing_folders_read_as_empty_tables(spark, scratch):
    missing = os.path.join(scratch, "nowhere")
    assert landing.read_array_files(spark, missing).count() == 0
    assert landing.list_array_files(spark, missing).count() == 0
    assert gold.read_fact_transactions(spark, missing).count() == 0


def test_newest_file_in_a_folder_by_modification_time(spark, scratch):
    from cartflow.plans.landing import latest_batch_in_folder

    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "ingest-000"))
    for name, mtime in (("2026-04-05_10-00_batch.json", 3_000), ("2026-04-05_10-03_batch.json", 2_000)):
        path = os.path.join(root, "ingest-000", name)
        with open(path, "w") as fh:
            fh.write("[]")
        os.utime(path, (mtime, mtime))
    got = latest_batch_in_folder(spark, root).collect()
    assert [(r.path, r.batch_id) for r in got] == [
        ("landing/ingest-000/2026-04-05_10-00_batch.json", "ingest-000/2026-04-05_10-00_batch")
    ]


def test_reads_facts_stored_one_directory_per_batch(spark, scratch):
    from cartflow.schemas import STORED_TRANSACTION_LINE

    stored_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_TRANSACTION_LINE.fields if f.name != "batch_dir")
    row = ("t1", "u1", "Zeta Toys", "US", "USD", "paypal", 2, 10.5, 21.0, "purchase", "2026-04-05T10:00:00Z")
    for label in ("ingest-000/2026-04-05_10-00_batch", "ingest-000/2026-04-05_10-03_batch"):
        spark.createDataFrame([row], stored_schema).write.parquet(os.path.join(scratch, "fact_transactions", label + "_transformed"))
    schema = spark.createDataFrame([], stored_schema).schema
    typed = gold.stored_transaction_lines(gold.read_stored_batches(spark, scratch, "fact_transactions", schema))
    got = sorted((r.batch_id, str(r.total)) for r in typed.collect())
    assert got == [("ingest-000/2026-04-05_10-00_batch", "21.00"), ("ingest-000/2026-04-05_10-03_batch", "21.00")]
