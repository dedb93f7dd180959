"""Repairing replayed batches (against a brute-force count) and compacting without changing rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartflow.functions.labels import label_day
from cartflow.operators.maintenance import dedupe_replayed, replicate, with_day
from cartflow.plans.maintenance import compact, current_version


def brute_force(rows):
    by_batch = {}
    for row in rows:
        by_batch.setdefault(row[0], Counter())[row] += 1
    out = []
    for counts in by_batch.values():
        replayed = all(n % 2 == 0 for n in counts.values())
        for row, n in counts.items():
            out += [row + (replayed,)] * (n // 2 if replayed else n)
    return sorted(out)


def test_dedupe_matches_brute_force(spark):
    rows = (
        [("b1", "t1", 1)] * 2 + [("b1", "t2", 2)] * 4          # replayed: every row even
        + [("b2", "t3", 1)] * 2 + [("b2", "t4", 1)]            # not replayed
        + [("b3", "t5", 7)] * 3                                  # not replayed, odd copies
        + [("b4", "", 0)] * 6                                    # replayed, empty strings
    )
    df = spark.createDataFrame(rows, "batch_dir string, transaction_id string, quantity int")
    got = sorted(tuple(r) for r in dedupe_replayed(df).collect())
    assert got == brute_force(rows)
    again = dedupe_replayed(dedupe_replayed(df).filter(~F.col("replayed")).drop("replayed"))
    assert again.filter("replayed").count() == 0


def test_replicate_splits_large_counts_into_chunks(spark):
    df = spark.createDataFrame([("a", 10_000), ("b", 1), ("c", 0)], "k string, n long")
    got = replicate(df, "n", chunk=1000).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in got) == [("a", 10_000), ("b", 1)]


def test_compaction_keeps_every_row(spark, scratch):
    rows = [
        ("gold/i/2026-03-02_00-21_batch_transformed", "t1"),
        ("gold/i/2026-03-02_00-21_batch_transformed", "t1"),
        ("gold/i/2026-03-02_09-00_batch_transformed", "t2"),
        ("gold/j/2026-03-03_00-00_batch_transformed", "t3"),
    ]
    df = spark.createDataFrame(rows, "batch_dir string, transaction_id string")
    first = compact(with_day(df, label_day(F.col("batch_dir"))), scratch)
    version = compact(with_day(df, label_day(F.col("batch_dir"))), scratch)
    assert current_version(spark, scratch) == version != first
    back = spark.read.parquet(version).select("batch_dir", "transaction_id", F.col("day").cast("string")).collect()
    assert sorted((r.batch_dir, r.transaction_id) for r in back) == sorted(rows)
    assert {r.day for r in back} == {"2026-03-02", "2026-03-03"}


def test_copies_of_one_hot_row_spread_over_tasks(spark):
    hot = spark.createDataFrame([("hot", 20_000)] + [(f"k{i}", 1) for i in range(50)], "k string, n long")
    copies = replicate(hot, "n", chunk=1000).withColumn("task", F.spark_partition_id())
    per_task = copies.filter(F.col("k") == "hot").groupBy("task").count().collect()
    assert sum(r["count"] for r in per_task) == 20_000
    assert len(per_task) > 1


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=st.lists(
    st.tuples(st.sampled_from(["b1", "b2", "b3"]),
              st.lists(st.tuples(st.sampled_from(["t1", "t2", "t3"]), st.integers(1, 3)), min_size=1, max_size=4),
              st.booleans()),
    min_size=1, max_size=4))
def test_dedupe_matches_brute_force_on_random_batches(spark, batches):
    rows = []
    for batch, lines, twice in batches:
        copy = [(batch, t, q) for t, q in lines]
        rows += copy * (2 if twice else 1)
    df = spark.createDataFrame(rows, "batch_dir string, transaction_id string, quantity int")
    assert sorted(tuple(r) for r in dedupe_replayed(df).collect()) == brute_force(rows)
