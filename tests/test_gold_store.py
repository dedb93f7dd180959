"""KPI cards over gold stores of any layout."""

import pytest

from cartflow.plans.dashboard import gold_store_cards
from cartflow.sources.gold import read_gold_store, write_batches

LINE = ("transaction_id string, user_id string, product_name string, country string, currency string, payment_method string, "
        "quantity long, unit_price {0}, total {0}, transaction_type string, timestamp string")


def line(user, product, country, total):
    return ("t", user, product, country, "EUR", "card", 1, total, total, "purchase", "2026-04-05T10:00:00")


@pytest.fixture()
def store(spark, scratch):
    """Three lines in nested folders with double money, one in a partition of this library."""
    deep = spark.createDataFrame([line("u1", "Pen", "FR", 1000.1), line("u2", "Ink", "DE", 200.2)], LINE.format("double"))
    deep.write.parquet(f"{scratch}/fact_transactions/2026/ingest-1/2026-04-05_10-00_batch_transformed")
    flat = spark.createDataFrame([line("u2", "Ink", "DE", 34.2)], LINE.format("double"))
    flat.write.parquet(f"{scratch}/fact_transactions/2026-04-06_10-00_batch_transformed")
    own = deep.limit(1).selectExpr("* except (unit_price, total)", "cast(0.5 as decimal(18,2)) unit_price",
                                   "cast(0.5 as decimal(18,2)) total", "'ingest-1/2026-04-07_10-00_batch' batch_id")
    write_batches(own, scratch, "fact_transactions")
    return scratch


def test_files_at_any_depth_and_of_both_kinds_count(spark, store):
    lines, events = read_gold_store(spark, store)
    assert sorted((r.batch_id, str(r.total)) for r in lines.collect()) == [
        ("2026-04-06_10-00_batch", "34.20"),
        ("2026/ingest-1/2026-04-05_10-00_batch", "1000.10"),
        ("2026/ingest-1/2026-04-05_10-00_batch", "200.20"),
        ("ingest-1/2026-04-07_10-00_batch", "0.50"),
    ]
    assert events.isEmpty()


def test_cards_of_a_store_without_events(spark, store):
    cards = gold_store_cards(spark, store).orderBy("position").collect()
    assert [tuple(r) for r in cards] == [
        (1, "Total Sales", "$1,235.00", None),
        (2, "Top Spender", "u1", "Total Spent $1000.60"),
        (3, "Most Bought Product", "Ink", "2 bought"),
        (4, "Top Buying Country", "DE", "2 purchases"),
    ]


def test_no_store_has_no_cards(spark, scratch):
    assert gold_store_cards(spark, f"{scratch}/none").isEmpty()
