"""The golden batch: eight gold tables and both readings of the dashboard KPIs."""

from decimal import Decimal

import pytest

from cartflow.operators import decode, kpis, metrics, rankings, transform
from cartflow.plans.landing import gold_frames
from tests import golden


@pytest.fixture(scope="module")
def facts(spark):
    lines, events = gold_frames(golden.landing_files(spark))
    return lines.cache(), events.cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_sizes(facts):
    lines, events = facts
    assert lines.count() == 6
    assert events.count() == 5


def test_total_sales_both_grains(facts):
    lines, _ = facts
    assert rows(metrics.total_sales(lines)) == [(Decimal("132.00"),)]
    assert rows(metrics.total_sales(lines, grain="transaction")) == [(Decimal("88.00"),)]


def test_top_spender_both_grains(facts):
    lines, _ = facts
    assert rows(rankings.top(metrics.spend_by_user(lines), "spend", "user_id")) == [("u1", Decimal("88.00"))]
    by_txn = metrics.spend_by_user(lines, grain="transaction")
    assert rows(rankings.top(by_txn, "spend", "user_id")) == [("u2", Decimal("55.00"))]


def test_most_bought_product_both_orders(facts):
    lines, _ = facts
    counts = metrics.lines_by_product(lines)
    assert rows(rankings.first_by_key(counts, "product_name")) == [("Alpha Books", 1)]
    assert rows(rankings.top(counts, "lines", "product_name")) == [("Zeta Toys", 3)]


def test_top_country_both_grains(facts):
    lines, _ = facts
    assert rows(rankings.top(metrics.purchases_by_country(lines), "purchases", "country")) == [("US", 4)]
    by_txn = metrics.purchases_by_country(lines, grain="transaction")
    assert rows(rankings.top(by_txn, "purchases", "country")) == [("US", 2)]


def test_revenue_rankings_both_sign_rules(facts):
    lines, _ = facts
    default = metrics.revenue_by_product(lines)
    assert rows(rankings.ranked(default, "revenue", "product_name")) == [
        (1, "Zeta Toys", Decimal("70.00")),
        (2, "Mid Home", Decimal("40.00")),
        (3, "Alpha Books", Decimal("20.00")),
    ]
    assert [r[1] for r in rows(rankings.ranked(default, "revenue", "product_name", descending=False))] == [
        "Alpha Books",
        "Mid Home",
        "Zeta Toys",
    ]
    corrected = metrics.revenue_by_product(lines, negate=("refund", "chargeback"))
    assert rows(rankings.ranked(corrected, "revenue", "product_name")) == [
        (1, "Zeta Toys", Decimal("70.00")),
        (2, "Alpha Books", Decimal("20.00")),
        (3, "Mid Home", Decimal("-20.00")),
    ]


def test_engagement_rankings(facts):
    _, events = facts
    assert rows(rankings.top(metrics.events_by_browser(events), "events", "browser")) == [("Chrome", 3)]
    assert rows(rankings.top(metrics.events_by_user(events), "events", "user_id")) == [("u1", 3)]
    assert rows(rankings.ranked(metrics.events_by_type(events), "count", "event_type")) == [
        (1, "add_to_cart", 3),
        (2, "login", 1),
        (3, "search", 1),
    ]


def test_kpi_summary(facts):
    lines, events = facts
    got = {r.kpi: (r.subject, r.amount, r["count"]) for r in kpis.kpi_summary(lines, events).collect()}
    assert got == {
        "total_sales": (None, Decimal("132.00"), None),
        "top_spender": ("u1", Decimal("88.00"), None),
        "most_bought_product": ("Alpha Books", None, 1),
        "top_country": ("US", None, 4),
        "most_used_browser": ("Chrome", None, 3),
        "most_active_user": ("u1", None, 3),
        "top_event_type": ("add_to_cart", None, 3),
    }


def test_kpi_rows_absent_for_an_empty_fact(facts, spark):
    lines, events = facts
    got = kpis.kpi_summary(lines.limit(0), events).collect()
    assert sorted(r.kpi for r in got) == ["most_active_user", "most_used_browser", "top_event_type"]


def test_bus_records_give_the_same_lines(spark, facts):
    lines, _ = facts
    from_bus = transform.transaction_facts(decode.decode_transactions(golden.bus_records(spark)))
    assert sorted(rows(from_bus)) == sorted(rows(lines.drop("batch_id")))


def test_kpi_cards_format_like_the_dashboard(facts):
    lines, events = facts
    cards = {r.kpi: (r.label, r.value, r.caption) for r in kpis.kpi_cards(kpis.kpi_summary(lines, events)).collect()}
    assert cards["total_sales"] == ("Total Sales", "$132.00", None)
    assert cards["top_spender"] == ("Top Spender", "u1", "Total Spent $88.00")
    assert cards["most_bought_product"] == ("Most Bought Product", "Alpha Books", "1 bought")
    assert cards["top_country"] == ("Top Buying Country", "US", "4 purchases")
    assert cards["most_used_browser"] == ("Most Used Browser", "Chrome", "3 times used")


def test_empty_strings_are_values_not_missing(spark):
    # Made-up envelopes: empty strings in required fields, and a null one.
    envelopes = [
        {"Topic": "transaction_events", "Data": {"transaction_id": "t", "user_id": "", "transaction_type": "purchase",
                                                  "timestamp": "", "payment_method": "", "currency": "", "total": 1,
                                                  "billing_address": {"country": ""},
                                                  "products": [{"product_id": "", "product_name": "", "quantity": 1, "unit_price": 1}]}},
        {"Topic": "user_events", "Data": {"user_id": "", "event_type": "", "browser": "", "device": "", "session_id": ""}},
        {"Topic": "user_events", "Data": {"user_id": "", "event_type": "", "browser": "", "device": "", "session_id": None}},
    ]
    lines, events = gold_frames(golden.landing_files(spark, [(golden.PATH, golden.content(envelopes))]))
    assert [(r.user_id, r.product_name, r.country) for r in lines.collect()] == [("", "", "")]
    assert events.count() == 1
