"""The distinct-user estimate stays within 5% of the exact count."""

from cartflow.plans import dashboard


def test_approx_distinct_users_within_five_percent(spark, odd):
    got = {r.source: r.users for r in dashboard.approx_distinct_users(spark, odd).collect()}
    lines = dashboard.gold_lines(spark, odd).select("user_id")
    events = dashboard.gold_events(spark, odd).select("user_id")
    exact = {
        "transactions": lines.distinct().count(),
        "user_events": events.distinct().count(),
        "all": lines.unionByName(events).distinct().count(),
    }
    for source, n in exact.items():
        assert abs(got[source] - n) <= 0.05 * n, (source, got[source], n)
