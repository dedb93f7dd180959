"""Physical plans: native expressions only, pruned scans, and top-k without a full sort."""

import pytest

from cartflow.plans import dashboard, landing, messages


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [dashboard.top_products_by_revenue, dashboard.dashboard_kpi_summary, messages.top_products_from_messages,
     messages.transaction_lines_from_messages, landing.read_landing_envelopes, dashboard.approx_distinct_users],
)
def test_no_python_in_the_plan(spark, smallest, job):
    text = plan(job(spark, smallest))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


@pytest.mark.parametrize("job", [dashboard.top_products_by_revenue, dashboard.top_spender, dashboard.top_event_types,
                                 messages.top_products_from_messages])
def test_top_k_is_take_ordered(spark, smallest, job):
    text = plan(job(spark, smallest))
    assert "TakeOrderedAndProject" in text


def test_scans_read_only_needed_columns(spark, smallest):
    text = plan(dashboard.top_spender(spark, smallest))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<user_id:string,total:double>"
    text = plan(messages.ingest_message_count(spark, smallest))
    assert "ReadSchema: struct<topic:string>" in text
    assert "PushedFilters: [In(topic" in text


@pytest.mark.parametrize("job", [messages.transaction_lines_from_messages, messages.decode_user_event_messages])
def test_payload_is_parsed_once(spark, smallest, job):
    text = plan(job(spark, smallest))
    # The typed parse names the payload's fields; the schema-less re-check of flagged rows does not.
    typed = [line for line in text.split("\n") if "from_json" in line and "user_id" in line]
    assert sum(line.count("from_json(") - line.count("from_json(StructField(_corrupt_record") for line in typed) == 1
