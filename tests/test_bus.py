"""Bus subscription options (no broker is needed to build them)."""

from cartflow.sources.bus import kafka_options, topic_list


def test_topic_list_is_trimmed_and_case_sensitive():
    assert topic_list(" transaction_events , user_events,, User_Events ") == ["transaction_events", "user_events", "User_Events"]


def test_kafka_options():
    opts = kafka_options("broker:9092", "transaction_events, user_events", "earliest", 1000, 64)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "transaction_events,user_events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
    }
