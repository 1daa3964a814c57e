"""Fields found in JSON messages of any shape."""

import datetime as dt

from plinth.functions.json_fields import message_fields
from plinth.plans.topic_jobs import sensor_payload_fields
from plinth.sources.tables import TOPIC_SCHEMA


def test_fields_of_one_message():
    # Made-up payloads, some broken on purpose.
    assert message_fields(b'{"a": [{"x": 1}], "b": {"c": 12345678901234567890, "d": 1e3, "": null}}') == {
        ("a", "array"), ("b", "object"), ("b.c", "integer"), ("b.d", "decimal"), ("b.", "null")}
    for broken in (None, b"", b"[1]", b'{"a": 1} x', b'{"a": NaN}', b'{"a": 1', b"\xff"):
        assert message_fields(broken) == set()


def test_fields_of_a_topic(spark, scratch):
    def message(text, minute):
        return None, text, "t", 0, minute, dt.datetime(2026, 3, 1, 0, minute), 0
    rows = [message(b'{"a": true}', 5), message(b'{"a": "x"}', 1), message(b'{"a": false}', 2), message(None, 0)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{scratch}/sensor_messages.parquet")
    found = {(r.path, r.json_type): (r.messages, r.first_seen.minute, r.last_seen.minute)
             for r in sensor_payload_fields(spark, scratch).collect()}
    assert found == {("a", "boolean"): (2, 2, 5), ("a", "string"): (1, 1, 1)}


def test_fields_of_all_messages(spark, sf001, odd):
    for folder in (sf001, odd):
        found = {(r.path, r.json_type): r.messages for r in sensor_payload_fields(spark, folder).collect()}
        assert found[("data", "object")] >= found[("data.location.latitude", "decimal")] > 0
