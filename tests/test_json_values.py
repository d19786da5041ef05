"""Test handling of malformed JSON and numeric strings. The inputs are corrupted on purpose."""

import pytest

from millwatch.operators.documents import snapshot_rows, summary_rows
from millwatch.operators.gate import ingest_gate
from millwatch.operators.notifications import format_alerts
from millwatch.operators.polling import poll_outcomes
from tests.helpers import at, frame, message, payload, rows

JSON_SUFFIXES = [",1]", ",null]", ",null] x", ",[]]", ",{}]", "]", "],[1", ",1,2]"]


def _get_validation_results(spark, payloads):
    messages_df = frame(
        spark, "sensor_messages", [message(*pair) for pair in enumerate(payloads)]
    )
    results = rows(ingest_gate(messages_df), "topic_offset", "verdict")
    return [verdict for _, verdict in sorted(results)]


def test_validation_rejects_payload_with_trailing_tokens(spark):
    payloads = [payload(extra='[1, "]"]') + suffix for suffix in ["", *JSON_SUFFIXES]]
    assert _get_validation_results(spark, payloads) == ["accepted"] + [
        "malformed_json"
    ] * len(JSON_SUFFIXES)


def test_poller_does_not_publish_body_with_trailing_tokens(spark):
    base_attempt = {"cycle_id": 1, "attempt": 1, "requested_at": at(0), "elapsed_ms": 5}
    attempts = [
        base_attempt
        | {"request_id": n, "device_id": n, "http_status": 200, "body": body}
        for n, body in enumerate('{"DeviceId":1}' + suffix for suffix in JSON_SUFFIXES)
    ]
    outcomes_df = poll_outcomes(frame(spark, "poll_attempts", attempts))
    assert set(rows(outcomes_df, "outcome", "msg_value")) == {("no_answer", None)}


def test_relay_skips_alert_with_trailing_tokens(spark):
    alerts = [message(0, '{"DeviceId":1}' + suffix) for suffix in JSON_SUFFIXES]
    assert set(
        rows(format_alerts(frame(spark, "alert_messages", alerts)), "message")
    ) == {(None,)}


@pytest.mark.parametrize(
    ("load", "kind", "content"),
    [
        (snapshot_rows, "snapshot", '[{"DeviceId":1,"sensor1":2}]'),
        (summary_rows, "summary", '{"1":{"total_count":2}}'),
    ],
)
def test_document_with_trailing_tokens_yields_no_rows(spark, load, kind, content):
    files = [
        {
            "file_id": file_id,
            "kind": kind,
            "written_at": at(0),
            "content": content + suffix,
        }
        for file_id, suffix in enumerate(["", *JSON_SUFFIXES])
    ]
    assert rows(load(frame(spark, "exporter_files", files)), "file_id") == [(0,)]


def test_validation_accepts_only_standard_numeric_formats(spark):
    cases = {
        payload(motor1=r'"\u000112"'): "bad_motor",
        payload(motor1=r'"12\t"'): "bad_motor",
        payload(motor1='" +12 "'): "accepted",
        payload(sensor1='"inf"'): "bad_sensor",
        payload(sensor1='"nan"'): "bad_sensor",
        payload(sensor1=r'"1.5\u0000"'): "bad_sensor",
        payload(sensor1='" -Infinity"', sensor2='".5e3"', sensor3='"NaN"'): "accepted",
    }
    assert _get_validation_results(spark, cases) == list(cases.values())


def test_format_alerts_preserves_nested_json_verbatim(spark):
    nested = ["[1.50, 2]", '{"b":1, "a":1e2}', '[ {"x": ["]\\"é\\u00e9", null]}\t]']
    value = payload(
        sensor1=nested[0], sensor2=nested[1], sensor3=nested[2], DeviceId="[ ]"
    )
    formatted_df = format_alerts(frame(spark, "alert_messages", [message(0, value)]))
    assert rows(formatted_df, "device_text", "sensors_text", "motors_text") == [
        ("[ ]", f"[{', '.join(nested)}]", "[1000, 900, 800]")
    ]
