import json
import math
import time

import pytest

from millwatch.jobs.silence import raise_silence_alarms
from millwatch.operators.notifications import ALERT_TEXTS, format_alerts
from millwatch.operators.wire import ALERT
from millwatch.plans.liveness import live_silence_watchdog
from millwatch.plans.shared_sql import CLASSIFIED_CTE
from millwatch.rules import MOTORS, SENSORS
from millwatch.schemas import wire_name
from millwatch.sinks import webhook
from tests.helpers import (
    at,
    frame,
    message,
    rows,
)

ALERTS_SQL = f"WITH {CLASSIFIED_CTE} SELECT {', '.join(ALERT)} FROM classified WHERE status = 'ALERT'"


def _texts(alert):
    return (
        str(alert.get("DeviceId", "Unknown")),
        str([alert.get(name, "N/A") for name in SENSORS]),
        str([alert.get(name, "N/A") for name in MOTORS]),
        str(alert.get("isFail") is True),
        alert.get("time", "unknown"),
    )


def _to_wire_record(row):
    def encode_value(value):
        return (
            json.dumps(value)
            if isinstance(value, float) and not math.isfinite(value)
            else value
        )

    return {
        wire_name(name): encode_value(v) for name, v in zip(ALERT, row) if v is not None
    }


def _recording_sender(path):
    """Return a fake sender that logs each request to a file and raises for device 13."""

    def send(body):
        with open(path, "a") as log_file:
            print(json.dumps([time.monotonic(), json.loads(body)]), file=log_file)
        if "Device: 13" in body:
            raise ConnectionError("refused")

    return send


def test_format_alerts_preserves_payload_value_formatting(spark):
    value = """{"DeviceId": 1, "DeviceId": "unit 7", "sensor1": 61.50, "sensor2": null,
        "sensor3": "NaN", "motor1": 1.0E7, "motor2": true, "motor3": [1], "isFail": "true",
        "TIME": "now"}"""
    formatted_df = format_alerts(frame(spark, "alert_messages", [message(0, value)]))
    assert rows(formatted_df, *ALERT_TEXTS) == [
        ("unit 7", "[61.50, 'N/A', 'NaN']", "[1.0E7, true, [1]]", "False", "unknown")
    ]


def test_webhook_sender_posts_json_and_omits_url_from_repr(monkeypatch, tmp_path):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (request.get_method(), request.get_header("Content-type"), request.data)
        )
        return (tmp_path / "response").open("w")

    monkeypatch.setattr(webhook, "urlopen", fake_urlopen)
    # Placeholder URL that does not resolve.
    sender = webhook.WebhookSender("https://chat.invalid/hooks/made-up")
    sender('{"text": "hi"}')
    assert requests == [("POST", "application/json", b'{"text": "hi"}')]
    assert "made-up" not in repr(sender)


def test_silence_alarms_fire_every_30_seconds_without_sender(spark, warehouse, caplog):
    messages = [message(second, second=second) for second in (0, 30, 61, 161)]
    alarms_df = raise_silence_alarms(
        warehouse, frame(spark, "sensor_messages", messages), None, "a"
    )
    assert sorted(rows(alarms_df, "alarm_at", "alarm_number", "outcome")) == [
        (at(60), 1, "failed"),
        (at(91), 1, "failed"),
        (at(121), 2, "failed"),
        (at(151), 3, "failed"),
    ]
    assert "no sender is configured" in caplog.text


def _await_checks(watchdog):
    """Wait until a new watchdog micro-batch has started and completed."""
    deadline = time.monotonic() + 60
    target_batch_id = (watchdog.lastProgress or {"batchId": 0})["batchId"] + 2
    while (watchdog.lastProgress or {"batchId": 0})["batchId"] < target_batch_id:
        assert not watchdog.awaitTermination(0.05) and time.monotonic() < deadline


def test_watchdog_fires_on_wall_clock_time_after_topic_is_consumed(spark, capture):
    alarms_df = live_silence_watchdog(spark, capture, silence_seconds=2).orderBy(
        "alarm_at"
    )
    alarm_at, silent_since, outcome = rows(
        alarms_df, "alarm_at", "silent_since", "outcome"
    )[0]
    assert (alarm_at - silent_since).total_seconds() > 2
    assert outcome == "sent"
