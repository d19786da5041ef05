import json
from collections import Counter
from datetime import timedelta
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest

from millwatch.jobs import polling
from millwatch.jobs.polling import poll_once, start_polling
from millwatch.operators.polling import poll_outcomes
from millwatch.plans.polling import device_poll_publish, reading_topic_replay
from millwatch.plans.replays import create_reading_topic
from millwatch.plans.stages import encode_readings
from millwatch.schemas import PAYLOAD_COLUMNS
from millwatch.sources import devices
from millwatch.streaming.runner import await_streams
from tests.helpers import (
    assert_same_rows,
    at,
    read_capture_records,
    frame,
    parse_json_object,
    records,
    rows,
)


def _expected_published_messages(attempts):
    first_responses = {}
    for row in sorted(attempts, key=lambda row: (row["attempt"], row["request_id"])):
        body = parse_json_object(row["body"])
        if row["attempt"] <= 3 and row["http_status"] == 200 and body is not None:
            first_responses.setdefault((row["cycle_id"], row["device_id"]), (row, body))
    for poll_key, (row, body) in first_responses.items():
        if "DeviceId" in body:
            collected_at = (
                row["requested_at"] + timedelta(milliseconds=row["elapsed_ms"])
            ).isoformat()
            fields = sorted((body | {"collected_at": collected_at}).items())
            yield (
                *poll_key,
                row["attempt"],
                str(body["DeviceId"]),
                collected_at,
                fields,
            )


def test_publishes_first_valid_response_per_poll(spark, any_capture):
    published = [
        (*row[:-1], sorted(json.loads(row[-1]).items()))
        for row in rows(device_poll_publish(spark, any_capture))
    ]
    expected = _expected_published_messages(
        read_capture_records(any_capture, "poll_attempts")
    )
    assert sorted(published) == sorted(expected)


def test_poll_outcomes_preserves_key_formatting_and_deduplicates_fields(spark):
    key_by_body = {
        '{"DeviceId": 7.50}': "7.50",
        '{"DeviceId": 1e3, "note": "5 \\" 6"}': "1e3",
        '{"DeviceId": 1, "DeviceId": 2}': "2",
        '{"DeviceId": null, "collected_at": "then"}': "None",
    }
    defaults = {
        "request_id": 0,
        "device_id": 7,
        "attempt": 1,
        "http_status": 200,
        "elapsed_ms": 0,
    }
    attempts = [
        defaults | {"cycle_id": cycle, "requested_at": at(0), "body": body}
        for cycle, body in enumerate(key_by_body)
    ]
    outcomes = records(
        poll_outcomes(frame(spark, "poll_attempts", attempts)).orderBy("cycle_id")
    )
    assert [outcome["msg_key"] for outcome in outcomes] == list(key_by_body.values())
    for value in (outcome["msg_value"] for outcome in outcomes):
        assert value.count("DeviceId") == value.count("collected_at") == 1
        assert json.loads(value)["collected_at"] == "2025-01-01T00:00:00"


def _scripted_client(spark, warehouse, responses):
    """Build a client that returns each device's stubbed responses in order."""

    def fetch(url):
        return responses[int(url)].pop(0)

    devices_df = frame(
        spark, "devices", [{"device_id": key, "url": str(key)} for key in responses]
    )
    return devices.HttpDeviceClient(
        devices_df, warehouse.poll_attempts, fetch, retry_seconds=0
    )


def test_poll_once_makes_at_most_three_attempts_per_device(spark, warehouse, caplog):
    responses = {
        1: [(200, '{"DeviceId": 1}')],
        2: [(None, None), (200, "<html>"), (200, '{"DeviceId": 2}')],
        3: [
            (503, "{}"),
            (200, '{"DeviceId": NaN}'),
            (None, None),
            (200, '{"DeviceId": 3}'),
        ],
        4: [(200, '{"deviceId": 4}')],
    }
    topic = create_reading_topic(warehouse)
    poll_once(_scripted_client(spark, warehouse, responses), topic, warehouse)

    attempt_counts = Counter(
        device for (device,) in rows(warehouse.poll_attempts.read(), "device_id")
    )
    assert attempt_counts == {1: 1, 2: 3, 3: 3, 4: 1}
    assert sorted(rows(topic.read(), "msg_key")) == [("1",), ("2",)]
    outcomes = dict(rows(warehouse.poll_outcomes.read(), "device_id", "outcome"))
    assert outcomes == {
        1: "published",
        2: "published",
        3: "no_answer",
        4: "no_device_id",
    }
    assert "2 polls" in caplog.text


def test_periodic_polling_runs_multiple_cycles_and_can_restart(spark, warehouse):
    topic = create_reading_topic(warehouse)
    client = _scripted_client(spark, warehouse, {1: [(200, '{"DeviceId": 1}')]})

    def poll_twice():
        query = start_polling(client, topic, warehouse, every_seconds=0.1)
        await_streams(query, until=lambda: len(query.recentProgress) >= 2)

    poll_twice()
    poll_twice()
    offsets = rows(topic.read(), "topic_offset")
    assert len(set(offsets)) == len(offsets) >= 4


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (TimeoutError(), (None, None)),
        (HTTPError("", 503, "busy", {}, BytesIO()), (503, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, answer):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(devices, "urlopen", failing_urlopen)
    assert devices.http_get("http://device.invalid/") == answer


def test_http_get_rejects_file_urls():
    assert devices.http_get(f"file://{__file__}") == (None, None)


def test_topic_replay_round_trips_readings(spark, any_capture):
    replayed_df = reading_topic_replay(spark, any_capture)
    expected = [
        (
            None if row["device_id"] is None else str(row["device_id"]),
            10,
            *map(row.get, PAYLOAD_COLUMNS),
        )
        for row in read_capture_records(any_capture, "readings")
    ]
    assert_same_rows(rows(replayed_df.drop("msg_value")), expected)
    encoded = rows(encode_readings(spark, any_capture))
    assert Counter(encoded) == Counter(rows(replayed_df, "msg_key", "msg_value"))
    assert all(parse_json_object(value) for _, value in encoded)


def test_file_topic_partitions_by_key_and_publishes_idempotently(spark, warehouse):
    topic = create_reading_topic(warehouse)
    for load_id in ("first", "second", "second"):
        batch_df = spark.range(60).selectExpr(
            "string(id div 6) AS msg_key", f"'{load_id}' AS msg_value"
        )
        topic.publish(batch_df, load_id)
    messages = rows(
        topic.read().orderBy("topic_offset"), "msg_key", "topic_partition", "msg_value"
    )
    assert [value for _, _, value in messages] == ["first"] * 60 + ["second"] * 60
    assert len({row[:2] for row in messages}) == 10


def test_polling_sleeps_for_remaining_interval_or_warns_on_overrun(
    warehouse, monkeypatch, caplog
):
    durations = [4, 10, 12.5]
    now = [0]
    sleep_calls = []

    def fake_poll_once(*args):
        now[0] += durations.pop(0) if durations else 1

    monkeypatch.setattr(polling, "poll_once", fake_poll_once)
    fake_clock = SimpleNamespace(monotonic=lambda: now[0], sleep=sleep_calls.append)
    monkeypatch.setattr(polling, "time", fake_clock)
    await_streams(
        start_polling(None, None, warehouse), until=lambda: len(sleep_calls) >= 2
    )
    assert sleep_calls[:2] == [6, 9]
    assert [
        record.args[0] for record in caplog.records if "cycle took" in record.msg
    ] == [10, 12.5]
