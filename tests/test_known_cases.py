"""Test reports on small datasets against hand-calculated results."""

import logging

from millwatch.plans import audits, gauges, incidents, ingest, polling
from tests.helpers import (
    assert_same_rows,
    at,
    message,
    payload,
    reading,
    rows,
    write_capture,
)


def test_clock_drift(spark, tmp_path):
    def make_reading(seq, device_id, event_sec, collected_sec):
        return reading(
            seq,
            event_sec,
            device_id=device_id,
            collected_at=at(collected_sec).isoformat(),
        )

    late = [make_reading(1, 1, 0, 2), make_reading(2, 1, 10, 500)]
    drifted = [
        make_reading(3, 2, -3000, 0),
        make_reading(4, 2, -2990, 11),
        make_reading(5, 3, 100, 40),
    ]
    capture = write_capture(
        tmp_path, readings=[*late, *drifted, reading(6, collected_at="?")]
    )
    assert sorted(rows(audits.device_clock_drift(spark, capture))) == [
        (1, at(0), 2, 1, 2.0, 490.0, False),
        (2, at(0), 2, 2, 3000.0, 3001.0, True),
        (3, at(0), 1, 1, -60.0, -60.0, True),
    ]


def test_delivery_latency(spark, tmp_path):
    def make_alert(offset, reading_sec, created_sec, arrival_sec):
        value = payload(
            reading(second=reading_sec), event_time=f'"{at(created_sec).isoformat()}Z"'
        )
        return message(offset, value, arrival_sec)

    messages = [
        make_alert(0, 0, 4, 5),
        make_alert(1, 10, 20, 23),
        message(2, payload()),
        message(3, "{"),
    ]
    capture = write_capture(tmp_path, alert_messages=messages)
    assert rows(incidents.alert_delivery_latency(spark, capture)) == [
        (at(0), 2, 7, 2, 10, 3)
    ]


def test_quarantine_by_device(spark, tmp_path):
    payloads = [payload(), "{", None, payload(motor1="null")]
    messages = [message(offset, value, offset) for offset, value in enumerate(payloads)]
    capture = write_capture(
        tmp_path, sensor_messages=[*messages, message(9, payload(), key="8")]
    )
    assert sorted(rows(ingest.quarantine_by_device(spark, capture))) == [
        ("7", "bad_motor", 1, at(3), at(3), 0.25),
        ("7", "malformed_json", 2, at(1), at(2), 0.5),
    ]


def test_reliability(spark, tmp_path):
    states = {-20: False, -10: True, 0: True, 5: False, 100: True, 110: False}
    readings = [
        reading(second, second, is_fail=failed) for second, failed in states.items()
    ]
    reliability_df = incidents.device_reliability(
        spark, write_capture(tmp_path, readings=readings)
    )
    assert_same_rows(
        rows(reliability_df), [(7, 10 + 30, 10 + 5 + 10, 2, 20.0, 12.5, 40 / 65)]
    )


def test_scrape_series(spark, tmp_path):
    readings = [
        reading(1, -3, device_id=1, sensor1=1.0),
        reading(2, 0, device_id=2, sensor1=2.0),
        reading(3, 25, device_id=1, sensor1=None),
    ]
    series_df = gauges.gauge_scrape_series(
        spark, write_capture(tmp_path, readings=readings)
    )
    assert sorted(
        rows(series_df, "scrape_at", "device_id", "sensor1", "age_seconds")
    ) == [
        (at(0), 1, 1.0, 3),
        (at(10), 1, 1.0, 13),
        (at(10), 2, 2.0, 10),
        (at(30), 1, 1.0, 5),
        (at(30), 2, 2.0, 30),
    ]


def test_gauge_refreshes(spark, tmp_path, many_tasks):
    versions = [
        ("snapshot", -19, '[{"DeviceId": 1, "motor2": 9}]'),
        (
            "snapshot",
            -10,
            '[{"DeviceId": 1, "motor1": 4}, {"DeviceId": 1, "motor1": 5}]',
        ),
        (
            "snapshot",
            -9,
            '[{"DeviceId": 1, "motor1": 5.0, "isFail": 0, "isFail": true}]',
        ),
        ("snapshot", 5, '[{"DeviceId": 1, "motor1": 6}]'),
        ("snapshot", 5, '[{"DeviceId": 1, "motor1": 7}'),
        ("summary", 5, '{"1.0": {"error_rate": 2.5, "total_count": "3"}}'),
        ("snapshot", 91, '[{"DeviceId": 1, "motor1": 8}]'),
    ]
    files = [
        {"file_id": file_id, "kind": kind, "written_at": at(second), "content": content}
        for file_id, (kind, second, content) in enumerate(versions)
    ]
    changes_df = gauges.periodic_gauge_refresh(
        spark, write_capture(tmp_path, exporter_files=files)
    )
    assert sorted(rows(changes_df)) == [
        (at(-10), "motor1", "1", 5.0, None),
        (at(0), "is_fail", "1", 1.0, None),
        (at(10), "error_rate_summary", "1.0", 2.5, None),
        (at(100), "motor1", "1", 8.0, 5.0),
    ]


def test_poll_cycle_schedule_and_overruns(spark, tmp_path, many_tasks):
    requests = [
        (9, 1, 0, 1000),
        (9, 2, 1, 1500),
        (8, 1, 3, 12250),
        (7, 1, 4, 10000),
        (6, 1, 99, 1),
    ]
    attempts = [
        {
            "request_id": request_id,
            "cycle_id": cycle_id,
            "device_id": device_id,
            "attempt": 1,
        }
        | {"requested_at": at(second), "elapsed_ms": elapsed_ms}
        for request_id, (cycle_id, device_id, second, elapsed_ms) in enumerate(
            [*requests, (5, 2, 0, 0)]
        )
    ]
    devices = [{"device_id": 1, "poller": "north", "url": "http://one.invalid"}]
    capture = write_capture(tmp_path, poll_attempts=attempts, devices=devices)
    cycles_df = polling.paced_poll_loop(spark, capture)
    assert sorted(rows(cycles_df.drop("warning")), reverse=True) == [
        (9, "north", 0.0, 2.5, 7.5, False),
        (8, "north", 10.0, 12.25, 0.0, True),
        (7, "north", 22.25, 10.0, 0.0, True),
        (6, "north", 32.25, 0.001, 9.999, False),
        (5, "unlisted", 0.0, 0.0, 10.0, False),
    ]
    warnings = dict(rows(cycles_df.where("warning IS NOT NULL"), "cycle_id", "warning"))
    assert warnings.keys() == {7, 8} and "12.250 seconds" in warnings[8]
