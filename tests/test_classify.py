import math
from datetime import UTC, datetime, timedelta, timezone

import pytest

from millwatch.hours import Hour
from millwatch.operators.classify import (
    classify,
    classify_status,
    enrich,
    parse_event_time,
)
from millwatch.operators.summary import compute_error_summary, round_error_rate
from millwatch.rules import read_rules
from tests.helpers import at, frame, reading, rows
from tests.odd_capture import MAX_INT64

# Each case is (overrides for a healthy reading, default status, strict-mode status).
# Strict mode requires a non-null device ID and sensor values.
STATUS_CASES = [
    ({}, "NORMAL", "NORMAL"),
    ({"sensor1": 0.0, "sensor2": 100.0, "sensor3": 150.0}, "NORMAL", "NORMAL"),
    (
        {"motor1": 2000, "motor2": 1500, "motor3": 1800, "device_id": 100},
        "NORMAL",
        "NORMAL",
    ),
    ({"motor1": None, "is_fail": None}, "NORMAL", "NORMAL"),
    ({"sensor1": -0.01}, "ALERT", "ALERT"),
    ({"sensor3": 150.01}, "ALERT", "ALERT"),
    ({"motor2": 1501}, "ALERT", "ALERT"),
    ({"sensor2": math.nan}, "ALERT", "ALERT"),
    ({"sensor2": math.inf}, "ALERT", "ALERT"),
    ({"is_fail": True}, "ALERT", "ALERT"),
    ({"device_id": 0, "is_fail": True}, "CHECK", "CHECK"),
    ({"device_id": 101}, "CHECK", "CHECK"),
    ({"time_text": None}, "CHECK", "CHECK"),
    ({"device_id": None}, "NORMAL", "CHECK"),
    ({"device_id": None, "is_fail": True}, "ALERT", "CHECK"),
    ({"sensor1": None}, "NORMAL", "CHECK"),
    ({"sensor1": None, "sensor2": 101.0}, "ALERT", "CHECK"),
]


def test_status_in_default_and_strict_mode(spark):
    readings = [reading(seq, **case[0]) for seq, case in enumerate(STATUS_CASES)]
    status_df = classify_status(
        classify(frame(spark, "readings", readings)), True, "strict"
    )
    assert rows(status_df.orderBy("seq"), "status", "strict") == [
        case[1:] for case in STATUS_CASES
    ]


def test_event_time_requires_whole_seconds_and_compact_utc_offset(spark):
    expected = {
        "2025-01-01T00:00:05Z": at(5),
        "2025-01-01T09:00:05+09": at(5),
        "2025-01-01T09:00:05+0900": at(5),
        "2024-12-31T20:30:05-0330": at(5),
        "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
        "2025-02-29T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "2025-01-01T09:00:05+09:00": None,
        "2025-01-01T09:00:05+0960": None,
        "2025-01-01T00:00:05.5Z": None,
        "2025-01-01T00:00:05": None,
    }
    readings_df = frame(
        spark, "readings", [reading(time_text=text) for text in expected]
    )
    assert dict(rows(parse_event_time(readings_df), "time_text", "ts")) == expected


def test_derived_columns(spark):
    readings = [
        reading(1, -1, sensor1=0.1, sensor2=0.2, sensor3=0.3, motor2=None),
        reading(2, time_text="junk", sensor2=None, motor1=MAX_INT64),
    ]
    enriched_df = enrich(
        classify(frame(spark, "readings", readings)), now=at(9)
    ).orderBy("seq")
    assert rows(
        enriched_df, "sensor_avg", "motor_total", "processed_at", "year", "minute"
    ) == [
        ((0.1 + 0.2 + 0.3) / 3, 1800, at(9), 2024, "59"),
        (None, None, at(9), None, None),
    ]


def test_read_rules_rejects_unknown_measures(tmp_path):
    (tmp_path / "rules.toml").write_text("sensor4 = { high = 1 }")
    with pytest.raises(ValueError, match="sensor4"):
        read_rules(tmp_path / "rules.toml")


def test_classify_applies_custom_rules(spark, tmp_path):
    (tmp_path / "rules.toml").write_text(
        "fleet = { low = 1, high = 500 }\nsensor1.low = 55.5"
    )
    rules = read_rules(tmp_path / "rules.toml")
    values = [50.0, 1e9, math.nan]
    readings = [
        reading(seq, device_id=400, sensor1=value) for seq, value in enumerate(values)
    ]
    classified_df = classify(frame(spark, "readings", readings), rules).orderBy("seq")
    assert rows(classified_df, "status") == [("ALERT",), ("NORMAL",), ("ALERT",)]


def test_exported_error_rate_rounds_half_to_even(spark):
    readings = [reading(seq, is_fail=seq == 0) for seq in range(32)]
    summary_df = compute_error_summary(classify(frame(spark, "readings", readings)))
    assert rows(summary_df, "error_rate") == [(3.125,)]
    assert rows(round_error_rate(summary_df), "error_rate") == [(3.12,)]


def test_hour_label_formats_and_partition_paths():
    assert (
        Hour.parse("2024022923")
        == Hour.parse("2024-02-29-23")
        == Hour.of(2024, 2, 29, 23)
    )
    assert Hour.of(2025, 1, 2, 3).folder == "year=2025/month=01/day=02/hour=03"
    assert (
        Hour.parse("0001010100").shifted(-1).folder == "year=0/month=12/day=31/hour=23"
    )


@pytest.mark.parametrize(
    "label", ["", "2025022900", "2025010124", "2025-0101-00", "202501010"]
)
def test_invalid_hour_labels_are_rejected(label):
    with pytest.raises(ValueError):
        Hour.parse(label)


def test_hour_before_returns_previous_hour():
    assert (
        Hour.before(datetime(2024, 12, 31, 15, 10, tzinfo=UTC), 9).label == "2024123123"
    )
    assert Hour.before(datetime(2025, 1, 1)).label == "2024123123"
    utc_plus_9 = timezone(timedelta(hours=9))
    assert (
        Hour.before(datetime(2025, 1, 1, 10, 59, tzinfo=utc_plus_9)).label
        == "2025010100"
    )
