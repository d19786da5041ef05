"""A small capture dataset with a high proportion of edge-case rows.

All data is synthetic, including the corrupted payloads and documents.
"""

import json
import math
import random

from millwatch.rules import MOTORS, SENSORS
from tests.helpers import at, message, payload, reading, write_capture

MAX_INT64 = 2**63 - 1

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025",
    "00:00:00",
    "2025-01-01",
    "2025-02-30T00:00:00Z",
    "2025-01-01T24:00:00Z",
    "2025-01-01T00:00:60Z",
    "2025-1-1T00:00:00Z",
    " 2025-01-01T00:00:00Z",
    "2025-01-01T00:00:00Z\n",
    "2025-01-01T00:00:05",
    "2025-01-01 00:00:05",
    "2025-01-01T00:01Z",
    "2025-01-01T09:01+09",
    "2025-01-01T00:00:05.999Z",
    "2025-01-01T09:00:05+09",
    "2025-01-01T09:00:05+0900",
    "2025-01-01T09:00:05+09:00",
    "2024-12-31T20:30:05-0330",
    "1969-12-31T23:59:45Z",
    "1970-01-01T00:00:05Z",
    "0001-01-01T00:10:00Z",
    "9999-12-31T23:50:00Z",
]

# Pairs of (message value, expected ingest validation result).
VALIDATION_CASES = [
    (payload(), "accepted"),
    (payload().replace(" ", ""), "accepted"),
    (f"\n {payload()} \n", "accepted"),
    (payload(DeviceId='" +7 "', sensor1='"50.5"', sensor2='" 1e2 "'), "accepted"),
    (payload(motor1="12.7", motor2="-12.7", motor3="true"), "accepted"),
    (payload(sensor1='"NaN"', sensor2='"-Infinity"', sensor3="false"), "accepted"),
    (payload(DeviceId="999", sensor1="1e30", motor1=str(MAX_INT64)), "accepted"),
    (payload(isFail=None, collected_at=None), "accepted"),
    (payload(isFail='"true"', collected_at="17"), "accepted"),
    (payload(note='"z\\u00fc \\"B\\", }"', diag='{"codes": [1, 2.5]}'), "accepted"),
    (payload(time='"2025-01-01"'), "accepted"),
    (payload(time='"2025-01-01 09:30+09:00"'), "accepted"),
    (payload(time='"2025-01-01T00:00:00.5"'), "accepted"),
    (None, "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    (payload()[:-1], "malformed_json"),
    (f"[{payload()}]", "malformed_json"),
    (f"{payload()} and more", "malformed_json"),
    (f"{payload()},{payload()}", "malformed_json"),
    (payload().replace('"', "'"), "malformed_json"),
    (payload(sensor1="NaN"), "malformed_json"),
    (payload(motor1="012"), "malformed_json"),
    (payload(motor1='1, "motor1": 2'), "malformed_json"),
    ("{}", "missing_field"),
    (payload(time=None), "missing_field"),
    (payload(DeviceId=None, deviceId="7"), "missing_field"),
    (payload(time="null", DeviceId="null"), "bad_time"),
    (payload(time="20250101"), "bad_time"),
    (payload(time='"2025-02-30T00:00:00Z"'), "bad_time"),
    (payload(time='"2025-01-01T25:00:00Z"'), "bad_time"),
    (payload(time='"2025-01-01Z"'), "bad_time"),
    (payload(DeviceId="null", sensor1="null"), "bad_device"),
    (payload(DeviceId='"unit-7"'), "bad_device"),
    (payload(DeviceId=str(MAX_INT64 + 1)), "bad_device"),
    (payload(sensor1=None, motor1=None), "bad_sensor"),
    (payload(sensor2='"1.5f"'), "bad_sensor"),
    (payload(sensor2='"true"'), "bad_sensor"),
    (payload(sensor2='""'), "bad_sensor"),
    (payload(sensor3="[1.5]"), "bad_sensor"),
    (payload(motor1='"12.7"'), "bad_motor"),
    (payload(motor2="1e30"), "bad_motor"),
    (payload(motor2=str(2.0**63)), "bad_motor"),
    (payload(motor3='{"rpm": 5}'), "bad_motor"),
]

EDGE_CASE_DOCUMENTS = [
    (
        "snapshot",
        '[{"DeviceId": 7, "sensor1": 1, "isFail": true}, {"DeviceId": 7, "sensor1": 2}]',
    ),
    ("snapshot", '[{"DeviceId": 7.0, "motor1": 3.5, "time": 5}, {"sensor1": 9.5}, {}]'),
    (
        "snapshot",
        '[{"DeviceId": "7", "sensor1": "NaN", "sensor2": false, "isFail": 1}]',
    ),
    (
        "snapshot",
        '[{"DeviceId": null, "motor2": 4}, {"DeviceId": 8, "motor1": [1], "motor2": 5}]',
    ),
    ("snapshot", '[{"DeviceId": 9, "sensor1": 1}, null]'),
    ("snapshot", '[{"DeviceId": 9, "sensor1": 1}, 3]'),
    ("snapshot", '[{"DeviceId": 9, "sensor1": 1}, {"DeviceId": 9'),
    ("snapshot", '[{"DeviceId": 9, "sensor1": 1}] left over'),
    ("snapshot", '{"DeviceId": 9, "sensor1": 1}'),
    ("snapshot", "[]"),
    ("snapshot", ""),
    (
        "summary",
        '{"7": {"total_count": 3, "error_rate": 1}, "7.0": {"error_count": 2.5}}',
    ),
    ("summary", '{"8": {"total_count": 1, "error_count": 1}, "8": {"total_count": 2}}'),
    (
        "summary",
        '{"a \\"b\\" \\\\n\\n}": {"error_rate": true, "total_count": "4"}, "": {}}',
    ),
    ("summary", '{"9": {"total_count": 1}, "10": 5}'),
    ("summary", '{"9": {"total_count": 1}, "10": null}'),
    ("summary", '[{"total_count": 1}]'),
    ("summary", '{"9": {"total_count": 1}'),
    ("backup", '[{"DeviceId": 9, "sensor1": 1}]'),
]

EDGE_CASE_LINES = [
    "\N{BYTE ORDER MARK}marked word",
    "",
    "   ",
    " indented\tword ",
    "Word word word.",
    "two\r\nlines\rand\n",
    "ends in a return\r",
    "wide\N{IDEOGRAPHIC SPACE}space no\N{NO-BREAK SPACE}break zero\N{ZERO WIDTH SPACE}width",
    "unit\x1fseparator next\x85line vertical\x0btab para\N{LINE SEPARATOR}graph",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}",
]


def generate_edge_case_readings(count=900, seed=1):
    """Generate readings across a year boundary, with many gaps of about 30 seconds and many duplicates."""
    rng = random.Random(seed)
    seconds_by_device = dict.fromkeys([1, 2, 3, 100], -1500)
    stuck_values = dict.fromkeys(seconds_by_device, 40.0)
    edge_cases = {
        "time_text": EDGE_CASE_TIMESTAMPS,
        "device_id": [None, 0, -1, 101, 2**40],
        "is_fail": [None],
        "collected_at": [
            None,
            "unset",
            "2025-01-01T00:10:00Z",
            "2025-01-01T00:09:59.9999999",
        ],
        **dict.fromkeys(
            SENSORS, [None, math.nan, math.inf, -math.inf, 0.0, 100.0, -0.01, 1e6]
        ),
        **dict.fromkeys(MOTORS, [None, 0, -1, 1500, 2001, MAX_INT64]),
    }
    rows = []
    for index in range(count):
        device = rng.choice([1, 1, 1, 2, 3, 100])
        seconds_by_device[device] += rng.choice(
            [0, 0, 1, 9, 30] if device == 1 else [10, 10, 29, 30, 31]
        )
        if rng.random() < 0.1:
            stuck_values[device] = rng.choice([40.0, 41.0])
        row = reading(
            (index - count // 3) * 5000,
            seconds_by_device[device],
            device_id=device,
            sensor1=round(rng.gauss(50, 2), 2),
            sensor2=stuck_values[device],
            sensor3=round(rng.gauss(70, 5), 2),
            motor1=rng.randrange(900, 1100),
            motor2=rng.randrange(800, 1000),
            is_fail=rng.random() < 0.2,
        )
        row |= {
            field: rng.choice(values)
            for field, values in edge_cases.items()
            if rng.random() < 0.04
        }
        rows += [row] * rng.choice([1] * 12 + [2, 5])
    rows += [
        reading(MAX_INT64 - index, time_text=text)
        for index, text in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    rng.shuffle(rows)
    return rows


def generate_edge_case_messages(values, seed=2):
    rng, seconds = random.Random(seed), -900
    for index, value in enumerate(values):
        seconds += rng.choice([0, 0, 0.25, 0.5, 3, 10, 30, 30.000001, 60, 95])
        key = rng.choice(["1", "1", "1", "01", "", None])
        yield message(
            index * 2, value, seconds - rng.choice([0, 0, 0, 40]), key, index % 3
        )


def _generate_alert_payloads(readings):
    for row in readings:
        columns = ["device_id", *SENSORS, *MOTORS, "is_fail", "time_text"]
        json_keys = ["DeviceId", *SENSORS, *MOTORS, "isFail", "time"]
        alert = {
            key: row[column]
            for key, column in zip(json_keys, columns)
            if row[column] is not None
        }
        yield json.dumps(
            alert | {"event_time": "2025-01-01T00:00:00.000Z"}, separators=(",", ":")
        )


def _generate_poll_attempts(seed=3):
    rng = random.Random(seed)
    bodies = [value for value, _ in VALIDATION_CASES] + [
        payload(collected_at=None)
    ] * 20
    for request_id in range(400):
        cycle_id = rng.randrange(40)
        yield {
            "request_id": request_id,
            "cycle_id": cycle_id,
            "device_id": rng.choice([1, 2, 3, 555]),
            "attempt": rng.choice([1, 1, 2, 3, 4]),
            "requested_at": at(cycle_id * 10 + rng.choice([0, 0, 5, 5.000001])),
            "elapsed_ms": rng.choice([0, 40, 5000]),
            "http_status": rng.choice([200, 200, 200, 500, None]),
            "body": rng.choice(bodies),
        }


def write_edge_case_capture(output_dir):
    readings = generate_edge_case_readings()
    validation_payloads = [value for value, _ in VALIDATION_CASES]
    sample_readings = [
        row for row in readings if "T00:0" in (row["time_text"] or "T00:0")
    ]
    rules = [
        ("open", "sensor1", None, None),
        ("open", "motor1", 1.0, None),
        ("it's tight", "sensor3", 65.0, 75.5),
        ("unknown only", "torque", 0.0, 1.0),
    ]
    offsets = [("a", 0, 0), ("a", 1, 101), ("a", 2, 10**6), ("b", 0, None), ("b", 9, 4)]
    return write_capture(
        output_dir,
        readings=readings,
        sensor_messages=generate_edge_case_messages(
            [*validation_payloads, *map(payload, sample_readings)]
        ),
        alert_messages=generate_edge_case_messages(
            [*validation_payloads, *_generate_alert_payloads(readings[:200])]
        ),
        poll_attempts=_generate_poll_attempts(),
        exporter_files=[
            {
                "file_id": -index,
                "kind": kind,
                "written_at": at(index // 2),
                "content": content,
            }
            for index, (kind, content) in enumerate(EDGE_CASE_DOCUMENTS)
        ],
        text_lines=[
            {"line_id": i, "line_text": line}
            for i, line in enumerate(EDGE_CASE_LINES * 2)
        ],
        devices=[
            {
                "device_id": device,
                "poller": f"p{device // 2}",
                "url": "http://device.invalid/",
            }
            for device in (1, 2, 3, 50, 101)
        ],
        quality_rules=[
            dict(zip(["rule_set", "measure_name", "low_limit", "high_limit"], rule))
            for rule in rules
        ],
        consumer_offsets=[
            dict(zip(["consumer_group", "topic_partition", "next_offset"], row))
            for row in offsets
        ],
    )
