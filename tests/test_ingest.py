import json
import math
from collections import Counter
from millwatch.jobs.screening import validate_messages
from millwatch.operators.gate import get_accepted_readings, ingest_gate
from millwatch.plans.ingest import stream_message_dedup
from millwatch.rules import MEASURES
from tests.helpers import at, read_capture_records, frame, message, payload, rows
from tests.odd_capture import VALIDATION_CASES

DAY = 86400


def test_validation_reports_first_failed_check_and_quarantines_rejects(
    spark, warehouse
):
    messages = [
        message(offset, value) for offset, (value, _) in enumerate(VALIDATION_CASES)
    ]
    validated_df = validate_messages(
        frame(spark, "sensor_messages", messages), warehouse.quarantine
    )

    actual = dict(rows(validated_df, "topic_offset", "verdict"))
    assert [
        (value, actual[offset]) for offset, (value, _) in enumerate(VALIDATION_CASES)
    ] == VALIDATION_CASES
    quarantined = rows(spark.read.parquet(warehouse.quarantine), "msg_value", "verdict")
    assert Counter(quarantined) == Counter(
        case for case in VALIDATION_CASES if case[1] != "accepted"
    )


def test_accepted_readings_cast_known_fields_and_preserve_unknown_fields(spark):
    value = payload(
        time='"2025-03-04T05:06+09"',
        DeviceId='" 7"',
        sensor1='"NaN"',
        sensor2='"Infinity"',
        sensor3="true",
        motor1="-12.7",
        motor2='"12"',
        isFail='"true"',
        diag='{"codes": [1, null]}',
    )
    accepted_df = get_accepted_readings(
        ingest_gate(frame(spark, "sensor_messages", [message(0, value)]))
    )
    assert rows(
        accepted_df, "device_id", *MEASURES, "is_fail", "year", "hour", "minute"
    ) == [(7, None, math.inf, 1.0, -12, 12, 800, None, 2025, "05", "06")]
    assert json.loads(accepted_df.first().extra_members) == {
        "diag": {"codes": [1, None]}
    }


def test_deduplicates_messages_by_key_and_value(spark, any_capture):
    columns = ("msg_key", "msg_value", "topic_partition", "topic_offset")
    source_rows = {
        tuple(m[name] for name in columns)
        for m in read_capture_records(any_capture, "sensor_messages")
    }
    deduped_rows = rows(stream_message_dedup(spark, any_capture), *columns)
    assert set(deduped_rows) <= source_rows
    assert Counter(row[:2] for row in deduped_rows) == {
        row[:2]: 1 for row in source_rows if row[1] is not None
    }
