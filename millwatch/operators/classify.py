"""Classify readings as NORMAL, ALERT or CHECK.

Classification is a chain of projections, so it needs no shuffle and works in batch and streaming.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from millwatch.functions.literals import instant
from millwatch.functions.times import (
    HOUR,
    extract_calendar_parts,
    interval_start,
    parse_lenient_time,
    parse_strict_time,
)
from millwatch.operators.frames import rebalance_partitions, derive, derive_once
from millwatch.operators.ordering import ROW_INDEX_IN_PARTITION
from millwatch.rules import DEFAULTS, SENSORS, STANDARD_RULES, STATUSES, QualityRules
from millwatch.schemas import MINUTE_PARTITION_COLUMNS

KEY_FLAGS = ("valid_device", "valid_time", "valid_is_fail")
RANGE_FLAGS = {
    "sensor1": "valid_s1",
    "sensor2": "valid_s2",
    "sensor3": "valid_s3",
    "motor1": "valid_m1",
    "motor2": "valid_m2",
    "motor3": "valid_m3",
}
FLAGS = (*KEY_FLAGS, *RANGE_FLAGS.values())

# Spark splits skewed partitions by compressed size, and duplicate rows compress to almost nothing.
# Salt by row count instead: the salt changes every 2^17 rows within a task, and groups of 8 tasks
# share the first value, so small batches stay together and no writer exceeds about a million rows.
_SALT = f"""if({ROW_INDEX_IN_PARTITION} < {2**17},
    -(spark_partition_id() div 8), monotonically_increasing_id() div {2**17})"""


def fill_defaults(
    readings: DataFrame, defaults: Mapping[str, int | bool] = DEFAULTS
) -> DataFrame:
    """Fill nulls from `defaults`: normally zero for motor speeds and false for the failure flag."""
    return derive(
        readings,
        **{name: f"ifnull({name}, {default})" for name, default in defaults.items()},
    )


def parse_event_time(readings: DataFrame) -> DataFrame:
    """Add `ts`, the event time in UTC, or null if `time_text` does not match the strict format."""
    return derive_once(readings, ts=parse_strict_time("time_text"))


def derive_metrics(readings: DataFrame) -> DataFrame:
    """Add the sensor average and the motor total. The total is null on overflow."""
    return derive(
        readings,
        sensor_avg="(sensor1 + sensor2 + sensor3) / 3",
        motor_total="try_add(try_add(motor1, motor2), motor3)",
    )


def add_processing_time(
    df: DataFrame, column: str, now: datetime | None = None
) -> DataFrame:
    """Add a processing timestamp column, using `now` if provided."""
    return derive(df, **{column: instant(now) if now else "current_timestamp()"})


def add_time_partitions(
    df: DataFrame, column: str = "ts", parts: Iterable[str] = MINUTE_PARTITION_COLUMNS
) -> DataFrame:
    """Add partition columns derived from a timestamp. They are null if the timestamp is null."""
    calendar_exprs = extract_calendar_parts(column)
    return derive(df, **{part: calendar_exprs[part] for part in parts})


def flag_keys(parsed: DataFrame, rules: QualityRules = STANDARD_RULES) -> DataFrame:
    """Add validity flags for the device id, timestamp and failure flag."""
    return derive(
        parsed,
        valid_device=rules.in_fleet,
        valid_time="ts IS NOT NULL",
        valid_is_fail="is_fail IS NOT NULL",
    )


def flag_ranges(readings: DataFrame, rules: QualityRules = STANDARD_RULES) -> DataFrame:
    """Add one flag per measure: true if in range, false if out of range or NaN, null if missing."""
    return derive(
        readings, **{flag: rules.in_range(name) for name, flag in RANGE_FLAGS.items()}
    )


def classify_status(
    flagged: DataFrame, strict: bool = False, column: str = "status"
) -> DataFrame:
    """Derive the status column from the validity flags.

    An invalid record is CHECK regardless of its measures, and a machine fault is ALERT. Null flags
    are ignored, but `strict` also requires a non-null device id and sensor values.
    """
    check_conditions = [f"NOT {flag}" for flag in KEY_FLAGS]
    if strict:
        check_conditions += [f"{name} IS NULL" for name in ("device_id", *SENSORS)]
    alert_conditions = ["is_fail", *(f"NOT {flag}" for flag in RANGE_FLAGS.values())]
    status_sql = f"""CASE WHEN {" OR ".join(check_conditions)} THEN 'CHECK'
        WHEN {" OR ".join(alert_conditions)} THEN 'ALERT' ELSE 'NORMAL' END"""
    return derive(flagged, **{column: status_sql})


def classify(readings: DataFrame, rules: QualityRules = STANDARD_RULES) -> DataFrame:
    """Fill defaults in raw readings and add `ts`, the nine validity flags and `status`."""
    parsed = parse_event_time(fill_defaults(readings))
    return classify_status(flag_ranges(flag_keys(parsed, rules), rules))


def enrich(classified: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the remaining status table columns: metrics, `processed_at` and partition columns."""
    return add_time_partitions(
        add_processing_time(derive_metrics(classified), "processed_at", now)
    )


def repartition_by_status(
    classified: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Repartition classified readings, given in scan order, by status and hour for writing.

    Flags and derived columns make up half of a stored row, so they are added after the shuffle.
    """
    salted = derive(
        classified.drop(*FLAGS), hour_start=interval_start("ts", HOUR), salt=_SALT
    )
    rebalanced = rebalance_partitions(salted, ["status", "hour_start", "salt"]).drop(
        "hour_start", "salt"
    )
    return enrich(flag_ranges(flag_keys(rebalanced, rules), rules))


def build_status_rows(
    readings: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Transform raw readings into status table rows."""
    return repartition_by_status(classify(readings, rules), rules)


def reclassify_leniently(
    unparsed: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Reparse and reclassify stored rows with a null `ts`, accepting any ISO date with a time part.

    Rows from devices outside the fleet are unchanged, since they would still fail validation.
    """
    parsed = derive(
        unparsed,
        ts=f"CASE WHEN {rules.in_fleet} THEN {parse_lenient_time('time_text')} END",
    )
    return add_time_partitions(classify_status(flag_keys(parsed, rules)))


def route_by_status(classified: DataFrame) -> dict[str, DataFrame]:
    """Split classified readings into one DataFrame per status. Each row is in exactly one."""
    return {status: classified.where(f"status = '{status}'") for status in STATUSES}


def filter_known_devices(df: DataFrame) -> DataFrame:
    """Drop rows with a null `device_id`. Devices outside the fleet are kept."""
    return df.where("device_id IS NOT NULL")


def build_fleet_timeline(
    readings: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return fleet readings with a valid event time, adding `ts` without filling defaults."""
    return parse_event_time(readings.where(rules.in_fleet)).where("ts IS NOT NULL")


def build_classified_timeline(
    readings: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return the rows of `build_fleet_timeline`, each classified as NORMAL or ALERT."""
    return classify(readings.where(rules.in_fleet), rules).where("ts IS NOT NULL")


def deduplicate_by_seq(readings: DataFrame, *columns: str) -> DataFrame:
    """Select `seq`, `device_id` and the given columns, and drop duplicate rows."""
    return readings.selectExpr("seq", "device_id", *columns).distinct()
