"""Data quality audits of raw readings: completeness, duplicates, clock skew, alternative limits."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from millwatch.functions.literals import number, text
from millwatch.functions.times import (
    HOUR,
    parse_collection_time,
    hour_label,
    interval_start,
    seconds_between,
)
from millwatch.operators.classify import classify, parse_event_time, deduplicate_by_seq
from millwatch.operators.frames import aggregate, derive, derive_once, explode_cases
from millwatch.operators.ordering import add_preceding_aggregate
from millwatch.rules import (
    MEASURES,
    SENSORS,
    SILENCE_SECONDS,
    STANDARD_RULES,
    Limits,
    QualityRules,
)
from millwatch.schemas import READING_COLUMNS

RULE_SETS_PER_SCAN = 32

RuleSet = tuple[str, dict[str, Limits]]


def _build_fault_conditions(rules: QualityRules) -> dict[str, dict[str, str]]:
    """Build a SQL predicate for each validated field and fault type."""
    faults = {name: {"null": f"{name} IS NULL"} for name in ("time_text", "is_fail")}
    faults["time_text"]["unreadable"] = "time_text IS NOT NULL AND ts IS NULL"
    for name, limits in {"device_id": rules.fleet, **rules.limits}.items():
        faults[name] = {
            "null": f"{name} IS NULL",
            "low": f"{name} < {number(limits.low)}",
            "high": f"{name} > {number(limits.high)}",
        }
    for name in SENSORS:
        faults[name]["unreadable"] = f"isnan({name})"
        faults[name]["high"] += f" AND NOT isnan({name})"
    return faults


def profile_fields(
    readings: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Count null, unreadable, low, high and valid values per event hour and field."""
    faults = _build_fault_conditions(rules)
    fault_types = ("null", "unreadable", "low", "high")
    hourly = aggregate(
        parse_event_time(readings),
        [f"{interval_start('ts', HOUR)} AS hour_start"],
        row_count="count(*)",
        **{
            f"{name}_{fault_type}": f"count(CASE WHEN {condition} THEN 1 END)"
            for name, conditions in faults.items()
            for fault_type, condition in conditions.items()
        },
    )
    fields = [
        {"field_name": text(name)}
        | {
            f"{fault_type}_count": (
                f"{name}_{fault_type}" if fault_type in conditions else "0L"
            )
            for fault_type in fault_types
        }
        for name, conditions in faults.items()
    ]
    profile = explode_cases(
        hourly, [f"{hour_label('hour_start')} AS hour_label", "row_count"], fields
    )
    invalid_count_sql = " + ".join(f"{fault_type}_count" for fault_type in fault_types)
    return derive(profile, valid_count=f"row_count - ({invalid_count_sql})").drop(
        "row_count"
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the first reading per device and second, adding `copy_count` and `conflicting`.

    Rows with a null device or timestamp are grouped only with rows of the same `seq`. Partial
    aggregation runs before the shuffle, so even heavily duplicated readings are cheap.
    """
    values = f"struct({', '.join(MEASURES)}, is_fail)"
    groups = aggregate(
        parse_event_time(readings),
        [
            "ts",
            "device_id",
            "CASE WHEN device_id IS NULL OR ts IS NULL THEN seq END AS own_seq",
        ],
        kept=f"min_by(struct({', '.join(READING_COLUMNS)}), seq)",
        copy_count="count(*)",
        conflicting=f"min({values}) <> max({values})",
    )
    return groups.selectExpr("kept.*", "ts", "copy_count", "conflicting")


def find_out_of_order_readings(timeline: DataFrame) -> DataFrame:
    """Return readings older than the latest event time already received from their device."""
    with_running_max = add_preceding_aggregate(
        deduplicate_by_seq(timeline, "ts"), ["device_id"], ["seq"], "max", "ts"
    )
    return with_running_max.where("ts < earlier").selectExpr(
        "seq",
        "device_id",
        "ts",
        "earlier AS high_ts",
        "unix_seconds(earlier) - unix_seconds(ts) AS seconds_behind",
    )


def compute_clock_offsets(
    timeline: DataFrame, tolerance_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Compute how far each device's clock lags the poller's, per collection hour.

    Late delivery delays only some readings, so a clock is flagged as `slipped` only if its minimum
    lag exceeds the tolerance, or a reading is more than the tolerance in the future.
    """
    parsed = derive_once(timeline, collected=parse_collection_time("collected_at"))
    lag_sql = seconds_between("ts", "collected")
    hourly = aggregate(
        parsed.where("collected IS NOT NULL"),
        ["device_id", f"{interval_start('collected', HOUR)} AS hour_start"],
        reading_count="count(*)",
        off_count=f"count_if(abs({lag_sql}) > {tolerance_seconds})",
        least_behind_seconds=f"min({lag_sql})",
        most_behind_seconds=f"max({lag_sql})",
    )
    return derive(hourly, slipped=f"abs(least_behind_seconds) > {tolerance_seconds}")


def _iter_rule_sets(candidates: DataFrame) -> Iterator[RuleSet]:
    """Yield each candidate rule set's name and limits, skipping rules on unknown measures."""
    limit_exprs = {
        name: f"""max(CASE WHEN measure_name = '{name}' THEN array(
            ifnull(low_limit, {number(-math.inf)}), ifnull(high_limit, {number(math.inf)})) END)"""
        for name in MEASURES
    }
    for row in aggregate(candidates, ["rule_set"], **limit_exprs).toLocalIterator():
        yield row.rule_set, {name: Limits(*row[name]) for name in MEASURES if row[name]}


def _count_status_transitions(
    classified: DataFrame, rule_sets: tuple[RuleSet, ...]
) -> DataFrame:
    alert_exprs, cases = [], []
    for index, (name, limits) in enumerate(rule_sets):
        violations = [
            "is_fail",
            *(f"NOT {rule.contain(measure)}" for measure, rule in limits.items()),
        ]
        alert_exprs.append(f"({' OR '.join(violations)}) IS TRUE AS alerts{index}")
        cases.append({"rule_set": text(name), "alerts": f"alerts{index}"})
    pattern_counts = aggregate(
        classified, ["status", *alert_exprs], row_count="count(*)"
    )
    new_status_sql = "CASE WHEN status = 'CHECK' THEN status WHEN alerts THEN 'ALERT' ELSE 'NORMAL' END"
    return aggregate(
        explode_cases(pattern_counts, ["status", "row_count"], cases),
        ["rule_set", "status AS current_status", f"{new_status_sql} AS new_status"],
        row_count="sum(row_count)",
    )


def compare_rule_sets(
    readings: DataFrame, candidates: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Count readings by current status and the status each candidate rule set would assign.

    Candidate limits are treated as configuration and inlined as literals in the query plan. Each
    scan evaluates up to `RULE_SETS_PER_SCAN` rule sets without duplicating readings per set.
    """
    classified = classify(readings, rules)
    rule_set_batches = batched(_iter_rule_sets(candidates), RULE_SETS_PER_SCAN)
    transitions = [
        _count_status_transitions(classified, batch) for batch in rule_set_batches
    ]
    if not transitions:
        return _count_status_transitions(classified.limit(0), (("", {}),))
    return reduce(DataFrame.unionByName, transitions)
