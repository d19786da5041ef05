"""Build reading messages and polling health reports from the log of HTTP attempts.

A poll covers one device in one cycle. It consists of an initial attempt plus any retries.
"""

from pyspark.sql import DataFrame

from millwatch.functions.json_values import (
    matches_layout,
    json_type,
    deduplicate_entries,
    parse_document,
    parse_raw_values,
)
from millwatch.functions.literals import text
from millwatch.functions.times import MICROS, add_seconds, seconds_between
from millwatch.operators.frames import aggregate, derive, derive_once
from millwatch.operators.ordering import add_preceding_aggregate
from millwatch.rules import POLL_SECONDS
from millwatch.schemas import PAYLOAD_COLUMNS

POLL_OUTCOME = {
    "cycle_id": "bigint",
    "device_id": "bigint",
    "attempt": "int",
    "msg_key": "string",
    "collected_at": "string",
    "msg_value": "string",
    "outcome": "string",
}

OVERRUN_WARNING = "A polling cycle took %.3f seconds, which uses up its interval of %s"

_POLL_KEYS = ["cycle_id", "device_id"]
_ENDED_AT = "timestamp_micros(unix_micros(requested_at) + elapsed_ms * 1000L)"
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_DEVICE_BODY = {
    name: dtype for name, dtype in PAYLOAD_COLUMNS.items() if name != "collected_at"
}


def _flag_successful_attempts(attempts_df: DataFrame) -> DataFrame:
    """Add `good`, which is true if the attempt returned HTTP 200 with a JSON object.

    Only bodies that don't match the standard device layout (`regular`) are parsed into `parsed`.
    """
    flagged_df = derive_once(attempts_df, regular=matches_layout("body", _DEVICE_BODY))
    parsed_expr = (
        f"if(regular, NULL, {parse_document('body', 'struct<DeviceId: variant>')})"
    )
    is_successful = "http_status <=> 200 AND (regular OR parsed IS NOT NULL)"
    return derive(derive_once(flagged_df, parsed=parsed_expr), good=is_successful)


def _message_key_sql() -> str:
    """Return SQL for a successful attempt's `DeviceId` as a string, or null if it is missing."""
    device_id_col = "parsed.DeviceId"
    return f"""CASE
        WHEN regular THEN trim(substring_index(substring_index(body, ',', 2), ':', -1))
        WHEN {device_id_col} IS NOT NULL THEN CASE {json_type(device_id_col)}
            WHEN 'null' THEN 'None'
            WHEN 'string' THEN string({device_id_col})
            WHEN 'boolean' THEN initcap(string({device_id_col}))
            WHEN 'number' THEN {parse_raw_values("body", "DeviceId string")}.DeviceId
            ELSE to_json({device_id_col}) END
        END"""


def _clean_body_sql() -> str:
    """Return SQL that removes duplicate keys and `collected_at` from a successful attempt's body.

    Only bodies that contain either are reserialised. All others keep their original formatting.
    """
    keys_expr = "json_object_keys(body)"
    is_clean = f"regular OR size(array_except({keys_expr}, array('collected_at'))) = size({keys_expr})"
    map_expr = "from_json(body, 'map<string, variant>')"
    entries_expr = (
        f"filter({deduplicate_entries(map_expr)}, entry -> entry.key <> 'collected_at')"
    )
    rewritten_expr = f"coalesce(to_json(map_from_entries({entries_expr})), body)"
    return rf"btrim(if({is_clean}, body, {rewritten_expr}), ' \t\r\n')"


def poll_outcomes(attempts_df: DataFrame) -> DataFrame:
    """Return one row per poll, with the message built from its first successful attempt.

    `outcome` is `published`, or the reason there is no message: `no_answer` or `no_device_id`.
    """
    response_expr = f"""CASE WHEN good THEN struct(attempt, request_id, {_ENDED_AT} AS ended_at,
        {_message_key_sql()} AS msg_key, {_clean_body_sql()} AS body) END"""
    responses_df = derive_once(
        _flag_successful_attempts(attempts_df), answer=response_expr
    )
    timestamped_df = aggregate(
        responses_df, _POLL_KEYS, first="min(answer)"
    ).selectExpr(
        *_POLL_KEYS,
        "first.*",
        f"replace(date_format(first.ended_at, {text(_TIMESTAMP_FORMAT)}), '.000000') AS collected_at",
    )
    body_prefix_expr = "string(substr(binary(body), 1, octet_length(body) - 1))"
    outcomes_df = derive(
        timestamped_df,
        msg_value=f"""CASE WHEN msg_key IS NOT NULL
            THEN concat({body_prefix_expr}, ', "collected_at": "', collected_at, '"}}') END""",
        outcome="""CASE WHEN attempt IS NULL THEN 'no_answer'
            WHEN msg_key IS NULL THEN 'no_device_id' ELSE 'published' END""",
    )
    return outcomes_df.selectExpr(*POLL_OUTCOME)


def compute_poll_health(attempts_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Count each listed device's polls that succeeded first try, succeeded on retry or failed."""
    polls_df = aggregate(
        _flag_successful_attempts(attempts_df),
        _POLL_KEYS,
        first_try="bool_or(good AND attempt = 1)",
        good_count="count_if(good)",
        good_ms="sum(CASE WHEN good THEN elapsed_ms END)",
        unanswered="count_if(http_status IS NULL)",
    )
    count_exprs = {
        "poll_count": "count(*)",
        "first_try_count": "count_if(first_try)",
        "retried_count": "count_if(NOT first_try AND good_count > 0)",
        "failed_count": "count_if(good_count = 0)",
        "no_response_count": "sum(unanswered)",
    }
    health_df = aggregate(
        polls_df,
        ["device_id"],
        **count_exprs,
        mean_good_ms="try_divide(sum(good_ms), sum(good_count))",
    )
    device_pollers_df = devices_df.select("device_id", "poller")
    return device_pollers_df.join(health_df, "device_id", "left").fillna(
        0, list(count_exprs)
    )


def find_cycle_overruns(
    attempts_df: DataFrame, interval_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Return cycles that exceeded the polling interval, with the last device to finish in each."""
    polls_df = aggregate(
        attempts_df,
        _POLL_KEYS,
        started_at="min(requested_at)",
        ended_at=f"max({_ENDED_AT})",
        attempt_count="count(*)",
    )
    cycles_df = aggregate(
        polls_df,
        ["cycle_id"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        device_count="count(*)",
        attempt_count="sum(attempt_count)",
        slowest_device_id="min_by(device_id, struct(-unix_micros(ended_at), device_id))",
    )
    return cycles_df.where(
        f"ended_at > {add_seconds('started_at', interval_seconds)}"
    ).selectExpr(
        "cycle_id",
        "started_at",
        f"{seconds_between('started_at', 'ended_at')} AS duration_seconds",
        "device_count",
        "attempt_count",
        "slowest_device_id",
    )


def schedule_cycles(
    attempts_df: DataFrame,
    devices_df: DataFrame,
    interval_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Compute cycle start times, assuming pollers sleep for the remainder of each interval.

    A cycle is assigned to the poller of its lowest device id. It gets a `warning` if it takes the
    full interval or longer.
    """
    interval_micros = round(interval_seconds * MICROS)
    cycles_df = aggregate(
        attempts_df,
        ["cycle_id"],
        device_id="min(device_id)",
        started_at="min(requested_at)",
        duration=f"unix_micros(max({_ENDED_AT})) - unix_micros(min(requested_at))",
    )
    assigned_df = derive(
        cycles_df.join(devices_df.select("device_id", "poller"), "device_id", "left"),
        poller="coalesce(poller, 'unlisted')",
        period=f"greatest(duration, {interval_micros})",
    )
    warning_expr = f"format_string({text(OVERRUN_WARNING)}, duration / {MICROS}, {interval_seconds})"
    return add_preceding_aggregate(
        assigned_df, ["poller"], ["started_at", "cycle_id"], "sum", "period"
    ).selectExpr(
        "cycle_id",
        "poller",
        f"coalesce(earlier, 0) / {MICROS} AS start_seconds",
        f"duration / {MICROS} AS duration_seconds",
        f"(period - duration) / {MICROS} AS wait_seconds",
        "period = duration AS warned",
        f"if(period = duration, {warning_expr}, NULL) AS warning",
    )
