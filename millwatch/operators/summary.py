"""Error rates for classified readings, and single-hour views for operators to inspect.

Only ALERT counts as an error, but the total includes rows of every status. Counts are partially
aggregated before the shuffle, so a high-volume device does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwatch.functions.literals import text
from millwatch.functions.measures import ERROR_RATE
from millwatch.functions.times import DAY, HOUR, MINUTE, interval_start, add_seconds
from millwatch.hours import Hour
from millwatch.operators.classify import filter_known_devices
from millwatch.operators.frames import aggregate, derive, explode_cases
from millwatch.rules import STATUSES
from millwatch.schemas import ERROR_METRIC_COLUMNS


def _compute_error_metrics(classified_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = aggregate(
        filter_known_devices(classified_df).where("ts IS NOT NULL"),
        keys,
        total_count="count(*)",
        error_count="count_if(status = 'ALERT')",
    )
    return derive(counts_df, error_rate=ERROR_RATE)


def _top_n_per_key(df: DataFrame, key: str, order_by: str, limit: int) -> DataFrame:
    """Return the top `limit` rows per key. Spark applies the limit per task before the shuffle."""
    ranked_df = derive(
        df, position=f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    )
    return ranked_df.where(f"position <= {limit}")


def compute_error_summary(classified_df: DataFrame) -> DataFrame:
    """Compute the reading count, error count and error rate per device and event hour."""
    return _compute_error_metrics(
        classified_df, ["device_id", f"{interval_start('ts', HOUR)} AS hour_start"]
    )


def round_error_rate(summary_df: DataFrame) -> DataFrame:
    """Round the error rate to two decimal places for export, using half-even rounding."""
    return derive(summary_df, error_rate="bround(error_rate, 2)")


def combine_error_metrics(metrics_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the counts per key. The error rate is recomputed from the sums, never averaged."""
    totals_df = aggregate(
        metrics_df, keys, total_count="sum(total_count)", error_count="sum(error_count)"
    )
    return derive(totals_df, error_rate=ERROR_RATE)


def compute_window_partials(
    classified_df: DataFrame, window_minutes: int = 5
) -> DataFrame:
    """Compute partial aggregates per device and minute for sliding windows of `window_minutes`.

    The windows slide by one minute. `combine_error_metrics` merges the partials into per-window
    metrics. Pre-aggregating by minute avoids replicating every reading into each of its windows.
    """
    per_minute_df = _compute_error_metrics(
        classified_df, ["device_id", f"{interval_start('ts', MINUTE)} AS start"]
    )
    window_cases = [
        {"window_start": add_seconds("start", -offset * MINUTE)}
        for offset in range(window_minutes)
    ]
    return explode_cases(
        per_minute_df, ["device_id", *ERROR_METRIC_COLUMNS], window_cases
    )


def roll_up_errors(classified_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Roll up error metrics by device, poller and fleet, per day and for the whole period."""
    daily_df = _compute_error_metrics(
        classified_df, ["device_id", f"{interval_start('ts', DAY)} AS day"]
    )
    enriched_df = daily_df.join(
        devices_df.select("device_id", "poller"), "device_id", "left"
    )
    member_exprs = {
        "device": "string(device_id)",
        "poller": "coalesce(poller, 'unlisted')",
        "fleet": "'all'",
    }
    rollup_levels = [
        {"period": period, "scope": text(scope), "member": member}
        for period in ("date_format(day, 'yyyy-MM-dd')", "'all'")
        for scope, member in member_exprs.items()
    ]
    partials_df = explode_cases(
        enriched_df, ["total_count", "error_count"], rollup_levels
    )
    return combine_error_metrics(partials_df, ["period", "scope", "member"])


def rank_devices_by_error_rate(summary_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top devices by error rate per hour, breaking ties by higher reading count."""
    order_by = "error_rate DESC, total_count DESC, device_id"
    return _top_n_per_key(
        summary_df.where("error_count > 0"), "hour_start", order_by, limit
    ).selectExpr(
        "hour_start",
        "position",
        "device_id",
        "total_count",
        "error_count",
        "error_rate",
    )


def filter_hour(readings_df: DataFrame, hour: Hour) -> DataFrame:
    """Return the readings whose `ts` falls within the given hour.

    A time zone offset shifts the raw date by at most one day, so a coarse filter on `time_text`
    can be pushed down to the scan.
    """
    start_date, end_date = (
        hour.shifted(offset_hours).date for offset_hours in (-24, 48)
    )
    pushdown_filter = f"time_text >= '{start_date}' AND time_text < '{end_date}'"
    return readings_df.where(f"{pushdown_filter} AND {hour.contains('ts')}")


def count_by_status(classified_df: DataFrame) -> DataFrame:
    """Return a row count for all three statuses, with outcome SUCCESS if nonzero, else FAIL."""
    counts_df = aggregate(
        classified_df, [], **{s: f"count_if(status = '{s}')" for s in STATUSES}
    )
    unpivoted_df = explode_cases(
        counts_df, [], [{"status": text(s), "row_count": f"`{s}`"} for s in STATUSES]
    )
    return derive(unpivoted_df, outcome="if(row_count > 0, 'SUCCESS', 'FAIL')")


def preview_hour(hour_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return an hour's first `limit` rows per status, sorted by minute and then ingestion order."""
    return _top_n_per_key(hour_df, "status", "minute, seq", limit)
