"""Exact and approximate descriptive statistics for the measures, each computed in one scan."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame

from millwatch.functions.literals import numbers, text
from millwatch.functions.measures import finite_or_null, latest
from millwatch.functions.times import (
    HOUR,
    MINUTE,
    parse_collection_time,
    interval_start,
    add_seconds,
    seconds_between,
)
from millwatch.operators.classify import filter_known_devices, parse_event_time
from millwatch.operators.frames import aggregate, derive, derive_once, explode_cases
from millwatch.rules import MEASURES, STANDARD_RULES, QualityRules

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8 percent.
SKETCH_BITS = 14

# An hour is summarised ten minutes after it ends.
SUMMARY_DUE_SECONDS = HOUR + 10 * MINUTE


def _approx_quantiles_sql(value_expr: str, quantiles: Mapping[str, float]) -> str:
    return f"percentile_approx({value_expr}, {numbers(quantiles.values())}, {QUANTILE_ACCURACY})"


def _unpack_quantiles(array_col: str, quantiles: Mapping[str, float]) -> dict[str, str]:
    return {name: f"{array_col}[{index}]" for index, name in enumerate(quantiles)}


def _nullify_non_finite_measures(readings_df: DataFrame) -> DataFrame:
    return derive(readings_df, **{name: finite_or_null(name) for name in MEASURES})


def roll_up_by_minute(timeline_df: DataFrame) -> DataFrame:
    """Compute count, min, max, mean and last of finite values per device, minute and measure."""
    aggs = {
        "value_count": "count({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
        "mean_value": "try_divide(sum({0}), count({0}))",
        "last_value": latest("{0}"),
    }
    per_minute_df = aggregate(
        _nullify_non_finite_measures(timeline_df),
        [f"{interval_start('ts', MINUTE)} AS minute_start", "device_id"],
        **{
            f"{m}_{stat}": template.format(m)
            for m in MEASURES
            for stat, template in aggs.items()
        },
    )
    measure_cases = [
        {"measure_name": text(name)} | {stat: f"{name}_{stat}" for stat in aggs}
        for name in MEASURES
    ]
    return explode_cases(
        per_minute_df, ["device_id", "minute_start"], measure_cases
    ).where("value_count > 0")


def compute_correlations(
    readings_df: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Compute Pearson correlations per device and measure pair, over rows with both in range."""
    in_range_df = derive(
        readings_df.where(rules.in_fleet),
        **{
            name: f"CASE WHEN {rules.in_range(name)} THEN double({name}) END"
            for name in MEASURES
        },
    )
    pairs = list(combinations(MEASURES, 2))
    pair_cases = [
        {"pair": str(index), "a": a, "b": b} for index, (a, b) in enumerate(pairs)
    ]
    paired_df = derive(
        explode_cases(in_range_df, ["device_id"], pair_cases),
        a="CASE WHEN b IS NOT NULL THEN a END",
        b="CASE WHEN a IS NOT NULL THEN b END",
    )
    correlations_df = aggregate(
        paired_df,
        ["device_id", "pair"],
        pair_count="count(a)",
        correlation="""CASE WHEN min(a) < max(a) AND min(b) < max(b)
            THEN try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) END""",
    )
    a_names, b_names = (", ".join(map(text, names)) for names in zip(*pairs))
    return correlations_df.selectExpr(
        "device_id",
        f"array({a_names})[pair] AS measure_a",
        f"array({b_names})[pair] AS measure_b",
        "pair_count",
        "correlation",
    )


def estimate_measure_quantiles(
    readings_df: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per device and measure."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    per_device_df = aggregate(
        _nullify_non_finite_measures(readings_df.where(rules.in_fleet)),
        ["device_id"],
        **{f"{name}_count": f"count({name})" for name in MEASURES},
        **{name: _approx_quantiles_sql(name, quantiles) for name in MEASURES},
    )
    measure_cases = [
        {
            "measure_name": text(name),
            "value_count": f"{name}_count",
            **_unpack_quantiles(name, quantiles),
        }
        for name in MEASURES
    ]
    return explode_cases(per_device_df, ["device_id"], measure_cases).where(
        "value_count > 0"
    )


def estimate_collection_delays(readings_df: DataFrame) -> DataFrame:
    """Estimate delay percentiles per event hour and count readings too late for its summary."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    timestamped_df = derive_once(
        parse_event_time(readings_df), collected=parse_collection_time("collected_at")
    )
    hour_start = interval_start("ts", HOUR)
    hourly_df = aggregate(
        timestamped_df.where("ts IS NOT NULL AND collected IS NOT NULL"),
        [f"{hour_start} AS hour_start"],
        reading_count="count(*)",
        missed_count=f"count_if(collected >= {add_seconds(hour_start, SUMMARY_DUE_SECONDS)})",
        delays=_approx_quantiles_sql(seconds_between("ts", "collected"), quantiles),
    )
    return derive(hourly_df, **_unpack_quantiles("delays", quantiles)).drop("delays")


def distinct_readings(readings_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct device-seconds per hour, per day and overall.

    Only the hourly HLL sketches are built from readings. Daily and overall estimates merge them.
    """
    hourly_df = aggregate(
        parse_event_time(filter_known_devices(readings_df)).where("ts IS NOT NULL"),
        [f"{interval_start('ts', HOUR)} AS hour_start"],
        row_count="count(*)",
        sketch=f"hll_sketch_agg(xxhash64(device_id, ts), {SKETCH_BITS})",
    )
    period_exprs = [
        f"date_format(hour_start, '{fmt}')" for fmt in ("yyyyMMddHH", "yyyyMMdd")
    ]
    merged_df = aggregate(
        explode_cases(
            hourly_df,
            ["row_count", "sketch"],
            [{"period": p} for p in (*period_exprs, "'all'")],
        ),
        ["period"],
        row_count="sum(row_count)",
        sketch="hll_union_agg(sketch)",
    )
    # The estimate of an unmerged sketch depends on insertion order. Union the sketch with itself
    # so that the estimate depends only on the values.
    estimate_expr = (
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS distinct_estimate"
    )
    return merged_df.selectExpr("period", "row_count", estimate_expr)
