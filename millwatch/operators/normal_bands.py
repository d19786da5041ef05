"""Compute the normal operating band for each device and sensor using sigma clipping.

Each pass discards values more than `SIGMAS` standard deviations from the mean of the remaining
values. All passes use a histogram of distinct values, which stays small for a fixed-precision
sensor regardless of the number of readings.
"""

from pyspark.sql import DataFrame

from millwatch.functions.measures import finite_or_null
from millwatch.operators.classify import deduplicate_by_seq
from millwatch.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    unpivot_present,
)
from millwatch.rules import SENSORS, STANDARD_RULES, QualityRules
from millwatch.storage.scratch import checkpoint_dataframe

SIGMAS = 3
MAX_PASSES = 10

_SERIES_KEYS = ["device_id", "measure_name"]


def _compute_series_stats(histogram: DataFrame) -> DataFrame:
    """Compute the range, mean and standard deviation of each series.

    Uses a two-pass algorithm to avoid catastrophic cancellation with large values.
    """
    means = aggregate(
        histogram,
        _SERIES_KEYS,
        mean_value="if(count(*) = 1, min(value), sum(value * weight) / sum(weight))",
    )
    return checkpoint_dataframe(
        aggregate(
            histogram.join(
                broadcast_if_small(checkpoint_dataframe(means)), _SERIES_KEYS
            ),
            [*_SERIES_KEYS, "mean_value"],
            kept_count="sum(weight)",
            deviation="sqrt(sum(pow(value - mean_value, 2) * weight) / sum(weight))",
            lowest="min(value)",
            highest="max(value)",
        )
    )


def _within_sigmas_sql(column: str) -> str:
    return f"abs({column} - mean_value) <= {SIGMAS} * deviation"


def _sigma_clip(histogram: DataFrame) -> DataFrame:
    """Iteratively remove outliers and return the final statistics for each series.

    Inliers always form a contiguous range, so each pass can filter the original histogram.
    """
    stats = _compute_series_stats(histogram)
    total_counts = stats.selectExpr(*_SERIES_KEYS, "kept_count AS value_count")
    for _ in range(MAX_PASSES):
        if stats.where(
            f"NOT ({_within_sigmas_sql('lowest')} AND {_within_sigmas_sql('highest')})"
        ).isEmpty():
            break
        with_stats = histogram.join(broadcast_if_small(stats), _SERIES_KEYS)
        inliers = with_stats.where(
            f"value BETWEEN lowest AND highest AND {_within_sigmas_sql('value')}"
        )
        stats = _compute_series_stats(inliers.select(histogram.columns))
    return total_counts.join(stats, _SERIES_KEYS)


def compute_sigma_clipped_bands(
    readings: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return the sigma-clipped mean and band limits for each fleet device and sensor."""
    sensor_values = unpivot_present(
        deduplicate_by_seq(readings.where(rules.in_fleet), *SENSORS),
        ["device_id"],
        {name: finite_or_null(name) for name in SENSORS},
        "measure_name",
        "value",
    )
    histogram = checkpoint_dataframe(
        aggregate(sensor_values, [*_SERIES_KEYS, "value"], weight="count(*)")
    )
    bands = derive(
        _sigma_clip(histogram),
        low_limit=f"mean_value - {SIGMAS} * deviation",
        high_limit=f"mean_value + {SIGMAS} * deviation",
    )
    return bands.selectExpr(
        *_SERIES_KEYS,
        "value_count",
        "kept_count",
        "mean_value",
        "low_limit",
        "high_limit",
    )
