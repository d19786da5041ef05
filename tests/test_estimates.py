"""Test that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from millwatch.operators import audits, frames
from millwatch.operators.normal_bands import compute_sigma_clipped_bands
from millwatch.operators.statistics import distinct_readings
from millwatch.plans.audits import approx_collection_delay, approx_distinct_readings
from millwatch.plans.classification import RULE_SET_WHAT_IF_SQL, rule_set_what_if
from millwatch.plans.sensors import (
    ROLLING_SENSOR_OUTLIERS_SQL,
    SIGMA_CLIPPED_LIMITS_SQL,
    approx_measure_quantiles,
    rolling_sensor_outliers,
)
from millwatch.plans.shared_sql import CLASSIFIED_CTE, UNPIVOT_MEASURES
from millwatch.sources.captures import read_table
from tests.helpers import assert_matches_sql, rows, run_sql

RANK_ERROR = 0.002


def _assert_quantiles(values, estimates, probabilities):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + RANK_ERROR) * len(values)
        assert bisect_right(values, estimate) >= (probability - RANK_ERROR) * len(
            values
        )


def test_approx_measure_quantiles_within_rank_error(spark, any_capture):
    _, exact = run_sql(
        any_capture,
        f"""SELECT device_id, measure_name, count(*), list(value ORDER BY value)
        FROM (SELECT device_id, {UNPIVOT_MEASURES} FROM readings)
        WHERE device_id BETWEEN 1 AND 100 AND isfinite(value) GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimated = sorted(rows(approx_measure_quantiles(spark, any_capture)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        _assert_quantiles(expected[3], actual[3:], [0.01, 0.5, 0.99])


def test_approx_collection_delay_within_rank_error(spark, any_capture):
    _, exact = run_sql(
        any_capture,
        f"""WITH {CLASSIFIED_CTE}
        SELECT date_trunc('hour', ts), count(*),
            count(*) FILTER (collected >= date_trunc('hour', ts) + INTERVAL 70 MINUTE),
            list_sort(list((epoch_us(collected) - epoch_us(ts)) / 1e6))
        FROM timed WHERE ts IS NOT NULL AND collected IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimated = sorted(rows(approx_collection_delay(spark, any_capture)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:3] == expected[:3]
        _assert_quantiles(expected[3], actual[3:], [0.5, 0.95, 0.99])


def test_approx_distinct_readings_within_tolerance(spark, any_capture):
    _, exact = run_sql(
        any_capture,
        f"""WITH {CLASSIFIED_CTE}
        SELECT period, count(*), count(DISTINCT (device_id, ts))
        FROM (SELECT *, unnest([strftime(ts, '%Y%m%d%H'), strftime(ts, '%Y%m%d'), 'all']) AS period
            FROM timed)
        WHERE ts IS NOT NULL AND device_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    estimated = sorted(rows(approx_distinct_readings(spark, any_capture)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2] == pytest.approx(expected[2], rel=0.05, abs=2)


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    readings_df = spark.range(30_000, numPartitions=1).selectExpr(
        "id div 3000 AS device_id",
        """date_format(timestamp_seconds(id % 3000), "yyyy-MM-dd'T'HH:mm:ss'Z'") AS time_text""",
    )
    baseline, with_duplicates = (
        sorted(rows(distinct_readings(df), "period", "distinct_estimate"))
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_sigma_clipping_works_without_broadcast_or_arrow_udfs(
    spark, odd_capture, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    bands_df = compute_sigma_clipped_bands(read_table(spark, odd_capture, "readings"))
    bands_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert_matches_sql(bands_df, odd_capture, SIGMA_CLIPPED_LIMITS_SQL)


def test_rolling_outliers_match_sql_above_broadcast_threshold(
    spark, odd_capture, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    outliers_df = rolling_sensor_outliers(spark, odd_capture)
    assert_matches_sql(outliers_df, odd_capture, ROLLING_SENSOR_OUTLIERS_SQL)


def test_all_rule_sets_are_evaluated_across_multiple_scans(
    spark, odd_capture, monkeypatch
):
    monkeypatch.setattr(audits, "RULE_SETS_PER_SCAN", 2)
    assert_matches_sql(
        rule_set_what_if(spark, odd_capture), odd_capture, RULE_SET_WHAT_IF_SQL
    )
