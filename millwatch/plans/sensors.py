"""Queries for measure statistics and sensor anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators.classify import build_fleet_timeline
from millwatch.operators.normal_bands import compute_sigma_clipped_bands
from millwatch.operators.sensor_faults import find_rolling_outliers, find_stuck_runs
from millwatch.operators.statistics import (
    compute_correlations,
    estimate_measure_quantiles,
    roll_up_by_minute,
)
from millwatch.plans.shared_sql import UNPIVOT_MEASURES, TIMELINE_CTE
from millwatch.sources.captures import read_table

_SENSOR_VALUES_CTE = f"""{TIMELINE_CTE},
sensor_values AS (
    SELECT DISTINCT * FROM (SELECT seq, device_id, ts, {UNPIVOT_MEASURES} FROM timeline)
    WHERE measure_name LIKE 'sensor%' AND isfinite(value)
)"""


def measure_minute_rollup(spark: SparkSession, capture: str) -> DataFrame:
    """Downsample each measure to one row per device and minute."""
    return roll_up_by_minute(
        build_fleet_timeline(read_table(spark, capture, "readings"))
    )


MEASURE_MINUTE_ROLLUP_SQL = f"""
WITH {TIMELINE_CTE}
SELECT device_id, date_trunc('minute', ts) AS minute_start, measure_name, count(*) AS value_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    last(value ORDER BY ts, seq) AS last_value
FROM (SELECT *, {UNPIVOT_MEASURES} FROM timeline) WHERE isfinite(value) GROUP BY 1, 2, 3
"""


def measure_correlations(spark: SparkSession, capture: str) -> DataFrame:
    """Compute pairwise correlations of the sensor and motor measures for each device."""
    return compute_correlations(read_table(spark, capture, "readings"))


MEASURE_CORRELATIONS_SQL = f"""
WITH measures AS (
    SELECT row_id, device_id, unnest(range(6)) AS place, {UNPIVOT_MEASURES}
    FROM (SELECT *, row_number() OVER (ORDER BY seq) AS row_id FROM readings)
    WHERE device_id BETWEEN 1 AND 100
),
paired AS (
    SELECT a.device_id, a.measure_name AS measure_a, b.measure_name AS measure_b, a.value AS x,
        b.value AS y, x BETWEEN 0 AND a.high AND y BETWEEN 0 AND b.high AS usable
    FROM measures AS a JOIN measures AS b ON a.row_id = b.row_id AND a.place < b.place
)
SELECT device_id, measure_a, measure_b, count(*) FILTER (usable) AS pair_count,
    if(count(DISTINCT x) FILTER (usable) > 1 AND count(DISTINCT y) FILTER (usable) > 1,
        corr(x, y) FILTER (usable), NULL) AS correlation
FROM paired GROUP BY 1, 2, 3
"""


def approx_measure_quantiles(spark: SparkSession, capture: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per device and measure."""
    return estimate_measure_quantiles(read_table(spark, capture, "readings"))


def stuck_sensor_runs(spark: SparkSession, capture: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor was stuck at one value."""
    return find_stuck_runs(build_fleet_timeline(read_table(spark, capture, "readings")))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {_SENSOR_VALUES_CTE},
linked AS (
    SELECT *, value = lag(value) OVER series AND epoch(ts - lag(ts) OVER series) <= 30 AS continues
    FROM sensor_values WINDOW series AS (PARTITION BY device_id, measure_name ORDER BY ts, seq)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (
        PARTITION BY device_id, measure_name ORDER BY ts, seq) AS run
    FROM linked
)
SELECT first(seq ORDER BY ts, seq) AS first_seq, measure_name, device_id, min(ts) AS first_ts,
    max(ts) AS last_ts, min(value) AS stuck_value, count(*) AS reading_count
FROM numbered GROUP BY measure_name, device_id, run HAVING epoch(last_ts - first_ts) >= 60
"""


def rolling_sensor_outliers(spark: SparkSession, capture: str) -> DataFrame:
    """Find in-range sensor values that are outliers against a rolling ten-minute baseline."""
    return find_rolling_outliers(
        build_fleet_timeline(read_table(spark, capture, "readings"))
    )


ROLLING_SENSOR_OUTLIERS_SQL = f"""
WITH {_SENSOR_VALUES_CTE}
SELECT seq, measure_name, device_id, ts, value AS sensor_value,
    count(*) OVER baseline AS baseline_count,
    (value - avg(value) OVER baseline) / stddev_samp(value) OVER baseline AS z_score
FROM sensor_values WHERE value BETWEEN 0 AND high
WINDOW baseline AS (PARTITION BY device_id, measure_name ORDER BY epoch(ts)
    RANGE BETWEEN 600 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 20 AND stddev_samp(value) OVER baseline > 0.1 AND abs(z_score) > 4
"""


def sigma_clipped_limits(spark: SparkSession, capture: str) -> DataFrame:
    """Compute sigma-clipped limits per device and sensor, an alternative to fleet-wide limits."""
    return compute_sigma_clipped_bands(read_table(spark, capture, "readings"))


SIGMA_CLIPPED_LIMITS_SQL = f"""
WITH RECURSIVE series AS (
    SELECT device_id, measure_name, count(*) AS value_count, list(value) AS kept, 0 AS passes
    FROM (SELECT DISTINCT seq, device_id, {UNPIVOT_MEASURES} FROM readings)
    WHERE device_id BETWEEN 1 AND 100 AND measure_name LIKE 'sensor%' AND isfinite(value)
    GROUP BY 1, 2
    UNION ALL
    SELECT device_id, measure_name, value_count,
        [value FOR value IN kept IF deviation = 0 OR abs(value - mean) <= 3 * deviation], passes + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM series)
    WHERE passes < 10
)
SELECT device_id, measure_name, value_count, len(kept) AS kept_count, list_avg(kept) AS mean_value,
    mean_value - 3 * list_stddev_pop(kept) AS low_limit,
    mean_value + 3 * list_stddev_pop(kept) AS high_limit
FROM series WHERE passes = 10
"""
