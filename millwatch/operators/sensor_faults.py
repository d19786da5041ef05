"""Detect sensor faults that static thresholds miss: stuck values and rolling outliers."""

from pyspark.sql import DataFrame

from millwatch.functions.literals import text
from millwatch.functions.measures import finite_or_null
from millwatch.functions.times import add_seconds
from millwatch.operators.classify import deduplicate_by_seq
from millwatch.operators.frames import (
    aggregate,
    broadcast_if_small,
    derive,
    explode_cases,
)
from millwatch.operators.ordering import Sessionizer
from millwatch.rules import SENSORS, SILENCE_SECONDS, STANDARD_RULES, QualityRules
from millwatch.storage.scratch import checkpoint_dataframe

MIN_BASELINE_COUNT = 20
MIN_DEVIATION = 0.1
MAX_Z_SCORE = 4

_BASELINES_PER_BLOCK = 12
_NEIGHBOURING_SLOTS = [{"slot": slot} for slot in ("slot - 1", "slot", "slot + 1")]
_SENSOR_VALUE_EXPR = (
    f"CASE measure_name {' '.join(f'WHEN {text(s)} THEN {s}' for s in SENSORS)} END"
)


def _find_stuck_candidates(values_df: DataFrame, slot_seconds: int) -> DataFrame:
    """Return readings in or adjacent to time slots where a sensor was constant, with its name.

    A run lasting at least two slots spans a full slot, so all of its readings are included.
    """
    slotted_df = derive(values_df, slot=f"floor(unix_seconds(ts) / {slot_seconds})")
    slots_df = aggregate(
        slotted_df,
        ["device_id", "slot"],
        **{name: f"min({name}) = max({name})" for name in SENSORS},
    )
    sensor_cases = [{"measure_name": text(name), "frozen": name} for name in SENSORS]
    constant_df = explode_cases(slots_df, ["device_id", "slot"], sensor_cases).where(
        "frozen"
    )
    candidate_slots_df = explode_cases(
        constant_df, ["device_id", "measure_name"], _NEIGHBOURING_SLOTS
    ).distinct()
    return slotted_df.join(
        broadcast_if_small(checkpoint_dataframe(candidate_slots_df)),
        ["device_id", "slot"],
    )


def find_stuck_runs(
    timeline_df: DataFrame, min_seconds: int = 60, gap_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return runs of at least `min_seconds` in which a sensor reported exactly the same value.

    An initial scan selects candidate readings. These are range-partitioned into evenly sized
    slices, which also handles skew from a high-volume device or second.
    """
    if min_seconds < 2 * gap_seconds:
        raise ValueError("A run must last at least twice the gap that it may bridge")
    values_df = derive(timeline_df, **{name: finite_or_null(name) for name in SENSORS})
    candidates_df = deduplicate_by_seq(
        _find_stuck_candidates(values_df, gap_seconds),
        "measure_name",
        "ts AS first_ts",
        f"{_SENSOR_VALUE_EXPR} AS stuck_value",
    ).where("stuck_value IS NOT NULL")
    intervals_df = derive(
        candidates_df.repartitionByRange(
            "device_id", "measure_name", "first_ts", "seq"
        ),
        slice="spark_partition_id()",
        last_ts="first_ts",
        reading_count="1L",
    )
    sessionizer = Sessionizer(
        keys=["device_id", "measure_name"],
        gap_seconds=gap_seconds,
        labels=["stuck_value"],
        totals=["reading_count"],
        tie_breaks=["seq"],
    )
    meets_min_duration = f"last_ts >= {add_seconds('first_ts', min_seconds)}"
    return sessionizer.find(
        intervals_df, block="slice", keep=meets_min_duration
    ).selectExpr(
        "seq AS first_seq",
        "measure_name",
        "device_id",
        "first_ts",
        "last_ts",
        "stuck_value",
        "reading_count",
    )


def _compute_rolling_sums(
    per_second_df: DataFrame, columns: list[str], window_seconds: int
) -> DataFrame:
    """Replace each column with its per-device sum over the preceding `window_seconds`.

    Windows are partitioned by time block, and the tail of each block is replicated into the next.
    Each sum is the difference of two cumulative sums, so its cost is independent of window length.
    """
    block_seconds = window_seconds * _BASELINES_PER_BLOCK
    source_block, last_block = (
        f"floor((second + {offset}) / {block_seconds})"
        for offset in (0, window_seconds)
    )
    blocked_df = per_second_df.selectExpr(
        "*", f"explode(sequence({source_block}, {last_block})) AS block"
    )

    def cumsum_sql(column: str, seconds_ago: int) -> str:
        return f"""coalesce(sum({column}) OVER (PARTITION BY device_id, block ORDER BY second
            RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds_ago} PRECEDING), 0)"""

    sum_exprs = {
        name: f"{cumsum_sql(name, 1)} - {cumsum_sql(name, window_seconds + 1)}"
        for name in columns
    }
    return (
        derive(blocked_df, **sum_exprs).where(f"block = {source_block}").drop("block")
    )


def _find_outlier_seconds(values_df: DataFrame, window_seconds: int) -> DataFrame:
    """Return the device-seconds that contain an outlier, with the affected sensor's baseline."""
    additive_aggs = {
        "count": "count({0})",
        "total": "sum({0})",
        "squares": "sum({0} * {0})",
    }
    aggs = {**additive_aggs, "least": "min({0})", "greatest": "max({0})"}
    per_second_df = aggregate(
        values_df.distinct(),
        ["device_id", "second"],
        **{
            f"{s}_{stat}": template.format(s)
            for s in SENSORS
            for stat, template in aggs.items()
        },
    )
    rolling_df = _compute_rolling_sums(
        per_second_df,
        [f"{s}_{stat}" for s in SENSORS for stat in additive_aggs],
        window_seconds,
    )
    sensor_cases = [
        {"measure_name": text(name)} | {stat: f"{name}_{stat}" for stat in aggs}
        for name in SENSORS
    ]
    variance_expr = "try_divide(squares - total * try_divide(total, count), count - 1)"
    baselines_df = derive(
        explode_cases(rolling_df, ["device_id", "second"], sensor_cases),
        mean="try_divide(total, count)",
        deviation=f"sqrt(greatest({variance_expr}, 0))",
    )
    outlier_seconds_df = baselines_df.where(
        f"""count >= {MIN_BASELINE_COUNT} AND deviation > {MIN_DEVIATION}
        AND try_divide(greatest(`greatest` - mean, mean - `least`), deviation) > {MAX_Z_SCORE}"""
    )
    return outlier_seconds_df.selectExpr(
        "device_id",
        "second",
        "measure_name",
        "count AS baseline_count",
        "mean",
        "deviation",
    )


def find_rolling_outliers(
    timeline_df: DataFrame,
    rules: QualityRules = STANDARD_RULES,
    baseline_seconds: int = 600,
) -> DataFrame:
    """Return in-range sensor values that are z-score outliers for the device's rolling baseline.

    Baselines are built from per-second aggregates. Only the few seconds whose minimum or maximum
    is an outlier are joined back to their readings.
    """
    values_df = timeline_df.selectExpr(
        "seq",
        "device_id",
        "unix_seconds(ts) AS second",
        *(
            f"CASE WHEN {rules.in_range(name)} THEN {name} END AS {name}"
            for name in SENSORS
        ),
    )
    outlier_seconds_df = broadcast_if_small(
        checkpoint_dataframe(_find_outlier_seconds(values_df, baseline_seconds))
    )
    candidates_df = derive(
        values_df.join(outlier_seconds_df, ["device_id", "second"]),
        sensor_value=_SENSOR_VALUE_EXPR,
    )
    scored_df = candidates_df.selectExpr(
        "seq",
        "measure_name",
        "device_id",
        "timestamp_seconds(second) AS ts",
        "sensor_value",
        "baseline_count",
        "(sensor_value - mean) / deviation AS z_score",
    )
    return scored_df.where(f"abs(z_score) > {MAX_Z_SCORE}").distinct()
