"""Per-device gauges as (`metric`, `device`, `value`) rows and in the Prometheus text format."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from millwatch.functions.literals import text
from millwatch.operators.classify import (
    derive_metrics,
    fill_defaults,
    filter_known_devices,
    parse_event_time,
)
from millwatch.operators.frames import aggregate, derive, explode_cases, unpivot_present
from millwatch.operators.summary import round_error_rate
from millwatch.rules import MEASURES
from millwatch.schemas import DERIVED_METRIC_COLUMNS, ERROR_METRIC_COLUMNS

LIVE_METRICS = (*MEASURES, "is_fail", *DERIVED_METRIC_COLUMNS)
SUMMARY_METRICS = {f"{column}_summary": column for column in ERROR_METRIC_COLUMNS}
DEFAULT_PREFIX = "plant_"

HELP_TEXTS = {
    "sensor1": "Latest temperature",
    "sensor2": "Latest humidity",
    "sensor3": "Latest pressure",
    "motor1": "Latest speed of the first motor in rpm",
    "motor2": "Latest speed of the second motor in rpm",
    "motor3": "Latest speed of the third motor in rpm",
    "is_fail": "1 if the device reports a failure, else 0",
    "sensor_avg": "Mean of the three sensors",
    "motor_total": "Sum of the three motor speeds",
    "total_count_summary": "Readings in the summarised hour",
    "error_count_summary": "Alerts in the summarised hour",
    "error_rate_summary": "Alerts per hundred readings in the summarised hour",
}

_DEVICE_LABEL_EXPR = "string(device_id) AS device"
_PREFIX_PATTERN = re.compile(r"([a-zA-Z_:][a-zA-Z0-9_:]*)?")


def _derive_live_metrics(readings: DataFrame) -> DataFrame:
    enriched = derive_metrics(
        fill_defaults(parse_event_time(filter_known_devices(readings)))
    )
    return derive(enriched, **{metric: f"double({metric})" for metric in LIVE_METRICS})


def _unpivot_gauges(
    df: DataFrame, id_columns: Sequence[str], value_column: str
) -> DataFrame:
    return unpivot_present(
        df,
        id_columns,
        {metric: metric for metric in LIVE_METRICS},
        "metric",
        value_column,
    )


def build_gauge_samples(readings: DataFrame) -> DataFrame:
    """Unpivot each reading into up to nine samples, one per non-null live metric."""
    return _unpivot_gauges(
        _derive_live_metrics(readings), ["seq", "ts", _DEVICE_LABEL_EXPR], "value"
    )


def get_latest_gauges(readings: DataFrame) -> DataFrame:
    """Return the latest sample for each device and live metric, with its `ts` and `seq`.

    Samples are ordered by event time, so a late reading never overwrites a newer one. Null values
    leave the previous value in place. When streaming, the state holds one row per device.
    """
    latest_exprs = {
        metric: f"max(CASE WHEN {metric} IS NOT NULL THEN struct(ts, seq, {metric} AS value) END)"
        for metric in LIVE_METRICS
    }
    latest_by_device = aggregate(
        _derive_live_metrics(readings), ["device_id"], **latest_exprs
    )
    samples = _unpivot_gauges(latest_by_device, [_DEVICE_LABEL_EXPR], "sample")
    return samples.selectExpr(
        "metric", "device", "sample.value", "sample.ts", "sample.seq"
    )


def build_gauge_table(live_gauges: DataFrame, hour_summary: DataFrame) -> DataFrame:
    """Union the live gauges with the three metrics of an hourly summary."""
    metric_exprs = {
        metric: f"double({column})" for metric, column in SUMMARY_METRICS.items()
    }
    summary_gauges = unpivot_present(
        round_error_rate(hour_summary),
        [_DEVICE_LABEL_EXPR],
        metric_exprs,
        "metric",
        "value",
    )
    return live_gauges.select("metric", "device", "value").unionByName(summary_gauges)


def check_prefix(prefix: str) -> None:
    if not _PREFIX_PATTERN.fullmatch(prefix):
        raise ValueError(f"{prefix!r} cannot start a metric name")


def render_gauges(gauges: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Render gauges as sorted Prometheus `line` rows: HELP, TYPE and samples for each metric."""
    check_prefix(prefix)
    headers = [
        {"metric": text(metric), "line_kind": text(kind), "line": text(line)}
        for metric, help_text in HELP_TEXTS.items()
        for kind, line in (
            ("HELP", f"# HELP {prefix}{metric} {help_text}"),
            ("TYPE", f"# TYPE {prefix}{metric} gauge"),
        )
    ]
    label_expr = (
        r"""replace(replace(replace(device, '\\', '\\\\'), '"', '\\"'), '\n', '\\n')"""
    )
    value_expr = """CASE value WHEN double('inf') THEN '+Inf' WHEN double('-inf') THEN '-Inf'
        ELSE string(value) END"""
    samples = gauges.selectExpr(
        "metric",
        "'sample' AS line_kind",
        f"""concat('{prefix}', metric, '{{device="', {label_expr}, '"}} ', {value_expr}) AS line""",
    )
    lines = explode_cases(
        gauges.sparkSession.range(1, numPartitions=1), [], headers
    ).unionByName(samples)
    return lines.orderBy("metric", "line")


def parse_scrape(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Parse gauges from Prometheus `line` rows, stripping the prefix from metric names."""
    name_pattern = f"{re.escape(prefix)}({'|'.join(HELP_TEXTS)})"
    sample_pattern = text(rf'(?s)\A{name_pattern}\{{device="(.*)"\}} (\S+)\z')
    metric_expr, label_expr, value_expr = (
        f"regexp_extract(line, {sample_pattern}, {group})" for group in (1, 2, 3)
    )
    device_expr = rf"""array_join(transform(split({label_expr}, r'\\\\'),
        part -> replace(replace(part, '\\n', '\n'), '\\"', '"')), '\\')"""
    return lines.where(f"line RLIKE {sample_pattern}").selectExpr(
        f"{metric_expr} AS metric",
        f"{device_expr} AS device",
        f"double({value_expr}) AS value",
    )
