"""Multivariate anomaly detection for readings that are in range but unusual for their device."""

from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from millwatch.functions.literals import instant, number
from millwatch.models.moments import compute_moment_sums
from millwatch.operators.classify import deduplicate_by_seq
from millwatch.operators.frames import broadcast_if_small, derive, derive_once
from millwatch.rules import MEASURES, STANDARD_RULES, QualityRules
from millwatch.storage.scratch import checkpoint_dataframe

MIN_PROFILE_READINGS = 20
VARIANCE_REGULARISATION = 0.01

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46

_AXES = range(len(MEASURES))
_AXIS_PAIRS = list(combinations_with_replacement(_AXES, 2))


def _covariance(i: int, j: int) -> str:
    product = f"products[{_AXIS_PAIRS.index((min(i, j), max(i, j)))}]"
    regularisation = VARIANCE_REGULARISATION if i == j else 0.0
    return f"({product} - sums[{i}] * sums[{j}] / size) / (size - 1) + {number(regularisation)}"


def _invert_matrix(matrix: str) -> str:
    """Build SQL for in-place Gauss-Jordan inversion. Positive definite input needs no pivoting."""
    return f"""aggregate(sequence(0, {_AXES[-1]}), {matrix}, (m, k) ->
        transform(m, (row, i) -> transform(row, (cell, j) -> CASE
            WHEN i = k AND j = k THEN 1 / cell
            WHEN i = k THEN cell / m[k][k]
            WHEN j = k THEN -cell / m[k][k]
            ELSE cell - m[i][k] * m[k][j] / m[k][k] END)))"""


def fit_profiles(history: DataFrame) -> DataFrame:
    """Compute the mean vector and inverse covariance matrix of each device with enough history."""
    moments = compute_moment_sums(history, ["device_id"], MEASURES).where(
        f"size >= {MIN_PROFILE_READINGS}"
    )
    covariance_rows = ", ".join(
        f"array({', '.join(_covariance(i, j) for j in _AXES)})" for i in _AXES
    )
    return derive_once(
        moments, inverse=_invert_matrix(f"array({covariance_rows})")
    ).selectExpr(
        "device_id",
        *(f"sums[{i}] / size AS mean{i}" for i in _AXES),
        *(f"inverse[{i}][{j}] AS inverse{i}{j}" for i, j in _AXIS_PAIRS),
    )


def score_anomalies(
    timeline: DataFrame, train_cutoff: datetime, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Score in-range, non-failing readings by squared Mahalanobis distance from device history."""
    healthy = timeline.where(f"is_fail IS NOT TRUE AND {rules.in_range(*MEASURES)}")
    history = deduplicate_by_seq(
        healthy.where(f"ts < {instant(train_cutoff)}"), *MEASURES
    )
    profiles = broadcast_if_small(checkpoint_dataframe(fit_profiles(history)))
    to_score = healthy.where(f"ts >= {instant(train_cutoff)}").join(
        profiles, "device_id"
    )
    centred = derive(
        to_score, **{f"offset{i}": f"{MEASURES[i]} - mean{i}" for i in _AXES}
    )
    terms = (
        f"{1 if i == j else 2} * inverse{i}{j} * offset{i} * offset{j}"
        for i, j in _AXIS_PAIRS
    )
    scored = deduplicate_by_seq(centred, "ts", f"{' + '.join(terms)} AS score")
    return derive(scored, is_anomaly=f"score > {ANOMALY_THRESHOLD}")
