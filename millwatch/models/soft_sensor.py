"""Estimate temperature from the other five measures, to impute gaps and cross-check the sensor."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from millwatch.functions.literals import instant
from millwatch.models.moments import (
    linear_combination_sql,
    compute_mean_and_scatter,
    compute_moment_sums,
)
from millwatch.operators.classify import deduplicate_by_seq
from millwatch.rules import MEASURES, STANDARD_RULES, QualityRules

TARGET, *PREDICTORS = MEASURES

# Added to each variance, so that a constant predictor gets zero weight.
_RIDGE_PENALTY = 1e-4


def fit_soft_sensor(history: DataFrame) -> str:
    """Fit a ridge regression and return SQL predicting `observed` (null if there is no history)."""
    moments = compute_moment_sums(history, [], [*PREDICTORS, "observed"]).first()
    if not moments.size:
        return "double(NULL)"
    mean, scatter = compute_mean_and_scatter(*moments)
    covariance = scatter / moments.size
    regularised = covariance[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(PREDICTORS))
    weights = np.linalg.solve(regularised, covariance[:-1, -1])
    return linear_combination_sql(mean[-1] - weights @ mean[:-1], weights, PREDICTORS)


def estimate_temperature(
    timeline: DataFrame, train_cutoff: datetime, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Train on readings before `train_cutoff`, and estimate the temperature of the rest."""
    valid_readings = deduplicate_by_seq(
        timeline.where(rules.in_range(*PREDICTORS)),
        *PREDICTORS,
        f"ts < {instant(train_cutoff)} AS is_history",
        f"CASE WHEN {rules.in_range(TARGET)} THEN {TARGET} END AS observed",
    )
    estimate_sql = fit_soft_sensor(
        valid_readings.where("is_history AND observed IS NOT NULL")
    )
    to_score = valid_readings.where("NOT is_history")
    return to_score.selectExpr(
        "seq", "device_id", "observed", f"{estimate_sql} AS estimate"
    )
