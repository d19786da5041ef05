"""Predict the probability that an apparently healthy device is about to report a failure.

Temperature and pressure rise before most failures, beyond what motor load explains. Linear
discriminant analysis over the six measures captures this, and trains in a single pass.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame

from millwatch.functions.literals import instant, number
from millwatch.models.moments import (
    linear_combination_sql,
    compute_mean_and_scatter,
    compute_moment_sums,
)
from millwatch.operators.classify import deduplicate_by_seq
from millwatch.operators.frames import derive
from millwatch.operators.incidents import second_marks, with_next_mark
from millwatch.rules import MEASURES, STANDARD_RULES, QualityRules
from millwatch.storage.scratch import checkpoint_dataframe

WARNING_SECONDS = 60

# Added to each variance, so that a constant feature gets zero weight.
_RIDGE_PENALTY = 0.01


def fit_early_warning(labelled: DataFrame) -> str:
    """Fit the model and return SQL for P(`fails_soon`), constant unless both classes occur."""
    moments = compute_moment_sums(labelled, ["fails_soon"], MEASURES).collect()
    moments_by_label = {row.fails_soon: row for row in moments}
    if len(moments_by_label) < 2:
        return number(float(True in moments_by_label))
    negative = moments_by_label[False]
    positive = moments_by_label[True]
    negative_mean, negative_scatter = compute_mean_and_scatter(
        negative.size, negative.sums, negative.products
    )
    positive_mean, positive_scatter = compute_mean_and_scatter(
        positive.size, positive.sums, positive.products
    )
    pooled_covariance = (negative_scatter + positive_scatter) / (
        negative.size + positive.size
    )
    weights = np.linalg.solve(
        pooled_covariance + _RIDGE_PENALTY * np.eye(len(MEASURES)),
        positive_mean - negative_mean,
    )
    intercept = (
        np.log(positive.size / negative.size)
        - weights @ (positive_mean + negative_mean) / 2
    )
    return f"1 / (1 + exp(-{linear_combination_sql(intercept, weights, MEASURES)}))"


def score_failure_risk(
    timeline: DataFrame,
    train_cutoff: datetime,
    rules: QualityRules = STANDARD_RULES,
    horizon_seconds: int = WARNING_SECONDS,
) -> DataFrame:
    """Train on readings before `train_cutoff`, and score the remaining in-range, non-failing ones.

    `fails_soon` is the ground-truth label. Readings within `horizon_seconds` before the cutoff are
    excluded from training, because their labels would leak data from after it.
    """
    healthy = timeline.where(f"is_fail IS NOT TRUE AND {rules.in_range(*MEASURES)}")
    failures = checkpoint_dataframe(second_marks(timeline.where("is_fail")))
    with_next_failure = with_next_mark(
        deduplicate_by_seq(healthy, "ts", *MEASURES), failures, horizon_seconds
    )
    labelled = derive(with_next_failure, fails_soon="next_ts IS NOT NULL")
    label_cutoff = train_cutoff - timedelta(seconds=horizon_seconds)
    score_sql = fit_early_warning(labelled.where(f"ts < {instant(label_cutoff)}"))
    to_score = labelled.where(f"ts >= {instant(train_cutoff)}")
    return to_score.selectExpr(
        "seq", "device_id", "ts", "fails_soon", f"{score_sql} AS score"
    )
