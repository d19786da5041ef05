"""Test models against brute-force reference results or on held-out readings."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millwatch.models.load_modes import assign_load_modes
from millwatch.plans import learning
from millwatch.plans.shared_sql import ALL_IN_RANGE, MEASURE_LIST, TIMELINE_CTE
from millwatch.rules import MEASURES, MOTORS, STANDARD_RULES, Limits, QualityRules
from tests.helpers import (
    NEW_YEAR,
    assert_matches_sql,
    assert_same_rows,
    read_capture_records,
    frame,
    reading,
    records,
    rows,
    run_sql,
    write_capture,
)

MOTOR_LIMITS = np.array([2000, 1500, 1800])
CENTROID_COLUMNS = [f"centre_{name}" for name in MOTORS]


def _sql_frame(capture, sql):
    columns, result_rows = run_sql(capture, sql)
    return pd.DataFrame(result_rows, columns=columns)


def test_anomaly_scores_are_mahalanobis_distances(spark, any_capture):
    healthy_pdf = _sql_frame(
        any_capture,
        f"""WITH {TIMELINE_CTE} SELECT DISTINCT seq, device_id, ts, {MEASURE_LIST} FROM timeline
        WHERE is_fail IS NOT true AND {ALL_IN_RANGE}""",
    )
    expected = []
    for device_id, history_pdf in healthy_pdf.groupby("device_id"):
        train_pdf = history_pdf.loc[history_pdf.ts < NEW_YEAR, list(MEASURES)]
        test_pdf = history_pdf[history_pdf.ts >= NEW_YEAR]
        if len(train_pdf) >= 20:
            deviations = (test_pdf[list(MEASURES)] - train_pdf.mean()).to_numpy()
            scores = (
                deviations
                @ np.linalg.inv(train_pdf.cov() + 0.01 * np.eye(6))
                * deviations
            ).sum(axis=1)
            expected += [
                (seq, device_id, score, score > 22.46)
                for seq, score in zip(test_pdf.seq, scores)
            ]
    actual = rows(learning.multivariate_anomaly_scores(spark, any_capture).drop("ts"))
    assert actual
    assert sorted(actual) == [pytest.approx(row, rel=1e-8) for row in sorted(expected)]


def test_early_warning_labels(spark, any_capture):
    expected_sql = f"""WITH {TIMELINE_CTE}
        SELECT DISTINCT seq, device_id, ts, EXISTS (
            FROM timeline AS next WHERE next.is_fail AND next.device_id = this.device_id
                AND next.ts > this.ts AND next.ts <= this.ts + INTERVAL 60 SECOND) AS fails_soon
        FROM timeline AS this WHERE ts >= '2025-01-01' AND is_fail IS NOT true AND {ALL_IN_RANGE}"""
    assert_matches_sql(
        learning.failure_early_warning(spark, any_capture), any_capture, expected_sql
    )


def test_early_warning_auc_exceeds_threshold(spark, capture):
    scored_pdf = pd.DataFrame(records(learning.failure_early_warning(spark, capture)))
    positives = scored_pdf.score[scored_pdf.fails_soon]
    negatives = scored_pdf.score[~scored_pdf.fails_soon]
    assert scored_pdf.score.between(0, 1).all()
    assert np.greater.outer(positives.to_numpy(), negatives.to_numpy()).mean() > 0.8


def test_soft_sensor_outperforms_mean_baseline(spark, capture):
    estimates_df = learning.temperature_soft_sensor(spark, capture)
    expected_sql = f"""WITH {TIMELINE_CTE}
        SELECT DISTINCT seq, device_id, if(sensor1 BETWEEN 0 AND 100, sensor1, NULL) AS observed
        FROM timeline WHERE ts >= '2025-01-01' AND {ALL_IN_RANGE.replace("sensor1", "0")}"""
    assert_matches_sql(estimates_df, capture, expected_sql)
    pdf = pd.DataFrame(records(estimates_df))
    assert np.isfinite(pdf.estimate).all()
    assert (
        np.sqrt(((pdf.estimate - pdf.observed) ** 2).mean()) < 0.45 * pdf.observed.std()
    )


@pytest.mark.parametrize(
    ("query", "output"),
    [
        (learning.temperature_soft_sensor, "estimate"),
        (learning.failure_early_warning, "score"),
    ],
)
def test_held_out_readings_do_not_leak_into_training(
    spark, odd_capture, tmp_path, query, output
):
    extra_readings = [
        reading(
            2**50 + device_id * 2 + failed,
            device_id=device_id,
            sensor1=99.0,
            is_fail=failed,
        )
        for device_id, failed in product([1, 2, 3, 100], [False, True])
    ]
    extended_capture = write_capture(
        tmp_path,
        readings=read_capture_records(odd_capture, "readings") + extra_readings,
    )
    before = rows(query(spark, odd_capture), "seq", output)
    after = dict(rows(query(spark, extended_capture), "seq", output))
    assert_same_rows([(seq, after[seq]) for seq, _ in before], before)


@pytest.mark.parametrize(
    ("history", "estimate"), [([], None), ([reading(1, -100)], 50.0)]
)
def test_models_handle_empty_or_single_row_training_data(
    spark, tmp_path, history, estimate
):
    capture = write_capture(tmp_path, readings=[*history, reading(2, 5, motor1=5)])
    assert rows(learning.temperature_soft_sensor(spark, capture), "estimate") == [
        (estimate,)
    ]
    assert rows(learning.failure_early_warning(spark, capture), "score") == [(0.0,)]
    assert learning.multivariate_anomaly_scores(spark, capture).isEmpty()


def _check_assignments_and_get_sse(modes_df, speeds_pdf):
    """Assert each reading is assigned its nearest centroid and return the sum of squared errors."""
    assigned_pdf = pd.DataFrame(records(modes_df)).merge(
        speeds_pdf, on="seq", validate="1:1"
    )
    assert len(assigned_pdf) == len(speeds_pdf) == modes_df.count()
    centroids_pdf = assigned_pdf[["mode_id", *CENTROID_COLUMNS]].drop_duplicates()
    assert sorted(centroids_pdf.mode_id) == list(range(len(centroids_pdf)))
    points = assigned_pdf[list(MOTORS)].to_numpy() / MOTOR_LIMITS
    assigned_sq_dists = (
        (points - assigned_pdf[CENTROID_COLUMNS].to_numpy() / MOTOR_LIMITS) ** 2
    ).sum(axis=1)
    all_sq_dists = (
        (points[:, None] - centroids_pdf[CENTROID_COLUMNS].to_numpy() / MOTOR_LIMITS)
        ** 2
    ).sum(axis=2)
    assert np.allclose(
        assigned_sq_dists, all_sq_dists.min(axis=1), rtol=1e-9, atol=1e-18
    )
    return assigned_sq_dists.sum()


def _within_cluster_sse(points, labels):
    return sum(
        points[labels == g].var(axis=0).sum() * (labels == g).sum() for g in set(labels)
    )


def test_load_modes_sse_is_comparable_to_multi_start_kmeans(spark, any_capture):
    speeds_pdf = _sql_frame(
        any_capture,
        """SELECT DISTINCT seq, motor1, motor2, motor3 FROM readings
        WHERE device_id BETWEEN 1 AND 100 AND motor1 BETWEEN 0 AND 2000
            AND motor2 BETWEEN 0 AND 1500 AND motor3 BETWEEN 0 AND 1800 ORDER BY seq""",
    )
    points = speeds_pdf[list(MOTORS)].to_numpy() / MOTOR_LIMITS
    sse_per_run = []
    for seed in range(30):
        centroids = np.random.default_rng(seed).choice(points, 4)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        sse_per_run.append(_within_cluster_sse(points, labels))
    modes_df = learning.operating_mode_clusters(spark, any_capture)
    assert _check_assignments_and_get_sse(modes_df, speeds_pdf) <= 1.02 * min(
        sse_per_run
    )


@pytest.mark.parametrize(
    "motor1", [[1000, 1000, 1001], [1000, 1001, 1003, 1004, 1007, 1900]]
)
def test_load_modes_cluster_nearby_points_optimally(spark, motor1):
    readings = [reading(seq, motor1=speed) for seq, speed in enumerate(motor1)]
    speeds_pdf = pd.DataFrame(readings)[["seq", *MOTORS]]
    points = speeds_pdf[list(MOTORS)].to_numpy() / MOTOR_LIMITS
    assignments = product(range(4), repeat=len(points))
    min_sse = min(
        _within_cluster_sse(points, np.array(labels)) for labels in assignments
    )
    modes_df = assign_load_modes(frame(spark, "readings", readings))
    assert _check_assignments_and_get_sse(modes_df, speeds_pdf) == pytest.approx(
        min_sse, abs=1e-18
    )


def test_load_modes_find_tight_clusters_despite_outliers(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(4, size=120_000)
    centroids = np.array(
        [[1000, 700, 900], [1012, 700, 900], [1000, 711, 900], [1013, 712, 910]]
    )
    motors = centroids[labels] + rng.integers(-1, 2, size=(len(labels), 3))
    motors[:8] += rng.integers(-150, 150, size=(8, 3))
    speeds_pdf = pd.DataFrame(motors, columns=MOTORS).reset_index(names="seq")
    modes_df = assign_load_modes(
        spark.createDataFrame(pa.table(speeds_pdf.assign(device_id=1)))
    )
    ground_truth_sse = _within_cluster_sse(motors / MOTOR_LIMITS, labels)
    assert _check_assignments_and_get_sse(modes_df, speeds_pdf) <= ground_truth_sse


def test_load_modes_reject_motor_without_upper_limit(spark):
    rules = QualityRules(
        STANDARD_RULES.fleet, {**STANDARD_RULES.limits, "motor2": Limits(low=0)}
    )
    with pytest.raises(ValueError, match="upper"):
        assign_load_modes(frame(spark, "readings", [reading()]), rules)
