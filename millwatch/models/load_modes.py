"""Find the fleet's load modes with k-means over motor speeds, each scaled by its upper limit.

Lloyd iterations run as Spark aggregations over all distinct points until convergence. To
initialise near the optimum, candidate centres are sampled in proportion to their clustering cost
(Bahmani et al., "Scalable K-Means++", 2012), then clustered with multiple restarts.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from millwatch.functions.literals import number, numbers
from millwatch.operators.classify import deduplicate_by_seq
from millwatch.operators.frames import aggregate, derive, derive_once
from millwatch.rules import MOTORS, STANDARD_RULES, QualityRules
from millwatch.storage.scratch import checkpoint_dataframe

_AXES = [f"{name}_share" for name in MOTORS]
_LANDMARK_DRAWS = 3
_LANDMARKS_PER_DRAW = 48
_NUM_RESTARTS = 32
_MAX_ITERATIONS = 100

# The fit has converged when an iteration reduces the squared error by less than this fraction.
_TOLERANCE = 1e-5


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, axis] - centres[:, [axis]]) ** 2 for axis in range(points.shape[1])
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialisation; return the squared error and centres."""
    rng = np.random.default_rng(seed)
    centres, sampling_weights = points[:0], weights
    while len(centres) < num_clusters and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(points, centres).min(axis=0)
    for _ in range(_MAX_ITERATIONS):
        assignments = _squared_distances(points, centres).argmin(axis=0)
        member_weights = (assignments == np.arange(len(centres))[:, None]) * weights
        cluster_weights = member_weights.sum(axis=1, keepdims=True)
        new_centres = np.divide(
            member_weights @ points,
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return weights @ _squared_distances(points, centres).min(axis=0), centres


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add `mode_id`, the index of the nearest centre, and the squared `distance` to it."""
    squared_distance_sql = " + ".join(
        f"({axis} - at[{i}]) * ({axis} - at[{i}])" for i, axis in enumerate(_AXES)
    )
    distances_sql = f"transform(array({', '.join(map(numbers, centres))}), at -> {squared_distance_sql})"
    return derive(
        derive_once(points, distances=distances_sql),
        distance="array_min(distances)",
        mode_id="int(array_position(distances, array_min(distances))) - 1",
    )


def _lloyd_step(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one Lloyd iteration; return cluster means, weights and the squared error of `centres`."""
    clusters = aggregate(
        _assign_nearest_centre(points, centres),
        ["mode_id"],
        size="sum(weight)",
        error="sum(weight * distance)",
        **{f"mean_{axis}": f"sum(weight * {axis}) / sum(weight)" for axis in _AXES},
    )
    stats = np.array(sorted(clusters.collect()), dtype=float)
    return stats[:, 3:], stats[:, 1], stats[:, 2].sum()


def _sample_candidate_centres(points: DataFrame) -> np.ndarray:
    """Sample candidate centres in rounds, favouring points far from the existing candidates."""
    candidates = []
    with_distance = derive(points, distance="1")
    for round_index in range(_LANDMARK_DRAWS):
        uniform_sql = f"xxhash64({', '.join(_AXES)}, {round_index}) / pow(2, 64) + 0.5"
        with_sampling_key = derive(
            with_distance.where("distance > 0"),
            turn=f"-ln({uniform_sql}) / (weight * distance)",
        )
        if not (
            sampled := with_sampling_key.orderBy("turn")
            .limit(_LANDMARKS_PER_DRAW)
            .select(_AXES)
            .collect()
        ):
            break
        candidates += sampled
        with_distance = _assign_nearest_centre(points, np.array(candidates))
    return np.array(candidates)


def fit_centres(scaled: DataFrame, num_clusters: int) -> np.ndarray:
    """Fit up to `num_clusters` centres to the scaled speeds, sorted by ascending total load."""
    points = checkpoint_dataframe(aggregate(scaled, _AXES, weight="count(*)"))
    if not len(candidates := _sample_candidate_centres(points)):
        return np.zeros((1, len(_AXES)))
    means, weights, _ = _lloyd_step(points, candidates)
    restarts = (
        _fit_weighted_kmeans(means, weights, num_clusters, seed)
        for seed in range(_NUM_RESTARTS)
    )
    centres = min(restarts, key=lambda result: result[0])[1]
    previous_error = math.inf
    while True:
        centres, _, error = _lloyd_step(points, centres)
        if error >= previous_error * (1 - _TOLERANCE):
            return centres[centres.sum(axis=1).argsort()]
        previous_error = error


def assign_load_modes(
    readings: DataFrame, rules: QualityRules = STANDARD_RULES, num_clusters: int = 4
) -> DataFrame:
    """Assign each reading with valid motor speeds to its nearest mode and add the mode's centre."""
    limits = [float(rules.limits[name].high) for name in MOTORS]
    if not all(0 < limit < math.inf for limit in limits):
        raise ValueError(
            "Load modes need a positive upper limit for each motor, to scale it by"
        )
    valid_readings = readings.where(f"{rules.in_fleet} AND {rules.in_range(*MOTORS)}")
    scaling_exprs = {
        axis: f"{name} / {number(limit)}"
        for axis, name, limit in zip(_AXES, MOTORS, limits)
    }
    scaled = derive(deduplicate_by_seq(valid_readings, *MOTORS), **scaling_exprs)
    centres = fit_centres(scaled, num_clusters)
    centre_speeds = zip(MOTORS, (centres * limits).T)
    return _assign_nearest_centre(scaled, centres).selectExpr(
        "seq",
        "device_id",
        "mode_id",
        *(
            f"{numbers(speeds)}[mode_id] AS centre_{name}"
            for name, speeds in centre_speeds
        ),
    )
