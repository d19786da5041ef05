"""Queries that train and apply machine learning models on the readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millwatch.models.anomalies import score_anomalies
from millwatch.models.early_warning import score_failure_risk
from millwatch.models.load_modes import assign_load_modes
from millwatch.models.soft_sensor import estimate_temperature
from millwatch.operators.classify import build_fleet_timeline
from millwatch.plans.replays import LEARN_UNTIL
from millwatch.sources.captures import read_table


def operating_mode_clusters(spark: SparkSession, capture: str) -> DataFrame:
    """Cluster readings into the fleet's four typical load modes."""
    return assign_load_modes(read_table(spark, capture, "readings"))


def failure_early_warning(
    spark: SparkSession, capture: str, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Return each healthy reading's probability of failure within a minute and actual outcome."""
    return score_failure_risk(
        build_fleet_timeline(read_table(spark, capture, "readings")), learn_until
    )


def temperature_soft_sensor(
    spark: SparkSession, capture: str, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Return the observed temperature and the value predicted from the other measures."""
    return estimate_temperature(
        build_fleet_timeline(read_table(spark, capture, "readings")), learn_until
    )


def multivariate_anomaly_scores(
    spark: SparkSession, capture: str, learn_until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Score each healthy reading for multivariate anomalies against its device's baseline."""
    return score_anomalies(
        build_fleet_timeline(read_table(spark, capture, "readings")), learn_until
    )
