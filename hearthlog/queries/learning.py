"""Forecasts, segmentation and anomaly scores. Each forecast logs its metrics against a baseline."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hearthlog.learning import overtime_forecast, segments, suspicion, visit_forecasts
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries.inputs import visit_logs, visits, weekly_clocked_time

VISIT_CUTOFF = datetime(2025, 2, 3, tzinfo=UTC)
WEEK_CUTOFF = datetime(2025, 1, 27, tzinfo=UTC)
LAST_KNOWN_WEEK = datetime(2025, 2, 24, tzinfo=UTC)


def predict_missed_visits(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD,
    cutoff: datetime = VISIT_CUTOFF,
) -> DataFrame:
    """Predict the no-show risk of each visit from the cutoff onward, so cover can be arranged."""
    return visit_forecasts.missed_visits(
        visits(spark, data_dir), cutoff, policy
    ).predictions


def predict_visit_minutes(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD,
    cutoff: datetime = VISIT_CUTOFF,
) -> DataFrame:
    """Predict the actual duration of each visit from the cutoff onward, for budgeting hours."""
    return visit_forecasts.visit_minutes(
        visits(spark, data_dir), cutoff, policy
    ).predictions


def predict_next_week_overtime(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD,
    cutoff: datetime = WEEK_CUTOFF,
    judged_until: datetime = LAST_KNOWN_WEEK,
) -> DataFrame:
    """Predict next week's overtime risk as of the end of each week from the cutoff onward."""
    caregiver_weeks = weekly_clocked_time(spark, data_dir, policy)
    return overtime_forecast.forecast_next_week_overtime(
        caregiver_weeks, cutoff, judged_until, policy
    ).predictions


def caregiver_segments(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Cluster caregivers into six segments by issue rates, comment patterns and weekly hours."""
    return segments.segment_caregivers(visits(spark, data_dir), policy)


def suspicious_visit_scores(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Rank all visits for audit by anomaly score, based on times, methods and documentation."""
    return suspicion.compute_anomaly_scores(visit_logs(spark, data_dir), policy)
