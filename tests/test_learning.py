"""Tests for forecast accuracy on held-out weeks, segmentation quality and anomaly scores."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from hearthlog import CARELOGS
from hearthlog.analytics import marts
from hearthlog.learning import overtime_forecast, segments, suspicion, visit_forecasts
from hearthlog.model.entities import with_model_names
from hearthlog.queries import inputs, learning
from hearthlog.queries.learning import LAST_KNOWN_WEEK, VISIT_CUTOFF, WEEK_CUTOFF
from tests.support import (
    assert_rows,
    utc_timestamp,
    create_df,
    collect_rows,
    sample_folder,
    visit,
    create_visits_df,
)

# Each entry holds a query, its output column, and that column's lower and upper bounds.
OUTPUTS = [
    (learning.predict_missed_visits, "p_missed", 0, 1),
    (learning.predict_visit_minutes, "predicted_mins", 6, 960),
    (learning.predict_next_week_overtime, "p_overtime", 0, 1),
    (learning.caregiver_segments, "segment", 0, 5),
    (learning.suspicious_visit_scores, "score", 0, 100),
]


@pytest.fixture(scope="module")
def visits(spark):
    return inputs.visits(spark, sample_folder("sf0.01"))


def columns(df, *cols):
    return map(np.array, zip(*collect_rows(df.select(*cols))))


def area_under_roc(labels, scores):
    negatives = sorted(scores[~labels])
    doubled_ranks = [
        bisect_left(negatives, s) + bisect_right(negatives, s) for s in scores[labels]
    ]
    return np.mean(doubled_ranks) / 2 / len(negatives)


def mean_squared_error(y_true, y_pred):
    return np.mean((y_true - y_pred) ** 2)


def test_missed_visit_forecast_outperforms_historical_rate_baseline(visits):
    forecast = visit_forecasts.missed_visits(visits, VISIT_CUTOFF)
    caregiver_ids, labels, scores = columns(
        forecast.predictions, "caregiver_id", "missed", "p_missed"
    )
    train_df = visits.filter(col("start_at") < VISIT_CUTOFF)
    train_ids, train_labels = columns(
        train_df, "caregiver_id", expr("coalesce(in_at, out_at) IS NULL")
    )
    miss_rates = {
        caregiver_id: train_labels[train_ids == caregiver_id].mean()
        for caregiver_id in set(train_ids)
    }
    baseline_scores = np.array(
        [
            miss_rates.get(caregiver_id, train_labels.mean())
            for caregiver_id in caregiver_ids
        ]
    )
    metrics = {
        "auc": area_under_roc(labels, scores),
        "baseline_auc": area_under_roc(labels, baseline_scores),
        "mse": mean_squared_error(labels, scores),
        "baseline_mse": mean_squared_error(labels, train_labels.mean()),
    }
    assert forecast.quality == pytest.approx(metrics, rel=1e-9)
    assert metrics["auc"] >= metrics["baseline_auc"] - 0.02
    assert metrics["mse"] < metrics["baseline_mse"]


def test_visit_duration_forecast_outperforms_schedule_baseline(visits):
    forecast = visit_forecasts.visit_minutes(visits, VISIT_CUTOFF)
    scheduled, actual, predicted = columns(
        forecast.predictions, *forecast.predictions.columns[2:]
    )
    mse = mean_squared_error(actual, predicted)
    baseline_mse = mean_squared_error(actual, scheduled.clip(6, 960))
    assert forecast.quality == pytest.approx({"mse": mse, "baseline_mse": baseline_mse})
    assert mse < baseline_mse


def test_overtime_forecast_outperforms_current_week_baseline(visits):
    weekly_df = marts.aggregate_caregiver_weeks(visits)
    forecast = overtime_forecast.forecast_next_week_overtime(
        weekly_df, WEEK_CUTOFF, LAST_KNOWN_WEEK
    )
    eval_df = forecast.predictions.filter(col("week_start") < LAST_KNOWN_WEEK)
    mins, labels, scores = columns(eval_df, "mins", "next_overtime", "p_overtime")
    assert area_under_roc(labels, scores) >= area_under_roc(labels, mins) - 0.02
    assert forecast.quality["mse"] == pytest.approx(mean_squared_error(labels, scores))
    assert forecast.quality["mse"] < forecast.quality["baseline_mse"]

    previous_week = expr("week_start - INTERVAL 7 DAYS")
    pre_overtime_df = marts.overtime_by_week(visits).select(
        "caregiver_id", previous_week
    )
    pre_overtime_keys = set(collect_rows(pre_overtime_df))
    assert all(
        row[3] == (row[:2] in pre_overtime_keys)
        for row in collect_rows(forecast.predictions)
    )


@pytest.mark.parametrize(
    "forecast", [visit_forecasts.missed_visits, visit_forecasts.visit_minutes]
)
def test_visit_forecasts_have_no_target_leakage(visits, forecast):
    is_before_cutoff = col("start_at") < VISIT_CUTOFF
    clock_overrides = {
        "in_at": col("start_at"),
        "out_at": expr("start_at + INTERVAL 1 HOUR"),
    }
    modified_df = visits.withColumns(
        {
            name: when(is_before_cutoff, col(name)).otherwise(ts)
            for name, ts in clock_overrides.items()
        }
    )
    original_predictions, modified_predictions = (
        {
            row[0]: row[-1]
            for row in collect_rows(forecast(df, VISIT_CUTOFF).predictions)
        }
        for df in (visits, modified_df)
    )
    assert original_predictions == pytest.approx(
        {key: modified_predictions[key] for key in original_predictions}
    )


def test_future_weeks_do_not_leak_into_overtime_forecast(visits):
    def predict_cutoff_week(df):
        weekly_df = marts.aggregate_caregiver_weeks(df)
        predictions_df = overtime_forecast.forecast_next_week_overtime(
            weekly_df, WEEK_CUTOFF, LAST_KNOWN_WEEK
        ).predictions
        return {
            row[0]: row[-1]
            for row in collect_rows(predictions_df)
            if row[1] == WEEK_CUTOFF
        }

    point_in_time_df = visits.filter(col("in_at") < utc_timestamp("2025-02-03"))
    assert predict_cutoff_week(point_in_time_df) == pytest.approx(
        predict_cutoff_week(visits)
    )


def test_segments_are_compact_and_rates_match_marts(visits):
    segments_df = segments.segment_caregivers(visits)
    *features, labels = columns(segments_df, *segments.SEGMENT_FEATURES, "segment")
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), labels].sum() <= (points**2).sum() / 2
    )

    documentation_df = marts.documentation_consistency(visits).filter("completed >= 10")
    rates_df = documentation_df.join(
        marts.reliability_by_caregiver(visits), "caregiver_id"
    )
    expected = collect_rows(
        rates_df.select("caregiver_id", "reliability_issue_rate", "detailed_rate")
    )
    assert_rows(
        segments_df.select("caregiver_id", "issue_rate", "detailed_rate"), expected
    )


def test_identical_caregivers_form_one_segment(spark):
    identical_visits = [
        visit("2025-01-06", 60, caregiver_id=name) for name in "abc" for _ in range(10)
    ]
    segments_df = segments.segment_caregivers(create_visits_df(spark, identical_visits))
    assert_rows(segments_df, [(name, 0.0, 0.0, 10.0, 0) for name in "abc"])


def test_rare_combination_of_common_feature_values_ranks_first(spark):
    def make_carelog(carelog_id, method, delay_mins):
        return {
            "carelog_id": carelog_id,
            "caregiver_id": "c1",
            "clock_in_method": method,
            "start_datetime": utc_timestamp("2025-01-06"),
            "clock_in_actual_datetime": utc_timestamp("2025-01-06", delay_mins),
        }

    manual_logs = [make_carelog(f"t{n}", "manual", 0) for n in range(50)]
    device_logs = [make_carelog(f"r{n}", "device", 3) for n in range(50)]
    logs_df = create_df(
        spark,
        [*manual_logs, *device_logs, make_carelog("odd", "device", 0)],
        CARELOGS.stage_schema,
    )
    scores_df = suspicion.compute_anomaly_scores(with_model_names(logs_df))
    assert scores_df.count() == 101
    top_ranked_df = scores_df.filter("audit_rank = 1").select(
        "carelog_id", "main_reason"
    )
    assert_rows(top_ranked_df, [("odd", "arrival: exactly as scheduled")])


def test_unique_method_code_ranks_above_common_codes(spark):
    codes = [str(n % 12) for n in range(600)] + ["unique"]
    logs = [
        {"caregiver_id": "c1", "clock_in_method": c, "clock_out_method": c}
        for c in codes
    ]
    scores_df = suspicion.compute_anomaly_scores(
        with_model_names(create_df(spark, logs, CARELOGS.stage_schema))
    )
    assert_rows(scores_df.groupBy("audit_rank").count(), [(1, 1), (2, 600)])
    assert_rows(
        scores_df.filter("audit_rank = 1").select("main_reason"),
        [("in_method: code unique",)],
    )


@pytest.mark.usefixtures("as_if_huge")
def test_extremely_long_visits_rank_near_top_by_duration(spark):
    logs_df = inputs.visit_logs(spark, sample_folder("sf0.01"))
    base_visit = logs_df.filter(
        "caregiver_id IS NOT NULL AND in_at > start_at AND out_at > end_at"
    ).first()
    long_visits = [
        {
            **base_visit.asDict(),
            "carelog_id": f"{days} days",
            "out_at": base_visit.in_at + timedelta(days),
        }
        for days in (21, 7)
    ]
    scores_df = suspicion.compute_anomaly_scores(
        logs_df.union(spark.createDataFrame(long_visits, logs_df.schema))
    )
    ranks = dict(
        collect_rows(
            scores_df.filter("carelog_id LIKE '% days'")["carelog_id", "audit_rank"]
        )
    )
    assert ranks["21 days"] < ranks["7 days"] <= 20


@pytest.mark.parametrize(("query", "column", "lowest", "highest"), OUTPUTS)
def test_queries_handle_edge_case_and_empty_tables(
    spark, awkward_folder, empty_folder, query, column, lowest, highest
):
    (values,) = columns(query(spark, awkward_folder), column)
    assert ((lowest <= values) & (values <= highest)).all()
    assert query(spark, empty_folder).isEmpty()
