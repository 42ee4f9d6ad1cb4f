"""Forecast visit outcomes from features available at scheduling time.

A regression on schedule features gives a global prediction, which is scaled by a per-caregiver
factor. Visits scheduled before the cutoff are used for training and the rest are scored. Training
data is pre-aggregated by schedule features, so the regression never iterates over individual visits.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, rint

from hearthlog.analytics.marts import build_visit_base
from hearthlog.functions import visits as V
from hearthlog.functions.calendar import is_weekend, shift_bucket
from hearthlog.functions.exact import clamp
from hearthlog.learning.evaluation import Forecast, compute_roc_auc, compute_mse
from hearthlog.learning.regression import (
    fit_linear_regression,
    fit_logistic_regression,
    with_caregiver_factor,
)
from hearthlog.operators.skew import skew_join
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize

log = logging.getLogger(__name__)


def missed_visits(
    visits: DataFrame, cutoff: datetime, policy: Policy = STANDARD
) -> Forecast:
    """Predict ``p_missed``, the probability that a visit has neither a clock-in nor a clock-out.

    The AUC baseline is each caregiver's raw missed-visit rate, and the MSE baseline always
    predicts the overall rate.
    """
    features = _time_of_week_features(policy)
    examples = visits.withColumns({**features, "missed": V.is_missed()})
    train_df, test_df = _split_train_test(examples, cutoff)
    missed = col("missed").cast("double")

    train_agg = train_df.groupBy(*features, missed.alias("label")).agg(
        count("*").alias("weight")
    )
    global_pred = fit_logistic_regression(train_agg, list(features))
    predictions = materialize(
        with_caregiver_factor(test_df, train_df, missed, global_pred).select(
            "carelog_id",
            "caregiver_id",
            "missed",
            clamp(global_pred * col("factor"), 0.0, 1.0).alias("p_missed"),
        )
    )

    miss_rates = materialize(
        train_df.groupBy("caregiver_id").agg(
            avg(missed).alias("own_share"), count("*").alias("n")
        )
    )
    base_rate = miss_rates.selectExpr("sum(own_share * n) / sum(n)").scalar()
    eval_df = skew_join(predictions, miss_rates, ["caregiver_id"], "carelog_id", "left")
    prediction = col("p_missed")
    caregiver_rate = coalesce("own_share", base_rate)
    metrics = compute_roc_auc(
        eval_df, col("missed"), auc=prediction, baseline_auc=caregiver_rate
    )
    metrics |= compute_mse(predictions, missed, mse=prediction, baseline_mse=base_rate)
    log.info("forecast of missed visits: %s", metrics)
    return Forecast(predictions, metrics)


def visit_minutes(
    visits: DataFrame, cutoff: datetime, policy: Policy = STANDARD
) -> Forecast:
    """Predict visit duration as ``predicted_mins``, with the scheduled duration as the baseline.

    Only visits with a positive scheduled duration and a plausible clocked duration are included.
    """
    bounds = float(policy.min_plausible_mins), float(policy.max_plausible_mins)
    planned = clamp(col("scheduled_mins"), *bounds)
    actual = col("actual_mins")
    features = {
        "planned_mins": rint(planned),
        # If the schedule exceeds the upper bound, a plausible duration means the visit was cut short.
        "is_overlong": (col("scheduled_mins") > bounds[1]).cast("double"),
        **{
            name: flag * rint(planned)
            for name, flag in _time_of_week_features(policy).items()
        },
    }
    valid_visits = build_visit_base(visits).filter(
        V.has_plausible_duration(policy) & (V.scheduled_micros() > 0)
    )
    train_df, test_df = _split_train_test(valid_visits.withColumns(features), cutoff)

    train_agg = train_df.groupBy(*features).agg(
        avg(actual - planned).alias("label"), count("*").alias("weight")
    )
    global_pred = clamp(
        planned + fit_linear_regression(train_agg, list(features)), *bounds
    )
    predictions = materialize(
        with_caregiver_factor(test_df, train_df, actual, global_pred).select(
            "carelog_id",
            "caregiver_id",
            "scheduled_mins",
            "actual_mins",
            clamp(global_pred * col("factor"), *bounds).alias("predicted_mins"),
        )
    )

    prediction = col("predicted_mins")
    metrics = compute_mse(predictions, actual, mse=prediction, baseline_mse=planned)
    log.info("forecast of visit minutes: %s", metrics)
    return Forecast(predictions, metrics)


def _time_of_week_features(policy: Policy) -> dict[str, Column]:
    shift = shift_bucket("start_at", policy.time_zone)
    flags = {
        "on_weekend": is_weekend("start_at", policy.time_zone),
        "in_evening": shift == "evening",
        "at_night": shift == "night",
    }
    return {name: flag.cast("double") for name, flag in flags.items()}


def _split_train_test(
    visits: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return visits.filter(col("start_at") < cutoff), visits.filter(
        col("start_at") >= cutoff
    )
