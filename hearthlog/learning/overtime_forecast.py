"""Forecast each caregiver's probability of working overtime next week."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, zeroifnull

from hearthlog.analytics.marts import is_overtime
from hearthlog.functions.calendar import week_start
from hearthlog.functions.exact import clamp, to_minutes
from hearthlog.learning.evaluation import Forecast, compute_roc_auc, compute_mse
from hearthlog.learning.regression import fit_logistic_regression
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize

log = logging.getLogger(__name__)

# Rolling window sizes for the workload features, in weeks. Each includes the current week.
_LOOKBACK_WEEKS = (1, 2, 4, 12)


def forecast_next_week_overtime(
    weeks: DataFrame, cutoff: datetime, eval_end: datetime, policy: Policy = STANDARD
) -> Forecast:
    """Predict ``p_overtime`` for each caregiver week starting at or after ``cutoff``.

    ``weeks`` is the output of ``marts.aggregate_caregiver_weeks``. A logistic regression is trained
    on earlier weeks using rolling workload features with no lookahead. It is evaluated on weeks
    starting before ``eval_end``, for which the following week is complete. The AUC baseline ranks
    by the current week's minutes, and the MSE baseline predicts the training base rate.
    """
    # A caregiver has at most one row per week, so window partitions stay small.
    window = Window.partitionBy("caregiver_id").orderBy("week_no")
    overtime = is_overtime("week_micros", policy).cast("double")
    # Clip to a range around the overtime threshold; variation outside it carries little signal.
    load_ratio = clamp(to_minutes("week_micros") / policy.overtime_mins, 0.5, 1.5)
    features: dict[str, Column] = {}
    for name, metric in {"load": load_ratio, "overtime": overtime}.items():
        means = [
            avg(metric).over(window.rangeBetween(1 - n, 0)) for n in _LOOKBACK_WEEKS
        ]
        # Subtract the next longer window's mean from each rolling mean. This keeps the same
        # information but reduces collinearity, so the regression converges in fewer iterations.
        for n_weeks, mean, longer_mean in zip(_LOOKBACK_WEEKS, means, [*means[1:], 0]):
            features[f"{name}_{n_weeks}"] = mean - longer_mean
    examples = materialize(
        weeks.withColumns(
            {
                **features,
                "week_start": week_start("week_no", policy.time_zone),
                "label": zeroifnull(F.max(overtime).over(window.rangeBetween(1, 1))),
            }
        )
    )

    train_df = examples.filter(col("week_start") < cutoff).withColumn("weight", lit(1))
    predictions = examples.filter(col("week_start") >= cutoff).withColumns(
        {
            "mins": to_minutes("week_micros"),
            "next_overtime": col("label") == 1,
            "p_overtime": fit_logistic_regression(train_df, list(features)),
        }
    )

    eval_df = predictions.filter(col("week_start") < eval_end)
    label = col("next_overtime")
    prediction = col("p_overtime")
    base_rate = train_df.agg(avg("label")).scalar()
    metrics = compute_roc_auc(eval_df, label, auc=prediction, baseline_auc=col("mins"))
    metrics |= compute_mse(eval_df, label, mse=prediction, baseline_mse=base_rate)
    log.info("forecast of next week's overtime: %s", metrics)
    columns = ("caregiver_id", "week_start", "mins", "next_overtime", "p_overtime")
    return Forecast(predictions.select(*columns), metrics)
