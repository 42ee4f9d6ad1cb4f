"""Metrics for evaluating forecasts on held-out data."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, create_map, explode, lit

from hearthlog.operators.running import sum_before
from hearthlog.sources.scratch import materialize


class Forecast(NamedTuple):
    """Predictions for the held-out period, with model and baseline metrics in ``quality``.

    A metric is None if the period has too few outcomes to compute it.
    """

    predictions: DataFrame
    quality: Mapping[str, float | None]


def compute_roc_auc(
    df: DataFrame, label: Column, **scores: Column
) -> dict[str, float | None]:
    """Compute the exact ROC AUC of each named score. Tied positive-negative pairs count as half."""
    score_map = create_map(
        *[
            expr
            for name, score in scores.items()
            for expr in (lit(name), score.cast("double"))
        ]
    )
    label_counts = materialize(
        df.select(label.alias("label"), explode(score_map).alias("name", "score"))
        .groupBy("name", "score")
        .agg(
            F.expr("double(count_if(label))").alias("positives"),
            F.expr("double(count_if(NOT label))").alias("negatives"),
        )
    )
    aucs = (
        sum_before(label_counts, ["name"], ["score"], negatives_below=col("negatives"))
        .withColumn("outscored", F.expr("negatives_below + negatives / 2"))
        .groupBy("name")
        .agg(
            F.expr(
                "try_divide(sum(positives * outscored), sum(positives) * sum(negatives))"
            )
        )
    )
    return dict.fromkeys(scores) | dict(aucs.collect())


def compute_mse(
    df: DataFrame, label: Column, **predictions: Column
) -> dict[str, float | None]:
    """Compute the mean squared error of each named prediction."""
    errors = [
        avg((pred - label.cast("double")) ** 2).alias(name)
        for name, pred in predictions.items()
    ]
    return df.agg(*errors).first().asDict()
