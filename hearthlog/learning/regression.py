"""Regressions on shared features and per-caregiver adjustment factors, used by the forecasts.

A fitted regression is returned as a column expression, so scoring is an ordinary projection.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit

from hearthlog.operators.skew import skew_join
from hearthlog.sources.scratch import materialize

# Light regularization keeps the fit stable with constant, collinear or perfectly separating features.
_L2_REG_PARAM = 1e-4


def fit_logistic_regression(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit a logistic regression on a 0/1 ``label``, weighted by ``weight``.

    If either class is absent, return the Laplace-smoothed positive rate.
    """
    train_df = materialize(train_df.select("label", "weight", *features))
    positives, total = (
        train_df.selectExpr("sum(label * weight)", "sum(weight)").fillna(0).first()
    )
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    estimator = LogisticRegression(weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-5)
    model = estimator.fit(_with_feature_vector(train_df, features))
    return 1 / (
        1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_linear_regression(train_df: DataFrame, features: Sequence[str]) -> Column:
    """Fit ``label`` by least squares, weighted by ``weight``. Return 0 if the input is empty."""
    train_df = materialize(train_df.select("label", "weight", *features))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    estimator = LinearRegression(
        weightCol="weight", regParam=_L2_REG_PARAM, solver="normal"
    )
    model = estimator.fit(_with_feature_vector(train_df, features))
    return _linear_predictor(model.intercept, model.coefficients, features)


def with_caregiver_factor(
    df: DataFrame, train_df: DataFrame, observed: Column, expected: Column
) -> DataFrame:
    """Add ``factor``, each caregiver's ratio of observed to expected outcomes in ``train_df``.

    Small samples are noisy, so the ratio is shrunk towards 1, and unseen caregivers get exactly 1.
    The shrinkage depends on the between-caregiver variance beyond sampling noise (credibility
    weighting, Bühlmann and Straub, 1970). ``expected`` must be positive.
    """
    caregiver_stats = materialize(
        train_df.groupBy("caregiver_id").agg(
            count("*").alias("n"),
            F.sum(observed).alias("observed"),
            F.sum(expected).alias("expected"),
            F.sum((observed - expected) ** 2 / expected).alias("scatter"),
        )
    )
    deviation_sql = "pow(observed - expected, 2) / expected"
    within_var_sql = f"try_divide(sum(scatter - {deviation_sql}), sum(n - 1))"
    between_var_sql = (
        f"(sum({deviation_sql}) - count(*) * {within_var_sql}) / sum(expected)"
    )
    within_var, between_var = caregiver_stats.selectExpr(
        within_var_sql, between_var_sql
    ).first()
    if between_var is None or between_var <= 0:
        return df.withColumn("factor", lit(1.0))
    prior_weight = max(within_var, 0.0) / between_var
    factor = (col("observed") + prior_weight) / (col("expected") + prior_weight)
    factors = caregiver_stats.select("caregiver_id", factor.alias("factor"))
    return skew_join(df, factors, ["caregiver_id"], "carelog_id", "left").fillna(
        {"factor": 1.0}
    )


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*features)))


def _linear_predictor(
    intercept: float, coefficients: Sequence[float], features: Sequence[str]
) -> Column:
    terms = [col(name) * float(coefficients[i]) for i, name in enumerate(features)]
    return sum(terms, lit(intercept))
