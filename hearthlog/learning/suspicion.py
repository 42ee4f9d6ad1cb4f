"""Rank visits for audit by a joint anomaly score over times, clock methods and documentation.

Each visit has a few categorical features. The probability of each value is estimated from the data,
conditioned on related features. For example, a clock-in that matches the schedule to the second is
common for manually entered times but rare for device-recorded ones. Deviations from the schedule
are binned on a log2 scale with no upper bound, and each doubling also adds a fixed penalty to the
score.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    lit,
    log2,
    when,
    xxhash64,
    zeroifnull,
)

from hearthlog.functions import visits as V
from hearthlog.functions.exact import HOUR, MINUTE
from hearthlog.operators.running import sum_before
from hearthlog.operators.skew import skew_join
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize

# Maps each feature to the features its probability is conditioned on.
_CONDITIONING_FEATURES = {
    "in_method": (),
    "out_method": ("in_method",),
    "arrival": ("in_method",),
    "length": ("out_method", "arrival"),
    "comment": ("length",),
    "note": ("comment",),
}
# Score penalty for each doubling of a schedule deviation, starting at one hour.
# Clocked duration determines pay, so it has a higher weight than arrival time.
_BITS_PER_DOUBLING = {"arrival": 1, "length": 2}
_VERY_LONG_COMMENT_FACTOR = 20


def compute_anomaly_scores(logs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute a ``score`` and ``audit_rank`` for each visit in ``entities.with_model_names``.

    The score is the visit's surprisal in bits: each extra bit means it is half as likely. Rank 1 is
    the most anomalous, and ties share a rank. ``main_reason`` names the top contributing feature.
    """
    features = _build_features(policy)
    features_df = logs.filter("caregiver_id IS NOT NULL").withColumns(features)
    # Score and rank each distinct feature combination (pattern) rather than each visit.
    patterns = materialize(
        features_df.groupBy(*features)
        .agg(count("*").alias("visits"))
        .withColumns({"kind": xxhash64(*features), "network": lit(True)})
    )
    scored = materialize(_with_scores(patterns))
    per_score = scored.groupBy("network", "score").agg(F.sum("visits").alias("visits"))
    per_score = per_score.withColumn("descending", -col("score"))
    cumulative_counts = sum_before(
        per_score, ["network"], ["descending"], n_above=col("visits")
    )
    ranks = materialize(
        cumulative_counts.selectExpr("score", "n_above + 1 AS audit_rank")
    )
    ranked = materialize(skew_join(scored, ranks, ["score"], "kind"))
    return skew_join(features_df, ranked, list(features), "carelog_id").select(
        "carelog_id", "caregiver_id", "agency_id", "score", "audit_rank", "main_reason"
    )


def _with_scores(patterns: DataFrame) -> DataFrame:
    """Add ``score`` and ``main_reason`` to each feature pattern."""
    # A pattern belongs to two groups per feature: visits matching its conditioning values, and the
    # subset also matching the feature value. The surprisal is log2(group size / subset size).
    groups = [
        f"('{feature}' AS trait, {sign} AS sign, array({', '.join(group_cols)}) AS shared)"
        for feature, conditioning_cols in _CONDITIONING_FEATURES.items()
        for sign, group_cols in (
            (1, conditioning_cols),
            (-1, (*conditioning_cols, feature)),
        )
    ]
    memberships = patterns.selectExpr("*", f"inline(array({', '.join(groups)}))")
    group_sizes = materialize(
        memberships.groupBy("trait", "shared").agg(F.sum("visits").alias("size"))
    )
    surprisals = {
        c: f"sum(if(trait = '{c}', sign * log2(size), 0))"
        for c in _CONDITIONING_FEATURES
    }
    for feature, bits in _BITS_PER_DOUBLING.items():
        surprisals[feature] += f" + {bits} * {feature}_doublings"
    reasons = [
        f"({bits} AS bits, '{c}: ' || {c} AS reason)" for c, bits in surprisals.items()
    ]
    return (
        skew_join(memberships, group_sizes, ["trait", "shared"], "kind")
        .groupBy(patterns.columns)
        .agg(
            expr(f"round({' + '.join(surprisals.values())}, 6) AS score"),
            expr(f"greatest({', '.join(reasons)}).reason AS main_reason"),
        )
    )


def _build_features(policy: Policy) -> dict[str, Column]:
    def format_method(col_name: str) -> Column:
        return coalesce(concat(lit("code "), col_name), lit("none"))

    def count_doublings(deviation: Column) -> Column:
        hours = F.abs(deviation) / HOUR
        return when(hours >= 1, floor(log2(hours)) + 1).otherwise(0)

    def format_bin(
        deviation: Column, negative_label: str, positive_label: str
    ) -> Column:
        lower_bound = F.pow(2, count_doublings(deviation) - 1).cast("long")
        direction = when(deviation < 0, negative_label).otherwise(positive_label)
        return format_string(
            "%d to %d hours %s", lower_bound, 2 * lower_bound, direction
        )

    delay = V.delay_micros()
    worked = V.worked_micros()
    scheduled = V.scheduled_micros()
    duration_diff = worked - greatest(scheduled, lit(0))
    chars = zeroifnull("comment_chars")
    return {
        "in_method": format_method("clock_in_method"),
        "out_method": format_method("clock_out_method"),
        "arrival": when(isnull(delay), "unknown")
        .when(delay == 0, "exactly as scheduled")
        .when(F.abs(delay) >= HOUR, format_bin(delay, "early", "late"))
        .when(F.abs(delay) <= policy.late_mins * MINUTE, "on time")
        .when(delay < 0, "early")
        .otherwise("late"),
        "arrival_doublings": count_doublings(delay),
        "length": when(isnull(worked), "unknown")
        .when(F.abs(duration_diff) >= HOUR, format_bin(duration_diff, "short", "over"))
        .when(worked <= 0, "not positive")
        .when(worked == scheduled, "exactly as scheduled")
        .when(~V.is_completed(policy), "a few minutes")
        .when(V.is_short(policy), "cut short")
        .otherwise("near the schedule"),
        "length_doublings": count_doublings(duration_diff),
        "comment": when(chars <= 0, "none")
        .when(chars < policy.detailed_chars, "brief")
        .when(chars < policy.detailed_chars * _VERY_LONG_COMMENT_FACTOR, "detailed")
        .otherwise("very long"),
        "note": when(isnull("documentation"), "none")
        .when(col("documentation").rlike(r"\S"), "written")
        .otherwise("blank"),
    }
