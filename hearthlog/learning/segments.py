"""Segment caregivers by reliability, documentation and workload."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    median,
    stddev_pop,
    struct,
)

from hearthlog.functions import visits as V
from hearthlog.functions.calendar import week_number
from hearthlog.functions.exact import (
    HOUR,
    WEEK,
    clamp,
    safe_divide,
    sum_micros,
    to_hours,
)
from hearthlog.operators.frames import alias_columns, sum_columns
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize

log = logging.getLogger(__name__)

SEGMENT_FEATURES = ("issue_rate", "detailed_rate", "weekly_hours")


def build_caregiver_features(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute ``SEGMENT_FEATURES`` in one scan for each caregiver with enough clocked visits.

    Rates are defined as in the marts. ``weekly_hours`` is the weekly median, clipped to [0, 168].
    """
    counts = {
        **V.reliability_counts(policy),
        "clocked": count_if(V.is_clocked()),
        "detailed": count_if(
            V.is_clocked() & (col("comment_chars") >= policy.detailed_chars)
        ),
    }
    return (
        visits.groupBy("caregiver_id", week_number("in_at", policy.time_zone))
        .agg(
            *alias_columns(counts),
            to_hours(sum_micros(V.worked_micros())).alias("hours")
        )
        .groupBy("caregiver_id")
        .agg(*sum_columns(counts), median("hours").alias("median_hours"))
        .filter(col("clocked") >= max(policy.min_visits, 1))
        .select(
            "caregiver_id",
            V.issue_rate().alias("issue_rate"),
            safe_divide("detailed", "clocked").alias("detailed_rate"),
            clamp(col("median_hours"), 0.0, WEEK / HOUR).alias("weekly_hours"),
        )
    )


def segment_caregivers(
    visits: DataFrame, policy: Policy = STANDARD, n_segments: int = 6
) -> DataFrame:
    """Add a k-means ``segment`` to ``build_caregiver_features``, numbered by ascending workload.

    Features are standardized so that they have equal weight. Each segment's profile is logged.
    """
    caregivers = materialize(build_caregiver_features(visits, policy))
    stats = caregivers.agg(
        *[struct(avg(c), stddev_pop(c)) for c in SEGMENT_FEATURES]
    ).first()
    if not any(stddev for _, stddev in stats):
        return caregivers.withColumn("segment", lit(0))
    scaled_features = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(SEGMENT_FEATURES, stats)
    ]
    features_df = caregivers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=n_segments, seed=1, maxIter=100, tol=0.01).fit(features_df)

    workloads = [
        centroid[SEGMENT_FEATURES.index("weekly_hours")]
        for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(workloads)), key=workloads.__getitem__)
    segment_id = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    segmented = model.transform(features_df).select(
        "caregiver_id", *SEGMENT_FEATURES, segment_id.alias("segment")
    )
    for profile in profile_segments(segmented).collect():
        log.info("working style: %s", profile.asDict())
    return segmented


def profile_segments(segmented: DataFrame) -> DataFrame:
    """Return the caregiver count and feature means for each segment."""
    means = [avg(feature).alias(feature) for feature in SEGMENT_FEATURES]
    return segmented.groupBy("segment").agg(count("*").alias("caregivers"), *means)
