"""Approximate analytics using mergeable, bounded-size sketches that scale to any history length."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_get_quantile_bigint,
    lit,
    octet_length,
    sha2,
    when,
    xxhash64,
)

from hearthlog.analytics.marts import filter_positive_durations
from hearthlog.analytics.quality import extract_visit_notes
from hearthlog.functions import visits as V
from hearthlog.functions.calendar import local_date
from hearthlog.functions.exact import sum_micros, to_minutes
from hearthlog.operators import sketches
from hearthlog.operators.frames import union_with_label
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize

# 2**13 registers give a standard error of 1.2%, in at most 8 KB per agency and day.
_CAREGIVER_SKETCH_LG_K = 13
# A frequent-items sketch's count error is at most this factor * N / (number of tracked items).
_FREQUENT_ITEMS_ERROR = 3.5
# In bytes. Limits the frequent-items sketch to a few megabytes regardless of note length.
_MAX_TRACKED_NOTE_LENGTH = 500


def estimate_duration_stats(
    visits: DataFrame, policy: Policy = STANDARD, rank_error: float = 0.01
) -> DataFrame:
    """Compute the exact mean and approximate percentiles of plausible visit durations.

    Results are reported per agency and for the whole network.
    """
    plausible_visits = visits.filter(V.has_plausible_duration(policy)).withColumn(
        "micros", V.worked_micros()
    )
    summaries = {
        "visits": sketches.count(),
        "total": sketches.Summary(sum_micros("micros"), F.sum),
        "lengths": sketches.kll_sketch("micros", rank_error),
    }
    agency_stats = materialize(
        sketches.summarise(plausible_visits, ["agency_id"], **summaries)
    )
    merge_summaries = {
        name: summary._replace(of_rows=summary.merge(name))
        for name, summary in summaries.items()
    }
    network_stats = sketches.summarise(agency_stats, [], **merge_summaries).filter(
        "visits > 0"
    )
    stats_by_level = {
        "agency": agency_stats,
        "network": network_stats.withColumn("agency_id", lit(None)),
    }
    return union_with_label(stats_by_level, "org_level").select(
        "org_level",
        "agency_id",
        "visits",
        (to_minutes("total") / col("visits")).alias("avg_mins"),
        _approx_quantile_minutes(0.5).alias("p50_mins"),
        _approx_quantile_minutes(0.9).alias("p90_mins"),
    )


def estimate_duration_outliers(
    visits: DataFrame, policy: Policy = STANDARD, rank_error: float = 0.001
) -> DataFrame:
    """Build the outlier mart from approximate quantiles, in two scans and without shuffling visits."""
    durations = filter_positive_durations(visits).withColumn(
        "actual_mins", to_minutes("worked_micros")
    )
    summary = sketches.summarise(
        durations,
        [],
        visits=sketches.count(),
        lengths=sketches.kll_sketch("worked_micros", rank_error),
    )
    quantiles = summary.filter("visits > 0").select(
        *map(_approx_quantile_minutes, policy.typical_range)
    )
    # The sketch is non-deterministic, so collect the estimate only once.
    q1, q3 = quantiles.first() or (0.0, 0.0)
    margin = policy.outlier_spreads * (q3 - q1)
    return durations.filter(
        ~col("actual_mins").between(q1 - margin, q3 + margin)
    ).select(
        "carelog_id",
        "caregiver_id",
        "actual_mins",
        lit(q1).alias("q1"),
        lit(q3).alias("q3"),
        lit(q3 - q1).alias("iqr"),
    )


def aggregate_daily_activity(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count completed visits and build an HLL sketch of caregivers per agency and clock-in date."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    sketch = hll_sketch_agg(xxhash64("caregiver_id"), _CAREGIVER_SKETCH_LG_K)
    return (
        visits.filter(V.is_completed(policy))
        .groupBy("agency_id", local_date("in_at", policy.time_zone).alias("visit_date"))
        .agg(count("*").alias("visits"), sketch.alias("caregiver_sketch"))
    )


def estimate_active_caregivers(daily_activity: DataFrame) -> DataFrame:
    """Estimate distinct caregivers per agency by week, month and all time.

    ``daily_activity`` is the output of ``aggregate_daily_activity``.
    """
    periods_expr = """stack(3,
        'week', trunc(visit_date, 'week'),
        'month', trunc(visit_date, 'month'),
        'all', NULL
    ) AS (grain, period_start)"""
    return (
        daily_activity.selectExpr("*", periods_expr)
        .groupBy("agency_id", "grain", "period_start")
        .agg(
            F.sum("visits").alias("visits"),
            hll_sketch_estimate(hll_union_agg("caregiver_sketch")).alias("caregivers"),
        )
    )


def estimate_frequent_notes(
    logs: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find boilerplate notes using a frequent-items sketch instead of exact counts.

    Returns every note whose share of all notes is at least ``min_share``, and none whose share is
    below ``min_share - error``. The count error is less than ``error`` times the number of notes.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    top_k = math.ceil(1 / (min_share - error))
    # Track long notes by digest, prefixed with a newline, which no normalised note contains.
    is_long = octet_length("note") > _MAX_TRACKED_NOTE_LENGTH
    digest = concat(lit("\n"), sha2("note", 256))
    notes = extract_visit_notes(logs).select(
        "note",
        when(is_long, digest).otherwise(col("note")).alias("item"),
        lit("network").alias("scope"),
    )
    summary = sketches.summarise(
        notes,
        ["scope"],
        total=sketches.count(),
        sketch=sketches.top_k_sketch("item", max_items_tracked),
    )
    frequent_items = materialize(
        summary.selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .toDF("item", "est_count", "total_notes")
        .filter(col("est_count") >= col("total_notes") * (min_share - error / 2))
    )
    # There are at most ``top_k`` items. Usually none is a digest, so Spark skips this scan.
    digests = broadcast(frequent_items.filter(col("item").startswith("\n")))
    long_notes = notes.join(digests, "item", "left_semi").distinct()
    return frequent_items.join(long_notes, "item", "left").select(
        coalesce("note", "item").alias("note"), "est_count", "total_notes"
    )


def _approx_quantile_minutes(fraction: float) -> Column:
    return to_minutes(kll_sketch_get_quantile_bigint("lengths", lit(float(fraction))))
