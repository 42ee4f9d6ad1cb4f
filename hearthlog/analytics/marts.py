"""The seven marts. Each is a plain query over ``model_carevisit`` that can be used as a view.

Their filters differ intentionally. Reliability treats visits of at least five minutes as completed,
duration statistics use only plausible durations, outlier detection uses all positive durations, and
documentation and overtime use all clocked visits, including those with a negative duration.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, greatest, lit, struct, when

from hearthlog.functions import visits as V
from hearthlog.functions.calendar import week_number, week_start
from hearthlog.functions.exact import (
    MINUTE,
    as_column,
    safe_divide,
    sum_micros,
    to_minutes,
)
from hearthlog.operators.frames import alias_columns
from hearthlog.operators.percentiles import (
    percentile_of_ranked,
    compute_percentiles,
    count_values,
    with_ranks,
)
from hearthlog.policy import STANDARD, Policy


def build_visit_base(visits: DataFrame) -> DataFrame:
    """Add worked, scheduled and late minutes to each visit.

    Worked and scheduled minutes may be negative or null. Late minutes are 0 for an early or
    unknown arrival.
    """
    return visits.withColumns(
        {
            "actual_mins": to_minutes(V.worked_micros()),
            "scheduled_mins": to_minutes(V.scheduled_micros()),
            "late_by_mins": to_minutes(greatest(V.delay_micros(), lit(0))),
        }
    )


def completed_visits(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the ``build_visit_base`` rows for completed visits."""
    return build_visit_base(visits.filter(V.is_completed(policy)))


def reliability_by_caregiver(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count completed, missed, late and short visits per caregiver and add a weighted issue rate."""
    counts = visits.groupBy("caregiver_id").agg(
        *alias_columns(V.reliability_counts(policy))
    )
    return counts.withColumn("reliability_issue_rate", V.issue_rate())


def duration_stats(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row with the exact mean, median and 90th percentile of plausible durations."""
    duration_counts = count_values(
        visits.filter(V.has_plausible_duration(policy)), [], V.worked_micros()
    )
    return compute_percentiles(duration_counts, [], {"p50": 0.5, "p90": 0.9}).select(
        to_minutes("mean").alias("avg_mins"),
        to_minutes("p50").alias("p50_mins"),
        to_minutes("p90").alias("p90_mins"),
    )


def filter_positive_durations(visits: DataFrame) -> DataFrame:
    """Add ``worked_micros`` and keep visits with a positive duration, for outlier detection."""
    return visits.withColumn("worked_micros", V.worked_micros()).filter(
        "worked_micros > 0"
    )


def compute_outlier_bounds(
    durations: DataFrame, keys: Sequence[str], policy: Policy
) -> DataFrame:
    """Compute outlier bounds per group from the output of ``filter_positive_durations``.

    ``q1``, ``q3`` and ``iqr`` are the policy's typical range and its width, in minutes. Durations
    between ``shortest_micros`` and ``longest_micros`` (inclusive) are not outliers.
    """
    low, high = policy.typical_range
    duration_counts = count_values(durations, keys, col("worked_micros"))
    iqr = expr("high - low")
    margin = iqr * lit(Decimal(str(policy.outlier_spreads)))
    return compute_percentiles(
        duration_counts, keys, {"low": low, "high": high}
    ).select(
        *keys,
        to_minutes("low").alias("q1"),
        to_minutes("high").alias("q3"),
        to_minutes(iqr).alias("iqr"),
        ceil(col("low") - margin).cast("long").alias("shortest_micros"),
        floor(col("high") + margin).cast("long").alias("longest_micros"),
    )


def duration_outliers(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return visits whose duration is outside the network-wide outlier bounds."""
    durations = filter_positive_durations(visits)
    bounds = compute_outlier_bounds(durations, [], policy).select(struct("*")).scalar()
    return (
        durations.withColumn("fences", bounds)
        .filter(
            "worked_micros < fences.shortest_micros OR worked_micros > fences.longest_micros"
        )
        .withColumn("actual_mins", to_minutes("worked_micros"))
        .select(
            "carelog_id",
            "caregiver_id",
            "actual_mins",
            "fences.q1",
            "fences.q3",
            "fences.iqr",
        )
    )


def documentation_consistency(
    visits: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute each caregiver's detailed-comment rate and median comment length on clocked visits.

    ``completed`` counts all clocked visits here. A visit with a null comment length lowers the rate
    but is excluded from the median.
    """
    flagged_visits = visits.withColumn("is_clocked", V.is_clocked())
    comment_length = when(col("is_clocked"), col("comment_chars"))
    length_counts = count_values(
        flagged_visits, ["caregiver_id", "is_clocked"], comment_length
    )

    def count_visits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("frequency")).otherwise(0))

    return (
        with_ranks(length_counts, ["caregiver_id"])
        .groupBy("caregiver_id")
        .agg(
            count_visits_if(col("is_clocked")).alias("completed"),
            count_visits_if(col("value") >= policy.detailed_chars).alias("detailed"),
            percentile_of_ranked(0.5).cast("double").alias("median_chars"),
        )
        .withColumn("detailed_rate", safe_divide("detailed", "completed"))
    )


def filter_clocked_visits(visits: DataFrame, policy: Policy) -> DataFrame:
    """Keep clocked visits and add ``worked_micros`` and ``week_no`` for computing weekly hours.

    Each visit is attributed entirely to the week of its clock-in.
    """
    return visits.filter(V.is_clocked()).withColumns(
        {
            "worked_micros": V.worked_micros(),
            "week_no": week_number("in_at", policy.time_zone),
        }
    )


def aggregate_caregiver_weeks(
    visits: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Sum clocked time into ``week_micros`` per ``caregiver_id`` and ``week_no``.

    Overlapping visits are each counted in full, and a negative duration reduces the weekly total.
    """
    per_week = filter_clocked_visits(visits, policy).groupBy("caregiver_id", "week_no")
    return per_week.agg(sum_micros("worked_micros").alias("week_micros"))


def is_overtime(week_micros: Column | str, policy: Policy) -> Column:
    """Return whether a weekly total is strictly above the overtime threshold."""
    return as_column(week_micros) > policy.overtime_mins * MINUTE


def overtime_weeks(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the ``aggregate_caregiver_weeks`` rows that exceed the overtime threshold."""
    return aggregate_caregiver_weeks(visits, policy).filter(
        is_overtime("week_micros", policy)
    )


def overtime_by_week(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per caregiver and overtime week. Weeks without overtime are excluded."""
    return overtime_weeks(visits, policy).select(
        "caregiver_id",
        week_start("week_no", policy.time_zone).alias("week_start"),
        to_minutes("week_micros").alias("mins"),
        is_overtime("week_micros", policy).alias("is_overtime"),
    )


MARTS: dict[str, Callable[[DataFrame, Policy], DataFrame]] = {
    "mart_visit_base": lambda visits, _: build_visit_base(visits),
    "mart_completed_visits": completed_visits,
    "mart_reliability_by_caregiver": reliability_by_caregiver,
    "mart_duration_stats": duration_stats,
    "mart_duration_outliers": duration_outliers,
    "mart_documentation_consistency": documentation_consistency,
    "mart_overtime_by_week": overtime_by_week,
}
