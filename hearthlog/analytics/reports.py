"""Standard workforce reports. Every sort uses the row key as a tiebreaker for deterministic output.

Reports that can share an aggregate take it as input instead of the visits: ``reliability`` comes
from ``marts.reliability_by_caregiver``, and ``weeks`` from ``marts.aggregate_caregiver_weeks``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit

from hearthlog.analytics import marts
from hearthlog.functions import calendar
from hearthlog.functions import visits as V
from hearthlog.functions.exact import HOUR, MINUTE, rounded_ratio, sum_micros
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize


def top_caregivers(reliability: DataFrame, top: int = 20) -> DataFrame:
    """Return the caregivers with the most completed visits."""
    active_caregivers = reliability.select("caregiver_id", "completed").filter(
        "completed > 0"
    )
    return active_caregivers.orderBy(desc("completed"), "caregiver_id").limit(top)


def reliability_issues(
    reliability: DataFrame, policy: Policy = STANDARD, top: int = 20
) -> DataFrame:
    """Return the caregivers with the highest unrounded issue rate.

    Caregivers with fewer than ``policy.min_visits`` visits are excluded.
    """
    return (
        reliability.filter(col("total_visits") >= policy.min_visits)
        .orderBy(desc("reliability_issue_rate"), "caregiver_id")
        .limit(top)
        .select(
            "caregiver_id",
            "total_visits",
            "missed",
            "late_arrivals",
            "short_worked",
            rounded_ratio(V.issue_points() * 100, "total_visits", 1).alias(
                "issue_rate_pct"
            ),
        )
    )


def duration_outliers(outliers: DataFrame) -> DataFrame:
    """Sort the outlier mart by ascending duration."""
    # Materialize first: a sort reads its input twice, which would add two full scans of the visits.
    return materialize(outliers).orderBy("actual_mins", "carelog_id")


def detailed_documenters(
    documentation: DataFrame, policy: Policy = STANDARD, min_rate: float = 0.7
) -> DataFrame:
    """Filter the documentation mart by minimum visit count and detailed-comment rate."""
    return (
        documentation.filter(col("completed") >= policy.min_visits)
        .filter(col("detailed_rate") >= min_rate)
        .withColumn(
            "detailed_pct", rounded_ratio(col("detailed") * 100, "completed", 1)
        )
        .select("caregiver_id", "completed", "detailed", "detailed_pct", "median_chars")
        .orderBy(desc("detailed_pct"), desc("median_chars"), "caregiver_id")
    )


def invalid_clock_times(visits: DataFrame) -> DataFrame:
    """Return visits whose clock-out is at or before their clock-in."""
    invalid_visits = visits.filter(V.has_invalid_clock())
    return invalid_visits.select("carelog_id", "caregiver_id", "in_at", "out_at")


def extreme_overtime_weeks(
    weeks: DataFrame, policy: Policy = STANDARD, above_mins: int = 3600
) -> DataFrame:
    """Return overtime weeks over ``above_mins`` (60 hours by default), latest and longest first."""
    return (
        weeks.filter(
            col("week_micros") > max(above_mins, policy.overtime_mins) * MINUTE
        )
        .select(
            "caregiver_id",
            calendar.week_start("week_no", policy.time_zone).alias("week_start"),
            rounded_ratio("week_micros", lit(HOUR), 1).alias("hours"),
        )
        .orderBy(desc("week_start"), desc("hours"), "caregiver_id")
    )


def overtime_by_caregiver(
    weeks: DataFrame, policy: Policy = STANDARD, min_weeks: int = 4, top: int = 20
) -> DataFrame:
    """Return the caregivers with the most overtime weeks.

    The report includes only overtime weeks, so its rate is always 1. For the share of all weeks
    worked, see ``overtime.compute_rate_by_caregiver``.
    """
    return (
        _aggregate_overtime_by_caregiver(weeks, policy)
        .filter(col("n_weeks") >= min_weeks)
        .orderBy(desc("n_weeks"), "caregiver_id")
        .limit(top)
        .selectExpr(
            "caregiver_id", "n_weeks AS weeks_observed", "n_weeks AS weeks_overtime"
        )
        .withColumn("ot_rate", lit(1.0))
    )


def overtime_by_agency(
    weeks: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Aggregate overtime weeks and the total hours worked in them by caregiver's home agency.

    The report includes only overtime weeks, so its rate is always 1 and it counts only caregivers
    with overtime. For shares of all weeks worked, see ``overtime.compute_share_by_agency``.
    """
    n_weeks = F.sum("n_weeks")
    total_micros = F.sum("micros")
    return (
        _aggregate_overtime_by_caregiver(weeks, policy)
        .join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id")
        .groupBy("agency_id")
        .agg(
            count("*").alias("caregivers_in_agency"),
            n_weeks.alias("agency_weeks_observed"),
            n_weeks.alias("agency_ot_weeks"),
            lit(1.0).alias("agency_ot_week_rate"),
            rounded_ratio(total_micros, lit(HOUR), 1).alias("ot_hours_sum"),
            rounded_ratio(total_micros, n_weeks, 1, unit=HOUR).alias(
                "ot_hours_avg_per_ot_week"
            ),
        )
        .orderBy(desc("agency_ot_weeks"), asc_nulls_last("agency_id"))
    )


def shift_overtime_profile(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Aggregate clocked visits by shift bucket and by weekend, overnight and overtime-week flags.

    Visits are pre-aggregated to at most twelve rows per caregiver and week. The weekly total is a
    window sum over those rows, so the visits are scanned once and no join is needed.
    """
    time_zone = policy.time_zone
    dimensions = {
        "shift_bucket": calendar.shift_bucket("in_at", time_zone),
        "is_weekend": calendar.is_weekend("in_at", time_zone),
        "is_overnight": calendar.local_date("out_at", time_zone)
        > calendar.local_date("in_at", time_zone),
    }
    week_micros = F.sum("micros").over(Window.partitionBy("caregiver_id", "week_no"))
    n_visits = F.sum("n_visits")
    return (
        marts.filter_clocked_visits(visits, policy)
        .withColumns(dimensions)
        .groupBy("caregiver_id", "week_no", *dimensions)
        .agg(
            count("*").alias("n_visits"),
            count_if("is_split").alias("n_split"),
            sum_micros("worked_micros").alias("micros"),
        )
        .withColumn("in_ot_week", marts.is_overtime(week_micros, policy))
        .groupBy(*dimensions, "in_ot_week")
        .agg(
            n_visits.alias("visits"),
            rounded_ratio(F.sum("micros"), n_visits, 1, unit=MINUTE).alias(
                "avg_duration_mins"
            ),
            rounded_ratio(F.sum("n_split") * 100, n_visits, 1).alias("split_rate_pct"),
        )
        .orderBy(desc("in_ot_week"), *dimensions)
    )


def _aggregate_overtime_by_caregiver(weeks: DataFrame, policy: Policy) -> DataFrame:
    per_caregiver = weeks.filter(marts.is_overtime("week_micros", policy)).groupBy(
        "caregiver_id"
    )
    return per_caregiver.agg(
        count("*").alias("n_weeks"), F.sum("week_micros").alias("micros")
    )
