"""Workforce analytics: rosters, rankings, trends, retention and rollups by organisation."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    row_number,
    trunc,
    when,
)

from hearthlog.analytics import marts
from hearthlog.functions import visits as V
from hearthlog.functions.calendar import local_month, week_number, week_start
from hearthlog.functions.exact import safe_divide, sum_micros, to_hours
from hearthlog.model.entities import ACTIVE_STATUS
from hearthlog.model.lookups import build_location_lookup
from hearthlog.operators.frames import join_null_safe, alias_columns, sum_columns
from hearthlog.operators.skew import skew_join
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize


def find_roster_mismatches(
    visits: DataFrame,
    caregivers: DataFrame,
    as_of: datetime,
    policy: Policy = STANDARD,
    lookback: timedelta = timedelta(days=28),
) -> DataFrame:
    """Find staged caregivers who are active with no recent completed visit or inactive with one."""
    activity = (
        visits.filter(V.is_completed(policy) & (col("in_at") < as_of))
        .groupBy("caregiver_id")
        .agg(
            count_if(col("in_at") >= as_of - lookback).alias("recent_visits"),
            F.max("in_at").alias("last_in_at"),
        )
    )
    is_active = col("status").eqNullSafe(ACTIVE_STATUS)
    return (
        caregivers.join(activity, "caregiver_id", "left")
        .fillna({"recent_visits": 0})
        .filter(is_active == (col("recent_visits") == 0))
        .withColumn(
            "finding", when(is_active, "active_idle").otherwise("inactive_working")
        )
        .select(
            "caregiver_id",
            "agency_id",
            "status",
            "finding",
            "recent_visits",
            "last_in_at",
        )
    )


def build_scorecard(
    visits: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Build one row per staged caregiver with reliability, documentation and overtime metrics.

    ``agency_rank`` is 1 for the lowest issue rate in the home agency. Ties share a rank, and
    the rank is null for caregivers with too few visits.
    """
    documentation = marts.documentation_consistency(visits, policy).drop("completed")
    overtime = marts.overtime_by_week(visits, policy).groupBy("caregiver_id")
    locations = materialize(build_location_lookup(caregivers))
    scorecards = materialize(
        skew_join(caregivers, locations, ["locations_id"], "caregiver_id", "left")
        .join(marts.reliability_by_caregiver(visits, policy), "caregiver_id", "left")
        .join(documentation, "caregiver_id", "left")
        .join(overtime.agg(count("*").alias("weeks_overtime")), "caregiver_id", "left")
        .fillna({"total_visits": 0, "completed": 0, "weeks_overtime": 0})
        .select(
            "caregiver_id",
            "agency_id",
            col("name").alias("location_name"),
            col("status").eqNullSafe(ACTIVE_STATUS).alias("is_active"),
            "total_visits",
            "completed",
            "reliability_issue_rate",
            "detailed_rate",
            "median_chars",
            "weeks_overtime",
        )
    )
    is_ranked = col("total_visits") >= policy.min_visits
    with_rate = scorecards.withColumn(
        "rate", when(is_ranked, col("reliability_issue_rate"))
    )
    # Rank each agency's distinct rates instead of its caregivers. Rates are ratios of small
    # counts, so their cardinality stays low regardless of agency size.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("agency_id").orderBy("rate")
    )
    rank = (cumulative_count - col("count") + 1).cast("int")
    rate_counts = with_rate.filter(is_ranked).groupBy("agency_id", "rate").count()
    ranks = materialize(
        rate_counts.select("agency_id", "rate", rank.alias("agency_rank"))
    )
    return skew_join(
        with_rate, ranks, ["agency_id", "rate"], "caregiver_id", "left"
    ).drop("rate")


def build_monthly_rollup(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Roll up volume, hours and reliability by scheduled month to agency, franchisor and network.

    ``org_level`` distinguishes franchisor and network totals from groups with a null id. The
    levels are rolled up from per-caregiver subtotals, not from individual visits.
    """
    counts = V.reliability_counts(policy)
    completed_micros = when(V.is_completed(policy), V.worked_micros()).otherwise(0)
    group_keys = ["month_start", "franchisor_id", "agency_id"]
    org_level = (
        when(grouping("franchisor_id") == 1, "network")
        .when(grouping("agency_id") == 1, "franchisor")
        .otherwise("agency")
    )
    return (
        visits.filter("start_at IS NOT NULL")
        .withColumn("month_start", local_month("start_at", policy.time_zone))
        .groupBy(*group_keys, "caregiver_id")
        .agg(*alias_columns(counts), sum_micros(completed_micros).alias("micros"))
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            org_level.alias("org_level"),
            count_distinct("caregiver_id").alias("caregivers"),
            *sum_columns([*counts, "micros"]),
        )
        .select(
            "month_start",
            "org_level",
            "franchisor_id",
            "agency_id",
            "caregivers",
            *counts,
            V.issue_rate().alias("reliability_issue_rate"),
            to_hours("micros").alias("completed_hours"),
        )
    )


def top_caregivers_by_agency(
    visits: DataFrame, policy: Policy = STANDARD, top: int = 20
) -> DataFrame:
    """Return each agency's top caregivers by completed visits, with their share of its total."""
    counts = (
        visits.filter(V.is_completed(policy))
        .groupBy("agency_id", "caregiver_id")
        .agg(count("*").alias("completed"))
    )
    # Spark also applies the top-N limit before the window shuffle, so no task sorts a whole agency.
    rank_window = Window.partitionBy("agency_id").orderBy(
        desc("completed"), "caregiver_id"
    )
    top_n = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top
    )
    totals = counts.groupBy("agency_id").agg(
        F.sum("completed").alias("agency_completed")
    )
    return join_null_safe(top_n, totals, ["agency_id"]).select(
        "agency_id",
        "caregiver_id",
        "place",
        "completed",
        safe_divide("completed", "agency_completed").alias("agency_share"),
    )


def reliability_trend(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute current and prior rolling four-week issue rates per caregiver and scheduled week."""
    # A caregiver has at most one row per week, so window partitions stay small.
    weekly_window = Window.partitionBy("caregiver_id").orderBy("week_no")

    def rolling_issue_rate(start_offset: int, end_offset: int) -> Column:
        frame = weekly_window.rangeBetween(start_offset, end_offset)
        return F.sum("issue_points").over(frame) / F.sum("visits").over(frame)

    return (
        visits.filter("start_at IS NOT NULL")
        .groupBy(
            "caregiver_id", week_number("start_at", policy.time_zone).alias("week_no")
        )
        .agg(*alias_columns(V.reliability_counts(policy)))
        .withColumns({"visits": col("total_visits"), "issue_points": V.issue_points()})
        .select(
            "caregiver_id",
            week_start("week_no", policy.time_zone).alias("week_start"),
            "visits",
            "issue_points",
            rolling_issue_rate(-3, 0).alias("rate_4w"),
            rolling_issue_rate(-7, -4).alias("prior_rate_4w"),
        )
    )


def compute_onboarding_retention(
    visits: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the monthly retention of staged caregivers by onboarding month cohort.

    A caregiver counts as retained in each month in which they complete a visit.
    """
    cohort_month = trunc("onboarding_date", "month")
    cohorts = caregivers.select(
        "caregiver_id", cohort_month.alias("cohort_month")
    ).dropna()
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    months_since = expr(
        "12 * (year(work_month) - year(cohort_month)) + month(work_month) - month(cohort_month)"
    )
    return (
        visits.filter(V.is_completed(policy))
        .select(
            "caregiver_id", local_month("in_at", policy.time_zone).alias("work_month")
        )
        .distinct()
        .join(cohorts, "caregiver_id")
        .filter("work_month >= cohort_month")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("working"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention_rate", safe_divide("working", "cohort_size"))
        .select(
            "cohort_month", "months_since", "cohort_size", "working", "retention_rate"
        )
    )
