"""Standard workforce reports computed directly from the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics import reports
from hearthlog.analytics.marts import (
    documentation_consistency,
    reliability_by_caregiver,
)
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import staged_caregivers, visits, weekly_clocked_time
from hearthlog.queries.marts import MART_DOCUMENTATION_CONSISTENCY_SQL


def top_caregivers(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """The busiest caregivers: a top twenty by visits that were really worked."""
    return reports.top_caregivers(
        reliability_by_caregiver(visits(spark, data_dir), policy)
    )


TOP_CAREGIVERS_SQL = f"""
    SELECT caregiver_id, count(*) AS completed FROM {sql.COMPLETED}
    GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 20"""


def reliability_issues(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return the top 20 caregivers by issue rate, excluding those below the minimum visit count."""
    reliability_df = reliability_by_caregiver(visits(spark, data_dir), policy)
    return reports.reliability_issues(reliability_df, policy)


RELIABILITY_ISSUES_SQL = f"""
    SELECT * EXCLUDE (completed, reliability_issue_rate)
    FROM (
        SELECT caregiver_id, {sql.RELIABILITY},
            {sql.rounded_ratio("100 * sum(points)", "count(*)")} AS issue_rate_pct
        FROM {sql.VISITS} GROUP BY ALL HAVING count(*) >= 10
    )
    ORDER BY -reliability_issue_rate, caregiver_id LIMIT 20"""


def detailed_documenters(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return caregivers with detailed comments on at least 70% of their clocked visits."""
    documentation_df = documentation_consistency(visits(spark, data_dir), policy)
    return reports.detailed_documenters(documentation_df, policy)


DETAILED_DOCUMENTERS_SQL = f"""
    SELECT caregiver_id, completed, detailed,
        {sql.rounded_ratio("100 * detailed", "completed")} AS detailed_pct, median_chars
    FROM ({MART_DOCUMENTATION_CONSISTENCY_SQL})
    WHERE 10 * detailed >= 7 * completed AND completed >= 10 ORDER BY 4 DESC, 5 DESC, 1"""


def invalid_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs with clock-out at or before clock-in, which need correcting before payroll."""
    return reports.invalid_clock_times(visits(spark, data_dir))


INVALID_CLOCK_TIMES_SQL = f"SELECT carelog_id, caregiver_id, in_at, out_at FROM {sql.VISITS} WHERE worked <= 0"


def extreme_overtime_weeks(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return caregiver-weeks over 60 hours, latest first, to flag safety risks or log errors."""
    return reports.extreme_overtime_weeks(
        weekly_clocked_time(spark, data_dir, policy), policy
    )


EXTREME_OVERTIME_WEEKS_SQL = f"""
    SELECT caregiver_id, week_start, {sql.rounded_ratio("total", sql.HOUR)} AS hours
    FROM {sql.WEEKS} WHERE total > 60 * {sql.HOUR} ORDER BY 2 DESC, 3 DESC, 1"""


def overtime_by_caregiver(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return the top 20 caregivers by number of overtime weeks, among those with at least four."""
    return reports.overtime_by_caregiver(
        weekly_clocked_time(spark, data_dir, policy), policy
    )


OVERTIME_BY_CAREGIVER_SQL = f"""
    SELECT caregiver_id, count(*) AS weeks_observed, count(*) AS weeks_overtime,
        1::DOUBLE AS ot_rate
    FROM {sql.OVERTIME_WEEKS} GROUP BY ALL HAVING weeks_overtime >= 4 ORDER BY 3 DESC, 1 LIMIT 20"""


def overtime_by_agency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Summarise overtime by caregivers' home agency, regardless of where it was worked."""
    caregivers_df = staged_caregivers(spark, data_dir)
    return reports.overtime_by_agency(
        weekly_clocked_time(spark, data_dir, policy), caregivers_df, policy
    )


OVERTIME_BY_AGENCY_SQL = f"""
    SELECT agency_id, count(DISTINCT caregiver_id) AS caregivers_in_agency,
        count(*) AS agency_weeks_observed, count(*) AS agency_ot_weeks,
        1::DOUBLE AS agency_ot_week_rate, {sql.rounded_ratio("sum(total)", sql.HOUR)} AS ot_hours_sum,
        {sql.rounded_ratio("sum(total)", f"count(*) * {sql.HOUR}")} AS ot_hours_avg_per_ot_week
    FROM {sql.OVERTIME_WEEKS} JOIN stage_caregivers USING (caregiver_id)
    GROUP BY ALL ORDER BY 4 DESC, 1 NULLS LAST"""


def shift_overtime_profile(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compare the distribution of shift types in overtime and non-overtime weeks."""
    return reports.shift_overtime_profile(visits(spark, data_dir), policy)


SHIFT_OVERTIME_PROFILE_SQL = f"""
    SELECT {sql.SHIFT_BUCKET} AS shift_bucket, isodow({sql.utc("in_at")}) > 5 AS is_weekend,
        {sql.utc("out_at")}::DATE > {sql.utc("in_at")}::DATE AS is_overnight,
        total > {sql.OVERTIME} AS in_ot_week, count(*) AS visits,
        {sql.rounded_ratio("sum(worked)", f"count(*) * {sql.MINUTE}")} AS avg_duration_mins,
        {sql.rounded_ratio("100 * count(*) FILTER (is_split)", "count(*)")} AS split_rate_pct
    FROM (
        SELECT *, sum(worked) OVER (PARTITION BY caregiver_id, {sql.week_of("in_at")}) AS total
        FROM {sql.CLOCKED}
    )
    GROUP BY ALL ORDER BY 4 DESC, 1, 2, 3"""
