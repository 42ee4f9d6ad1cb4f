"""Workforce queries: rosters, rankings, trends and staffing load."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics import timeline, workforce
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import staged_caregivers, visits
from hearthlog.queries.marts import (
    MART_DOCUMENTATION_CONSISTENCY_SQL,
    MART_RELIABILITY_BY_CAREGIVER_SQL,
)
from hearthlog.queries.model import MODEL_LOCATIONS_SQL

ROSTER_AS_OF = datetime(2025, 3, 3, tzinfo=UTC)


def roster_activity_mismatches(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD,
    as_of: datetime = ROSTER_AS_OF,
) -> DataFrame:
    """Find caregivers whose status contradicts their activity in the 28 days before ``as_of``."""
    caregivers = staged_caregivers(spark, data_dir)
    return workforce.find_roster_mismatches(
        visits(spark, data_dir), caregivers, as_of, policy
    )


ROSTER_ACTIVITY_MISMATCHES_SQL = f"""
    SELECT c.caregiver_id, c.agency_id, status,
        if(status = 'active', 'active_idle', 'inactive_working') AS finding,
        count(*) FILTER (in_at >= TIMESTAMPTZ '2025-02-03 00:00:00Z') AS recent_visits,
        max(in_at) AS last_in_at
    FROM stage_caregivers AS c LEFT JOIN {sql.COMPLETED} AS v
        ON v.caregiver_id = c.caregiver_id AND in_at < TIMESTAMPTZ '2025-03-03 00:00:00Z'
    GROUP BY ALL HAVING (finding = 'active_idle') = (recent_visits = 0)"""


def caregiver_scorecard(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return each caregiver's mart metrics and rank within their agency, for supervisors."""
    return workforce.build_scorecard(
        visits(spark, data_dir), staged_caregivers(spark, data_dir), policy
    )


CAREGIVER_SCORECARD_SQL = f"""
    SELECT caregiver_id, agency_id, name AS location_name, (status = 'active') IS TRUE AS is_active,
        coalesce(total_visits, 0) AS total_visits, coalesce(r.completed, 0) AS completed,
        reliability_issue_rate, detailed_rate, median_chars,
        (SELECT count(*) FROM {sql.OVERTIME_WEEKS} AS w WHERE w.caregiver_id = c.caregiver_id)
            AS weeks_overtime,
        if(total_visits >= 10, rank() OVER (
            PARTITION BY agency_id, total_visits >= 10 ORDER BY reliability_issue_rate
        ), NULL)::INT AS agency_rank
    FROM stage_caregivers AS c
    LEFT JOIN ({MODEL_LOCATIONS_SQL}) USING (locations_id)
    LEFT JOIN ({MART_RELIABILITY_BY_CAREGIVER_SQL}) AS r USING (caregiver_id)
    LEFT JOIN ({MART_DOCUMENTATION_CONSISTENCY_SQL}) USING (caregiver_id)"""


def org_monthly_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return monthly metrics per agency, with franchisor subtotals and a grand total."""
    return workforce.build_monthly_rollup(visits(spark, data_dir), policy)


ORG_MONTHLY_ROLLUP_SQL = sql.union_all(
    f"""
    SELECT {sql.month_of("start_at")} AS month_start, '{level}' AS org_level, {org_columns},
        count(DISTINCT caregiver_id) AS caregivers, {sql.RELIABILITY},
        sum(if(is_completed, worked, 0)) / {sql.HOUR} AS completed_hours
    FROM {sql.VISITS} WHERE start_at IS NOT NULL GROUP BY ALL"""
    for level, org_columns in [
        ("agency", "franchisor_id, agency_id"),
        ("franchisor", "franchisor_id, NULL"),
        ("network", "NULL, NULL"),
    ]
)


def top_caregivers_by_agency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return each agency's top 20 caregivers by completed visits and their share of its total."""
    return workforce.top_caregivers_by_agency(visits(spark, data_dir), policy)


TOP_CAREGIVERS_BY_AGENCY_SQL = f"""
    SELECT agency_id, caregiver_id,
        rank() OVER (PARTITION BY agency_id ORDER BY count(*) DESC, caregiver_id)::INT AS place,
        count(*) AS completed,
        count(*) / sum(count(*)) OVER (PARTITION BY agency_id) AS agency_share
    FROM {sql.COMPLETED} GROUP BY 1, 2 QUALIFY place <= 20"""


def reliability_trend(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compare each caregiver's rolling four-week issue rate with the previous four weeks."""
    return workforce.reliability_trend(visits(spark, data_dir), policy)


RELIABILITY_TREND_SQL = f"""
    WITH weekly AS (
        SELECT caregiver_id, {sql.week_of("start_at")} AS week_start, count(*) AS visits,
            sum(points)::BIGINT AS issue_points
        FROM {sql.VISITS} WHERE start_at IS NOT NULL GROUP BY ALL
    ), pairs AS (
        SELECT w.*, past.visits AS n, past.issue_points AS points,
            (epoch_us(w.week_start) - epoch_us(past.week_start)) // (168 * {sql.HOUR}) AS age
        FROM weekly AS w JOIN weekly AS past USING (caregiver_id) WHERE age BETWEEN 0 AND 7
    )
    SELECT caregiver_id, week_start, visits, issue_points,
        sum(points) FILTER (age < 4) / sum(n) FILTER (age < 4) AS rate_4w,
        sum(points) FILTER (age >= 4) / sum(n) FILTER (age >= 4) AS prior_rate_4w
    FROM pairs GROUP BY ALL"""


def onboarding_retention(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return the share of each monthly cohort that worked in each month since onboarding."""
    caregivers = staged_caregivers(spark, data_dir)
    return workforce.compute_onboarding_retention(
        visits(spark, data_dir), caregivers, policy
    )


ONBOARDING_RETENTION_SQL = f"""
    SELECT cohort_month,
        date_diff('month', cohort_month, {sql.month_of("in_at")})::INT AS months_since,
        cohort_size, count(DISTINCT caregiver_id) AS working,
        working / cohort_size AS retention_rate
    FROM (
        SELECT caregiver_id, date_trunc('month', onboarding_date)::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM stage_caregivers
    )
    JOIN {sql.COMPLETED} USING (caregiver_id) WHERE months_since >= 0 GROUP BY 1, 2, 3"""


def agency_peak_concurrency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return each agency's daily peak of concurrent visits, which its headcount must cover."""
    return timeline.compute_peak_concurrency(visits(spark, data_dir), policy)


AGENCY_PEAK_CONCURRENCY_SQL = f"""
    WITH done AS {sql.COMPLETED}, at_clock_in AS (
        SELECT v.carelog_id, v.agency_id, v.in_at, count(*) AS under_way
        FROM done AS v JOIN done AS other ON other.agency_id IS NOT DISTINCT FROM v.agency_id
            AND other.in_at <= v.in_at AND v.in_at < other.out_at
        GROUP BY ALL
    )
    SELECT agency_id, {sql.utc("in_at")}::DATE AS visit_date, count(*) AS visits_started,
        max(under_way) AS peak_visits, first(in_at ORDER BY under_way DESC, in_at) AS peak_at
    FROM at_clock_in GROUP BY ALL"""


def short_rest_periods(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Find duty periods that a caregiver started after less than eight hours of rest.

    A gap of up to four hours counts as a break within a duty period, not as rest between periods.
    """
    return timeline.find_short_rests(visits(spark, data_dir), policy)


SHORT_REST_PERIODS_SQL = f"""
    WITH work AS (
        FROM {sql.COMPLETED} WHERE worked <= 16 * {sql.HOUR} OR worked - planned <= {sql.HOUR}
    )
    SELECT v.caregiver_id, min(v.carelog_id) AS carelog_id, {sql.utc("v.in_at")}::DATE AS work_date,
        max(earlier.out_at) AS rested_since, v.in_at AS began_at,
        (epoch_us(began_at) - epoch_us(rested_since)) / {sql.MINUTE} AS rest_mins
    FROM work AS v JOIN work AS earlier
        ON earlier.caregiver_id = v.caregiver_id AND earlier.in_at < v.in_at
    GROUP BY v.caregiver_id, v.in_at HAVING rest_mins > 240 AND rest_mins < 480"""
