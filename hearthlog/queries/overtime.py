"""Overtime analysis queries that supplement the standard reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics import overtime, timeline
from hearthlog.ingest.cleaning import get_loadable_records
from hearthlog.model.identity import linked_accounts
from hearthlog.plans.visit_totals import refresh_overtime
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import staged_caregivers, visits, weekly_clocked_time
from hearthlog.queries.model import CAREGIVER_IDENTITY_GROUPS_SQL
from hearthlog.schemas import CARELOGS
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.scratch import scratch_path

_WEEK_COUNTS = f"""count(*) AS weeks_observed,
    count(*) FILTER (total > {sql.OVERTIME}) AS weeks_overtime,
    weeks_overtime / weeks_observed AS ot_rate,
    sum(greatest(total - {sql.OVERTIME}, 0)) / {sql.HOUR} AS excess_hours"""


def overtime_rate_by_caregiver(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return each caregiver's share of worked weeks with overtime and total overtime hours."""
    return overtime.compute_rate_by_caregiver(
        weekly_clocked_time(spark, data_dir, policy), policy
    )


OVERTIME_RATE_BY_CAREGIVER_SQL = (
    f"SELECT caregiver_id, {_WEEK_COUNTS} FROM {sql.WEEKS} GROUP BY caregiver_id"
)


def overtime_share_by_agency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return each home agency's overtime rate and excess hours relative to all agencies.

    The standard overtime report is biased towards large agencies; ``rate_ratio`` adjusts for size.
    """
    caregivers_df = staged_caregivers(spark, data_dir)
    return overtime.compute_share_by_agency(
        weekly_clocked_time(spark, data_dir, policy), caregivers_df, policy
    )


OVERTIME_SHARE_BY_AGENCY_SQL = f"""
    SELECT *, excess_hours / nullif(sum(excess_hours) OVER (), 0) AS excess_share,
        ot_rate * sum(weeks_observed) OVER () / nullif(sum(weeks_overtime) OVER (), 0) AS rate_ratio
    FROM (
        SELECT agency_id, count(DISTINCT caregiver_id) AS caregivers, {_WEEK_COUNTS}
        FROM {sql.WEEKS} JOIN stage_caregivers USING (caregiver_id) GROUP BY agency_id
    )"""


def overtime_shifts_by_bucket(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Summarise overtime shifts and minutes by time-of-day bucket."""
    return overtime.summarise_shifts_by_bucket(visits(spark, data_dir), policy)


OVERTIME_SHIFTS_BY_BUCKET_SQL = f"""
    SELECT {sql.SHIFT_BUCKET} AS shift_bucket, count(*) AS visits,
        count(*) FILTER (so_far > {sql.OVERTIME}) AS overtime_shifts,
        overtime_shifts / visits AS overtime_rate,
        sum(greatest(so_far, {sql.OVERTIME}) - greatest(so_far - worked, {sql.OVERTIME}))
            / {sql.MINUTE} AS overtime_mins
    FROM (
        SELECT *, sum(worked) OVER (
            PARTITION BY caregiver_id, {sql.week_of("in_at")} ORDER BY in_at, carelog_id) AS so_far
        FROM {sql.CLOCKED}
    )
    GROUP BY shift_bucket"""


def overtime_streaks(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Find each caregiver's streaks of four or more consecutive overtime weeks."""
    return overtime.find_streaks(weekly_clocked_time(spark, data_dir, policy), policy)


OVERTIME_STREAKS_SQL = f"""
    WITH RECURSIVE long_weeks AS {sql.OVERTIME_WEEKS}, runs AS (
        SELECT caregiver_id, week_start AS first_week, week_start AS last_week, 1 AS n_weeks, total
        FROM long_weeks
        UNION ALL
        SELECT r.caregiver_id, first_week, week_start, n_weeks + 1, r.total + w.total
        FROM runs AS r JOIN long_weeks AS w ON w.caregiver_id = r.caregiver_id
            AND epoch_us(week_start) = epoch_us(last_week) + 168 * {sql.HOUR}
    )
    SELECT caregiver_id, first_week, last_week, n_weeks::BIGINT AS n_weeks,
        total / {sql.MINUTE} AS total_mins
    FROM runs WHERE n_weeks >= 4
    QUALIFY n_weeks = max(n_weeks) OVER (PARTITION BY caregiver_id, first_week)
        AND n_weeks = max(n_weeks) OVER (PARTITION BY caregiver_id, last_week)"""


def overtime_causes(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Classify each overtime week by cause: logging errors, scheduling or visit overruns."""
    return overtime.classify_causes(visits(spark, data_dir), policy)


OVERTIME_CAUSES_SQL = f"""
    SELECT caregiver_id, {sql.week_of("in_at")} AS week_start, sum(worked) / {sql.MINUTE} AS mins,
        sum(if(worked > 16 * {sql.HOUR} AND worked - booked > {sql.HOUR}, booked, worked))
            FILTER (is_first) / {sql.MINUTE} AS corrected_mins,
        sum(booked) FILTER (is_first) / {sql.MINUTE} AS scheduled_mins,
        CASE WHEN corrected_mins <= 2400 THEN 'logging' WHEN scheduled_mins > 2400 THEN 'schedule'
            ELSE 'overrun' END AS cause
    FROM (
        SELECT *, row_number() OVER copies = 1 AS is_first,
            max(greatest(planned, 0)) OVER copies AS booked
        FROM {sql.CLOCKED} WINDOW copies AS (PARTITION BY caregiver_id, agency_id, in_at, out_at)
    )
    GROUP BY 1, 2 HAVING mins > 2400"""


def net_worked_by_week(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return weekly worked time, both gross and net of overlapping visits.

    The overtime mart, by contrast, double-counts overlaps and does not split visits across weeks.
    """
    return timeline.net_worked_by_week(visits(spark, data_dir), policy)


NET_WORKED_BY_WEEK_SQL = f"""
    WITH pieces AS (
        SELECT caregiver_id, epoch_us(in_at) AS begins, epoch_us(out_at) AS ends,
            unnest(range(epoch_us({sql.week_of("in_at")}), ends, 168 * {sql.HOUR})) AS monday
        FROM {sql.VISITS} WHERE worked > 0
    ), changes AS (
        SELECT caregiver_id, monday, unnest([1, -1]) AS change,
            unnest([greatest(begins, monday), least(ends, monday + 168 * {sql.HOUR})]) AS moment
        FROM pieces
    ), stretches AS (
        SELECT caregiver_id, monday, sum(change) OVER own AS depth,
            lead(moment) OVER own - moment AS span
        FROM changes WINDOW own AS (PARTITION BY caregiver_id, monday ORDER BY moment)
    )
    SELECT caregiver_id, {sql.utc("make_timestamp(monday)")} AS week_start,
        sum(span * depth) / {sql.MINUTE} AS gross_mins,
        sum(span) FILTER (depth > 0) / {sql.MINUTE} AS net_mins, net_mins > 2400 AS is_overtime
    FROM stretches GROUP BY caregiver_id, monday"""


def overtime_by_local_week(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD,
    time_zone: str = "America/New_York",
) -> DataFrame:
    """Return overtime weeks using Monday-to-Sunday boundaries in ``time_zone``."""
    local_policy = replace(policy, time_zone=time_zone)
    return overtime.get_overtime_weeks(
        weekly_clocked_time(spark, data_dir, local_policy), local_policy
    )


OVERTIME_BY_LOCAL_WEEK_SQL = f"""
    SELECT caregiver_id,
        date_trunc('week', timezone('America/New_York', in_at))::DATE AS local_week,
        timezone('America/New_York', local_week::TIMESTAMP) AS week_start,
        sum(worked) / {sql.MINUTE} AS mins
    FROM {sql.CLOCKED} GROUP BY 1, 2 HAVING sum(worked) > {sql.OVERTIME}"""


def incremental_overtime_refresh(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return the overtime weeks that a load adds, removes or changes.

    Weekly totals are materialised once, then updated incrementally with the load's deltas.
    """
    folder = DataFolder(spark, data_dir)
    totals_path = scratch_path(spark, "totals")
    records_df = get_loadable_records(folder.raw(CARELOGS), CARELOGS)
    return refresh_overtime(
        records_df, totals_path, folder.stage_path(CARELOGS), policy
    )


INCREMENTAL_OVERTIME_REFRESH_SQL = f"""
    SELECT caregiver_id, week_start, earlier.total / {sql.MINUTE} AS old_mins,
        later.total / {sql.MINUTE} AS new_mins,
        CASE WHEN (old_mins > 2400) IS NOT TRUE THEN 'entered'
            WHEN (new_mins > 2400) IS NOT TRUE THEN 'left' ELSE 'changed' END AS change_kind
    FROM {sql.WEEKS} AS earlier
    FULL JOIN {sql.weeks_of(sql.UPSERTED_CARELOGS)} AS later USING (caregiver_id, week_start)
    WHERE earlier.total IS DISTINCT FROM later.total AND greatest(old_mins, new_mins) > 2400"""


def cross_agency_hours(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return hours worked outside caregivers' home agencies, by home agency and visit agency."""
    caregivers_df = staged_caregivers(spark, data_dir)
    return overtime.compute_cross_agency_hours(
        visits(spark, data_dir), caregivers_df, policy
    )


CROSS_AGENCY_HOURS_SQL = f"""
    SELECT c.agency_id AS home_agency_id, v.agency_id AS visit_agency_id,
        count(DISTINCT caregiver_id) AS caregivers, count(*) AS visits,
        sum(worked) / {sql.HOUR} AS hours,
        sum(worked) / sum(sum(worked)) OVER (PARTITION BY c.agency_id) AS home_share
    FROM {sql.COMPLETED} AS v JOIN stage_caregivers AS c USING (caregiver_id)
    GROUP BY 1, 2 QUALIFY c.agency_id != v.agency_id"""


def person_overtime_by_week(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return overtime weeks per person, summing hours across linked accounts.

    This detects overtime that no single agency can see, such as 30 hours at each of two agencies.
    """
    linked_df = linked_accounts(staged_caregivers(spark, data_dir))
    return overtime.compute_overtime_by_person(
        weekly_clocked_time(spark, data_dir, policy), linked_df, policy
    )


PERSON_OVERTIME_BY_WEEK_SQL = f"""
    SELECT coalesce(person_id, caregiver_id) AS person_id, week_start,
        sum(total) / {sql.MINUTE} AS mins, count(*) AS accounts_worked,
        bool_and(total <= {sql.OVERTIME}) AS is_hidden
    FROM {sql.WEEKS} LEFT JOIN ({CAREGIVER_IDENTITY_GROUPS_SQL}) USING (caregiver_id)
    GROUP BY 1, 2 HAVING sum(total) > {sql.OVERTIME}"""
