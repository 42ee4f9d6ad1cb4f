"""Data quality queries for invalid, duplicate, overlapping and split visit logs."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics import quality, split_shifts, timeline
from hearthlog.ingest.cleaning import get_loadable_records
from hearthlog.model.entities import with_model_names
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import visit_logs, staged_caregivers, visits
from hearthlog.schemas import CARELOGS
from hearthlog.sources.data_folder import DataFolder


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose clocked times overlap another visit by the same caregiver."""
    return timeline.overlapping_visits(visits(spark, data_dir))


OVERLAPPING_VISITS_SQL = f"""
    WITH spans AS (FROM {sql.VISITS} WHERE worked > 0)
    SELECT v.carelog_id, v.caregiver_id, v.in_at, v.out_at, count(*) AS n_overlaps,
        count(*) FILTER (other.agency_id != v.agency_id) AS n_other_agency
    FROM spans AS v JOIN spans AS other ON other.caregiver_id = v.caregiver_id
        AND other.carelog_id != v.carelog_id AND other.in_at < v.out_at AND v.in_at < other.out_at
    GROUP BY ALL"""


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose scheduled times overlap another visit by the same caregiver."""
    return timeline.find_schedule_conflicts(visits(spark, data_dir))


SCHEDULE_CONFLICTS_SQL = f"""
    WITH slots AS (FROM {sql.VISITS} WHERE planned > 0)
    SELECT v.carelog_id, v.caregiver_id, v.start_at, v.end_at, count(*) AS n_overlaps,
        count(*) FILTER (other.agency_id != v.agency_id) AS n_other_agency
    FROM slots AS v JOIN slots AS other ON other.caregiver_id = v.caregiver_id
        AND other.carelog_id != v.carelog_id
        AND other.start_at < v.end_at AND v.start_at < other.end_at
    GROUP BY ALL"""


def double_logged_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate visits logged under different IDs, which inflate hours and counts."""
    return quality.double_logged_visits(visit_logs(spark, data_dir))


DOUBLE_LOGGED_VISITS_SQL = f"""
    SELECT carelog_id, caregiver_id,
        first(carelog_id) OVER (copies ORDER BY _ingested_at, carelog_id) AS kept_id,
        count(*) OVER copies AS n_copies, worked / {sql.MINUTE} AS surplus_mins
    FROM {sql.CLOCKED} WINDOW copies AS (PARTITION BY caregiver_id, agency_id, in_at, out_at)
    QUALIFY kept_id != carelog_id"""


def copied_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each caregiver's duplicate note rate and most frequent note."""
    return quality.summarise_duplicate_notes(visit_logs(spark, data_dir))


COPIED_NOTES_SQL = f"""
    SELECT caregiver_id, sum(uses)::BIGINT AS n_notes, count(*) AS distinct_notes,
        1 - distinct_notes / n_notes AS repeat_rate,
        first(note ORDER BY uses DESC, note) AS top_note, max(uses) AS top_note_count
    FROM (SELECT caregiver_id, note, count(*) AS uses FROM {sql.NOTES} GROUP BY ALL)
    GROUP BY caregiver_id HAVING n_notes >= 10"""


def visit_quality_by_agency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Count the logs that fail each of seven data quality checks, by agency."""
    caregivers_df = staged_caregivers(spark, data_dir)
    return quality.count_quality_issues_by_agency(
        visit_logs(spark, data_dir), caregivers_df, policy
    )


_FAULTS = {
    "no_caregiver": "caregiver_id IS NULL",
    "unknown_caregiver": "caregiver_id IS NOT NULL AND roster_id IS NULL",
    "bad_schedule": "coalesce(planned, 0) <= 0",
    "one_clock_only": "worked IS NULL AND coalesce(in_at, out_at) IS NOT NULL",
    "invalid_clock": "worked <= 0",
    "over_16_hours": f"worked > 16 * {sql.HOUR}",
    "no_comment": "worked IS NOT NULL AND coalesce(comment_chars, 0) <= 0",
}
VISIT_QUALITY_BY_AGENCY_SQL = f"""
    SELECT agency_id, count(*) AS n_logs,
        {", ".join(f"count(*) FILTER ({condition}) AS {name}" for name, condition in _FAULTS.items())},
        count(*) FILTER ({" OR ".join(_FAULTS.values())}) AS any_fault
    FROM {sql.LOGS}
    LEFT JOIN (SELECT caregiver_id AS roster_id FROM stage_caregivers) ON roster_id = caregiver_id
    GROUP BY ALL"""


def duration_outliers_by_agency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Find duration outliers within each agency, as care ranges from short calls to live-in."""
    return quality.duration_outliers_by_agency(visits(spark, data_dir), policy)


DURATION_OUTLIERS_BY_AGENCY_SQL = f"""
    SELECT carelog_id, caregiver_id, agency_id, actual_mins, q1, q3,
        if(worked < low, 'short', 'long') AS side
    FROM {sql.duration_outliers(within="agency_id")}"""


def clock_method_profile(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Profile clock time quality for each pair of clock-in and clock-out methods."""
    return quality.profile_clock_methods(visits(spark, data_dir), policy)


CLOCK_METHOD_PROFILE_SQL = f"""
    SELECT clock_in_method, clock_out_method, count(*) AS visits,
        count(*) FILTER (is_late) AS late_arrivals, count(*) FILTER (worked <= 0) AS invalid_clock,
        count(*) FILTER (delay = 0 AND worked = planned) AS same_as_schedule,
        median(worked) / {sql.MINUTE} AS median_mins
    FROM {sql.CLOCKED} GROUP BY ALL"""


def erased_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits whose last-arriving record is stale and would set clock times to null on load."""
    records_df = get_loadable_records(
        DataFolder(spark, data_dir).raw(CARELOGS), CARELOGS
    )
    return quality.find_erased_clock_times(
        visit_logs(spark, data_dir), with_model_names(records_df)
    )


ERASED_CLOCK_TIMES_SQL = f"""
    WITH versions (carelog_id, export_id, arrival_no, in_at, out_at) AS (
        SELECT carelog_id, NULL, NULL, clock_in_actual_datetime, clock_out_actual_datetime
        FROM stage_carelogs
        UNION ALL
        SELECT carelog_id, export_id, arrival_no, COLUMNS('_actual_datetime')
        FROM {sql.loadable("carelog_feed", CARELOGS)}
    )
    SELECT carelog_id, export_id, arrival_no,
        if(in_at IS NULL, last_value(in_at IGNORE NULLS) OVER so_far, NULL) AS lost_in_at,
        if(out_at IS NULL, last_value(out_at IGNORE NULLS) OVER so_far, NULL) AS lost_out_at
    FROM versions WINDOW so_far AS (PARTITION BY carelog_id ORDER BY arrival_no NULLS FIRST)
    QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY carelog_id)
        AND coalesce(lost_in_at, lost_out_at) IS NOT NULL"""


def reporting_lag_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag between a visit's scheduled end and its first ingestion, by agency."""
    return quality.compute_reporting_lag_by_agency(visit_logs(spark, data_dir))


REPORTING_LAG_BY_AGENCY_SQL = f"""
    SELECT agency_id, count(*) AS visits, count(*) FILTER (wait < 0) AS sent_ahead,
        count(*) FILTER (wait > 48 * {sql.HOUR}) AS sent_late,
        median(wait) / {sql.HOUR} AS p50_lag_hours,
        quantile_cont(wait, 0.9) / {sql.HOUR} AS p90_lag_hours
    FROM (SELECT agency_id, epoch_us(_ingested_at) - epoch_us(end_at) AS wait FROM {sql.VISITS})
    WHERE wait IS NOT NULL GROUP BY ALL"""


def split_visit_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each log's parent chain to a root log, a dangling reference or a cycle."""
    return split_shifts.find_chain_roots(visit_logs(spark, data_dir))


SPLIT_VISIT_ROOTS_SQL = f"""
    WITH RECURSIVE parents AS (SELECT carelog_id AS id, parent_id FROM {sql.LOGS}),
    passed (carelog_id, id, parent_id) AS (
        SELECT id, id, parent_id FROM parents WHERE parent_id IS NOT NULL
        UNION SELECT carelog_id, p.id, p.parent_id
        FROM passed JOIN parents AS p ON p.id = passed.parent_id
    )
    SELECT carelog_id,
        CASE WHEN bool_or(parent_id IS NULL) THEN 'root' WHEN bool_or(is_last) THEN 'dangling'
            ELSE 'cycle' END AS outcome,
        max(id) FILTER (is_last) AS root_id, if(bool_or(is_last), count(*) - 1, NULL)::INT AS depth
    FROM (SELECT *, (parent_id IN (SELECT id FROM parents)) IS NOT TRUE AS is_last FROM passed)
    GROUP BY carelog_id"""


def split_shift_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each split shift into one row with its time range and total worked time."""
    return split_shifts.compute_shift_totals(visit_logs(spark, data_dir))


SPLIT_SHIFT_TOTALS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT unnest([carelog_id, parent_id]) AS a, unnest([parent_id, carelog_id]) AS b
        FROM {sql.LOGS} WHERE parent_id IN (SELECT carelog_id FROM stage_carelogs)
    ), reach (carelog_id, other) AS (
        SELECT a, a FROM links UNION SELECT carelog_id, b FROM reach JOIN links ON a = other
    )
    SELECT shift_id, count(*) AS pieces, count(DISTINCT caregiver_id) AS caregivers,
        min(in_at) AS first_in_at, max(out_at) AS last_out_at,
        sum(worked) / {sql.MINUTE} AS worked_mins
    FROM (SELECT carelog_id, min(other) AS shift_id FROM reach GROUP BY ALL)
    JOIN {sql.LOGS} USING (carelog_id)
    GROUP BY ALL HAVING pieces > 1"""
