"""Queries that build the seven data marts directly from staged data."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics import marts, reports
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import visits
from hearthlog.schemas import MODEL_SCHEMAS


def mart_visit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit table with actual duration, scheduled duration and lateness in minutes."""
    return marts.build_visit_base(visits(spark, data_dir))


MART_VISIT_BASE_SQL = f"""
    SELECT {", ".join(MODEL_SCHEMAS["model_carevisit"].fieldNames())},
        worked / {sql.MINUTE} AS actual_mins, planned / {sql.MINUTE} AS scheduled_mins,
        if(delay > 0, delay, 0) / {sql.MINUTE} AS late_by_mins
    FROM {sql.VISITS}"""


def mart_completed_visits(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Filter the base mart to visits with at least five minutes of clocked time."""
    return marts.completed_visits(visits(spark, data_dir), policy)


MART_COMPLETED_VISITS_SQL = f"{MART_VISIT_BASE_SQL} WHERE is_completed"


def mart_reliability_by_caregiver(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Summarise no-shows (weighted double), late arrivals and early departures per caregiver."""
    return marts.reliability_by_caregiver(visits(spark, data_dir), policy)


MART_RELIABILITY_BY_CAREGIVER_SQL = (
    f"SELECT caregiver_id, {sql.RELIABILITY} FROM {sql.VISITS} GROUP BY ALL"
)


def mart_duration_stats(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of plausible visit durations."""
    return marts.duration_stats(visits(spark, data_dir), policy)


MART_DURATION_STATS_SQL = f"""
    SELECT avg(worked) / {sql.MINUTE} AS avg_mins, median(worked) / {sql.MINUTE} AS p50_mins,
        quantile_cont(worked, 0.9) / {sql.MINUTE} AS p90_mins
    FROM {sql.VISITS} WHERE worked BETWEEN 6 * {sql.MINUTE} AND 960 * {sql.MINUTE}"""


def mart_duration_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return visits with durations far outside the p10 to p90 range, shortest first."""
    return reports.duration_outliers(
        marts.duration_outliers(visits(spark, data_dir), policy)
    )


MART_DURATION_OUTLIERS_SQL = f"""
    SELECT carelog_id, caregiver_id, actual_mins, q1, q3, q3 - q1 AS iqr
    FROM {sql.duration_outliers(within="1")} ORDER BY actual_mins, carelog_id"""


def mart_documentation_consistency(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute each caregiver's median comment length and share of comments with 200+ characters."""
    return marts.documentation_consistency(visits(spark, data_dir), policy)


MART_DOCUMENTATION_CONSISTENCY_SQL = f"""
    SELECT caregiver_id, count(worked) AS completed,
        count(worked) FILTER (comment_chars >= 200) AS detailed,
        median(if(worked IS NULL, NULL, comment_chars::DOUBLE)) AS median_chars,
        if(completed > 0, detailed / completed, NULL) AS detailed_rate
    FROM {sql.VISITS} GROUP BY caregiver_id"""


def mart_overtime_by_week(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return the clocked minutes of each caregiver-week that exceeds the overtime threshold."""
    return marts.overtime_by_week(visits(spark, data_dir), policy)


MART_OVERTIME_BY_WEEK_SQL = f"""
    SELECT caregiver_id, week_start, total / {sql.MINUTE} AS mins, true AS is_overtime
    FROM {sql.OVERTIME_WEEKS}"""
