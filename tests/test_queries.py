"""Tests that compare each catalog query with its reference SQL."""

import pytest

from hearthlog.queries.catalog import all_queries, get_sql_statement
from tests.support import assert_same_table, run_sql, sample_folder

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_sql_statement(query)]
ORDERED_QUERIES = {
    "top_caregivers",
    "reliability_issues",
    "mart_duration_outliers",
    "detailed_documenters",
    "extreme_overtime_weeks",
    "overtime_by_caregiver",
    "overtime_by_agency",
    "shift_overtime_profile",
}
# Queries that switch to a skew-handling code path when a group is too large for one task.
SKEW_HANDLING_QUERIES = [
    "load_carelog_exports",
    "initial_stage_load",
    "upsert_carelogs",
    "reconcile_visit_records",
    "resume_stage_load",
    "visit_status_as_of",
    "caregiver_identity_groups",
    "overtime_shifts_by_bucket",
    "net_worked_by_week",
    "overlapping_visits",
    "double_logged_visits",
    "duration_outliers_by_agency",
    "split_shift_totals",
    "caregiver_scorecard",
    "agency_peak_concurrency",
    "short_rest_periods",
    "stream_unknown_caregivers",
    "stream_unclosed_visits",
    "incremental_overtime_refresh",
]


def assert_matches_sql(spark, name, data_dir):
    expected = run_sql(data_dir, get_sql_statement(QUERIES[name]))
    assert_same_table(
        QUERIES[name](spark, data_dir), expected, ordered=name in ORDERED_QUERIES
    )
    return expected


@pytest.mark.parametrize("name", WITH_SQL)
def test_sample_tables(spark, name):
    assert_matches_sql(spark, name, sample_folder("sf0.001"))


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_case_tables_in_non_utc_session_timezone(spark, awkward_folder, name):
    assert assert_matches_sql(spark, name, awkward_folder).num_rows > 0


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_skew_handling_preserves_results(spark, awkward_folder, name):
    assert_matches_sql(spark, name, awkward_folder)


@pytest.mark.usefixtures("as_if_huge", "many_partitions", "losing_executors")
@pytest.mark.parametrize(
    "name", ["initial_stage_load", "overlapping_visits", "split_visit_roots"]
)
def test_recomputation_after_executor_loss_preserves_results(
    spark, awkward_folder, name
):
    assert_matches_sql(spark, name, awkward_folder)


@pytest.mark.parametrize("name", WITH_SQL)
def test_empty_tables(spark, empty_folder, name):
    assert_matches_sql(spark, name, empty_folder)
