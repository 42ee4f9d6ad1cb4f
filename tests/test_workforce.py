"""Tests for roster, ranking, history and overtime analytics. Expected results are hand-calculated."""

from datetime import date

import pytest

from hearthlog import CAREGIVERS, Policy
from hearthlog.analytics import marts, overtime, timeline, workforce
from hearthlog.model import history, identity
from hearthlog.queries import ingest, model
from tests.support import (
    assert_rows,
    utc_timestamp,
    create_df,
    collect_rows,
    visit,
    create_visits_df,
)

MONDAY = "2025-01-06"


def roster(spark, **caregivers):
    rows = [
        {"caregiver_id": caregiver_id, **fields}
        for caregiver_id, fields in caregivers.items()
    ]
    return create_df(spark, rows, CAREGIVERS.stage_schema)


def make_completed_visit(day, caregiver, **columns):
    return visit(
        day, 60, caregiver_id=caregiver, start_at=utc_timestamp(day), **columns
    )


def make_missed_visit(day, caregiver, **columns):
    return {"caregiver_id": caregiver, "start_at": utc_timestamp(day), **columns}


def test_28_day_lookback_includes_start_and_excludes_end(spark):
    active = {"status": "active"}
    inactive = {"status": "Active"}
    caregivers_df = roster(
        spark, edge=active, stale=active, future=active, back=inactive, left={}
    )
    visits = [
        make_completed_visit("2025-01-04", "edge"),
        make_completed_visit("2025-01-03 23:59:59", "stale"),
        visit("2025-01-20", 4, caregiver_id="stale"),
        make_completed_visit("2025-02-01", "future"),
        make_completed_visit("2025-01-31", "back"),
    ]
    result_df = workforce.find_roster_mismatches(
        create_visits_df(spark, visits), caregivers_df, utc_timestamp("2025-02-01")
    )
    assert_rows(
        result_df.drop("agency_id", "status"),
        [
            ("stale", "active_idle", 0, utc_timestamp("2025-01-03 23:59:59")),
            ("future", "active_idle", 0, None),
            ("back", "inactive_working", 1, utc_timestamp("2025-01-31")),
        ],
    )


def test_scorecard_ranks_skip_after_ties_within_each_agency_including_null(spark):
    caregivers_df = roster(
        spark, a={}, b={}, c={}, new={}, idle={}, other={"agency_id": "x"}
    )
    visits = [
        make_completed_visit(MONDAY, caregiver)
        for caregiver in ("a", "a", "b", "b", "c", "new")
    ]
    visits += [
        make_missed_visit(MONDAY, caregiver) for caregiver in ("c", "other", "other")
    ]
    scorecard_df = workforce.build_scorecard(
        create_visits_df(spark, visits), caregivers_df, Policy(min_visits=2)
    )
    assert_rows(
        scorecard_df[
            "caregiver_id", "total_visits", "reliability_issue_rate", "agency_rank"
        ],
        [
            ("a", 2, 0.0, 1),
            ("b", 2, 0.0, 1),
            ("c", 2, 1.0, 3),
            ("new", 1, 0.0, None),
            ("idle", 0, None, None),
            ("other", 2, 2.0, 1),
        ],
    )


def test_rollup_distinguishes_totals_from_null_groups_and_counts_distinct_caregivers(
    spark,
):
    visits = [
        make_completed_visit(MONDAY, "a", franchisor_id="f", agency_id="x"),
        make_missed_visit(MONDAY, "a", franchisor_id="f"),
        make_completed_visit(MONDAY, "b"),
        visit(MONDAY, 60),
    ]
    result_df = workforce.build_monthly_rollup(create_visits_df(spark, visits))
    columns = ["org_level", "franchisor_id", "agency_id", "caregivers", "total_visits"]
    assert_rows(
        result_df.select(*columns, "reliability_issue_rate", "completed_hours"),
        [
            ("agency", "f", "x", 1, 1, 0.0, 1.0),
            ("agency", "f", None, 1, 1, 2.0, 0.0),
            ("agency", None, None, 1, 1, 0.0, 1.0),
            ("franchisor", "f", None, 1, 2, 1.0, 1.0),
            ("franchisor", None, None, 1, 1, 0.0, 1.0),
            ("network", None, None, 2, 3, 2 / 3, 2.0),
        ],
    )


def test_top_caregivers_by_agency_breaks_ties_by_smallest_id(spark):
    visits_df = create_visits_df(
        spark, [make_completed_visit(MONDAY, caregiver) for caregiver in "ccba"]
    )
    expected = [(None, "c", 1, 2, 0.5), (None, "a", 2, 1, 0.25)]
    assert_rows(workforce.top_caregivers_by_agency(visits_df, top=2), expected)


def test_reliability_trend_window_uses_calendar_weeks_not_rows(spark):
    days = [MONDAY, "2025-01-27", "2025-02-03", "2025-03-03"]
    visits = [make_missed_visit(days[0], "a")] + [
        make_completed_visit(day, "a") for day in days[1:]
    ]
    result_df = workforce.reliability_trend(create_visits_df(spark, visits))
    rates = [(2.0, None), (1.0, None), (0.0, 2.0), (0.0, 0.0)]
    expected = [
        (utc_timestamp(day), *week_rates) for day, week_rates in zip(days, rates)
    ]
    assert_rows(result_df["week_start", "rate_4w", "prior_rate_4w"], expected)


def test_retention_uses_full_cohort_size_and_excludes_pre_onboarding_months(spark):
    december_cohort = {"onboarding_date": date(2024, 12, 31)}
    caregivers_df = roster(spark, a=december_cohort, b=december_cohort, undated={})
    days = ["2024-11-30", "2024-12-01", "2025-02-01", "2025-02-02"]
    visits_df = create_visits_df(
        spark,
        [make_completed_visit(day, "a") for day in days]
        + [make_completed_visit(MONDAY, "undated")],
    )
    expected = [(date(2024, 12, 1), months, 2, 1, 0.5) for months in (0, 2)]
    assert_rows(
        workforce.compute_onboarding_retention(visits_df, caregivers_df), expected
    )


def test_adjacent_visits_do_not_increase_peak_concurrency(spark):
    visits = [
        visit("2025-01-05 22:00", 720),
        visit("2025-01-06 08:00", 60),
        visit("2025-01-06 09:00", 60),
        visit("2025-01-06 09:10", 4),
    ]
    assert_rows(
        timeline.compute_peak_concurrency(create_visits_df(spark, visits)),
        [
            (None, date(2025, 1, 5), 1, 1, utc_timestamp("2025-01-05 22:00")),
            (None, date(2025, 1, 6), 2, 2, utc_timestamp("2025-01-06 08:00")),
        ],
    )


def test_agency_overtime_rate_is_relative_to_all_weeks_worked(spark):
    caregivers_df = roster(spark, a={"agency_id": "x"}, b={}, c={})
    weekly_hours = [
        ("a", MONDAY, 43),
        ("b", MONDAY, 41),
        ("b", "2025-01-13", 40),
        ("c", MONDAY, 1),
    ]
    visits = [
        visit(day, 60 * hours, caregiver_id=caregiver)
        for caregiver, day, hours in [*weekly_hours, ("?", MONDAY, 99)]
    ]
    result_df = overtime.compute_share_by_agency(
        marts.aggregate_caregiver_weeks(create_visits_df(spark, visits)), caregivers_df
    )
    expected = [
        ("x", 1, 1, 1, 1.0, 3.0, 0.75, 2.0),
        (None, 2, 3, 1, 1 / 3, 1.0, 0.25, 2 / 3),
    ]
    assert_rows(result_df, expected)


def test_shift_overtime_counts_only_minutes_beyond_forty_hours(spark):
    visits = [
        visit("2025-01-06 06:00", 2340),
        visit("2025-01-08 18:00", 90),
        visit("2025-01-08 22:00", 45),
        visit("2025-01-13 05:59", 2400),
    ]
    assert_rows(
        overtime.summarise_shifts_by_bucket(create_visits_df(spark, visits)),
        [
            ("day", 1, 0, 0.0, 0.0),
            ("evening", 1, 1, 1.0, 30.0),
            ("night", 2, 1, 0.5, 45.0),
        ],
    )


def test_null_agency_hours_count_only_in_cross_agency_share_denominator(spark):
    caregivers_df = roster(spark, a={"agency_id": "home"}, homeless={})
    visits = [
        make_completed_visit(MONDAY, "a", agency_id=agency)
        for agency in ("home", "away", "away", None)
    ]
    visits += [make_completed_visit(MONDAY, "homeless", agency_id="away")]
    result_df = overtime.compute_cross_agency_hours(
        create_visits_df(spark, visits), caregivers_df
    )
    assert_rows(result_df, [("home", "away", 1, 2, 2.0, 0.5)])


def test_detects_overtime_across_linked_accounts(spark):
    caregivers_df = roster(spark, a={"profile_id": "p"}, b={"profile_id": "p"}, c={})
    weekly_hours = [
        ("a", MONDAY, 40),
        ("b", MONDAY, 1),
        ("b", "2025-01-13", 41),
        ("c", MONDAY, 40),
    ]
    visits_df = create_visits_df(
        spark,
        [
            visit(day, 60 * hours, caregiver_id=caregiver)
            for caregiver, day, hours in weekly_hours
        ],
    )
    assert_rows(
        overtime.compute_overtime_by_person(
            marts.aggregate_caregiver_weeks(visits_df),
            identity.linked_accounts(caregivers_df),
        ),
        [
            ("a", utc_timestamp(MONDAY), 2460.0, 2, True),
            ("a", utc_timestamp("2025-01-13"), 2460.0, 1, False),
        ],
    )


@pytest.fixture(scope="module")
def versions(spark):
    caregivers_df = roster(
        spark,
        a={"agency_id": "x", "status": "active", "_ingested_at": utc_timestamp(MONDAY)},
    )
    records = [
        (1, "a", "x", "active", None, utc_timestamp("2025-01-07")),
        (2, "a", "x", None, None, utc_timestamp("2025-01-13")),
        (3, "a", "x", "active", None, utc_timestamp("2025-01-13")),
        (4, "a", None, "active", None, utc_timestamp("2025-01-20")),
        (5, "new", "x", "active", None, utc_timestamp("2025-01-21")),
    ]
    columns_ddl = (
        "caregiver_id STRING, agency_id STRING, status STRING, applicant_status STRING"
    )
    incoming_df = create_df(
        spark, records, f"arrival_no BIGINT, {columns_ddl}, received_at TIMESTAMP"
    )
    return history.status_history(caregivers_df, incoming_df)


def test_history_skips_unchanged_records_and_keeps_zero_duration_versions(versions):
    assert_rows(
        versions.drop("applicant_status"),
        [
            ("a", 1, "x", "active", utc_timestamp(MONDAY), utc_timestamp("2025-01-13")),
            (
                "a",
                2,
                "x",
                None,
                utc_timestamp("2025-01-13"),
                utc_timestamp("2025-01-13"),
            ),
            (
                "a",
                3,
                "x",
                "active",
                utc_timestamp("2025-01-13"),
                utc_timestamp("2025-01-20"),
            ),
            ("a", 4, None, "active", utc_timestamp("2025-01-20"), None),
            ("new", 1, "x", "active", utc_timestamp("2025-01-21"), None),
        ],
    )


def test_as_of_join_skips_zero_duration_versions(spark, versions):
    visits = [
        make_completed_visit(day, "a")
        for day in ("2025-01-05", "2025-01-12 23:59", "2025-01-13")
    ]
    result_df = history.status_as_of_clock_in(create_visits_df(spark, visits), versions)
    expected = [("v0", None, None), ("v1", 1, True), ("v2", 3, True)]
    assert_rows(result_df["carelog_id", "version_no", "was_active"], expected)


def test_counts_each_staff_change_type(versions):
    assert_rows(
        history.count_staff_changes(versions),
        [
            ("x", utc_timestamp(MONDAY), 1, 0, 0, 0, 0),
            ("x", utc_timestamp("2025-01-13"), 0, 1, 1, 0, 0),
            ("x", utc_timestamp("2025-01-20"), 1, 0, 0, 0, 1),
            (None, utc_timestamp("2025-01-20"), 0, 0, 0, 1, 0),
        ],
    )


def test_net_staff_changes_equal_active_headcount(spark, awkward_folder):
    net_change_expr = (
        "hired + activated + transferred_in - deactivated - transferred_out AS net"
    )
    changes_df = model.staff_moves_by_agency(spark, awkward_folder).selectExpr(
        "agency_id", net_change_expr
    )
    active_df = ingest.upsert_caregivers(spark, awkward_folder).filter(
        "status = 'active'"
    )
    headcounts = collect_rows(active_df.groupBy("agency_id").count())
    assert_rows(
        changes_df.groupBy("agency_id").sum().filter("`sum(net)` != 0"), headcounts
    )
