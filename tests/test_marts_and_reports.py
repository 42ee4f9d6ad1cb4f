"""Boundary-value tests for the business rules, with hand-calculated expected results."""

import pytest

from hearthlog import Policy
from hearthlog.analytics import marts, overtime, reports, timeline
from tests.support import assert_rows, utc_timestamp, create_df, visit, create_visits_df

# (scheduled start, scheduled end, clock-in, clock-out, comment length); all times are on one day.
BOUNDARY_VISITS = {
    "as planned": ("09:00", "10:00", "09:00", "10:00", 200),
    "just on time": ("09:00", "10:00", "09:10", "10:00", 199),
    "just late": ("09:00", "10:00", "09:10:30", "10:00", None),
    "just completed": ("09:00", "10:00", "08:50", "08:55", 0),
    "not completed": ("09:00", "10:00", "09:00", "09:04:30", 10),
    "just plausible": ("09:00", "10:00", "09:00", "09:06", 250),
    "just not short": ("09:00", "10:00", "09:00", "09:15", 300),
    "missed": ("09:00", "10:00", None, None, 500),
    "left open": ("09:00", "10:00", "09:30", None, 500),
    "no length": ("09:00", "10:00", "09:00", "09:00", 20),
    "reversed": ("09:00", "10:00", "09:20", "09:00", 30),
    "empty schedule": ("09:00", "09:00", "09:00", "08:59", 40),
    "blank": (None, None, None, None, None),
    "longest plausible": ("06:00", "22:00", "06:00", "22:00", 400),
    "too long": ("06:00", "22:00", "06:00", "22:01", 50),
}
MONDAYS = [
    "2024-12-16",
    "2024-12-23",
    "2024-12-30",
    "2025-01-06",
    "2025-01-13",
    "2025-01-20",
]


@pytest.fixture(scope="module")
def boundary(spark):
    def make_row(carelog_id, *times, chars):
        timestamps = [time and utc_timestamp(f"2024-01-01 {time}") for time in times]
        columns = dict(zip(("start_at", "end_at", "in_at", "out_at"), timestamps))
        return {"carelog_id": carelog_id, "comment_chars": chars, **columns}

    return create_visits_df(
        spark, [make_row(k, *v[:4], chars=v[4]) for k, v in BOUNDARY_VISITS.items()]
    )


def create_weekly_visits_df(spark, *minutes):
    return create_visits_df(spark, map(visit, MONDAYS, minutes))


def test_minutes_are_fractional_and_lateness_is_never_null(boundary):
    base_df = marts.build_visit_base(boundary).filter(
        "carelog_id IN ('just late', 'reversed', 'blank')"
    )
    actual_df = base_df.select("actual_mins", "scheduled_mins", "late_by_mins")
    assert_rows(actual_df, [(49.5, 60.0, 10.5), (-20.0, 60.0, 20.0), (None, None, 0.0)])


def test_reliability_flags_are_not_mutually_exclusive(boundary):
    reliability_df = marts.reliability_by_caregiver(boundary)
    assert_rows(reliability_df, [("c1", 15, 8, 1, 3, 5, 10 / 15)])
    assert_rows(reports.reliability_issues(reliability_df), [("c1", 15, 1, 3, 5, 66.7)])
    assert marts.completed_visits(boundary).count() == 8


def test_custom_policy_overrides_thresholds(boundary):
    policy = Policy(completed_mins=15, late_mins=20, short_share=0.05)
    assert_rows(
        marts.reliability_by_caregiver(boundary, policy),
        [("c1", 15, 6, 1, 1, 2, 5 / 15)],
    )


def test_duration_stats_exclude_implausible_durations(boundary):
    assert_rows(marts.duration_stats(boundary), [(1140.5 / 6, 49.75, 510.0)])


def test_documentation_counts_every_clocked_visit(boundary):
    assert_rows(marts.documentation_consistency(boundary), [("c1", 12, 4, 50.0, 1 / 3)])


def test_equal_clock_times_are_invalid(boundary):
    actual_df = reports.invalid_clock_times(boundary).select("carelog_id")
    assert_rows(actual_df, [("no length",), ("reversed",), ("empty schedule",)])


def test_duration_at_iqr_bound_is_not_an_outlier(spark):
    durations = [300, 150, 70, 10, 0, -5] + [100] * 9 + [120] * 8
    visits_df = create_visits_df(
        spark, [visit("2024-01-01", minutes) for minutes in durations]
    )
    outliers_df = marts.duration_outliers(visits_df)
    actual_df = reports.duration_outliers(outliers_df).select(
        "actual_mins", "q1", "q3", "iqr"
    )
    assert_rows(
        actual_df,
        [(10.0, 100.0, 120.0, 20.0), (300.0, 100.0, 120.0, 20.0)],
        ordered=True,
    )


def test_percentages_are_rounded_from_exact_rate(spark):
    starts = [utc_timestamp("2024-01-01 08:00")] * 23 + [
        utc_timestamp("2024-01-01 09:00")
    ] * 57
    visits_df = create_visits_df(
        spark, [visit("2024-01-01 09:00", 60, start_at=s) for s in starts]
    )
    actual_df = reports.reliability_issues(marts.reliability_by_caregiver(visits_df))
    assert_rows(actual_df.select("issue_rate_pct"), [(28.8,)])


def test_detailed_documenters_require_ten_visits_and_seventy_percent_detailed(spark):
    comment_lengths = {
        "a": [200] * 7 + [None] * 3,
        "b": [200] * 6 + [0] * 4,
        "c": [200] * 9,
    }
    visits = [
        visit("2024-01-01", 60, caregiver_id=caregiver_id, comment_chars=chars)
        for caregiver_id, lengths in comment_lengths.items()
        for chars in lengths
    ]
    documentation_df = marts.documentation_consistency(create_visits_df(spark, visits))
    actual_df = reports.detailed_documenters(documentation_df)
    assert_rows(actual_df, [("a", 10, 7, 70.0, 200.0)])


def test_overtime_thresholds_are_exclusive(spark):
    visits_df = create_weekly_visits_df(spark, 2400, 2401, 3600, 3601)
    assert_rows(
        marts.overtime_by_week(visits_df).select("mins"),
        [(2401.0,), (3600.0,), (3601.0,)],
    )
    extreme_weeks_df = reports.extreme_overtime_weeks(
        marts.aggregate_caregiver_weeks(visits_df)
    )
    assert_rows(extreme_weeks_df, [("c1", utc_timestamp("2025-01-06"), 60.0)])


def test_fractional_minutes_summing_to_forty_hours_are_not_overtime(spark):
    assert marts.overtime_by_week(
        create_visits_df(spark, [visit(MONDAYS[0], 0.8)] * 3000)
    ).isEmpty()


def test_standard_reports_count_only_overtime_weeks(spark):
    weeks_df = marts.aggregate_caregiver_weeks(
        create_weekly_visits_df(spark, 60, 2460, 2460, 2460, 2463, 60)
    )
    caregivers_df = create_df(
        spark, [("c1", None)], "caregiver_id STRING, agency_id STRING"
    )
    assert_rows(reports.overtime_by_caregiver(weeks_df), [("c1", 4, 4, 1.0)])
    assert_rows(
        reports.overtime_by_agency(weeks_df, caregivers_df),
        [(None, 1, 4, 4, 1.0, 164.1, 41.0)],
    )
    assert_rows(
        overtime.compute_rate_by_caregiver(weeks_df), [("c1", 6, 4, 4 / 6, 4.05)]
    )
    assert_rows(
        overtime.find_streaks(weeks_df),
        [("c1", utc_timestamp(MONDAYS[1]), utc_timestamp(MONDAYS[4]), 4, 9843.0)],
    )


def test_sunday_night_visit_counts_in_clock_in_week_unless_split(spark):
    visits_df = create_visits_df(spark, [visit("2024-01-07 23:00", 480)])
    weekly_df = marts.overtime_by_week(visits_df, Policy(overtime_mins=0))
    assert_rows(weekly_df, [("c1", utc_timestamp("2024-01-01"), 480.0, True)])
    profile_df = reports.shift_overtime_profile(visits_df)
    assert_rows(profile_df, [("night", True, True, False, 1, 480.0, 0.0)])
    net_worked_df = timeline.net_worked_by_week(visits_df).select(
        "week_start", "net_mins"
    )
    assert_rows(
        net_worked_df,
        [(utc_timestamp("2024-01-01"), 60.0), (utc_timestamp("2024-01-08"), 420.0)],
    )


def test_dst_transition_does_not_add_minutes(spark):
    policy = Policy(time_zone="America/New_York", overtime_mins=0)
    dst_visit = visit("2024-03-10 06:00", 120)
    sunday_night = visit("2024-03-11 03:59", 10)
    visits_df = create_visits_df(
        spark, [dst_visit, sunday_night, visit("2024-03-11 04:00", 5)]
    )
    actual_df = marts.overtime_by_week(visits_df, policy).select("week_start", "mins")
    assert_rows(
        actual_df,
        [
            (utc_timestamp("2024-03-04 05:00"), 130.0),
            (utc_timestamp("2024-03-11 04:00"), 5.0),
        ],
    )


def test_adjacent_visits_do_not_overlap(spark):
    visits = [
        visit("2024-01-01 08:00", 240, carelog_id="long", agency_id="a"),
        visit("2024-01-01 09:00", 60, carelog_id="nested", agency_id="b"),
        visit("2024-01-01 10:00", 60, carelog_id="no agency"),
        visit("2024-01-01 12:00", 60, carelog_id="next", agency_id="b"),
    ]
    actual_df = timeline.overlapping_visits(create_visits_df(spark, visits))
    expected = [("long", 2, 1), ("nested", 1, 1), ("no agency", 1, 0)]
    assert_rows(
        actual_df.select("carelog_id", "n_overlaps", "n_other_agency"), expected
    )


def test_classifies_each_overtime_cause(spark):
    def make_shifts(week_start, worked_mins, scheduled_mins):
        starts = [
            utc_timestamp(week_start, 1440 * day) for day in range(len(worked_mins))
        ]
        return [
            visit(
                str(start),
                minutes,
                start_at=start,
                end_at=utc_timestamp(str(start), scheduled_mins),
            )
            for start, minutes in zip(starts, worked_mins)
        ]

    duplicates = make_shifts(MONDAYS[0], [480] * 3, 480) * 2
    late_clock_out = make_shifts(MONDAYS[1], [480, 3000], 480)
    overscheduled = make_shifts(MONDAYS[2], [540] * 5, 540)
    overrun = make_shifts(MONDAYS[3], [490] * 5, 480)
    live_in = make_shifts(MONDAYS[4], [1440, 1440], 1440)
    visits_df = create_visits_df(
        spark, duplicates + late_clock_out + overscheduled + overrun + live_in
    )
    assert_rows(
        overtime.classify_causes(visits_df).drop("caregiver_id", "week_start"),
        [
            (2880.0, 1440.0, 1440.0, "logging"),
            (3480.0, 960.0, 960.0, "logging"),
            (2700.0, 2700.0, 2700.0, "schedule"),
            (2450.0, 2450.0, 2400.0, "overrun"),
            (2880.0, 2880.0, 2880.0, "schedule"),
        ],
    )


def test_eight_hour_rest_is_not_flagged_as_short(spark):
    starts = [
        "2024-01-01 20:00",
        "2024-01-02 06:00",
        "2024-01-02 20:00",
        "2024-01-03 05:59",
    ]
    actual_df = timeline.find_short_rests(
        create_visits_df(spark, [visit(time, 120) for time in starts])
    )
    assert_rows(
        actual_df.select("began_at", "rest_mins"), [(utc_timestamp(starts[-1]), 479.0)]
    )


def test_rest_is_measured_between_duty_periods_not_calendar_days(spark):
    split_night_shift = [visit("2024-01-01 22:00", 120), visit("2024-01-02 00:00", 360)]
    after_break = visit("2024-01-02 10:00", 60)
    same_day = [visit("2024-01-05 00:05", 475), visit("2024-01-05 14:00", 60)]
    late_clock_out = visit("2024-01-04 09:00", 3000)
    live_in = visit(
        "2024-01-10",
        1440,
        start_at=utc_timestamp("2024-01-10"),
        end_at=utc_timestamp("2024-01-11"),
    )
    visits = [*split_night_shift, after_break, *same_day, late_clock_out, live_in]
    actual_df = timeline.find_short_rests(
        create_visits_df(spark, [*visits, visit("2024-01-11 05:00", 60)])
    )
    expected = [
        (utc_timestamp("2024-01-05 14:00"), 360.0),
        (utc_timestamp("2024-01-11 05:00"), 300.0),
    ]
    assert_rows(actual_df.select("began_at", "rest_mins"), expected)
