"""Tests for time-zone-aware calendar functions and exact arithmetic."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import lit

from hearthlog.functions import calendar
from hearthlog.functions.exact import rounded_ratio, sum_micros
from tests.support import (
    assert_rows,
    utc_timestamp,
    evaluate_expression,
    create_df,
    collect_rows,
)


@pytest.mark.usefixtures("far_from_utc")
@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_calendar_functions_match_python_datetime(spark, zone):
    days = ["1969-12-27", "2024-11-02", "2024-12-28", "2025-03-08"]
    timestamps = [
        utc_timestamp(day, minutes) for day in days for minutes in range(-1, 6000, 45)
    ]

    def build_expected_row(timestamp):
        local_time = timestamp.astimezone(ZoneInfo(zone))
        monday = local_time.date() - timedelta(days=local_time.weekday())
        week_start = datetime(
            monday.year, monday.month, monday.day, tzinfo=ZoneInfo(zone)
        )
        return (
            timestamp,
            local_time.date(),
            local_time.hour,
            local_time.weekday() >= 5,
            week_start,
        )

    result_df = create_df(spark, zip(timestamps), "t TIMESTAMP").select(
        "t",
        calendar.local_date("t", zone),
        calendar.local_hour("t", zone),
        calendar.is_weekend("t", zone),
        calendar.week_start(calendar.week_number("t", zone), zone),
    )
    assert_rows(result_df, map(build_expected_row, timestamps))


def test_shift_bucket_boundaries(spark):
    timestamps = [
        utc_timestamp(f"2025-01-06 {t}")
        for t in ("05:59", "06:00", "17:59", "18:00", "21:59", "22:00")
    ]
    buckets = evaluate_expression(
        spark, calendar.shift_bucket("x", "UTC"), timestamps, "TIMESTAMP"
    )
    assert buckets == ["night", "day", "day", "evening", "evening", "night"]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    rounded = evaluate_expression(
        spark, rounded_ratio("x", lit(80), 1), [2300, -2300, 2299, -1], "BIGINT"
    )
    assert list(map(repr, rounded)) == ["28.8", "-28.8", "28.7", "0.0"]


def test_sum_micros_does_not_overflow(spark):
    durations = [3 * 10**17 + 1] * 100 + [-7, None]
    total_df = create_df(spark, zip(durations), "micros BIGINT").agg(
        sum_micros("micros")
    )
    assert collect_rows(total_df) == [(3 * 10**19 + 93,)]
