"""Tests for parsing the string fields of an export. The invalid values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from hearthlog.functions import parsing, text
from tests.support import utc_timestamp, evaluate_expression, settings

VALID_TIMESTAMPS = {
    "2025-03-09": utc_timestamp("2025-03-09"),
    " 2025-03-09 02:30 ": utc_timestamp("2025-03-09 02:30"),
    "2025-03-09T02:30:15": utc_timestamp("2025-03-09 02:30:15"),
    "2025-03-09 02:30:15.5": utc_timestamp("2025-03-09 02:30:15.500"),
    "2025-03-09T02:30:15.000001Z": utc_timestamp("2025-03-09 02:30:15.000001"),
    "2025-03-09T02:30Z": utc_timestamp("2025-03-09 02:30"),
    "2025-03-09T02:30:00-05:00": utc_timestamp("2025-03-09 07:30"),
    "2025-03-09 02:30-00:30": utc_timestamp("2025-03-09 03:00"),
    "2025-03-09 23:59:00+23:59": utc_timestamp("2025-03-09 00:00"),
    "2024-02-29": utc_timestamp("2024-02-29"),
    "0001-01-01 00:00": utc_timestamp("0001-01-01"),
    "1582-10-10": utc_timestamp("1582-10-10"),
    "9999-12-31 23:59:59.999999": utc_timestamp("9999-12-31 23:59:59.999999"),
}
INVALID_TIMESTAMPS = [
    "2025",
    "09:00:00",
    "2025-3-9",
    "2025-02-29",
    "2025-02-30T10:00+01:00",
    "0000-01-01",
    "2025-03-09Z",
    "2025-03-09 02",
    "2025-03-09 24:00",
    "2025-03-09 02:30:60",
    "2025-03-09 02:30.5",
    "2025-03-09 02:30:15.1234567",
    "2025-03-09 02:30 Z",
    "2025-03-09 02:30+0100",
    "2025-03-09\n",
    "\t2025-03-09",
    "２０２５-03-09",
    "now",
]


def assert_evaluates_to(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, expected)))
        == expected
    )


def test_only_empty_string_and_none_are_missing(spark):
    unchanged = {value: value for value in ("none", "NULL", " ", "0", " None")}
    assert_evaluates_to(
        spark,
        parsing.null_if_missing("x"),
        {"": None, "None": None, None: None, **unchanged},
    )


def test_parse_flag_accepts_only_true_and_false(spark):
    invalid = dict.fromkeys(["1", "yes", "t", " true", "true\n", "falſe"])
    assert_evaluates_to(
        spark, parsing.parse_flag(col("x")), {"True": True, "FALSE": False, **invalid}
    )


def test_parse_count_accepts_integers_in_decimal_or_scientific_notation(spark):
    integers = {
        "12": 12,
        "12.0": 12,
        " +1e3 ": 1000,
        "120e-1": 12,
        ".5e1": 5,
        "7.": 7,
        "-0": 0,
    }
    edge_cases = {
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0e999": 0,
        "0000000000012": 12,
    }
    edge_cases |= {"1e-999": 0, "1.00000000000000000001": 1}
    invalid_counts = ["12.5", "2147483648", "1e300", "1e-300", "1.00000000000001"]
    non_numeric = ["12d", "NaN", "Infinity", "1e999", "1,024", "0x10", "1e", "."]
    expected = integers | edge_cases | dict.fromkeys(invalid_counts + non_numeric)
    assert_evaluates_to(spark, parsing.parse_count(col("x")), expected)
    assert_evaluates_to(
        spark, parsing.is_number(col("x")), {t: t not in non_numeric for t in expected}
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = dict.fromkeys(
        ["2025-02-29", "0000-01-01", "2025-1-1", "2025-01-01 00:00", "2025"]
    )
    valid = {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    assert_evaluates_to(spark, parsing.parse_date(col("x")), valid | invalid)


@pytest.mark.parametrize("session_zone", ["UTC", "Etc/UTC", "America/New_York"])
def test_parse_time_defaults_to_utc_regardless_of_session_time_zone(
    spark, session_zone
):
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        parsed = parsing.parse_time(col("x"), session_zone=session_zone)
        assert_evaluates_to(
            spark, parsed, VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
        )


def test_parsing_supports_custom_time_zone_and_formats(spark):
    timestamps = {
        "2025-07-01 09:00": utc_timestamp("2025-07-01 13:00"),
        "2025-01-01": utc_timestamp("2025-01-01 05:00"),
        "2025-07-01T09:00Z": utc_timestamp("2025-07-01 09:00"),
        "7/1/2025 9:00": utc_timestamp("2025-07-01 13:00"),
        "2/30/2025 9:00": None,
        "2025-07-01 09:00:00+02": utc_timestamp("2025-07-01 07:00"),
    }
    formats = ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ssX"]
    assert_evaluates_to(
        spark, parsing.parse_time(col("x"), "America/New_York", formats), timestamps
    )
    dates = {
        "7/1/2025": date(2025, 7, 1),
        "2025-07-02": date(2025, 7, 2),
        "13/1/2025": None,
    }
    assert_evaluates_to(spark, parsing.parse_date(col("x"), ["M/d/yyyy"]), dates)


def test_normalise_note_changes_only_ascii_case_and_whitespace(spark):
    notes = {
        " All  OK\r\n\tToday ": "all ok today",
        "ÄRGER İ": "Ärger İ",
        "A\xa0B": "a\xa0b",
    }
    assert_evaluates_to(spark, text.normalise_note(col("x")), notes)
