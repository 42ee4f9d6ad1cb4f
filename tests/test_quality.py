"""Tests for data quality checks. Expected results are hand-calculated and all notes are synthetic."""

import pytest

from hearthlog import CAREGIVERS, CARELOGS
from hearthlog.analytics import quality
from hearthlog.ingest.cleaning import get_valid_records
from hearthlog.ingest.feed_reports import build_change_log
from hearthlog.model.dependencies import column_dependencies
from hearthlog.model.entities import with_model_names
from hearthlog.model.integrity import find_franchisor_conflicts
from hearthlog.operators.upsert import BY_ARRIVAL
from hearthlog.plans import reconciliation
from hearthlog.sources.table_set import TableSet
from tests.support import (
    assert_rows,
    utc_timestamp,
    create_df,
    make_raw_carelog,
    visit,
    create_visits_df,
)

DAY = "2025-01-06"
SCHEDULED = {"start_at": utc_timestamp(DAY), "end_at": utc_timestamp(DAY, 60)}


def create_carelogs_df(spark, rows):
    schema = with_model_names(create_df(spark, [], CARELOGS.stage_schema)).schema
    rows_with_defaults = [
        {"carelog_id": f"v{i}", "caregiver_id": "c1", **row}
        for i, row in enumerate(rows)
    ]
    return create_df(spark, rows_with_defaults, schema)


def parse_valid_records(spark, *records):
    return get_valid_records(create_df(spark, records, CARELOGS.raw_schema), CARELOGS)


def create_single_caregiver_df(spark):
    return create_df(spark, [("c1",)], "caregiver_id STRING")


def test_duplicate_visits_keep_first_ingested_and_match_null_agencies(spark):
    duplicates = [
        visit(DAY, 30, _ingested_at=utc_timestamp(DAY, minutes))
        for minutes in (9, 1, 1)
    ]
    non_duplicates = [visit(DAY, 30, agency_id="x"), visit(DAY, 31)]
    non_duplicates += [visit(DAY, 5, caregiver_id=None)] * 2
    result_df = quality.double_logged_visits(
        create_carelogs_df(spark, duplicates + non_duplicates)
    )
    assert_rows(result_df, [("v0", "c1", "v1", 3, 30.0), ("v2", "c1", "v1", 3, 30.0)])


def test_duplicate_notes_normalise_ascii_case_and_whitespace(spark):
    notes = ["Well  fed", " well\nfed", "all ok", "ALL OK", "É", "é", " \t", None]
    carelogs_df = create_carelogs_df(spark, [{"documentation": note} for note in notes])
    assert_rows(
        quality.summarise_duplicate_notes(carelogs_df, min_notes=6),
        [("c1", 6, 4, 1 / 3, "all ok", 2)],
    )
    assert quality.summarise_duplicate_notes(carelogs_df, min_notes=7).isEmpty()


def test_carelog_with_multiple_issues_counts_once_in_total(spark):
    valid_fields = {**SCHEDULED, "comment_chars": 1}
    carelogs = [
        visit(DAY, 960, **valid_fields),
        visit(DAY, 961, **valid_fields),
        visit(DAY, 0, **SCHEDULED),
        visit(DAY, 60, **valid_fields, caregiver_id="stranger"),
        {"caregiver_id": None, "in_at": utc_timestamp(DAY)},
    ]
    result_df = quality.count_quality_issues_by_agency(
        create_carelogs_df(spark, carelogs), create_single_caregiver_df(spark)
    )
    assert_rows(result_df, [(None, 5, 1, 1, 1, 1, 1, 1, 1, 4)])


def test_duration_outliers_are_detected_per_agency(spark):
    visits = [visit(DAY, minutes) for minutes in [59, *[60] * 19, 600]] + [
        visit(DAY, 600, agency_id="x")
    ] * 3
    result_df = quality.duration_outliers_by_agency(create_visits_df(spark, visits))
    expected = [(None, 59.0, 60.0, 60.0, "short"), (None, 600.0, 60.0, 60.0, "long")]
    assert_rows(result_df.drop("carelog_id", "caregiver_id"), expected)


def test_clock_methods_are_compared_as_strings(spark):
    visits = [
        visit(DAY, 60, clock_in_method="2", **SCHEDULED),
        visit(f"{DAY} 00:11", -5, clock_in_method="2", **SCHEDULED),
        visit(f"{DAY} 00:10", 20, clock_in_method="02", **SCHEDULED),
        {"clock_in_method": "never clocked"},
    ]
    result_df = quality.profile_clock_methods(create_visits_df(spark, visits))
    assert_rows(
        result_df, [("2", None, 2, 1, 1, 1, 27.5), ("02", None, 1, 0, 0, 0, 20.0)]
    )


def test_reporting_lag_of_exactly_two_days_is_not_late(spark):
    carelogs = [
        {"end_at": utc_timestamp(DAY), "_ingested_at": utc_timestamp(DAY, 60 * hours)}
        for hours in (-2, 48, 58)
    ]
    result_df = quality.compute_reporting_lag_by_agency(
        create_carelogs_df(spark, [*carelogs, {"_ingested_at": utc_timestamp(DAY)}])
    )
    assert_rows(result_df, [(None, 3, 1, 1, 48.0, 56.0)])


def test_detects_staged_and_incoming_clock_times_erased_by_stale_resend(spark):
    staged_df = create_carelogs_df(spark, [visit(DAY, 60), visit(DAY, 60)])
    incoming_df = parse_valid_records(
        spark,
        make_raw_carelog(1, "v0", begins=DAY),
        make_raw_carelog(2, "v1"),
        make_raw_carelog(3, "v1", begins=DAY, minutes=5),
        make_raw_carelog(4, "new", begins=DAY),
        make_raw_carelog(5, "new"),
        make_raw_carelog(6, "never clocked"),
    )
    result_df = quality.find_erased_clock_times(
        staged_df, with_model_names(incoming_df)
    )
    assert_rows(
        result_df,
        [
            ("v0", 1, 1, None, utc_timestamp(DAY, 60)),
            ("new", 1, 5, utc_timestamp(DAY), None),
        ],
    )


def test_change_log_compares_only_latest_record_per_key(spark):
    staged_rows = [
        {"carelog_id": key, "caregiver_id": "c1", "status": "1"} for key in "ab"
    ]
    incoming_df = parse_valid_records(
        spark,
        make_raw_carelog(1, "a", status="2"),
        make_raw_carelog(2, "a", status="1"),
        make_raw_carelog(3, "b", agency_id="x"),
        make_raw_carelog(4, "c"),
    )
    assert_rows(
        build_change_log(
            create_df(spark, staged_rows, CARELOGS.stage_schema),
            incoming_df,
            CARELOGS,
            BY_ARRIVAL,
        ),
        [
            ("a", 2, "unchanged", None),
            ("b", 1, "updated", "agency_id,status"),
            ("c", 1, "inserted", None),
        ],
    )


def test_most_common_franchisor_breaks_ties_by_smallest_id(spark):
    def create_stage_df(feed, *franchisor_ids):
        rows = [
            {"agency_id": "x", "franchisor_id": franchisor_id}
            for franchisor_id in franchisor_ids
        ]
        return create_df(spark, rows, feed.stage_schema)

    result_df = find_franchisor_conflicts(
        create_stage_df(CAREGIVERS, "g", "f", None),
        create_stage_df(CARELOGS, "g", "f", "e"),
    )
    assert_rows(result_df, [("x", "g", 2, "f", 5), ("x", "e", 1, "f", 5)])


def test_functional_dependency_accepts_only_one_of_tied_values(spark):
    rows = [("x", "1"), ("x", "2"), ("x", None), ("X", "3"), ("X", "3"), ("", "3")]
    df = create_df(spark, rows, "a STRING, b STRING, c BOOLEAN")
    empty_pair_rows = [(*pair, 0, 0, 0, 0, None) for pair in ("ac", "ca", "bc", "cb")]
    expected = [
        ("a", "b", 5, 3, 1, 1, False),
        ("b", "a", 5, 3, 1, 1, False),
        *empty_pair_rows,
    ]
    assert_rows(column_dependencies(df, "abc"), expected)
    satisfied_df = column_dependencies(df.filter("a != ''"), "ab").filter("holds")
    assert_rows(satisfied_df, [("b", "a", 4, 3, 0, 0, True)])


def test_reconciliation_assigns_one_outcome_per_record_and_raises_on_count_mismatch(
    spark, tmp_path
):
    records_by_outcome = {
        ("superseded", 3): make_raw_carelog(1, "a"),
        ("keyless", None): make_raw_carelog(
            2, "None", end_datetime="bad, but without a key"
        ),
        ("completed", None): make_raw_carelog(3, "a", begins=DAY, minutes=5),
        ("rejected", None): make_raw_carelog(4, "a", export_id=2, end_datetime="bad"),
        ("no_caregiver", None): make_raw_carelog(5, "b", caregiver_id=""),
        ("unknown_caregiver", None): make_raw_carelog(6, "c", caregiver_id="C1"),
        ("not_completed", None): make_raw_carelog(7, "d", begins=DAY),
    }
    raw_df = create_df(spark, records_by_outcome.values(), CARELOGS.raw_schema)
    before_df, after_df = (
        create_df(spark, zip(keys), "carelog_id STRING") for keys in ("az", "abcdz")
    )
    outcomes_df = reconciliation.reconcile_load(
        raw_df, create_single_caregiver_df(spark), before_df, after_df, str(tmp_path)
    )
    assert_rows(
        outcomes_df.orderBy("arrival_no")["fate", "superseded_by"],
        records_by_outcome,
        ordered=True,
    )
    assert (
        TableSet(spark, str(tmp_path)).read(reconciliation.OUTCOME_COUNTS).count() == 7
    )
    with pytest.raises(
        reconciliation.ReconciliationError, match="4 surviving and 1 .* but 2 staged"
    ):
        reconciliation.reconcile_load(
            raw_df,
            create_single_caregiver_df(spark),
            before_df,
            before_df,
            str(tmp_path),
        )
