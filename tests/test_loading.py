"""Tests that loading exports into the stage table is atomic, idempotent and resumable.

All records, including the deliberately corrupted ones, are synthetic.
"""

import pytest

from hearthlog import CAREGIVERS, CARELOGS
from hearthlog.analytics.marts import aggregate_caregiver_weeks
from hearthlog.ingest.cleaning import get_loadable_records, get_valid_records
from hearthlog.ingest.stage_table import BUCKETS_SETTING
from hearthlog.model.entities import build_visit_table
from hearthlog.operators.upsert import (
    BY_ARRIVAL,
    BY_EXPORT,
    upsert_versions,
    get_latest_versions,
)
from hearthlog.plans import stage_load
from hearthlog.plans.resumable_load import LEDGER, load_with_ledger
from hearthlog.plans.visit_totals import VisitTotals, refresh_overtime, weekly_time_spec
from hearthlog.queries.ingest import UPSERT_CARELOGS_SQL, upsert_carelogs
from hearthlog.schemas import CSV_RECORDS
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.scratch import materialize
from hearthlog.sources.table_set import TableSet
from tests.support import (
    assert_rows,
    assert_same_table,
    utc_timestamp,
    failing,
    create_df,
    physical_plan,
    make_raw_carelog,
    collect_rows,
    run_sql,
    sample_folder,
    settings,
)

DAY = {n: utc_timestamp(f"2025-03-0{n}") for n in range(1, 10)}


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda feed=CARELOGS: stage_load.open_stage(spark, str(tmp_path), feed)


def csv_records(spark, exports):
    rows = [
        (e, n, DAY[e], line)
        for e, lines in exports.items()
        for n, line in enumerate(lines)
    ]
    return create_df(spark, rows, CSV_RECORDS)


def create_raw_carelogs_df(spark, *records):
    return create_df(spark, records, CARELOGS.raw_schema)


def test_each_export_loads_atomically(spark, reopen, caplog):
    header = "caregiver_id,status,birthday_date"
    records_df = csv_records(
        spark,
        {
            1: [header, "a,first,", "b,kept,1990-01-01", "None,keyless,not a date"],
            2: ["caregiver_id,extra", "a,no status column"],
            3: [header, "b,lost,1990-02-30", "b,lost,1990-02-28"],
            4: [header, "c,lost,", "d,too few"],
            5: ["status,caregiver_id,status", "ignored,e,last column"],
            6: [header],
        },
    )
    for _ in range(2):
        counts_df = stage_load.load_exports(records_df, reopen(CAREGIVERS))
        assert_rows(counts_df, [(4, 2, 4, 1, 3)])
        staged_df = (
            reopen(CAREGIVERS).read().select("caregiver_id", "status", "_ingested_at")
        )
        expected = [
            ("a", None, DAY[1]),
            ("b", "kept", DAY[1]),
            ("e", "last column", DAY[5]),
        ]
        assert_rows(staged_df, expected)

    reasons = [
        (3, "record 1: bad birthday_date"),
        (4, "record 2: 2 fields where the header has 3"),
    ]
    verdicts_df = reopen(CAREGIVERS).tables.read(stage_load.VERDICTS)
    assert_rows(
        verdicts_df.filter("NOT loaded").select("export_id", "reason").distinct(),
        reasons,
    )
    assert all(reason in caplog.text for _, reason in reasons)


def test_batch_without_valid_records_does_not_rewrite_stage(spark, reopen):
    files = stage_load.load_raw_records(
        create_raw_carelogs_df(spark, make_raw_carelog(1, "a")), reopen()
    ).inputFiles()
    invalid_df = csv_records(
        spark, {1: ["carelog_id", "None"], 2: ["carelog_id", "b,too many"]}
    )
    assert_rows(stage_load.load_exports(invalid_df, reopen()), [(1, 1, 0, 1, 1)])
    assert reopen().read().inputFiles() == files


def test_extract_fields_reports_malformed_records(spark, tmp_path):
    records_df = csv_records(spark, {1: ["carelog_id,split", "None,1", 'a"b,', '"",']})
    fields_df = stage_load.extract_fields(
        records_df, CARELOGS, TableSet(spark, str(tmp_path))
    )
    expected = [(1, "None", "1"), (3, None, None)]
    assert_rows(fields_df.select("record_no", "carelog_id", "split"), expected)
    malformed_df = TableSet(spark, str(tmp_path)).read(stage_load.MALFORMED)
    assert_rows(malformed_df, [(1, 2, "broken quoting")])


def test_failed_write_leaves_stage_unchanged(spark, reopen, monkeypatch):
    stage_load.load_raw_records(
        create_raw_carelogs_df(spark, make_raw_carelog(1, "a", status="old")), reopen()
    )
    stage = reopen()
    original_replace = stage.tables.replace
    monkeypatch.setattr(
        stage.tables,
        "replace",
        lambda name, rows, buckets: original_replace(name, failing(rows), buckets),
    )
    with pytest.raises(Exception, match="made to fail"):
        stage_load.load_raw_records(
            create_raw_carelogs_df(spark, make_raw_carelog(2, "a", status="new")), stage
        )
    assert_rows(reopen().read().select("status"), [("old",)])


def test_out_of_order_merges_keep_latest_fields_and_earliest_ingestion_time(
    spark, reopen
):
    stage = reopen()
    for n in (2, 3, 1):
        record = make_raw_carelog(n, "a", status=str(n), received_at=DAY[n])
        stage.merge(
            get_valid_records(create_raw_carelogs_df(spark, record), CARELOGS),
            BY_ARRIVAL,
        )
    assert_rows(stage.read().select("status", "_ingested_at"), [("3", DAY[1])])
    stage.settle()
    assert_rows(stage.read().select("status", "_ingested_at"), [("3", DAY[1])])


def test_load_with_different_ordering_applies_after_merged_changes(spark, reopen):
    def create_batch_df(arrival_no, status):
        record = make_raw_carelog(
            arrival_no, "a", status=status, received_at=DAY[arrival_no]
        )
        return get_valid_records(create_raw_carelogs_df(spark, record), CARELOGS)

    stage = reopen()
    stage.merge(create_batch_df(9, "merged by arrival"), BY_ARRIVAL)
    stage.merge(create_batch_df(2, "merged by export"), BY_EXPORT)
    assert_rows(stage.read().select("status"), [("merged by export",)])
    stage.upsert(create_batch_df(1, "upserted"), BY_EXPORT)
    assert_rows(stage.read().select("status", "_ingested_at"), [("upserted", DAY[9])])


def test_small_upsert_does_not_shuffle_large_stage(spark):
    folder = DataFolder(spark, sample_folder("sf0.01"))
    records_df = get_loadable_records(folder.raw(CARELOGS), CARELOGS)
    latest_df = materialize(get_latest_versions(records_df, CARELOGS, BY_ARRIVAL))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        upserted_df = upsert_versions(folder.stage(CARELOGS), latest_df, CARELOGS)
        assert "BroadcastHashJoin LeftAnti" in physical_plan(upserted_df)
        assert_same_table(upserted_df, run_sql(folder.path, UPSERT_CARELOGS_SQL))


def test_bucketed_stage_preserves_bucketing_and_is_not_shuffled(spark, tmp_path):
    def reopen():
        return stage_load.open_stage(spark, f"{tmp_path}/the agency's stage", CARELOGS)

    def create_batch_df(ids, status):
        return create_raw_carelogs_df(
            spark, *[make_raw_carelog(n, f"v{n}", status=status) for n in ids]
        )

    with settings(spark, {BUCKETS_SETTING.format(table=CARELOGS.stage_name): "3"}):
        stage_load.load_raw_records(create_batch_df(range(60), "first"), reopen())
    stage_load.load_raw_records(create_batch_df(range(20, 80), "second"), reopen())
    stage = reopen()
    assert len(stage.read().inputFiles()) == 3
    stage.merge(
        get_valid_records(create_batch_df(range(40, 70), "third"), CARELOGS), BY_ARRIVAL
    )
    plan = physical_plan(stage.read())
    assert "Bucketed: true" in plan and plan.count(") Exchange") == 1
    stage.merge(
        get_valid_records(create_batch_df(range(70, 100), "third"), CARELOGS),
        BY_ARRIVAL,
    )
    assert "Bucketed: true" in physical_plan(stage.read())

    stage.settle()
    statuses = ["first"] * 20 + ["second"] * 20 + ["third"] * 60
    expected = [(f"v{n}", status) for n, status in enumerate(statuses)]
    assert_rows(stage.read().select("carelog_id", "status"), expected)
    assert len(stage.read().inputFiles()) == 3


def test_stage_is_bucketed_above_size_threshold(spark, reopen, monkeypatch):
    raw_df = DataFolder(spark, sample_folder("sf0.001")).raw(CARELOGS)
    stage_load.load_raw_records(raw_df, reopen())
    assert reopen().tables.buckets(CARELOGS.stage_name) is None
    monkeypatch.setattr("hearthlog.ingest.stage_table.BUCKET_BYTES", 8000)
    original_rows = collect_rows(reopen().read())
    assert_rows(stage_load.load_raw_records(raw_df, reopen()), original_rows)
    assert reopen().tables.buckets(CARELOGS.stage_name).n_buckets >= 4


def test_incremental_weekly_totals_match_full_rebuild(spark, awkward_folder, tmp_path):
    folder = DataFolder(spark, awkward_folder)
    records_df = get_loadable_records(folder.raw(CARELOGS), CARELOGS)
    assert not refresh_overtime(
        records_df, str(tmp_path), folder.stage_path(CARELOGS)
    ).isEmpty()
    assert refresh_overtime(records_df, str(tmp_path)).isEmpty()

    stored_df = VisitTotals(TableSet(spark, str(tmp_path)), weekly_time_spec()).read()
    rebuilt_df = aggregate_caregiver_weeks(
        build_visit_table(upsert_carelogs(spark, awkward_folder))
    )
    assert_rows(stored_df.select(rebuilt_df.columns), collect_rows(rebuilt_df))


def test_crashed_load_resumes_without_reprocessing_committed_exports(
    spark, reopen, monkeypatch
):
    first_export = [
        make_raw_carelog(1, "a", status="1"),
        make_raw_carelog(2, "b", status="1"),
        make_raw_carelog(3, None),
    ]
    later_exports = [
        make_raw_carelog(4, "c", export_id=2, start_datetime="soon"),
        make_raw_carelog(9, "a", export_id=3, status="3"),
        make_raw_carelog(5, "a", export_id=4, status="4"),
        make_raw_carelog(6, "d", export_id=4, status="4"),
    ]
    load_with_ledger(
        create_raw_carelogs_df(spark, *first_export, *later_exports),
        reopen(),
        max_exports=1,
    )

    def fail_commit():
        raise OSError("power cut")

    failing_stage = reopen()
    monkeypatch.setattr(failing_stage.tables, "commit", fail_commit)
    with pytest.raises(OSError, match="power cut"):
        load_with_ledger(
            create_raw_carelogs_df(spark, *first_export, *later_exports), failing_stage
        )
    assert_rows(reopen().tables.read(LEDGER), [(1, True, 2, 0, 2)])
    assert_rows(
        reopen().read().select("carelog_id", "status"), [("a", "1"), ("b", "1")]
    )

    # This record would appear in the stage if the committed export were reprocessed.
    sentinel_record = make_raw_carelog(1, "never loaded")
    ledger_df = load_with_ledger(
        create_raw_carelogs_df(spark, sentinel_record, *later_exports),
        reopen(),
        exports_per_commit=2,
    )
    expected = [
        (1, True, 2, 0, 2),
        (2, False, 0, 0, 2),
        (3, True, 0, 1, 2),
        (4, True, 1, 1, 3),
    ]
    assert_rows(ledger_df, expected)
    staged_df = reopen().read().select("carelog_id", "status")
    assert_rows(staged_df, [("a", "4"), ("b", "1"), ("d", "4")])
