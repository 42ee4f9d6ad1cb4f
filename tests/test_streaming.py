"""Tests for streaming jobs with small micro-batches, out-of-order data, restarts and crashes."""

from collections import defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import regexp_replace

from hearthlog import CAREGIVERS, CARELOGS
from hearthlog.plans.stage_load import VERDICTS
from hearthlog.queries import streams as stated
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.export_files import stream_file_listing, get_receipt_times
from hearthlog.sources.scratch import CHECKPOINT_DIR_KEY
from hearthlog.sources.table_set import TableSet
from hearthlog.streaming import alerts, stage, totals
from hearthlog.streaming.job import StreamJob
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    TABLE_SCHEMAS,
    create_arrow_table,
    assert_rows,
    assert_same_table,
    utc_timestamp,
    create_df,
    make_raw_carelog,
    run_sql,
    write_files,
)


class Inbox:
    """File source for the carelog and caregiver feeds. Each delivery adds one Parquet file."""

    def __init__(self, spark, folder: Path):
        self._folder = folder
        self._reader = DataFolder(spark, str(folder))
        self._n_files = 0
        for table in ("carelog_feed", "caregiver_feed"):
            (folder / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, *records, table="carelog_feed"):
        self._n_files += 1
        temp_file = self._folder / f"{self._n_files}.parquet"
        pq.write_table(create_arrow_table(records, TABLE_SCHEMAS[table]), temp_file)
        temp_file.rename(self._folder / f"{table}.parquet" / temp_file.name)

    def visits(self):
        return self._reader.raw_stream(CARELOGS, files_per_batch=1)

    def mentions(self):
        return alerts.union_caregiver_events(
            self.visits(), self._reader.raw_stream(CAREGIVERS)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def wait_until_idle(query):
    # The first call can return based on a file listing that started before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def shuffled_thirds(table):
    records = generate_edge_case_tables()[table]
    Random(6).shuffle(records)
    return [records[start::3] for start in range(3)]


@pytest.mark.parametrize(
    ("job_type", "starts_from_stage", "statement"),
    [
        (totals.WeeklyOvertime, True, stated.STREAM_WEEKLY_OVERTIME_SQL),
        (
            totals.CaregiverReliability,
            False,
            stated.STREAM_RELIABILITY_BY_CAREGIVER_SQL,
        ),
        (totals.LoadMonitor, False, stated.STREAM_LOAD_MONITOR_SQL),
        (alerts.UnclosedVisits, False, stated.STREAM_UNCLOSED_VISITS_SQL),
    ],
    ids=["overtime", "reliability", "monitor", "unclosed"],
)
def test_results_are_independent_of_batching_order_and_restarts(
    spark, awkward_folder, inbox, root, job_type, starts_from_stage, statement
):
    stage_args = (
        [DataFolder(spark, awkward_folder).stage_path(CARELOGS)]
        if starts_from_stage
        else []
    )
    first_batch, second_batch, third_batch = shuffled_thirds("carelog_feed")
    inbox.deliver(*first_batch)
    job_type(spark, root, *stage_args).catch_up(inbox.visits())
    inbox.deliver(*second_batch)
    inbox.deliver(*third_batch)
    result_df = job_type(spark, root, *stage_args).catch_up(inbox.visits())
    assert_same_table(result_df, run_sql(awkward_folder, statement))


def test_upserts_out_of_order_records_and_quarantines_invalid_ones(
    spark, awkward_folder, inbox, root
):
    stage_path = DataFolder(spark, awkward_folder).stage_path(CARELOGS)
    inbox.deliver(make_raw_carelog(5000, "spoiled", end_datetime="noon"))
    for records in shuffled_thirds("carelog_feed"):
        inbox.deliver(*records)
        result_df = stage.RecordLoader(spark, root, CARELOGS, stage_path).catch_up(
            inbox.visits()
        )
    assert_same_table(
        result_df, run_sql(awkward_folder, stated.STREAM_UPSERT_CARELOGS_SQL)
    )
    quarantined_df = (
        TableSet(spark, root).read(stage.QUARANTINE_TABLE).filter("arrival_no = 5000")
    )
    assert_rows(
        quarantined_df.select("end_datetime", "bad_columns"),
        [("noon", ["end_datetime"])],
    )


def test_caregivers_may_arrive_before_or_after_their_visits(
    spark, awkward_folder, inbox, root
):
    job = alerts.UnknownCaregivers(
        spark, root, DataFolder(spark, awkward_folder).stage(CAREGIVERS)
    )
    for visits, caregivers in zip(
        *map(shuffled_thirds, ["carelog_feed", "caregiver_feed"])
    ):
        inbox.deliver(*visits)
        inbox.deliver(*caregivers, table="caregiver_feed")
        result_df = job.catch_up(inbox.mentions())
    assert_same_table(
        result_df, run_sql(awkward_folder, stated.STREAM_UNKNOWN_CAREGIVERS_SQL)
    )


def test_late_arriving_file_does_not_overwrite_newer_records(
    spark, awkward_folder, tmp_path, root
):
    files = defaultdict(str)
    for record in generate_edge_case_tables()["carelog_csv"]:
        files[f"visits [{record['export_id']}].csv"] += record["csv_text"] + "\n"
    folder = DataFolder(spark, awkward_folder)
    landing_dir = tmp_path / "landing"
    file_name = regexp_replace("name", "export_id=(.*)", "visits [$1].csv")
    receipt_times_df = get_receipt_times(folder.csv_records(CARELOGS)).withColumn(
        "name", file_name
    )
    job = stage.ExportLoader(
        spark, root, CARELOGS, folder.stage_path(CARELOGS), receipt_times_df
    )
    oldest_file, *newer_files = files.items()
    for batch in (newer_files, [oldest_file], []):
        result_df = job.catch_up(
            stream_file_listing(spark, write_files(landing_dir, dict(batch)))
        )
    assert_same_table(
        result_df, run_sql(awkward_folder, stated.STREAM_CARELOG_EXPORTS_SQL)
    )
    assert TableSet(spark, root).read(VERDICTS).count() == len(files)


def test_export_number_ties_are_broken_by_file_name(spark, tmp_path, root):
    landing_dir = tmp_path / "the landing"
    job = stage.ExportLoader(spark, root, CARELOGS)
    for name in ("west", "east"):
        write_files(
            landing_dir, {f"{name}_7.csv": f"carelog_id,status\n{name},\nboth,{name}"}
        )
        staged_df = job.catch_up(stream_file_listing(spark, str(landing_dir)))
    assert_rows(
        staged_df["carelog_id", "status"],
        [("east", None), ("west", None), ("both", "west")],
    )


def test_multipart_export_waits_for_completion_marker_and_reports_late_parts(
    spark, tmp_path, root, caplog
):
    def write_and_load(files):
        write_files(tmp_path / "landing/export_id=5", files)
        stream = stream_file_listing(spark, f"{tmp_path}/landing", files_per_batch=1)
        staged_df = stage.ExportLoader(spark, root, CARELOGS).catch_up(stream)
        return staged_df["carelog_id", "documentation"]

    expected = [("v1", "two\nlines"), ("v2", "x")]
    assert_rows(write_and_load({"a": 'carelog_id,documentation\nv1,"two'}), [])
    assert_rows(write_and_load({"complete": "\n", "b": 'lines"\nv2,x'}), expected)
    assert_rows(write_and_load({"c": "v3,late"}), expected)
    tables = TableSet(spark, root)
    assert tables.read(VERDICTS).count() == 1
    assert_rows(
        tables.read(stage.LATE_PART_FILES_TABLE).selectExpr("right(piece, 3)"),
        [("5/c",)],
    )
    assert "export_id=5/c" in caplog.text
    assert_rows(write_and_load({"complete again": "\n"}), [*expected, ("v3", "late")])


@pytest.mark.parametrize(
    ("owner", "last_step"),
    [(totals.LoadMonitor, "apply"), (StreamJob, "process")],
    ids=["before the commit", "after the commit"],
)
def test_batch_is_counted_exactly_once_after_crash(
    spark, inbox, root, monkeypatch, owner, last_step
):
    original_method = getattr(owner, last_step)

    def call_then_raise(*args):
        original_method(*args)
        raise OSError("power cut")

    inbox.deliver(make_raw_carelog(1, "a"), make_raw_carelog(2, None))
    job = totals.LoadMonitor(spark, root)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, last_step, call_then_raise)
        job.catch_up(inbox.visits())
    assert_rows(job.catch_up(inbox.visits()).select("accepted", "skipped"), [(1, 1)])


def test_running_job_is_readable_and_cleans_up_scratch_files(spark, inbox, root):
    def list_scratch_files():
        return set(Path(spark.conf.get(CHECKPOINT_DIR_KEY)).rglob("*.parquet"))

    job = alerts.UnknownCaregivers(
        spark, root, create_df(spark, [("c1",)], "caregiver_id STRING")
    )
    initial_files = list_scratch_files()
    query = job.start(inbox.mentions(), every="100 milliseconds")
    try:
        inbox.deliver(
            make_raw_carelog(1, "a"), make_raw_carelog(2, "b", caregiver_id="new")
        )
        wait_until_idle(query)
        assert_rows(job.read().select("carelog_id"), [("b",)])
        caregiver_at_deadline = {
            "arrival_no": 1,
            "received_at": utc_timestamp("2025-03-06"),
            "caregiver_id": "new",
        }
        inbox.deliver(caregiver_at_deadline, table="caregiver_feed")
        wait_until_idle(query)
        assert job.read().isEmpty()
    finally:
        query.stop()
    assert list_scratch_files() == initial_files


def test_correction_reassigns_overtime_to_another_caregiver(spark, inbox, root):
    job = totals.WeeklyOvertime(spark, root)
    overtime_fields = {"begins": "2025-01-06", "minutes": 2500}
    inbox.deliver(make_raw_carelog(1, "a", **overtime_fields))
    assert_rows(
        job.catch_up(inbox.visits()), [("c1", utc_timestamp("2025-01-06"), 2500.0)]
    )
    inbox.deliver(make_raw_carelog(2, "a", caregiver_id="c2", **overtime_fields))
    assert_rows(
        job.catch_up(inbox.visits()), [("c2", utc_timestamp("2025-01-06"), 2500.0)]
    )


def test_alert_fires_after_deadline_and_is_retracted_by_late_record(spark, inbox, root):
    job = alerts.UnclosedVisits(spark, root)
    deadline = utc_timestamp("2025-03-06")
    inbox.deliver(
        make_raw_carelog(1, "a", begins="2025-03-03"),
        make_raw_carelog(2, "b", received_at=deadline),
    )
    assert job.catch_up(inbox.visits()).isEmpty()
    inbox.deliver(make_raw_carelog(4, "b", received_at=utc_timestamp("2025-03-06", 1)))
    assert_rows(job.catch_up(inbox.visits()).select("carelog_id"), [("a",)])
    inbox.deliver(
        make_raw_carelog(3, "a", begins="2025-03-03", minutes=60, received_at=deadline)
    )
    assert job.catch_up(inbox.visits()).isEmpty()
