"""Tests for exporting reports and publishing marts, including recovery from failed runs."""

import csv

import pytest

from hearthlog import Policy, Warehouse
from hearthlog.analytics import marts, reports
from hearthlog.plans import publishing
from hearthlog.plans.catalog_model import CatalogModel
from hearthlog.queries import inputs
from hearthlog.schemas import FEEDS
from hearthlog.sources.data_folder import DataFolder
from tests.support import (
    assert_rows,
    failing,
    create_df,
    collect_rows,
    visit,
    create_visits_df,
    write_files,
)

LOG_HEADER = (
    "carelog_id,caregiver_id,clock_in_actual_datetime,clock_out_actual_datetime\n"
)


@pytest.mark.usefixtures("many_partitions")
def test_export_replaces_previous_reports_only_on_success(spark, tmp_path, monkeypatch):
    hours = range(61, 161)
    visits_df = create_visits_df(
        spark, [visit("2025-01-06", 60 * h, caregiver_id=f"c{h}") for h in hours]
    )
    caregivers_df = create_df(spark, [], "caregiver_id STRING, agency_id STRING")
    for input_df in (visits_df.limit(5), visits_df):
        publishing.export_reports(input_df, caregivers_df, str(tmp_path))

    monkeypatch.setattr(reports, "invalid_clock_times", failing)
    with pytest.raises(Exception, match="made to fail"):
        publishing.export_reports(visits_df.limit(1), caregivers_df, str(tmp_path))

    entries = {path.name for path in tmp_path.iterdir()}
    assert entries == {*publishing.REPORT_CONTROLS, publishing.REPLACED_EDITIONS}
    files = sorted((tmp_path / "extreme_overtime_weeks").rglob("*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [float(row["hours"]) for row in rows] == list(reversed(hours))
    report_df = publishing.read_report(spark, str(tmp_path), "extreme_overtime_weeks")
    assert_rows(report_df.select("hours"), zip(reversed(hours)), ordered=True)


def test_failed_run_can_be_retried(spark, tmp_path, monkeypatch):
    two_day_visit = "v1,ann,2025-01-06,2025-01-08"
    files = {"people.csv": "caregiver_id\nann", "logs.csv": LOG_HEADER + two_day_visit}
    paths = [f"{write_files(tmp_path, files)}/{name}" for name in files]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    spark.range(5).createOrReplaceTempView("mart_overtime_by_week")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(reports, "invalid_clock_times", failing)
        warehouse.run(*paths)

    control_totals = {
        name: totals for _, name, *totals in collect_rows(warehouse.run(*paths))
    }
    assert len(control_totals) == 28
    assert (
        control_totals["stage_carelogs"]
        == control_totals["model_carevisit"]
        == [1, None]
    )
    assert control_totals["mart_overtime_by_week"] == [1, 2880]
    assert control_totals["extreme_overtime_weeks"] == [0, 0]


@pytest.mark.usefixtures("far_from_utc")
def test_catalog_views_match_marts_under_custom_policy(spark, awkward_folder, tmp_path):
    policy = Policy(
        "America/Chicago", 6, 45, 0.5, 5, 480, (0.25, 0.6125), 0.3, 900, 1000
    )
    catalog = CatalogModel(spark, "odd_policy", str(tmp_path))
    catalog.define(policy)
    assert catalog.rebuild(
        *map(DataFolder(spark, awkward_folder).stage, FEEDS)
    ).published
    visits_df = inputs.visits(spark, awkward_folder)
    for name, build_mart in marts.MARTS.items():
        view_df = spark.table(f"odd_policy.{name}")
        expected_df = build_mart(visits_df, policy)
        assert view_df.dtypes == expected_df.dtypes
        assert_rows(view_df, collect_rows(expected_df))


def test_published_model_is_visible_to_other_sessions_via_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/the agency's warehouse", namespace="care")

    def load_and_count_visits(record):
        files = {"people.csv": "caregiver_id\nann", "logs.csv": LOG_HEADER + record}
        warehouse.load(*(f"{write_files(tmp_path, files)}/{name}" for name in files))
        warehouse.rebuild_model()
        return spark.newSession().table("care.mart_completed_visits").count()

    assert load_and_count_visits("v1,ann,2025-01-06,2025-01-07") == 1
    assert load_and_count_visits("v2,nobody,2025-01-06,2025-01-07") == 1
    assert load_and_count_visits("v2,ann,2025-01-06,2025-01-07") == 2
