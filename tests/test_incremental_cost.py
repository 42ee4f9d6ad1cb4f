"""Tests that a small batch does not shuffle, rewrite or fully scan a large stored state."""

import pytest

from hearthlog import CARELOGS
from hearthlog.operators.keyed import sort_by_key, filter_by_batch_keys
from hearthlog.plans import stage_load
from hearthlog.plans.resumable_load import load_with_ledger
from hearthlog.sources.scratch import materialize
from hearthlog.sources.table_set import TableSet
from hearthlog.streaming import alerts, totals
from tests.support import (
    assert_rows,
    utc_timestamp,
    create_df,
    make_raw_carelog,
    settings,
    work_done,
)

N_STORED = 200_000


@pytest.fixture(autouse=True)
def state_is_too_large_to_broadcast(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        "parquet.page.row.count.limit": "2000",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def history(spark):
    """Return raw carelogs with a clock-in but no clock-out, each for a different caregiver."""
    open_visits_df = spark.range(N_STORED).selectExpr(
        "id AS arrival_no",
        "1L AS export_id",
        "TIMESTAMP '2025-03-01 00:00:00Z' AS received_at",
        "format_string('v%06d', id) AS carelog_id",
        "format_string('c%06d', id) AS caregiver_id",
        "'2025-01-06' AS clock_in_actual_datetime",
    )
    return create_df(spark, [], CARELOGS.raw_schema).unionByName(
        open_visits_df, allowMissingColumns=True
    )


@pytest.fixture
def corrections(spark):
    completed_fields = {"export_id": 2, "begins": "2025-01-06", "minutes": 1500}
    records = [
        make_raw_carelog(
            N_STORED,
            "v000007",
            received_at=utc_timestamp("2025-03-02"),
            **completed_fields,
        ),
        make_raw_carelog(N_STORED + 1, "v199000", **completed_fields),
    ]
    return create_df(spark, records, CARELOGS.raw_schema)


def assert_incremental_cost(metrics):
    assert metrics["Shuffle Records Written"] < 100 and metrics["Records Written"] < 100
    assert metrics["Records Read"] < N_STORED / 4


def run_incremental_batch(job, history_df, batch_df):
    tables = TableSet(job.spark, job.root)
    job.prepare(tables)
    tables.commit()
    job.process(history_df, 0)
    with work_done(job.spark) as metrics:
        job.process(batch_df, 1)
    assert_incremental_cost(metrics)
    return job.read()


def test_weekly_overtime_is_incremental(spark, tmp_path, history, corrections):
    result_df = run_incremental_batch(
        totals.WeeklyOvertime(spark, str(tmp_path)), history, corrections
    )
    assert_rows(result_df, [("c1", utc_timestamp("2025-01-06"), 3000.0)])


def test_caregiver_reliability_is_incremental(spark, tmp_path, history, corrections):
    result_df = run_incremental_batch(
        totals.CaregiverReliability(spark, str(tmp_path)), history, corrections
    )
    assert_rows(result_df.selectExpr("count(*)", "sum(completed)"), [(N_STORED - 1, 2)])


def test_unclosed_visit_alerts_are_incremental(spark, tmp_path, history, corrections):
    result_df = run_incremental_batch(
        alerts.UnclosedVisits(spark, str(tmp_path)), history, corrections
    )
    assert_rows(
        result_df.selectExpr("count(*)", "count(closed_at)"), [(N_STORED - 1, 1)]
    )


def test_unknown_caregiver_alerts_are_incremental(spark, tmp_path, history):
    references_df = history["arrival_no", "carelog_id", "caregiver_id", "received_at"]
    batch_rows = [
        (None, None, "c000007", utc_timestamp("2025-03-02")),
        (N_STORED, "new", "who", utc_timestamp("2025-03-02")),
    ]
    job = alerts.UnknownCaregivers(
        spark, str(tmp_path), create_df(spark, [], "caregiver_id STRING")
    )
    result_df = run_incremental_batch(
        job, references_df, create_df(spark, batch_rows, references_df.schema)
    )
    assert result_df.count() == N_STORED
    assert_rows(
        result_df.filter("caregiver_id IN ('c000007', 'who')").select("carelog_id"),
        [("new",)],
    )


def test_resumed_load_is_incremental(spark, tmp_path, history, corrections):
    def load(raw_df):
        return load_with_ledger(
            raw_df, stage_load.open_stage(spark, str(tmp_path), CARELOGS), 1, 1
        )

    load(history)
    with work_done(spark) as metrics:
        ledger_df = load(corrections)
    assert_incremental_cost(metrics)
    assert_rows(
        ledger_df, [(1, True, N_STORED, 0, N_STORED), (2, True, 0, 2, N_STORED)]
    )


def test_key_filter_skips_most_rows_with_many_recent_and_few_old_keys(spark, history):
    stored_df = materialize(sort_by_key(history.select("carelog_id"), "carelog_id"))
    keys = [f"v{n:06d}" for n in (3, 77_777, *range(N_STORED - 5000, N_STORED))]
    batch_df = create_df(spark, zip([*keys, "unknown", None]), "carelog_id STRING")
    with work_done(spark) as metrics:
        assert_rows(filter_by_batch_keys(stored_df, batch_df, "carelog_id"), zip(keys))
    assert metrics["Records Read"] < N_STORED / 4
    assert filter_by_batch_keys(stored_df, batch_df.limit(0), "carelog_id").isEmpty()
