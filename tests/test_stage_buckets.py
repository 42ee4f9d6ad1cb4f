"""Tests that rows per task stay bounded in every job that rewrites a large staging table.

All records are synthetic.
"""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hearthlog import CARELOGS
from hearthlog.ingest import stage_table
from hearthlog.operators.upsert import BY_ARRIVAL
from hearthlog.plans.stage_load import load_raw_records, open_stage
from hearthlog.queries.catalog import all_queries, get_sql_statement
from hearthlog.queries.ingest import UPSERT_CARELOGS_SQL
from hearthlog.sources.buckets import BucketSpec
from hearthlog.sources.data_folder import DataFolder
from tests.support import (
    assert_same_table,
    utc_timestamp,
    make_raw_carelog,
    run_sql,
    settings,
    work_done,
    write_data_folder,
)

N_STAGED = 4000
REWRITING_QUERIES = [
    "exports_to_reports",
    "catalog_warehouse",
    "load_carelog_exports",
    "load_listed_exports",
    "resume_stage_load",
    "refresh_model_guarded",
    "upsert_carelogs",
]


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Create a carelog staging table sized to fill four buckets, plus feeds with updates and inserts."""
    rng = Random(1)
    timestamp = utc_timestamp("2025-03-01")
    caregiver = {"caregiver_id": "c1", "_ingested_at": timestamp}

    def make_export_rows(*lines):
        return [(1, i, timestamp, line) for i, line in enumerate(lines)]

    path = write_data_folder(
        tmp_path / "tables",
        stage_caregivers=[caregiver],
        stage_carelogs=[
            {
                "carelog_id": f"v{i}",
                "documentation": rng.randbytes(50).hex(),
                **caregiver,
            }
            for i in range(N_STAGED)
        ],
        carelog_feed=[
            make_raw_carelog(1, "v7", status="2"),
            make_raw_carelog(2, "new", export_id=2),
        ],
        caregiver_csv=make_export_rows("caregiver_id", "c2"),
        carelog_csv=make_export_rows("carelog_id,caregiver_id", "v7,c2", "new,c1"),
    )
    data_folder = DataFolder(spark, path)
    stage_bytes = Path(data_folder.stage_path(CARELOGS)).stat().st_size
    monkeypatch.setattr(stage_table, "BUCKET_BYTES", stage_bytes // 4)
    return data_folder


@pytest.fixture
def bucket_rows(monkeypatch):
    """Record the row count of each bucket file written during a test."""
    row_counts, original_write = [], BucketSpec.write

    def write_and_count(bucket_spec, df, path):
        original_write(bucket_spec, df, path)
        files = list(Path(urlparse(path).path).glob("*.parquet"))
        assert len(files) <= bucket_spec.n_buckets
        row_counts.extend(pq.read_metadata(file).num_rows for file in files)

    monkeypatch.setattr(BucketSpec, "write", write_and_count)
    return row_counts


def load(folder, root):
    stage = open_stage(folder.spark, str(root), CARELOGS, folder.stage_path(CARELOGS))
    return load_raw_records(folder.raw(CARELOGS), stage)


@pytest.mark.parametrize("name", REWRITING_QUERIES)
def test_rows_per_task_stay_well_below_bucket_capacity(
    spark, folder, bucket_rows, name
):
    query = all_queries()[name]
    assert_same_table(
        query(spark, folder.path), run_sql(folder.path, get_sql_statement(query))
    )
    assert sum(bucket_rows) == N_STAGED + 1
    assert max(bucket_rows) < N_STAGED / 20


@pytest.mark.usefixtures("as_if_huge")
def test_initial_bucketing_shuffles_staging_table_once(spark, folder, tmp_path):
    with work_done(spark) as metrics:
        load(folder, tmp_path)
    assert N_STAGED <= metrics["Shuffle Records Written"] < N_STAGED + 100


def test_bucket_count_grows_when_buckets_are_full(spark, folder, tmp_path, bucket_rows):
    with settings(
        spark, {stage_table.BUCKETS_SETTING.format(table=CARELOGS.stage_name): "3"}
    ):
        load(folder, tmp_path)
    bucket_rows.clear()
    for _ in range(2):
        assert_same_table(
            load(folder, tmp_path), run_sql(folder.path, UPSERT_CARELOGS_SQL)
        )
    assert max(bucket_rows) < N_STAGED / 20


def test_small_load_rebuckets_to_fit_previously_merged_changes(
    spark, folder, tmp_path, bucket_rows
):
    stage = open_stage(spark, str(tmp_path), CARELOGS)
    with settings(
        spark, {stage_table.BUCKETS_SETTING.format(table=CARELOGS.stage_name): "3"}
    ):
        load_raw_records(folder.raw(CARELOGS).limit(0), stage)
    backlog_df = folder.stage(CARELOGS).withColumnRenamed("_ingested_at", "received_at")
    stage.merge(backlog_df.selectExpr("*", "0L AS arrival_no"), BY_ARRIVAL)
    loaded_df = load_raw_records(folder.raw(CARELOGS), stage)
    assert_same_table(loaded_df, run_sql(folder.path, UPSERT_CARELOGS_SQL))
    assert max(bucket_rows) < N_STAGED / 20
