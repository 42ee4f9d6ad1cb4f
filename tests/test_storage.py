"""Tests for table commits, scratch storage and concurrent step execution."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hearthlog.operators.frames import add_up
from hearthlog.plans.support import run_concurrently
from hearthlog.sources import scratch
from hearthlog.sources.filesystem import Folder
from hearthlog.sources.table_set import CSV_WITH_HEADER, PARTS_PER_COMPACTION, TableSet
from tests.support import assert_rows, utc_timestamp, failing, create_df


def local_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableSet(spark, str(tmp_path))
    writer.replace("a", spark.range(1))
    writer.commit()
    first_version_paths = writer.paths("a")
    writer.replace("a", spark.range(2))
    writer.replace("b", spark.range(3))

    old_snapshot = TableSet(spark, str(tmp_path))
    writer.commit()
    new_snapshot = TableSet(spark, str(tmp_path))
    assert old_snapshot.read("a").count() == 1 and "b" not in old_snapshot
    assert (new_snapshot.read("a").count(), new_snapshot.read("b").count()) == (2, 3)
    assert new_snapshot.unused_folders() == first_version_paths
    with pytest.raises(LookupError, match="no table b"):
        old_snapshot.read("b")


def test_finds_latest_version_without_listing_commits(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "matching")
    for version in range(18):
        tables = TableSet(spark, str(tmp_path))
        assert tables.version == version
        tables.commit()


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer = TableSet(spark, str(tmp_path))
    second_writer = TableSet(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_appended_parts_are_compacted(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    compact = partial(add_up, keys=["key"])
    for _ in range(PARTS_PER_COMPACTION + 1):
        tables.append(
            "counts", create_df(spark, [("a", 1)], "key STRING, n BIGINT"), compact
        )
    assert_rows(tables.read("counts"), [("a", PARTS_PER_COMPACTION), ("a", 1)])


@pytest.mark.usefixtures("far_from_utc")
def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#hash",
        "é𝒳",
    ]
    rows = [
        (text, utc_timestamp("2025-11-02 04:00:00.000001"), 0.1 + 0.2) for text in texts
    ] + [(None,) * 3]
    df = create_df(spark, rows, "text STRING, instant TIMESTAMP, number DOUBLE")
    assert_rows(TableSet(spark, str(tmp_path), CSV_WITH_HEADER).replace("t", df), rows)


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_files = local_files(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        (materialized_df,) = run_concurrently(
            spark, scratch.materialize, [spark.range(1)]
        )
        scoped_files = local_files(materialized_df)
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert all(
        path.is_relative_to(checkpoint_dir) for path in unscoped_files + scoped_files
    )
    assert unscoped_files[0].exists() and not scoped_files[0].exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_failed_step_cancels_concurrent_steps(spark):
    long_running_df = spark.range(10**15, numPartitions=1).filter("xxhash64(id) = 0")
    with pytest.raises(Exception, match="made to fail"):
        run_concurrently(
            spark, lambda df: df.count(), [failing(spark.range(1)), long_running_df]
        )
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
