"""Shared query inputs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics.marts import aggregate_caregiver_weeks
from hearthlog.ingest.cleaning import get_loadable_records
from hearthlog.model.entities import build_visit_table, with_model_names
from hearthlog.operators.upsert import BY_ARRIVAL, upsert_versions, get_latest_versions
from hearthlog.plans.support import run_concurrently
from hearthlog.plans.warehouse import Warehouse
from hearthlog.policy import Policy
from hearthlog.schemas import CAREGIVERS, CARELOGS, Feed
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.export_files import write_export_files
from hearthlog.sources.scratch import materialize, scratch_path


def _read_stage(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return (warehouse if warehouse.exists() else DataFolder(spark, data_dir)).stage(
        feed
    )


def staged_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the caregiver stage table."""
    return _read_stage(spark, data_dir, CAREGIVERS)


def staged_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the visit-log stage table."""
    return _read_stage(spark, data_dir, CARELOGS)


def visit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged visit logs with columns renamed to match the model."""
    return with_model_names(staged_carelogs(spark, data_dir))


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's visit table directly from the stage table."""
    return build_visit_table(staged_carelogs(spark, data_dir))


def weekly_clocked_time(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Aggregate clocked time by caregiver and week."""
    return aggregate_caregiver_weeks(visits(spark, data_dir), policy)


def stage_after_load(folder: DataFolder, feed: Feed, *attributes: str) -> DataFrame:
    """Return selected stage columns with the raw records upserted, without rewriting the table."""
    projected_feed = feed.narrowed(*attributes)
    records = get_loadable_records(folder.raw(feed), feed, attributes)
    latest_versions = get_latest_versions(records, projected_feed, BY_ARRIVAL)
    return upsert_versions(
        folder.stage(projected_feed), materialize(latest_versions), projected_feed
    )


def restore_export_files(folder: DataFolder, feeds: Iterable[Feed]) -> list[str]:
    """Restore archived exports to their original CSV files and return one directory per feed."""

    def restore_feed(feed: Feed) -> str:
        landing_dir = scratch_path(folder.spark, feed.name)
        write_export_files(folder.csv_records(feed), landing_dir)
        return landing_dir

    return run_concurrently(folder.spark, restore_feed, feeds)
